"""Packing counted lengths into sequences of a fixed size by patterns of a few lengths.

A pattern is two or three lengths that fill a sequence exactly. Non-negative least squares fits how
often each pattern is used to the histogram of lengths. These numbers are rounded, and what they leave
is packed best-fit, the longest first. All work is on the histogram, so it takes as long for a
thousand documents as for a billion.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

#: Updates of the least-squares fit, and how far each goes; under 2 they settle.
STEPS, REACH = 100, 1.8

#: Runs of pieces: those of `length` with ranks from `rank` on, `count` of them, lie at `offset` of the
#: sequences from `sequence` on.
RUN = np.dtype([("length", np.int64), ("rank", np.int64), ("sequence", np.int64), ("offset", np.int64), ("count", np.int64)])


def patterns(histogram: np.ndarray) -> np.ndarray:
    """All sets of two or three lengths in use that add up to the sequence size, falling; 0 for none.

    histogram: number of pieces by length, up to the sequence size.
    """
    size, used = len(histogram) - 1, histogram > 0
    found = []
    for longest in range((size + 2) // 3, size):
        if used[longest]:
            second = np.arange((size - longest + 1) // 2, min(longest, size - longest) + 1)
            third = size - longest - second
            good = used[second] & (used[third] | (third == 0))
            found.append(np.stack([np.full(good.sum(), longest), second[good], third[good]], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(sets: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern, by non-negative least squares with multiplicative updates.

    Errors in long lengths weigh more, since what is left over of short pieces is easier to place.
    """
    size = len(histogram) - 1
    weight = np.sqrt(np.arange(size + 1) / size)
    flat = sets.ravel()

    def over_patterns(x: np.ndarray) -> np.ndarray:
        return x[sets[:, 0]] + x[sets[:, 1]] + x[sets[:, 2]]

    wanted = over_patterns(weight * histogram)
    repeats = np.ones(len(sets))
    for _ in range(STEPS + 1):
        covered = np.bincount(flat, np.repeat(repeats, 3), size + 1)
        repeats *= (wanted / over_patterns(weight * covered)) ** REACH
    return repeats


def round_repeats(sets: np.ndarray, repeats: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Whole numbers with nearly the same running sums, such that no length is used more than it occurs."""
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    flat = sets.ravel()
    order = np.argsort(flat, kind="stable")
    asked = np.repeat(whole, 3)[order]
    before = np.cumsum(asked) - asked
    first = np.searchsorted(flat[order], np.arange(len(histogram)))
    before -= before[np.minimum(first, flat.size - 1)][flat[order]]
    left = np.where(flat[order] > 0, np.clip(histogram[flat[order]] - before, 0, asked), asked)
    granted = np.empty_like(left)
    granted[order] = left
    return granted.reshape(-1, 3).min(axis=1)


def _pattern_runs(sets: np.ndarray, repeats: np.ndarray, sequence: int) -> np.ndarray:
    """Runs of the pieces that patterns place, in sequences from `sequence` on."""
    used = repeats > 0
    sets, repeats = sets[used], repeats[used]
    start = sequence + np.cumsum(repeats) - repeats
    offsets = np.cumsum(sets, axis=1) - sets
    runs = np.zeros(sets.size, RUN)
    runs["length"], runs["offset"] = sets.ravel(), offsets.ravel()
    runs["sequence"], runs["count"] = np.repeat(start, 3), np.repeat(repeats, 3)
    runs = np.sort(runs[runs["length"] > 0], order=["length", "sequence", "offset"])
    total = np.cumsum(runs["count"]) - runs["count"]
    runs["rank"] = total - total[np.searchsorted(runs["length"], runs["length"])]
    return runs


def _best_fit(left: np.ndarray, ranks: np.ndarray, sequence: int) -> tuple[list[tuple], int]:
    """Places what is left of each length, the longest first, where it leaves the least room.

    Sequences with the same room are handled together: `room` lists the sizes in order, `open_runs` the
    (first sequence, number) of each. Gives runs and the number of the next sequence.
    """
    size = len(left) - 1
    runs, room, open_runs = [], [], {}

    def keep(gap: int, start: int, n: int) -> None:
        if gap and n:
            if gap not in open_runs:
                insort(room, gap)
            open_runs.setdefault(gap, []).append((start, n))

    for length in np.flatnonzero(left)[::-1].tolist():
        count, rank = int(left[length]), int(ranks[length])
        while count:
            at = bisect_left(room, length)
            if at < len(room):
                gap = room[at]
                start, n = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], room[at]
            else:
                gap, start, n = size, sequence, -(-count // (size // length))
                sequence += n
            # As many as fit into each of `n` sequences; the last piece may leave one partly filled.
            each = gap // length
            full, extra = divmod(count, each) if count < n * each else (n, 0)
            for k in range(each):
                filled = full + (k < extra)
                if filled:
                    runs.append((length, rank, start, size - gap + k * length, filled))
                    rank += filled
                    count -= filled
            keep(gap - each * length, start, full)
            if extra:
                keep(gap - extra * length, start + full, 1)
            keep(gap, start + full + (extra > 0), n - full - (extra > 0))
    return runs, sequence


def pack_lengths(histogram: np.ndarray) -> np.ndarray:
    """Runs that place every piece once: histogram[l] pieces of length l, for l up to the sequence size."""
    size = len(histogram) - 1
    whole = np.array([(size, 0, 0, 0, histogram[size])] if histogram[size] else [], RUN)
    rest = histogram.copy()
    rest[[0, size]] = 0
    sequence, runs = int(histogram[size]), np.zeros(0, RUN)
    sets = patterns(rest)
    if len(sets):
        repeats = round_repeats(sets, fit_repeats(sets, rest), rest)
        runs = _pattern_runs(sets, repeats, sequence)
        sequence += int(repeats.sum())
    placed = np.zeros(size + 1, np.int64)
    np.add.at(placed, runs["length"], runs["count"])
    more, _ = _best_fit(rest - placed, placed, sequence)
    return np.sort(np.concatenate([whole, runs, np.array(more, RUN)]), order=["length", "rank"])
