"""Words of many texts at once, as 64-bit hashes, for operators that work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters that part words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
#: The same as a regular expression for Spark's `split`.
SPACES_PATTERN = r"[\x20\x09-\x0D]+"

_CODES = np.random.default_rng(20_24).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _alphabet(fold_case: bool, parts: str) -> np.ndarray:
    """A code for each byte; 0 for the bytes that part words."""
    codes = _CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[[ord(c) for c in parts]] = 0
    return codes


#: Words as written, words with A-Z lower-cased, and runs of letters and digits, lower-cased.
AS_WRITTEN = _alphabet(False, SPACES)
LOWER_CASE = _alphabet(True, SPACES)
LETTERS = _alphabet(True, "".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """The words of a run of documents: word i lies at data[start[i]:end[i]] and has hash[i];
    document d holds words first[d] to first[d + 1]."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without copying, and where each text starts in them.

    A NULL text has no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray = AS_WRITTEN) -> Words:
    """The words of texts that lie one after the other in `data`; none crosses a bound."""
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    value = codes[data]
    inside = value != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < data.size]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if not start.size:
        return Words(start.astype(np.uint64), start, end, np.zeros(len(bounds), np.int64))
    length = end - start
    within = np.arange(data.size) - np.repeat(start, np.diff(np.append(start, data.size))) if start[0] == 0 else (
        np.arange(data.size) - np.repeat(np.insert(start, 0, 0), np.diff(np.concatenate(([0], start, [data.size]))))
    )
    powers = np.cumprod(np.full(int(length.max()) + 1, _STEP, np.uint64))
    value *= powers[np.minimum(within, length.max())]
    h = mixed(np.add.reduceat(value, start) + length.astype(np.uint64))
    return Words(h, start, end, np.searchsorted(start, bounds))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each piece holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        if not len(batch):
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
