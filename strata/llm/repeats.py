"""Finding every repeated run of symbols in a corpus without comparing all of it with all of it.

A text's windows (runs of a fixed length) are cut into pieces by anchors: the anchor of a window is
the short run in it with the smallest hash. Equal windows have equal anchors, so pieces need comparing
only with those that have the same one. Texts lie in pages, anchors in shards, of bounded size each:

1. every page lists its distinct pieces by hash, dealt to shards by anchor;
2. shards ask for the symbols of the pieces whose anchor occurs again, once for each distinct piece;
3. an index over these symbols in each shard tells which windows occur elsewhere;
4. the answers go back to the pages, where texts are cut.

So a passage that a third of all texts share costs each page one entry, and its symbols are sent once.
A phrase that many texts have in different surroundings gives as many different pieces with one anchor.
Shards that such anchors would overfill are found beforehand; their windows are dealt singly, each by
its own hash, so that equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import chunks, mixed
from strata.session import ship_package

#: Bytes of text in a page, and for each shard.
PAGE_BYTES = 2 << 20
#: Crowded shards are looked for in one document of so many. They change how work is dealt, not what is found.
PLANNED = 16
#: A shard is crowded if it would get so many times the mean number of pieces.
CROWDED = 4
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64((1 << 30) - 1)
_LAST_ID = 2**63 - 1


@dataclass
class Symbols:
    """Symbols of texts one after the other, a 64-bit code for each, and where the texts begin."""

    values: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Search:
    """What is looked for: windows of `window` symbols, by anchors of `anchor` symbols.

    read gives a page's symbols. lowest is told a shard's distinct pieces (symbols, bounds, smallest
    doc_id and number of occurrences of each) and gives for each of their windows the smallest doc_id
    in which it counts as seen before; a window is repeated in every document with a larger one.
    """

    window: int
    anchor: int
    read: Callable[[pa.Array], Symbols]
    lowest: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Pieces:
    """Text, first window, number of windows, anchor and content hash of each piece of a page."""

    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of codes times powers of a base, and factors that make the sums of equal runs equal:
    the hash of codes[a:b] is (sums[b] - sums[a]) * factors[a]."""
    powers = np.full(codes.size + 1, _BASE, np.uint64)
    factors = np.full(codes.size + 1, pow(_BASE, -1, 2**64), np.uint64)
    powers[0] = factors[0] = 1
    sums = np.zeros(codes.size + 1, np.uint64)
    np.cumsum(codes * np.cumprod(powers)[:-1], out=sums[1:])
    return sums, np.cumprod(factors)


def cut_pieces(s: Symbols, window: int, anchor: int, crowded: Callable[[np.ndarray], np.ndarray] | None = None) -> Pieces:
    """Pieces of windows with one anchor. Where `crowded` says so of the anchor, each window is a piece
    with its own hash as anchor."""
    n = s.codes.size - window + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    sums, factors = prefix_hashes(s.codes)
    grams = mixed((sums[anchor:] - sums[:-anchor]) * factors[: sums.size - anchor])
    least, span, width = (grams & ~_PLACE) | np.arange(grams.size, dtype=np.uint64), 1, window - anchor + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    least &= _PLACE
    text = np.repeat(np.arange(s.bounds.size - 1), np.diff(s.bounds))[:n]
    inside = np.flatnonzero(np.arange(window, n + window) <= s.bounds[text + 1])
    if not inside.size:
        return cut_pieces(Symbols(s.values[:0], s.codes[:0], s.bounds[:1]), window, anchor)
    first = np.flatnonzero(np.insert(least[inside][1:] != least[inside][:-1], 0, True))
    count = np.diff(np.append(first, inside.size))
    single = crowded(grams[least[inside[first]].astype(np.int64)]) if crowded else np.zeros(first.size, bool)
    if single.any():
        parts = np.where(single, count, 1)
        first, count, single = _ranges(first, parts), np.repeat(np.where(single, 1, count), parts), np.repeat(single, parts)
    start = inside[first]
    content = mixed((sums[start + count - 1 + window] - sums[start]) * factors[start] + count.astype(np.uint64))
    return Pieces(text[start], start, count, np.where(single, content, grams[least[start].astype(np.int64)]), content)


def _flat(table: pa.Table, name: str, kind: type) -> np.ndarray:
    parts = [x.flatten().to_numpy(zero_copy_only=False) for x in table[name].chunks]
    return np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)


def _lengths(table: pa.Table, name: str) -> np.ndarray:
    return np.array([len(x) for x in table[name].combine_chunks()] if len(table) else [], np.int64)


def _dealt(groups: np.ndarray, columns: dict[str, np.ndarray], key: str, **fixed: int) -> pa.Table:
    """One row for each group, with its values of every column as an array."""
    order = np.argsort(groups, kind="stable")
    names, first = np.unique(groups[order], return_index=True)
    offsets = pa.array(np.append(first, groups.size), pa.int32())
    lists = {c: pa.ListArray.from_arrays(offsets, pa.array(v[order].view(np.int64) if v.dtype == np.uint64 else v[order])) for c, v in columns.items()}
    return pa.table({key: pa.array(names.astype(np.int64)), **{k: pa.array(np.full(names.size, v, np.int64)) for k, v in fixed.items()}, **lists})


def _ids(page: pa.Table) -> np.ndarray:
    """Document ids; a NULL id counts as larger than all others."""
    return page["id"].combine_chunks().fill_null(_LAST_ID).to_numpy(zero_copy_only=False)


def _entries(p: Pieces, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' distinct contents: index of one in the document with the smallest id, and number."""
    order = np.lexsort((ids[p.text], p.content))
    _, first, n = np.unique(p.content[order], return_index=True, return_counts=True)
    return order[first], n


def _place(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value lies in the sorted known ones, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), max(known.size - 1, 0))
    return at, known[at] == wanted if known.size else np.zeros(wanted.size, bool)


def _ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for n numbers, for each start."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def _crowded_shards(texts: DataFrame, search: Search, parts: int) -> np.ndarray:
    """Shards that would get many times the mean number of pieces, in order: parts / CROWDED at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches, limit=PAGE_BYTES):
            p = cut_pieces(search.read(b["text"]), search.window, search.anchor)
            shards, n = np.unique(p.anchor[np.unique(p.content, return_index=True)[1]] % np.uint64(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(shards.astype(np.int64), -1)), pa.array(np.append(n, n.sum()))], ["shard", "n"])

    some = texts.where(F.pmod(F.xxhash64("id", F.lit(PLANNED)), F.lit(PLANNED)) == 0).select("text")
    loads = some.mapInArrow(count, "shard long, n long").groupBy("shard").agg(F.sum("n").alias("n"))
    # The sum of all, under shard -1, comes first.
    largest = loads.orderBy(F.desc("n"), "shard").limit(parts // CROWDED + 1).collect()
    return np.array(sorted(r["shard"] for r in largest[1:] if r["n"] * parts > CROWDED * largest[0]["n"]), np.int64)


def cut_repeats(documents: DataFrame, search: Search, finish: Callable[[pa.Array, Symbols, np.ndarray], dict[str, pa.Array]], schema: str) -> DataFrame:
    """doc_id and what `finish` makes of each page's texts, their symbols and a mark for each symbol
    that lies in a repeated window.

    doc_id is an integer and no two different texts have the same; a NULL id counts as larger than
    all others. NULL and short texts have no windows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PAGE_BYTES) + 1
    paged = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("page"), F.col("doc_id").cast("long").alias("id"), "text")
    pages, window = paged.groupBy("page"), search.window
    crowds = _crowded_shards(paged, search, parts)
    crowded = (lambda anchors: np.isin((anchors % np.uint64(parts)).astype(np.int64), crowds)) if crowds.size else None

    def pieces(page: pa.Table) -> tuple[Symbols, Pieces]:
        s = search.read(page["text"].combine_chunks())
        return s, cut_pieces(s, window, search.anchor, crowded)

    def list_pieces(page: pa.Table) -> pa.Table:
        ids, (_, p) = _ids(page), pieces(page)
        at, n = _entries(p, ids)
        columns = {"anchors": (p.anchor[at] >> np.uint64(32)).astype(np.uint32).view(np.int32), "contents": p.content[at], "owners": ids[p.text[at]], "counts": n.astype(np.int32)}
        return _dealt((p.anchor[at] % np.uint64(parts)).astype(np.int64), columns, "shard", page=page["page"][0].as_py())

    listed = pages.applyInArrow(list_pieces, "shard long, page long, anchors array<int>, contents array<long>, owners array<long>, counts array<int>")

    def ask(shard: pa.Table) -> pa.Table:
        anchors, contents = _flat(shard, "anchors", np.int32), _flat(shard, "contents", np.uint64)
        page = np.repeat(shard["page"].to_numpy(), _lengths(shard, "counts"))
        _, which = np.unique(anchors, return_inverse=True)
        again = np.flatnonzero(np.bincount(which, _flat(shard, "counts", np.int32))[which] > 1)
        _, first = np.unique(contents[again], return_index=True)
        at = again[first]
        return _dealt(page[at], {"contents": contents[at]}, "page", shard=shard["shard"][0].as_py())

    asked = listed.groupBy("shard").applyInArrow(ask, "page long, shard long, contents array<long>")

    def answer(page: pa.Table, asked: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"shard": [], "contents": [], "sizes": [], "symbols": []}
        if len(page) and len(asked):
            s, p = pieces(page)
            known, first = np.unique(p.content, return_index=True)
            for shard, contents in zip(asked["shard"].to_pylist(), asked["contents"]):
                wanted = contents.values.to_numpy().view(np.uint64)
                at = first[_place(wanted, known)[0]]
                n = p.n[at] - 1 + window
                for name, x in zip(rows, (shard, wanted.view(np.int64), n.astype(np.int32), s.values[_ranges(p.start[at], n)].tobytes())):
                    rows[name].append(x)
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(rows.items(), kinds)})

    answered = pages.cogroup(asked.groupBy("page")).applyInArrow(answer, "shard long, contents array<long>, sizes array<int>, symbols binary")
    kind = search.read(pa.array(["a"])).values.dtype

    def judge(listed: pa.Table, answered: pa.Table) -> pa.Table:
        known, sizes = _flat(answered, "contents", np.uint64), _flat(answered, "sizes", np.int32).astype(np.int64)
        if not known.size:
            return _dealt(known.astype(np.int64), {"contents": known, "masks": known}, "page")
        contents, owners = _flat(listed, "contents", np.uint64), _flat(listed, "owners", np.int64)
        page, counts = np.repeat(listed["page"].to_numpy(), _lengths(listed, "counts")), _flat(listed, "counts", np.int32)
        order = np.argsort(known)
        at, there = _place(contents, known[order])
        contents, owners, page, counts, at = contents[there], owners[there], page[there], counts[there], order[at[there]]
        owner = np.full(known.size, _LAST_ID)
        np.minimum.at(owner, at, owners)
        values = np.frombuffer(b"".join(answered["symbols"].to_pylist()), kind)
        lowest = search.lowest(values, np.insert(np.cumsum(sizes), 0, 0), owner, np.bincount(at, counts, known.size).astype(np.int64))
        n = sizes - window + 1
        first = np.cumsum(n) - n
        bits = (lowest[_ranges(first[at], n[at])] < np.repeat(owners, n[at])).astype(np.uint64) << _ranges(np.zeros(at.size, np.int64), n[at]).astype(np.uint64)
        masks = np.add.reduceat(bits, np.cumsum(n[at]) - n[at])
        some = masks != 0
        return _dealt(page[some], {"contents": contents[some], "masks": masks[some]}, "page")

    judged = listed.groupBy("shard").cogroup(answered.groupBy("shard")).applyInArrow(judge, "page long, contents array<long>, masks array<long>")

    def apply(page: pa.Table, judged: pa.Table) -> pa.Table:
        ids, (s, p) = _ids(page), pieces(page)
        edges = np.zeros(s.codes.size + 1, np.int64)
        if p.start.size:
            # A content's owner gets the mask; documents with a larger id have all of it repeated.
            at, _ = _entries(p, ids)
            order, contents = np.argsort(p.content[at]), _flat(judged, "contents", np.uint64)
            own = at[order][np.searchsorted(p.content[at][order], p.content)]
            mask = np.where(ids[p.text] > ids[p.text[own]], np.uint64(2**64 - 1), np.uint64(0))
            by = np.argsort(contents)
            k, there = _place(p.content, contents[by])
            if there.any():
                mask[there] |= _flat(judged, "masks", np.uint64)[by][k[there]]
            some = np.flatnonzero(mask)
            starts = _ranges(p.start[some], p.n[some])
            bit = _ranges(np.zeros(some.size, np.int64), p.n[some]).astype(np.uint64)
            starts = starts[(np.repeat(mask[some], p.n[some]) >> bit) & np.uint64(1) == 1]
            edges[starts] += 1
            edges[starts + window] -= 1
        out = finish(page["text"].combine_chunks(), s, np.cumsum(edges)[:-1] > 0)
        return pa.table({"doc_id": page["id"].combine_chunks(), **out})

    return pages.cogroup(judged.groupBy("page")).applyInArrow(apply, f"doc_id long, {schema}")
