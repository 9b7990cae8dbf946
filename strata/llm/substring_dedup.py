"""Removing strings of 50 bytes or more that an earlier document has, by a suffix sort."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.repeats import Search, Symbols, cut_repeats
from strata.llm.tokens import text_bytes
from strata.tables import load_table

WINDOW = 50
_CODES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _read(texts: pa.Array) -> Symbols:
    data, bounds = text_bytes(texts)
    return Symbols(data, _CODES[data], bounds)


class SuffixSort:
    """Sorts starts of a text by its next `length` bytes (eight or more).

    The first eight bytes are sorted as one number. Only starts that agree so far are sorted again, by
    the eight bytes that follow, so no start is read more than length / 8 + 1 times.
    """

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.words = np.ndarray(max(data.size - 7, 0), ">u8", np.ascontiguousarray(data), strides=(1,))
        self.length = length

    def order(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the starts, and for each place in it whether its bytes differ from those before."""
        word = self.words[starts].astype(np.uint64)
        order = np.argsort(word)
        word = word[order]
        new, done = np.insert(word[1:] != word[:-1], 0, True), 8
        while done < self.length:
            tied = np.flatnonzero(~new | ~np.append(new[1:], True))
            at = min(done, self.length - 8)
            word, group = self.words[starts[order[tied]] + at].astype(np.uint64), np.cumsum(new[tied])
            by = np.argsort(word)
            by = by[np.argsort(group[by], kind="stable")]
            order[tied], word = order[tied[by]], word[by]
            new[tied[1:]] |= word[1:] != word[:-1]
            done = at + 8
        return order, new

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """The starts in order of what follows them."""
        return starts[self.order(starts)[0]]


def first_owners(data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window of the pieces the smallest doc_id that has it; equal windows are neighbours in
    the sorted order."""
    n = np.diff(bounds) - window + 1
    order, new = SuffixSort(data, window).order(np.repeat(bounds[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum()))
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(np.repeat(owners, n)[order], first)
    lowest = np.empty(order.size, np.int64)
    lowest[order] = np.repeat(least, np.diff(np.append(first, order.size)))
    return lowest


def _finish(texts: pa.Array, s: Symbols, repeated: np.ndarray) -> dict[str, pa.Array]:
    kept, edge = [], np.insert(repeated[1:] & ~repeated[:-1], 0, repeated[:1]) if repeated.size else repeated
    begins = s.bounds[:-1][s.bounds[:-1] < repeated.size]
    edge[begins] = repeated[begins]
    for a, b in zip(s.bounds[:-1], s.bounds[1:]):
        kept.append(hashlib.sha256(s.values[a:b][~repeated[a:b]].tobytes()).hexdigest())
    per_text = lambda x: pa.array(np.diff(np.insert(np.cumsum(x), 0, 0)[s.bounds]).astype(np.int64))
    return {"n_bytes": pa.array(np.diff(s.bounds)), "n_removed": per_text(repeated), "n_spans": per_text(edge), "kept_sha256": pa.array(kept, pa.string())}


def cut_substrings(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and the SHA-256 of the bytes that stay.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
    doc_id. NULL texts count as empty. Rows with one doc_id take nothing from each other.
    """
    return cut_repeats(documents, Search(WINDOW, 16, _read, first_owners), _finish, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def run_cut_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cutting strings of earlier documents leaves of every document."""
    return cut_substrings(load_table(spark, tables_dir, "documents"))
