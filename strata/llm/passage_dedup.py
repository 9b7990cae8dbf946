"""Removing passages of 35 words or more that occur more than once, wherever they lie."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.fm_index import FMIndex
from strata.llm.repeats import Search, Symbols, cut_repeats
from strata.llm.tokens import AS_WRITTEN, find_words, text_bytes
from strata.tables import load_table

WINDOW = 35


def _read(texts: pa.Array) -> Symbols:
    words = find_words(*text_bytes(texts), AS_WRITTEN)
    return Symbols(words.hash, words.hash, words.first)


def repeated_windows(words: np.ndarray, bounds: np.ndarray, owners: np.ndarray, counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window of the pieces: below every id where it occurs twice or more, else above all.

    Pieces are streamed through an FM-index of their shard. A window's interval holds every place
    where its words start; each place counts as often as its piece occurs.
    """
    index, n = FMIndex(words, bounds), np.diff(bounds) - window + 1
    places = np.repeat(index.starts - np.cumsum(n) + n, n) + np.arange(n.sum())
    low, high = index.matches(places, window)
    weight = counts[np.searchsorted(index.starts, index.order, side="right") - 1]
    total = np.insert(np.cumsum(weight), 0, 0)
    # Where a search ended early, its one suffix lies further on in the place's own piece.
    own = np.repeat(counts, n)
    times = np.where(high - low > 1, total[high] - total[low], own)
    return np.where(times > 1, np.iinfo(np.int64).min, np.iinfo(np.int64).max)


def _finish(texts: pa.Array, words: Symbols, repeated: np.ndarray) -> dict[str, pa.Array]:
    data, bounds = text_bytes(texts)
    found, raw = find_words(data, bounds, AS_WRITTEN), data.tobytes()
    kept = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        stay = a + np.flatnonzero(~repeated[a:b])
        kept.append(hashlib.sha256(b" ".join([raw[i:j] for i, j in zip(found.start[stay].tolist(), found.end[stay].tolist())])).hexdigest())
    removed = np.insert(np.cumsum(repeated), 0, 0)[words.bounds]
    return {"n_words": pa.array(np.diff(words.bounds)), "n_removed": pa.array(np.diff(removed)), "kept_sha256": pa.array(kept, pa.string())}


def cut_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the words that stay, joined by one space.

    A word goes if it lies in a window of 35 words that starts anywhere else too, in the same
    document or another. NULL and empty texts have no words; repeated rows repeat each other.
    """
    return cut_repeats(documents, Search(WINDOW, 8, _read, repeated_windows), _finish, "n_words long, n_removed long, kept_sha256 string")


def run_cut_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cutting repeated passages leaves of every document."""
    return cut_passages(load_table(spark, tables_dir, "documents"))
