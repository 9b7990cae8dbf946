"""Finding passages of benchmarks in documents, changed words included.

Spaced seeds are fixed masks over up to ten words that look at some places and ignore the others, so that
a changed word breaks only the seeds that look at it. Benchmark and documents are joined on their seeds'
hashes; a sieve of fixed size spares the join most document seeds that no benchmark item has. Where both
have a seed, their words are compared place by place around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.token_ids import ranges
from strata.llm.tokens import LETTERS, Words, chunks, find_words, mixed, text_bytes
from strata.session import fresh_dir, ship_package
from strata.tables import load_table

#: The places that each mask looks at. With two of thirteen words changed anywhere, at least one mask
#: fits between or around the changes.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 5, 9), (0, 1, 4, 6, 9), (0, 3, 5, 6, 7), (0, 2, 4, 5, 8))
#: Runs of words, for items shorter than a passage.
RUNS = tuple(tuple(range(n)) for n in (1, 2, 3, 4))
#: A passage is so many words, or a whole item that is shorter, of which at least this share agree.
PASSAGE, LEAST_EQUAL = 13, 0.8
#: Binary logarithm of the sieve's places. Up to a million benchmark words it stops most other seeds.
SIEVE = 23
#: Tasks among which the documents that share a seed or an item are dealt.
PARTS = 16


def _words(texts: pa.Array) -> Words:
    return find_words(*text_bytes(pc.utf8_lower(texts)), LETTERS)


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    n = words.size - mask[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, len(mask) + mask[-1] * 31, np.uint64)
    for i in mask:
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(h)


def _item_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of an item and the places where they start.

    In an item shorter than a passage, one word in five may differ. It is cut into one part more than
    words may differ, so one part at least agrees whole.
    """
    if words.size >= PASSAGE:
        found = [_seeds(words, mask) for mask in MASKS]
        return np.concatenate(found), np.concatenate([np.arange(h.size) for h in found])
    if not words.size:
        return words, np.zeros(0, np.int64)
    differ = int(words.size - np.ceil(words.size * LEAST_EQUAL - 1e-9))
    cuts = np.linspace(0, words.size, differ + 2).astype(int)
    return np.concatenate([_seeds(words[a:b], tuple(range(b - a))) for a, b in zip(cuts, cuts[1:])]), cuts[:-1]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.insert(np.cumsum(lengths), 0, 0), pa.int32()), pa.array(values))


def _numbers(count: int, seen: int) -> pa.Array:
    """Numbers that no other row of the same table has."""
    return pa.array((TaskContext.get().partitionId() << 40) + seen + np.arange(count))


_SHAPE = "row bigint, words array<bigint>, seeds array<bigint>, places array<bigint>"


def _read_items(benchmark: DataFrame) -> DataFrame:
    """Each item's number, id, words, seeds and their places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for b in chunks(batches):
            words = _words(b["text"])
            found = [_item_seeds(words.hash[x:y]) for x, y in zip(words.first[:-1], words.first[1:])]
            n = np.array([s.size for s, _ in found])
            seeds, places = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([b["item_id"], _numbers(len(b), seen), _lists(words.hash.view(np.int64), np.diff(words.first)), _lists(seeds.view(np.int64), n), _lists(places.astype(np.int64), n)],
                                             ["item_id", "row", "words", "seeds", "places"])
            seen += len(b)

    return benchmark.select("item_id", "text").mapInArrow(read, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_SHAPE}")


def _marked(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _passing(sieve: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Which seeds have both of their places marked: one from the upper bits, one from the lower."""
    near = np.flatnonzero(_marked(sieve[0], seeds >> np.uint64(64 - SIEVE)))
    return near[_marked(sieve[1], seeds[near] & np.uint64((1 << SIEVE) - 1))]


def _sieve(items: DataFrame) -> np.ndarray:
    """A bit for each place, set at both places of every benchmark seed. Only places come to the driver,
    2**SIEVE at most."""
    seed = F.explode("seeds").alias("seed")
    upper, lower = F.shiftrightunsigned("seed", 64 - SIEVE), F.col("seed").bitwiseAND(F.lit((1 << SIEVE) - 1))
    marks = np.zeros((2, 1 << SIEVE), bool)
    for half, place in enumerate((upper, lower)):
        marks[half, items.select(seed).select(place.alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    return np.packbits(marks, axis=1, bitorder="little")


def _read_stretches(documents: DataFrame, shared: Broadcast, masks: tuple) -> DataFrame:
    """Stretches of documents around seeds that pass the sieve, with these seeds and their places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve, seen = shared.value, 0
        for b in chunks(batches):
            words = _words(b["text"])
            places, seeds = [], []
            for mask in masks:
                h = _seeds(words.hash, mask)
                near = _passing(sieve, h)
                places.append(near)
                seeds.append(h[near])
            place, seed = np.concatenate(places), np.concatenate(seeds)
            if not place.size:
                continue
            order = np.argsort(place, kind="stable")
            place, seed = place[order], seed[order]
            document = np.searchsorted(words.first, place, side="right") - 1
            # A passage around one seed ends before the next stretch begins.
            new = np.flatnonzero(np.insert((np.diff(place) > 2 * PASSAGE) | (np.diff(document) > 0), 0, True))
            last = np.append(new[1:], place.size) - 1
            owner = document[new]
            start = np.maximum(place[new] - PASSAGE, words.first[owner])
            end = np.minimum(place[last] + PASSAGE, words.first[owner + 1])
            n = last - new + 1
            columns = [b["doc_id"].take(pa.array(owner)), pa.array(start - words.first[owner]), _numbers(new.size, seen), _lists(words.hash[ranges(start, end - start)].view(np.int64), end - start),
                       _lists(seed.view(np.int64), n), _lists(place - np.repeat(start, n), n)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "row", "words", "seeds", "places"])
            seen += new.size

    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, start bigint, {_SHAPE}")


def _alike(stretch: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First item word, words compared and words equal of the passages that a stretch has of an item,
    the item's first word lying at `shift`; None without a passage."""
    a, b, span = max(0, -shift), min(item.size, stretch.size - shift), min(PASSAGE, item.size)
    if b - a < span:
        return None
    equal = np.cumsum(np.insert(stretch[a + shift : b + shift] == item[a:b], 0, False))
    good = np.flatnonzero(equal[span:] - equal[:-span] >= LEAST_EQUAL * span - 1e-9)
    if not good.size:
        return None
    first, end = int(good[0]), int(good[-1]) + span
    return a + first, end - first, int(equal[end] - equal[first])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each benchmark passage in a document: doc_id, item_id, the first word of the passage
    in either, the number of words compared and of those that agree.

    Words are runs of letters and digits in any case. Items of any length are found: one under 13
    words counts whole, with one word in five changed at most. Clean, empty and NULL texts give no
    row; items without words match nothing; repeated rows give repeated finds.
    """
    spark = documents.sparkSession
    ship_package(spark)
    # Both are written once, since the join first takes their seeds and then their words.
    root = fresh_dir(spark, "leaks")
    _read_items(benchmark).write.parquet(f"{root}/items")
    items = spark.read.parquet(f"{root}/items")
    short = items.where((F.size("words") > 0) & (F.size("words") < PASSAGE)).limit(1).count()
    sieve = spark.sparkContext.broadcast(_sieve(items))
    _read_stretches(documents, sieve, MASKS + RUNS if short else MASKS).write.parquet(f"{root}/stretches")
    sieve.destroy()
    stretches = spark.read.parquet(f"{root}/stretches")

    # A passage may lie in a third of all documents, so each part of them meets a copy of the items.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    part = F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int").alias("part")
    each = F.explode(F.arrays_zip("seeds", "places")).alias("at")
    asked = stretches.select("row", part, each).select("row", "part", F.col("at.seeds").alias("seed"), F.col("at.places").alias("place"))
    known = items.select(F.col("row").alias("item"), each).select("item", F.col("at.seeds").alias("seed"), F.col("at.places").alias("item_place"), parts)
    pairs = asked.join(known, ["seed", "part"]).select("row", "part", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    whole = pairs.join(stretches.select("row", "doc_id", "start", "words"), "row").join(items.select(F.col("row").alias("item"), "item_id", F.col("words").alias("item_words"), parts), ["item", "part"])
    names = ["doc_id", "item_id", "first_word", "item_word", "n_compared", "n_equal"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, rows = [], []
            for i, (stretch, item, start, shift) in enumerate(zip(b["words"], b["item_words"], b["start"].to_pylist(), b["shift"].to_pylist())):
                passage = _alike(stretch.values.to_numpy(), item.values.to_numpy(), shift)
                if passage:
                    rows.append(i)
                    found.append((start + shift + passage[0], *passage))
            if rows:
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays([b["doc_id"].take(taken), b["item_id"].take(taken), *(pa.array(c, pa.int64()) for c in zip(*found))], names)

    kinds = [documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString(), *["bigint"] * 4]
    return whole.select("doc_id", "item_id", "start", "shift", "words", "item_words").mapInArrow(verify, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows whose text holds no passage of the benchmark, whatever their ids; NULL texts stay."""
    digest = F.struct(F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"))
    leaked = find_leaks(documents.select(digest.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return documents.join(leaked, digest == F.col("leaked"), "left_anti")


def run_find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_leaks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
