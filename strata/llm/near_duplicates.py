"""Near-duplicate documents by MinHash bands, verified links and connected components.

Texts with one set of shingles are one class from the start. Classes that share a band are compared
with the band's leader first; after these links are joined up, members of a band that are still
apart are compared where they share one of their rarest shingles, as any two that are alike do. So a
group of thousands of copies needs no pairs of its own, yet no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.scratch import free_unused
from strata.llm.tokens import LOWER_CASE, chunks, find_words, mixed, text_bytes
from strata.session import ensure_checkpoint_dir, fresh_dir, ship_package
from strata.tables import load_table

#: At a similarity of 0.8, a pair shares none of the bands once in 10 million times.
BANDS, ROWS = 40, 5
#: Share of equal signature places (of 200) from which a pair is compared in full. A pair that is 80 %
#: alike has fewer once in 10 million times.
LIKELY = 0.65
#: Tasks among which the copies of one text are dealt.
COPY_PARTS = 16
#: Binary logarithm of how many numbers count the shingles, whatever the size of the corpus.
COUNTERS = 20

_rng = np.random.default_rng(9)
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of `size` words; of the whole sequence where it is shorter."""
    if not words.size:
        return words
    n = max(words.size - size + 1, 1)
    h = np.full(n, min(size, words.size), np.uint64)
    for i in range(min(size, words.size)):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return np.unique(mixed(h))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the universal hashes over a set."""
    least = np.full(_FACTORS.size, 2**64 - 1, np.uint64)
    for part in np.array_split(shingles, shingles.size // 4096 + 1):
        least = np.minimum(least, (part[:, None] * _FACTORS + _TERMS).min(axis=0))
    return least >> np.uint64(32)


def _sets(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[np.ndarray]:
    words = find_words(*text_bytes(batch[column]), LOWER_CASE)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield shingle_set(words.hash[a:b], size)


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, the band keys and 8 bits of each minimum."""
    names = ["doc_id", "n_shingles", "set_low", "set_high", "bands", "minima"]

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            rows = []
            for s in _sets(b, size):
                if not s.size:
                    rows.append((0, None, None, None, None))
                    continue
                least = signature(s)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in least.reshape(BANDS, ROWS).T:
                    keys = mixed(keys) + column
                digest = (int(mixed(s).sum()), int(mixed(s * np.uint64(3)).sum()))
                rows.append((s.size, *(x - 2**63 for x in digest), keys.view(np.int64), least.astype(np.uint8).tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array(list(c), k) for c, k in zip(zip(*rows), kinds))], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sketched, f"doc_id {kind}, n_shingles bigint, set_low bigint, set_high bigint, bands array<bigint>, minima binary")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs a, b whose signatures agree in enough places; each pair once."""
    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("minima").alias(f"minima_{x}"), F.col("n_shingles").alias(f"n_{x}"))

    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        places = [np.frombuffer(x.buffers()[2], np.uint8)[x.offset * _FACTORS.size :][: len(x) * _FACTORS.size].reshape(len(x), -1) for x in (a, b)]
        return pa.array((places[0] == places[1]).mean(axis=1) >= LIKELY)

    # The smaller set has at least 80 % of the larger one's size.
    sizes = 100 * F.least("n_a", "n_b") >= 80 * F.greatest("n_a", "n_b")
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(sizes).where(F.arrow_udf(alike, "boolean")("minima_a", "minima_b")).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose whole sets of shingles are alike enough."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches, "text_a"):
            good = []
            for x, y in zip(_sets(b, size, "text_a"), _sets(b, size, "text_b")):
                both = np.intersect1d(x, y, assume_unique=True).size
                good.append(100 * both >= percent * (x.size + y.size - both))
            yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(confirmed, f"a {kind}, b {kind}")


def rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n (size of the set) and `rare`: as many of the text's shingles, the rarest first, as it
    takes for any text that is `percent` alike to have one of them.

    How common shingles are is counted over all texts in a table of 2**COUNTERS numbers. Shingles
    that share a number only make the order less telling, as all texts are ordered alike.
    """
    place = lambda s: (s >> np.uint64(64 - COUNTERS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << COUNTERS, np.int64)
        for b in chunks(batches):
            for s in _sets(b, size):
                np.add.at(times, place(s), 1)
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some])], ["place", "times"])

    counted = texts.select("text").mapInArrow(count, "place bigint, times bigint").groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << COUNTERS, np.int64)
    times[counted["place"].to_numpy()] = counted["times"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(times)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            sets = list(_sets(b, size))
            # A text that is alike has `percent` of the set at least, so it can't miss one more than the rest.
            rare = [s[np.lexsort((s, shared.value[place(s)]))][: s.size * (100 - percent) // 100 + 1].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([s.size for s in sets], pa.int64()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "n", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(rarest, f"doc_id {kind}, n bigint, rare array<bigint>")


def _across_groups(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of different groups that can be `percent` alike, going by their rare shingles.

    Two such texts have at least percent / (100 + percent) of their summed sizes in common. The rarest
    shingle of these has all the others after it in both texts, which bounds its place in either. So
    texts that are alike in common shingles alone, as many edits of one text are, make no pairs.
    Of a shingle's texts, those in its largest group are only compared with the others.
    """
    rows = texts.select("doc_id", "group", "n", F.posexplode("rare").alias("place", "shingle")).checkpoint()
    sizes = rows.groupBy("shingle", "group").count()
    largest = sizes.groupBy("shingle").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed_rows = rows.join(largest.select("shingle", "largest"), "shingle")
    a, b = mixed_rows.where("group <> largest").alias("a"), mixed_rows.alias("b")
    enough = lambda x: (F.col(f"{x}.n") - F.col(f"{x}.place")) * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    alike = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group")) & enough("a") & enough("b")
    return a.join(b, alike).select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b"))


def group_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """A row for each document: doc_id, n_shingles and component_id, the smallest doc_id that is
    reachable over links between documents whose shingle sets are `percent` alike (80 or more).

    Rows with one doc_id have one text; repeated rows are all given. A document without words is
    linked with nothing and is its own component, as is one with a NULL id.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    sketches = sketch(documents, size).withColumn("part", F.monotonically_increasing_id() % COPY_PARTS).checkpoint()
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_low", "set_high"]
    # One row stands for all texts with one set; only copies have to be told whom they are copies of.
    first = F.min_by(F.struct("bands", "minima"), "doc_id").alias("first")
    classes = usable.groupBy(*same).agg(F.min("doc_id").alias("class"), F.count("*").alias("copies"), first).checkpoint()
    firsts = classes.select(F.col("class").alias("doc_id"), "n_shingles", "first.bands", "first.minima")
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = bands.join(leaders.select("band", "leader"), "band").checkpoint()
    likely = _likely(shared.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")), firsts).checkpoint()

    # One link for each document joins most groups; what is left to compare is what they leave apart.
    first_link = likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    # Only texts that share a band are ever compared. They are written once, so that later steps
    # don't move all texts again.
    kept = f"{fresh_dir(spark, 'near-duplicates')}/texts"
    documents.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]).write.parquet(kept)
    texts = spark.read.parquet(kept)
    links = _confirmed(first_link, texts, size, percent).checkpoint()
    free_unused(spark)
    # Two steps along these links lead most documents to the first one of their group. Those that
    # they don't are compared needlessly, which does no harm.
    onward = links.select(F.col("b").alias("a"), F.col("a").alias("further"))
    roots = links.join(onward, "a", "left").select("b", F.coalesce("further", "a").alias("root"))
    of = lambda x: roots.select(F.col("b").alias(x), F.col("root").alias(f"root_{x}"))
    rest = likely.join(first_link, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
    rest = rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    groups = connected_components(links.union(_confirmed(rest, texts, size, percent)))
    free_unused(spark)

    grouped = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    split = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("band")
    open_texts = grouped.join(split, "band").select("doc_id", "group").distinct()
    across = _across_groups(rare_shingles(texts, size, percent).join(open_texts, "doc_id"), percent)
    rest = _likely(across, firsts).join(likely, ["a", "b"], "left_anti")
    links = _confirmed(rest, texts, size, percent).checkpoint()
    if not links.isEmpty():
        groups = connected_components(links.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    free_unused(spark)

    component = classes.select(*same, "class", "copies").join(groups.withColumnRenamed("node", "class"), "class", "left")
    component = component.select(*same, "class", "copies", F.coalesce("component", "class").alias("component_id"))
    single = component.where("copies = 1").select(F.col("class").alias("doc_id"), "n_shingles", "component_id")
    # Copies of one text are dealt to COPY_PARTS tasks, each of which is told of their group.
    parts = F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part")
    copied = usable.select("doc_id", *same, "part").join(component.where("copies > 1").select(*same, "component_id", parts), [*same, "part"])
    alone = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return single.union(copied.select("doc_id", "n_shingles", "component_id")).union(alone)


def run_group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over two-word shingles; `kept` marks the document that stays of each."""
    return group_near_duplicates(load_table(spark, tables_dir, "documents"), size=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
