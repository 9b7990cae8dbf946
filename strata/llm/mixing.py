"""Mixing sources to target weights by Pareto order sampling, on DataFrame functions alone.

Every source gets a target number of words. A document of a source that is to be repeated
`target / size` times gets the whole part of that number for certain; the rest is one more copy for
a sample of the source's documents. The sample takes documents in the order of their random odds
divided by their inclusion odds until the target's words are reached, so its size is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokens import SPACES, SPACES_PATTERN
from strata.session import ensure_checkpoint_dir
from strata.tables import load_table

#: Order values are first summed in so many bins, so that only one bin of a source is ever sorted.
BINS = 4096
#: Copies of each source's row in a join, so that the rows of a large source are dealt to many tasks.
SPREAD = 64
#: Documents added beyond the cut, at most.
FILL_UPS = 3


def word_count(text: Column) -> Column:
    """Number of words, parted by ASCII white space; 0 for NULL."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(bare, F.lit("")) == "", 0).otherwise(F.size(F.split(bare, SPACES_PATTERN))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    sizes: a row for each source with `source` and `source_size`. Sources take `weights` in turn,
    ordered by code point with NULL last, and share `share` times all words by weight. A target
    stops at `most` times its source's size; what is left over goes to the others by weight.

    In the order of the size at which a source is full, all before some point are full and all after
    it take the same number of words for each unit of weight. That level is found with running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    filling = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    room = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("level"))).over(everything)
    return (
        weighed.withColumn("full_at", F.col("source_size") * most / F.col("weight"))
        .withColumn("level", room / weight)
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(level, F.col("full_at")) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _with_source(rows: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    """Adds columns of each row's source (NULL is a source of its own).

    Rows of one source are spread over SPREAD keys, so a source that holds a third of all rows
    is no single task's work where the sources are too many to broadcast.
    """
    known = sources.select(
        F.xxhash64(F.col("source").isNull(), "source").alias("_s"), *columns, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_k")
    )
    return rows.withColumn("_s", F.xxhash64(F.col("source").isNull(), "source")).withColumn("_k", F.pmod(F.hash("order"), F.lit(SPREAD))).join(known, ["_s", "_k"], "left").drop("_s", "_k")


def plan_mix(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """A row for each source: its size and target, the copies that each document gets for certain
    (`whole`), and the last `order` up to which documents get one more (`cut`).

    A few documents beyond the cut (`extra`) are added where each brings the source nearer to its
    target, since the first one beyond it may be long.
    """
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        targets.withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumn("odds", (F.col("rate") - F.col("whole")) / (1 - F.col("rate") + F.col("whole")))
        .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    # Inclusion odds are the same throughout a source, so they scale its random odds; on this
    # scale of 0 to 1 the cut lies near the middle, where a bin holds 1 / BINS of a source at most.
    pareto = F.col("order") / (1 - F.col("order"))
    ranked = _with_source(rows, plan, "odds", "need").where("need > 0").withColumn("rank", pareto / (pareto + F.col("odds")))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS))
    sums = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cut_bin = (
        sums.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
        .groupBy("source").agg(F.min_by(F.struct("bin", "before"), "bin").alias("at"))
    )
    within = Window.partitionBy("source").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        _with_source(ranked, cut_bin, "at").where(F.col("bin") == F.col("at.bin"))
        .withColumn("after", F.col("at.before") + F.sum("size").over(within))
        .groupBy("source").agg(
            F.max(F.when(F.col("after") <= F.col("need"), F.struct("order", "after"))).alias("last"),
            F.min("order").alias("lowest"), F.first("at.before").alias("before"), F.first("need").alias("need"),
        )
        .select(
            "source", F.coalesce("last.order", F.col("lowest") * (1 - 1e-15) - 1e-300).alias("cut"),
            (F.col("need") - F.coalesce("last.after", "before")).alias("gap"), F.array().cast("array<double>").alias("extra"),
        )
        .checkpoint()
    )
    for _ in range(FILL_UPS):
        off = F.abs(F.col("size") - F.col("gap"))
        fitting = (F.col("order") > F.col("cut")) & (off < F.col("gap")) & ~F.array_contains("extra", F.col("order"))
        best = (
            _with_source(rows, inside, "cut", "gap", "extra").where(fitting)
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "order", "size")).alias("best")).withColumnRenamed("source", "best_source")
        )
        inside = (
            inside.join(best, F.expr("source <=> best_source"), "left")
            .select(
                "source", "cut", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
                F.when(F.col("best").isNull(), F.col("extra")).otherwise(F.array_append("extra", F.col("best.order"))).alias("extra"),
            )
            .checkpoint()
        )
    return (
        plan.join(inside.withColumnRenamed("source", "cut_source"), F.expr("source <=> cut_source"), "left")
        .select("source", "source_size", "target", "whole", plan["need"], "cut", "extra")
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """How often the mix takes each document, with the columns `row` (the document), `size` (words),
    `source_size`, `target` and `copies`.

    The order of documents depends on the seed, doc_id and text only, so a rerun takes the same
    documents. Repeated rows are taken or left together. A NULL source is a source, a NULL or empty
    text has size 0 and adds nothing, and without documents the result is empty.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + F.lit(0.5)) / F.lit(float(2**52))
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"), "source", word_count(F.col("text")).alias("size"), chance.alias("order"))
    plan = plan_mix(rows.select("source", "size", "order").checkpoint(), weights, share, most)
    once_more = (F.col("need") > 0) & ((F.col("order") <= F.coalesce("cut", F.lit(1.0))) | F.coalesce(F.array_contains("extra", F.col("order")), F.lit(False)))
    return _with_source(rows, plan, "source_size", "target", "whole", "need", "cut", "extra").select(
        "row", "size", "source_size", "target", (F.col("whole") + once_more.cast("int")).alias("copies")
    )


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: words in each, its source's words and target, and words taken."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
