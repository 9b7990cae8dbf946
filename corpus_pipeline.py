"""From raw documents to a training mix: toxic texts out, one of each near-duplicate group, benchmark
passages out, credentials blanked, sources mixed to their target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from strata.session import fresh_dir
from strata.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is under one half. A NULL text is judged as an empty one."""
    model = toxicity.fit_toxicity(docs, load_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word shingles, one row: that with the
    smallest doc_id, or without one if none has any. Documents without words stay, repeated rows once."""
    # Rows without an id get a number above the ids in use, the same for equal rows.
    number = F.xxhash64(*docs.columns).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    key = F.coalesce(F.col("doc_id").cast("long"), number)
    groups = near_duplicates.group_near_duplicates(docs.select(key.alias("doc_id"), "text")).withColumnRenamed("doc_id", "key")
    copies = groups.where("key <> component_id").select("key")
    repeated = groups.where("key = component_id").groupBy("key").count().where("count > 1").select("key")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    once = rows.join(repeated, "key", "left_semi").withColumn("digest", F.xxhash64("row.text")).dropDuplicates(["key", "digest"])
    return rows.join(copies.union(repeated), "key", "left_anti").select("row.*").union(once.select("row.*"))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of their `copies`."""
    return mixing.mix_sources(docs).where("copies > 0").select("row.*", F.col("copies").alias("mix_copies"))


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop leaked benchmarks", drop_leaked),
    ("blank secrets", blank_secrets),
    ("mix sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is a table that the next one reads."""
    docs, root = load_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
