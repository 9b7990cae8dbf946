"""Approximate answers and samples whose error is stated up front.

Sketches keep memory per group fixed whatever the group's size: HyperLogLog++ registers for
distinct counts and a quantile summary for percentiles, both merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.coordinates import parse_coordinate
from strata.functions.text import fill_state
from strata.schemas import PARTITION_KEY
from strata.tables import latest_run, load_table

QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_ids_by_state(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: estimated distinct ids over all runs (HyperLogLog++, relative SD `rsd`)."""
    return (
        entries.where(F.col("id").isNotNull())
        .groupBy(fill_state().alias(PARTITION_KEY))
        .agg(F.approx_count_distinct("id", rsd).alias("approx_ids"))
    )


def approx_latitude_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country and q in 0.1, 0.5, 0.9: a latitude whose rank is within 1/accuracy of q."""
    pos = records.select("country", parse_coordinate(F.col("latitude")).alias("lat")).where(
        F.col("lat").isNotNull()
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per = pos.groupBy("country").agg(
        F.percentile_approx("lat", list(QUANTILES), accuracy).alias("vals")
    )
    return per.select(
        "country", F.arrays_zip(qs.alias("q"), F.col("vals").alias("latitude")).alias("z")
    ).select("country", F.explode("z").alias("p")).select(
        "country", F.col("p.q").cast("double").alias("q"), F.col("p.latitude").alias("latitude")
    )


def heavy_cities(entries: DataFrame, top: int = 20) -> DataFrame:
    """The `top` city keys (country, state, city) with the most rows over all runs.

    Counting every key is one hash aggregation with map-side partial counts, no more costly
    than a sketch at this key cardinality, so the counts returned are exact; the top rows are
    taken without a global sort.
    """
    per = entries.groupBy("country", fill_state().alias(PARTITION_KEY), "city").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return per.orderBy(
        F.col("approx_rows").desc(),
        F.col("country").asc_nulls_last(),
        F.col(PARTITION_KEY).asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ).limit(top)


def stratified_sample(records: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Keeps each row, repeats included, independently with probability `fraction`.

    Chance comes from a hash of the seed, the row's values and, for repeated rows, the copy's
    number. So the same rows are kept however files are split, and every state at the same rate.
    """
    values = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in records.columns])
    keys = records.select("run_id", "page", "position", "id", fill_state().alias(PARTITION_KEY), values.alias("_values"))
    copy = F.row_number().over(Window.partitionBy("_values").orderBy("_values"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "_values", copy), F.lit(1_000_000)) / 1_000_000
    return keys.withColumn("_chance", chance).where(F.col("_chance") < fraction).drop("_values", "_chance")


# ---- entry points over the input tables ---------------------------------------------------


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "directory_entries")


def run_approx_distinct_ids_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids ever listed per state."""
    return approx_distinct_ids_by_state(_entries(spark, tables_dir))


def run_approx_coordinate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latitude quantiles per country in the latest run."""
    return approx_latitude_quantiles(latest_run(_entries(spark, tables_dir)))


def run_approx_heavy_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 cities with the most raw records over all runs."""
    return heavy_cities(_entries(spark, tables_dir))


def run_stratified_sample_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 10% sample of the latest run's rows, drawn per row."""
    return stratified_sample(latest_run(_entries(spark, tables_dir)))
