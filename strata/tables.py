"""Loading the input tables and picking runs out of the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Responses that Spark's Parquet reader buffers at a time, in place of 4,096: each can hold a long page.
RESPONSES_A_BATCH = 64
_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<tables_dir>/<name>.parquet`.

    The response log lowers the session's Parquet batch size for good: it applies when the rows
    are read, which can be long after this call, and Spark has no such option for a single read.
    """
    if name == "page_responses" and int(spark.conf.get(_BATCH_ROWS)) > RESPONSES_A_BATCH:
        spark.conf.set(_BATCH_ROWS, RESPONSES_A_BATCH)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def latest_run_id(entries: DataFrame) -> int | None:
    """The largest run_id present.

    One scalar comes back to the driver so that the run filter is a literal and reaches the
    Parquet scan as a pushed-down filter (row groups and, for a run-partitioned table,
    whole directories are skipped).
    """
    row = entries.agg(F.max("run_id").alias("r")).first()
    return None if row is None else row["r"]


def latest_run(entries: DataFrame) -> DataFrame:
    """Rows of the largest run_id present (an empty frame when there are none)."""
    run = latest_run_id(entries)
    if run is None:
        return entries.where(F.lit(False))
    return entries.where(F.col("run_id") == F.lit(run))


def first_and_last_run_ids(entries: DataFrame) -> tuple[int | None, int | None]:
    row = entries.agg(F.min("run_id").alias("a"), F.max("run_id").alias("b")).first()
    return (row["a"], row["b"]) if row else (None, None)


def two_latest_run_ids(entries: DataFrame) -> tuple[int | None, int | None]:
    """(older, newer) of the two largest distinct run ids; older is None with one run."""
    rows = (
        entries.select("run_id").distinct().orderBy(F.col("run_id").desc()).limit(2).collect()
    )
    ids = [r["run_id"] for r in rows]
    if not ids:
        return None, None
    if len(ids) == 1:
        return None, ids[0]
    return ids[1], ids[0]
