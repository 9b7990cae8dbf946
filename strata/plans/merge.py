"""A current table keyed by id, kept up to date by merging each run's full snapshot.

Merging run R: ids new in R are inserted (inserted_run_id = updated_run_id = R); ids whose
content (the 15 fields other than id, NULL equal to NULL) changed are updated
(updated_run_id = R); ids absent from R are deleted; the rest stay as they are. The table
records the last run applied, so applying a run again, or an older one, changes nothing.
One full outer join by id per merge; the new version is committed like a layer, so readers
see the table before or after a merge, never during.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import lake
from strata.operators.history import current_table, representative_rows
from strata.schemas import CONTENT_FIELDS

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("inserted_run_id", T.LongType()),
        T.StructField("updated_run_id", T.LongType()),
        T.StructField("applied_run_id", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in CONTENT_FIELDS]
)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_dataset(spark, path, schema=CURRENT_SCHEMA)


def seed_current(history: DataFrame, path: str) -> None:
    """Builds the table a merge of every run in `history` would leave, in one pass."""
    last = history.agg(F.max("run_id").alias("r")).first()["r"]
    if last is None:
        return
    state = current_table(history, CONTENT_FIELDS).withColumn("applied_run_id", F.lit(last).cast("bigint"))
    lake.write_dataset(state.select(*CURRENT_SCHEMA.fieldNames()), path)


def merge_snapshot(spark: SparkSession, path: str, entries: DataFrame, run_id: int) -> bool:
    """Merges run `run_id` of `entries` into the current table; False when already applied."""
    current = read_current(spark, path)
    applied = current.agg(F.max("applied_run_id").alias("r")).first()["r"]
    if applied is not None and run_id <= applied:
        return False
    snap = representative_rows(entries.where(F.col("run_id") == F.lit(run_id))).select(
        "id", F.lit(True).alias("in_snapshot"), *[F.col(f).alias(f"s_{f}") for f in CONTENT_FIELDS]
    )
    cur = current.select(
        "id", "inserted_run_id", "updated_run_id", *[F.col(f).alias(f"c_{f}") for f in CONTENT_FIELDS]
    )
    # Ids missing from the snapshot are deleted: only rows with a snapshot side remain.
    j = cur.join(snap, "id", "full").where(F.col("in_snapshot"))
    same = F.struct(*[F.col(f"c_{f}") for f in CONTENT_FIELDS]) == F.struct(*[F.col(f"s_{f}") for f in CONTENT_FIELDS])
    run = F.lit(run_id).cast("bigint")
    merged = j.select(
        "id",
        F.coalesce("inserted_run_id", run).alias("inserted_run_id"),
        F.when(F.col("inserted_run_id").isNull() | ~same, run).otherwise(F.col("updated_run_id")).alias("updated_run_id"),
        run.alias("applied_run_id"),
        *[F.col(f"s_{f}").alias(f) for f in CONTENT_FIELDS],
    )
    lake.write_dataset(merged, path)
    return True
