"""A feed of each run's inserts, updates and deletes, from which a copy of the directory can be kept.

The feed is stored by run and grows by the runs that it doesn't hold yet; only these and the runs right
before them are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import representative_rows
from strata.plans.history_jobs import current_versions, name_version
from strata.schemas import CONTENT_FIELDS
from strata.session import fresh_dir
from strata.tables import load_table

FEED_SCHEMA = "run_id bigint, id string, op string, changed_fields array<string>, " + ", ".join(f"{f} string" for f in CONTENT_FIELDS)
FEED_COLUMNS = ("run_id", "id", "op", "changed_fields", *CONTENT_FIELDS)


def changes(entries: DataFrame, before: dict[int, int | None]) -> DataFrame:
    """What each run in `before` changed against the run that it names (None: against nothing).

    Every row counts as the new state of its run and as the old one of the run that follows; both meet
    in one aggregation by run and id.
    """
    wanted = sorted({r for pair in before.items() for r in pair if r is not None})
    ordered = entries.select("run_id", "id", "fetched_at", "page", "position", *CONTENT_FIELDS).where(F.col("run_id").isin(wanted))
    rows = representative_rows(ordered).select("run_id", "id", F.struct(*CONTENT_FIELDS).alias("content"))
    follows = {old: new for new, old in before.items() if old is not None}
    runs = rows.sparkSession.createDataFrame([(r, r in before, follows.get(r)) for r in wanted], "run_id bigint, is_new boolean, next_run bigint")
    roles = F.array(F.when(F.col("is_new"), F.struct(F.col("run_id").alias("at"), F.lit(True).alias("now"))), F.when(F.col("next_run").isNotNull(), F.struct(F.col("next_run").alias("at"), F.lit(False).alias("now"))))
    # A row for each run, of which there is one a day.
    dealt = rows.join(F.broadcast(runs), "run_id").select("id", "content", F.explode(F.array_compact(roles)).alias("role"))
    side = lambda now: F.first(F.when(F.col("role.now") == now, F.col("content")), ignorenulls=True)
    met = dealt.groupBy(F.col("role.at").alias("run_id"), "id").agg(side(True).alias("new"), side(False).alias("old"))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in CONTENT_FIELDS]))
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.size(differ) > 0, "update")
    changed = F.when(F.col("op") == "update", differ).alias("changed_fields")
    return met.withColumn("op", op).where("op is not null").select("run_id", "id", "op", changed, *[F.col(f"new.{f}").alias(f) for f in CONTENT_FIELDS])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """All changes of the runs that are in the feed."""
    feed = spark.createDataFrame([], FEED_SCHEMA)
    held = current_versions(spark, path)
    for version in sorted(set(held.values())):
        runs = [r for r, v in held.items() if v == version]
        rows = spark.read.schema(FEED_SCHEMA).parquet(f"{path}/version={version}")
        feed = feed.union(rows.where(F.col("run_id").isin(runs)).select(*FEED_COLUMNS))
    return feed


def extend_feed(spark: SparkSession, entries: DataFrame, path: str) -> list[int]:
    """Adds the changes of runs that the feed doesn't hold yet; returns these runs.

    One job writes them, partitioned by run, and only then are they named as part of the feed. Where a run
    came late, the one after it is compared anew.
    """
    runs = sorted(r["run_id"] for r in entries.where("run_id is not null").select("run_id").distinct().collect())
    before = dict(zip(runs, [None, *runs]))
    held = current_versions(spark, path)
    todo = [r for r in runs if r not in held or (before[r] is not None and before[r] not in held)]
    if todo:
        version = uuid.uuid4().hex[:12]
        changes(entries, {r: before[r] for r in todo}).write.partitionBy("run_id").parquet(f"{path}/version={version}")
        name_version(spark, path, version, todo)
    return todo


def run_directory_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's inserts, updates and deletes."""
    path = fresh_dir(spark, "feed")
    extend_feed(spark, load_table(spark, tables_dir, "directory_entries"), path)
    return read_feed(spark, path)
