"""Jobs over many runs: backfill, incremental refresh and quarantine of bad coordinates.

Run histories are Parquet datasets partitioned by run_id (and state_province for clean rows).
Writing some runs replaces exactly those runs and leaves every other run as it was: each
processed run's directory `run_id=R` is overwritten whole (so a state that left the run leaves
no stale partition behind), and the run-partitioned summary uses Spark's dynamic partition
overwrite. One Spark job writes each run (a few at a time); with the history stored by run,
each job reads only its run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.coordinates import coordinate_is_valid
from strata.lake import hadoop_path
from strata.operators.cleaning import clean_records, invalid_coordinate_reason
from strata.plans.jobs import clean_rows_sql
from strata.schemas import CLEAN_SCHEMA, GROUP_KEYS, PARTITION_KEY, RECORD_FIELDS
from strata.session import fresh_dir
from strata.tables import load_table

RUN_CLEAN_SCHEMA = T.StructType(list(CLEAN_SCHEMA.fields) + [T.StructField("run_id", T.LongType(), True)])


def _dynamic_write(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_runs(spark: SparkSession, clean: DataFrame, path: str, runs: list[int]) -> None:
    """Replaces each run in `runs` with its clean rows; other runs stay as they are.

    One job writes all runs to a new version folder, partitioned by run and state. Only after it has
    committed does each run's marker name that version, so a failed or stopped job leaves every run
    readable as it was, and a run is either replaced whole or not at all.
    """
    if not runs:
        return
    version = uuid.uuid4().hex[:12]
    # A fixed number of tasks: merged into fewer, they would create the many folders one by one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean.where(F.col("run_id").isin(runs)).repartition(tasks, "run_id", PARTITION_KEY).write.partitionBy("run_id", PARTITION_KEY).parquet(f"{path}/version={version}")
    name_version(spark, path, version, runs)


def name_version(spark: SparkSession, path: str, version: str, runs: list[int]) -> None:
    """Makes a written version the current one of some runs. Markers are listed once for all of them."""
    fs, _ = hadoop_path(spark, path)
    latest = {run: int(name.split("-")[0]) for name, run in sorted(_markers(spark, path))}
    for run in runs:
        number = latest.get(run, 0) + 1
        fs.create(hadoop_path(spark, f"{path}/_current/run_id={run}/{number:08d}-{version}")[1], False).close()


def _markers(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(number and version, run) of every marker."""
    fs, p = hadoop_path(spark, f"{path}/_current")
    if not fs.exists(p):
        return []
    runs = [s.getPath() for s in fs.listStatus(p)]
    return [(m.getPath().getName(), int(r.getName().split("=", 1)[1])) for r in runs for m in fs.listStatus(r)]


def current_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The version folder that holds each run of a history: the one named last."""
    return {run: name.split("-")[1] for name, run in sorted(_markers(spark, path))}


def runs_with_bad_coordinates(entries: DataFrame) -> list[int]:
    """Run ids holding coordinate text that is not a number (one small row per bad run)."""
    bad = ~coordinate_is_valid(F.col("latitude")) | ~coordinate_is_valid(F.col("longitude"))
    return sorted(r["run_id"] for r in entries.where(bad).select("run_id").distinct().collect())


def read_clean_history(spark: SparkSession, path: str) -> DataFrame:
    """Clean history read back with its schema (partition values as text, not inferred)."""
    folders = [f"{path}/version={v}/run_id={run}" for run, v in current_versions(spark, path).items()]
    if not folders:
        return spark.createDataFrame([], RUN_CLEAN_SCHEMA).select("run_id", *RECORD_FIELDS)
    return spark.read.schema(RUN_CLEAN_SCHEMA).option("basePath", path).parquet(*folders).select("run_id", *RECORD_FIELDS)


# ---- backfill -----------------------------------------------------------------------------

SUMMARY_HISTORY_SCHEMA = "brewery_type string, city string, state_province string, country string, brewery_count bigint, run_date date, run_id bigint"


def history_backfill(
    spark: SparkSession, entries: DataFrame, runs: DataFrame, root: str
) -> tuple[DataFrame, list[int]]:
    """Rebuilds the clean and summary histories for every run in `entries`.

    Runs whose coordinate text does not all parse are rejected alone and returned; all other
    runs are cleaned, written partitioned by (run_id, state_province), read back, counted by
    type and location per run, and written partitioned by run_id. Only the partitions of the
    processed runs are replaced.
    """
    rejected = runs_with_bad_coordinates(entries)
    good = entries.where(~F.col("run_id").isin(rejected)) if rejected else entries
    clean_path, summary_path = f"{root}/history/silver", f"{root}/history/gold"
    processed = [r["run_id"] for r in good.select("run_id").distinct().collect()]
    clean = clean_records(good, keep=("run_id",), strict=False)
    replace_runs(spark, clean, clean_path, processed)
    back = read_clean_history(spark, clean_path).where(F.col("run_id").isin(processed))
    counts = back.groupBy("run_id", *GROUP_KEYS).agg(F.count("id").alias("brewery_count"))
    dated = counts.join(F.broadcast(runs.select("run_id", "run_date")), "run_id", "left")
    _dynamic_write(dated, summary_path, ("run_id",))
    summary = (
        spark.read.schema(SUMMARY_HISTORY_SCHEMA)
        .parquet(summary_path)
        .where(F.col("run_id").isin(processed))
        .select("run_id", "run_date", *GROUP_KEYS, "brewery_count")
    )
    return summary, rejected


# ---- incremental refresh --------------------------------------------------------------------


def incremental_silver_refresh(
    spark: SparkSession, entries: DataFrame, root: str
) -> tuple[DataFrame, list[int], list[int]]:
    """Adds to the clean history only runs not yet complete in it.

    A run is complete once a marker names the version that holds it. A run left half-written by a
    stopped invocation has none, so it is written again. Runs with unparseable coordinate text are
    skipped and reported.
    Returns (clean history of complete runs, runs added now, runs rejected).
    """
    clean_path = f"{root}/history/silver"
    done = set(current_versions(spark, clean_path))
    pending = entries.where(~F.col("run_id").isin(sorted(done))) if done else entries
    rejected = runs_with_bad_coordinates(pending)
    todo = pending.where(~F.col("run_id").isin(rejected)) if rejected else pending
    added = sorted(r["run_id"] for r in todo.select("run_id").distinct().collect())
    if added:
        clean = clean_records(todo, keep=("run_id",), strict=False)
        replace_runs(spark, clean, clean_path, added)
    history = read_clean_history(spark, clean_path)
    return history, added, rejected


# ---- quarantine -----------------------------------------------------------------------------


def quarantine_split(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows of every run, quarantined rows with their reason)."""
    tagged = invalid_coordinate_reason(entries)
    good = clean_records(tagged.where(F.col("reason").isNull()), keep=("run_id",), strict=False)
    held = tagged.where(F.col("reason").isNotNull()).select(
        "run_id", "page", "position", "id", "latitude", "longitude", "reason"
    )
    return good, held


def coordinate_quarantine(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Cleans every run, setting aside rows with unparseable coordinates instead of failing.

    Clean rows are written partitioned by run and state, quarantined rows with their reason;
    every input row lands in exactly one of the two. Both are datasets of their own, apart from the
    clean history. Returns the quarantine read back.
    """
    good, held = quarantine_split(entries)
    good.hint("rebalance", "run_id", PARTITION_KEY).write.mode("overwrite").partitionBy(
        "run_id", PARTITION_KEY
    ).parquet(f"{root}/quarantine/clean")
    held.write.mode("overwrite").parquet(f"{root}/quarantine/held")
    return spark.read.schema(held.schema).parquet(f"{root}/quarantine/held")


# ---- entry points over the input tables ---------------------------------------------------


def run_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and summary layers rebuilt for every run in the raw history."""
    summary, _rejected = history_backfill(
        spark,
        load_table(spark, tables_dir, "directory_entries"),
        load_table(spark, tables_dir, "refresh_runs"),
        fresh_dir(spark, "lake"),
    )
    return summary


def run_incremental_silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean history after an incremental refresh, invoked twice: the second adds nothing."""
    root = fresh_dir(spark, "lake")
    entries = load_table(spark, tables_dir, "directory_entries")
    incremental_silver_refresh(spark, entries, root)
    history, _added, _rejected = incremental_silver_refresh(spark, entries, root)
    return history


def run_coordinate_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every run set aside for coordinate text that is not a number."""
    return coordinate_quarantine(
        spark, load_table(spark, tables_dir, "directory_entries"), fresh_dir(spark, "lake")
    )


def run_silver_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, NULL ids and missing coordinates per clean-layer partition."""
    from strata.plans.jobs import read_silver, write_silver
    from strata.tables import latest_run

    root = fresh_dir(spark, "lake")
    write_silver(clean_records(latest_run(load_table(spark, tables_dir, "directory_entries"))), root)
    clean = read_silver(spark, root)
    return clean.groupBy(PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), 1)).alias(
            "missing_coordinates"
        ),
    )


# ---- DuckDB SQL stating the same results over the input tables, for tests


_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _valid_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), {_DEC}))"


_GOOD_RUNS = f"""run_id NOT IN (SELECT DISTINCT run_id FROM directory_entries
                     WHERE NOT ({_valid_sql('latitude')} AND {_valid_sql('longitude')}))"""

INCREMENTAL_SILVER_REFRESH_SQL = clean_rows_sql(_GOOD_RUNS, read_back=True, extra="run_id, ")

HISTORY_BACKFILL_SQL = f"""
SELECT c.run_id, r.run_date, brewery_type, city, state_province, country, count(id) AS brewery_count
FROM ({INCREMENTAL_SILVER_REFRESH_SQL}) c LEFT JOIN refresh_runs r USING (run_id)
GROUP BY 1, 2, 3, 4, 5, 6
"""

COORDINATE_QUARANTINE_SQL = f"""
SELECT run_id, page, position, id, latitude, longitude,
       CASE WHEN NOT {_valid_sql('latitude')} AND NOT {_valid_sql('longitude')} THEN 'both'
            WHEN NOT {_valid_sql('latitude')} THEN 'latitude' ELSE 'longitude' END AS reason
FROM directory_entries WHERE NOT ({_valid_sql('latitude')} AND {_valid_sql('longitude')})
"""

SILVER_PARTITION_STATS_SQL = f"""
SELECT state_province, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(CASE WHEN id IS NULL THEN 1 END) AS null_ids,
       count(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 END) AS missing_coordinates
FROM ({clean_rows_sql("run_id = (SELECT max(run_id) FROM directory_entries)", read_back=True)}) GROUP BY 1
"""
