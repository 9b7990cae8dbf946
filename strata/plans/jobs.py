"""The refresh: raw layer (bronze), clean layer (silver) and summary layer (gold).

* `bronze_job` lands one run's pages from the API response log as a JSON Lines snapshot, one
  record per line, keeping every record exactly as served.
* `silver_job` matches records to the 16 fields, parses coordinates (failing on text that is
  not a number), fills the partition key and writes Parquet partitioned by state_province.
* `gold_job` counts the clean layer by type and location and writes the counts sorted.
* `medallion_refresh` runs the three in order and reports each stage's row count.

Every write replaces its layer whole through `strata.lake.write_layer`, so a rerun adds nothing
and a failed stage leaves the layer it was writing as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import lake
from strata.functions.json_records import is_json_object, record_fields
from strata.operators.cleaning import clean_records, location_filter
from strata.operators.summary import summary_order
from strata.schemas import (
    CLEAN_SCHEMA,
    GROUP_KEYS,
    PARTITION_KEY,
    RECORD_FIELDS,
    SNAPSHOT_SCHEMA,
    SUMMARY_SCHEMA,
)
from strata.session import fresh_dir
from strata.sources.responses import latest_logged_run, snapshot_records
from strata.tables import latest_run, load_table

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


# ---- raw layer ----------------------------------------------------------------------------


def write_bronze(records: DataFrame, root: str) -> int:
    """Replaces the raw snapshot with (run_id, page, pos, record) rows as JSON Lines."""
    snap = records.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMA.fields])
    _, rows = lake.write_layer(snap, root, "bronze", fmt="json", options=JSON_WRITE_OPTIONS)
    return rows


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_layer(spark, root, "bronze", fmt="json", schema=SNAPSHOT_SCHEMA)


def bronze_job(spark: SparkSession, responses: DataFrame, root: str, run_id: int | None = None) -> DataFrame:
    """Lands the pages of one logged run (the latest by default) and returns the snapshot read
    back in page order. A page that exhausted its attempts fails the job before the commit."""
    run = latest_logged_run(responses) if run_id is None else run_id
    records = (
        snapshot_records(responses, run)
        if run is not None
        else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    )
    write_bronze(records, root)
    return read_bronze(spark, root).orderBy("page", "pos")


# ---- clean layer --------------------------------------------------------------------------


def records_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Raw snapshot rows to the 16 record fields as text (numbers kept as their JSON text).

    Elements that aren't objects have no fields and give no row.
    """
    parsed = snapshot.where(is_json_object(F.col("record"))).select(record_fields(F.col("record")).alias("_r"))
    return parsed.select(*[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS])


def write_silver(clean: DataFrame, root: str) -> int:
    """Replaces the clean layer: Parquet, one directory per state_province.

    The rebalance hint lets adaptive execution cut a hot state into several files and merge
    small states, so directories get few, evenly sized files.
    """
    out = clean.select(*RECORD_FIELDS).hint("rebalance", PARTITION_KEY)
    _, rows = lake.write_layer(out, root, "silver", partition_by=(PARTITION_KEY,))
    return rows


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The clean layer with its schema (no partition type inference: '01' stays '01')."""
    return lake.read_layer(spark, root, "silver", schema=CLEAN_SCHEMA).select(*RECORD_FIELDS)


def silver_job(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Cleans raw records (16 text fields), replaces the clean layer and returns it read back."""
    write_silver(clean_records(raw), root)
    return read_silver(spark, root)


# ---- summary layer ------------------------------------------------------------------------


def summarize(clean: DataFrame) -> DataFrame:
    """Summary counts of clean rows, whose partition key is already filled."""
    return clean.groupBy(*GROUP_KEYS).agg(F.count("id").alias("brewery_count"))


def write_gold(summary: DataFrame, root: str) -> int:
    """Replaces the summary layer with the counts in their total order."""
    out = summary.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])
    _, rows = lake.write_layer(out.orderBy(*summary_order()), root, "gold")
    return rows


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """The summary layer in its total order."""
    return lake.read_layer(spark, root, "gold", schema=SUMMARY_SCHEMA).orderBy(*summary_order())


def gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts the current clean layer and replaces the summary layer; returns it read back."""
    write_gold(summarize(read_silver(spark, root)), root)
    return read_gold(spark, root)


# ---- whole refresh ------------------------------------------------------------------------


@dataclass
class StageCounts:
    bronze: int
    silver: int
    silver_read: int
    gold: int

    def as_rows(self) -> list[tuple[str, int]]:
        return [
            ("bronze", self.bronze),
            ("silver", self.silver),
            ("silver_read", self.silver_read),
            ("gold", self.gold),
        ]


def medallion_refresh(spark: SparkSession, responses: DataFrame, root: str) -> StageCounts:
    """Raw, clean and summary stages for the latest logged run, in order.

    An exception in one stage propagates, so later stages never run and their layers keep
    their previous content. Each count is observed on the stage's own write.
    """
    run = latest_logged_run(responses)
    records = (
        snapshot_records(responses, run)
        if run is not None
        else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    )
    bronze_rows = write_bronze(records, root)
    silver_rows = write_silver(clean_records(records_from_snapshot(read_bronze(spark, root))), root)
    clean = read_silver(spark, root)
    silver_read = clean.count()
    gold_rows = write_gold(summarize(clean), root)
    return StageCounts(bronze_rows, silver_rows, silver_read, gold_rows)


def stage_counts_frame(spark: SparkSession, counts: StageCounts) -> DataFrame:
    return spark.createDataFrame(counts.as_rows(), "stage string, row_count bigint")


# ---- entry points over the input tables ---------------------------------------------------


def run_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the latest logged run's pages as the raw snapshot and read it back."""
    responses = load_table(spark, tables_dir, "page_responses")
    return bronze_job(spark, responses, fresh_dir(spark, "lake"))


def run_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest run's raw records into the partitioned clean layer; read it back."""
    raw = latest_run(load_table(spark, tables_dir, "directory_entries"))
    return silver_job(spark, raw, fresh_dir(spark, "lake"))


def run_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the latest run, then publish its sorted summary counts; read them back."""
    root = fresh_dir(spark, "lake")
    raw = latest_run(load_table(spark, tables_dir, "directory_entries"))
    write_silver(clean_records(raw), root)
    return gold_job(spark, root)


def run_medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh from the response log; one row per stage with its row count."""
    responses = load_table(spark, tables_dir, "page_responses")
    counts = medallion_refresh(spark, responses, fresh_dir(spark, "lake"))
    return stage_counts_frame(spark, counts)


def run_location_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-layer rows of state 'UNKNOWN' and type 'micro', read with partition pruning."""
    root = fresh_dir(spark, "lake")
    raw = latest_run(load_table(spark, tables_dir, "directory_entries"))
    write_silver(clean_records(raw), root)
    return location_filter(read_silver(spark, root), "UNKNOWN", "micro")


# ---- DuckDB SQL stating the same results over the input tables, for tests

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def clean_rows_sql(where: str, read_back: bool, extra: str = "") -> str:
    """Clean rows of directory_entries matching `where`; with `read_back`, as a partitioned
    write reads them back (an empty state_province becomes NULL)."""
    state = "coalesce(state_province, 'UNKNOWN')"
    if read_back:
        state = f"nullif({state}, '')"
    return f"""SELECT {extra}id, name, brewery_type, address_1, address_2, address_3, city,
       {state} AS state_province, postal_code, country,
       CAST({_TRIM.format(c='longitude')} AS DOUBLE) AS longitude,
       CAST({_TRIM.format(c='latitude')} AS DOUBLE) AS latitude,
       phone, website_url, state, street
FROM directory_entries WHERE {where}"""


_LATEST_RUN = "run_id = (SELECT max(run_id) FROM directory_entries)"

SILVER_JOB_SQL = clean_rows_sql(_LATEST_RUN, read_back=True)

GOLD_JOB_SQL = f"""
SELECT brewery_type, city, state_province, country, count(id) AS brewery_count
FROM ({SILVER_JOB_SQL}) GROUP BY 1, 2, 3, 4
"""

LOCATION_FILTER_SQL = f"""
SELECT * FROM ({SILVER_JOB_SQL}) WHERE state_province = 'UNKNOWN' AND brewery_type = 'micro'
"""
