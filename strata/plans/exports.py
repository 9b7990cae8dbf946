"""Sinks, exports, publishing and compaction of the lake's datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import lake
from strata.operators.cleaning import clean_records
from strata.plans.jobs import (
    GOLD_JOB_SQL,
    JSON_WRITE_OPTIONS,
    SILVER_JOB_SQL,
    clean_rows_sql,
    gold_job,
    read_gold,
    read_silver,
    summarize,
    write_gold,
    write_silver,
)
from strata.schemas import CLEAN_SCHEMA, PARTITION_KEY, RAW_SCHEMA, RECORD_FIELDS
from strata.session import fresh_dir, ship_package
from strata.sources.listing import partitioned_parquet_scan
from strata.tables import latest_run, load_table

# CSV settings that make a round trip exact: doubled quotes, quoted line breaks, white space
# kept, NULL written as an unquoted empty field and the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field becomes the NUL character, which is then read as NULL; a
# quoted empty field stays the empty string.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000"}


# ---- raw snapshot of flattened records ----------------------------------------------------


def write_record_snapshot(records: DataFrame, root: str) -> int:
    """Replaces the raw snapshot with one JSON object per record: all 16 fields as text,
    NULL written as an explicit null."""
    out = records.select(*[F.col(f).cast("string") for f in RECORD_FIELDS])
    _, rows = lake.write_layer(out, root, "bronze", fmt="json", options=JSON_WRITE_OPTIONS)
    return rows


def read_record_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_layer(spark, root, "bronze", fmt="json", schema=RAW_SCHEMA)


# ---- CSV export ---------------------------------------------------------------------------


def write_csv_export(df: DataFrame, path: str) -> None:
    """Writes rows as CSV with a header, quoting fields that need it, replacing `path`."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


# ---- compaction ---------------------------------------------------------------------------


def compact_layer(spark: SparkSession, root: str, layer: str = "silver", key: str = PARTITION_KEY) -> int:
    """Rewrites a partitioned layer with one data file per partition directory.

    The rows are shuffled by the partition key so each directory's rows meet in one task;
    the new version is committed like any layer write, so readers switch from the old files
    to the new ones at once.
    """
    current = lake.read_layer(spark, root, layer, schema=CLEAN_SCHEMA).select(*RECORD_FIELDS)
    _, rows = lake.write_layer(current.repartition(key), root, layer, partition_by=(key,))
    return rows


# ---- publishing written files into a layer --------------------------------------------------

PUBLISHED = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("length", T.LongType()),
    ]
)


class PublishError(ValueError):
    """A file to publish is empty."""


def _write_files(dest_root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(dest_root)
        for pdf in batches:
            lengths = []
            for target, content in zip(pdf["target"], pdf["content"]):
                data = bytes(content)
                full = f"{base.rstrip('/')}/{target}"
                filesystem.create_dir(full.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(full) as out:
                    out.write(data)
                lengths.append(len(data))
            yield pd.DataFrame({"target": pdf["target"], "length": lengths})

    return write


def publish_files(listing: DataFrame, dest_root: str, layer: str, source_prefix: str) -> DataFrame:
    """Publishes the Parquet files of a written dataset into `layer` under `dest_root`.

    Only names ending in '.parquet' and not starting with '.' are sent; the path below
    `source_prefix` is kept, so partition directories survive. An unknown layer or an empty
    file to publish fails before anything is written. Executors copy the bytes; the result
    lists each published file (target, length).
    """
    lake.check_layer(layer)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    files = listing.where(
        F.col("path").startswith(source_prefix) & name.endswith(".parquet") & ~name.startswith(".")
    ).select(
        F.concat(F.lit(f"{layer}/"), F.expr(f"substring(path, {len(source_prefix) + 1})")).alias("target"),
        "content",
        "length",
    )
    empty = files.where(F.col("length") == 0).select("target").limit(1).collect()
    if empty:
        raise PublishError(f"refusing to publish a zero-byte file: {empty[0]['target']}")
    ship_package(listing.sparkSession)
    return files.select("target", "content").mapInPandas(_write_files(dest_root), PUBLISHED)


def publish_clean_layer(listing: DataFrame, root: str, source_prefix: str) -> int:
    """Replaces the clean layer with a clean dataset written elsewhere; returns the rows published.

    Takes the Parquet files below `source_prefix` (names starting with '.' are skipped), with
    state_province from their directory names. An empty or unreadable file fails the write before
    its commit, so readers keep the previous layer.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    below = F.expr(f"substring(path, {len(source_prefix) + 1})")
    files = listing.where(F.col("path").startswith(source_prefix) & ~name.startswith("."))
    return write_silver(partitioned_parquet_scan(files.withColumn("path", F.concat(F.lit("lake/silver/"), below))), root)


# ---- entry points over the input tables ---------------------------------------------------


def _latest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_run(load_table(spark, tables_dir, "directory_entries"))


def run_bronze_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest run's raw records as the JSON snapshot and read it back."""
    root = fresh_dir(spark, "lake")
    write_record_snapshot(_latest_raw(spark, tables_dir), root)
    return read_record_snapshot(spark, root)


def run_silver_partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest run's clean rows partitioned by state_province and read them back."""
    root = fresh_dir(spark, "lake")
    write_silver(clean_records(_latest_raw(spark, tables_dir)), root)
    return read_silver(spark, root)


def run_gold_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest run's sorted summary as Parquet and read it back in order."""
    root = fresh_dir(spark, "lake")
    write_silver(clean_records(_latest_raw(spark, tables_dir)), root)
    write_gold(summarize(read_silver(spark, root)), root)
    return read_gold(spark, root)


def run_csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the latest run's clean rows as CSV and read them back unchanged."""
    path = f"{fresh_dir(spark, 'lake')}/exports/entries"
    write_csv_export(clean_records(_latest_raw(spark, tables_dir)), path)
    return read_csv_export(spark, path, CLEAN_SCHEMA)


def run_silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the listed clean layer as it is, compact it to one file per state, read back."""
    root = fresh_dir(spark, "lake")
    listed = partitioned_parquet_scan(load_table(spark, tables_dir, "layer_files"))
    lake.write_layer(listed.select(*RECORD_FIELDS), root, "silver", partition_by=(PARTITION_KEY,))
    compact_layer(spark, root)
    return read_silver(spark, root)


def run_layer_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the listed clean-layer files into a layer and report what landed, with MD5s
    read back from the published files."""
    from strata.sources.listing import LISTING_SCHEMA, list_files

    dest = fresh_dir(spark, "publish")
    published = publish_files(load_table(spark, tables_dir, "layer_files"), dest, "silver", "lake/silver/")
    # Run the copy once for its effect; the report is read from the published files.
    published.write.format("noop").mode("overwrite").save()
    fs, path = lake.hadoop_path(spark, f"{dest}/silver")
    files = list_files(spark, f"{dest}/silver") if fs.exists(path) else spark.createDataFrame([], LISTING_SCHEMA)
    return files.select(
        F.regexp_extract("path", r"/(silver/.*)$", 1).alias("target"),
        F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("content_md5"),
    )


def run_published_layer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the listed clean dataset as the clean layer, then count it by type and location."""
    root = fresh_dir(spark, "lake")
    publish_clean_layer(load_table(spark, tables_dir, "layer_files"), root, "lake/silver/")
    return gold_job(spark, root)


# ---- DuckDB SQL stating the same results over the input tables, for tests


BRONZE_JSON_SINK_SQL = """
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       country, longitude, latitude, phone, website_url, state, street
FROM directory_entries WHERE run_id = (SELECT max(run_id) FROM directory_entries)
"""

SILVER_PARTITIONED_SINK_SQL = SILVER_JOB_SQL

GOLD_PARQUET_SINK_SQL = GOLD_JOB_SQL

CSV_EXPORT_ROUNDTRIP_SQL = clean_rows_sql("run_id = (SELECT max(run_id) FROM directory_entries)", read_back=False)

LAYER_WRITE_SQL = """
SELECT substr(path, 6) AS target, length, md5(content) AS content_md5
FROM layer_files
WHERE starts_with(path, 'lake/silver/') AND ends_with(path, '.parquet')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
"""
