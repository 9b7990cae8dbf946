"""Streaming jobs over the response log and the raw records.

Every query keeps its progress in a checkpoint folder and writes through `foreachBatch` into
a changelog: each micro-batch's output goes to `<sink>/_batch=<id>` with overwrite, so a batch
replayed after a crash replaces its own earlier attempt and nothing is duplicated or lost.
The final table is read from the changelog (`latest_per_key` or the landing readers below).

Running results per key are written in update mode, and the final table takes each key's last
value. Lateness is judged row by row, so no watermark drops a run that arrives after a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.json_records import json_array_elements
from strata.functions.text import fill_state
from strata.schemas import GROUP_KEYS, PARTITION_KEY
from strata.session import fresh_dir
from strata.tables import load_table

LATE_AFTER_SECONDS = 6 * 3600


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table's Parquet file(s) read as a stream; new files matching `<name>*.parquet`
    arriving in the folder are picked up by later triggers."""
    schema = load_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def changelog_writer(path: str):
    """foreachBatch function writing each micro-batch to its own batch directory."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_per_key(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The last value written for each key of an update-mode changelog."""
    log = read_changelog(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("v"))
    return agg.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_stream(query_df: DataFrame, sink: str, checkpoint: str, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Starts a streaming query into a changelog; with `available_now` it processes what is
    there and stops."""
    writer = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _late(fetched: F.Column, started: F.Column) -> F.Column:
    return F.unix_micros(fetched) > F.unix_micros(started) + F.lit(LATE_AFTER_SECONDS * 1_000_000)


def with_run_start(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds started_at and run_deadline (start plus the lateness limit) by a stream-static
    join; the run table has one row per daily run and is broadcast."""
    starts = F.broadcast(runs.select("run_id", "started_at"))
    return entries.join(starts, "run_id").withColumn(
        "run_deadline", F.col("started_at") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    )


# ---- summary counts -------------------------------------------------------------------------

GOLD_COUNTS = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + [T.StructField(k, T.StringType()) for k in GROUP_KEYS]
    + [T.StructField("brewery_count", T.LongType())]
)


def gold_counts_stream(entries: DataFrame) -> DataFrame:
    """Running summary counts per run and type-location group (every row counts)."""
    keyed = entries.withColumn(PARTITION_KEY, fill_state())
    return keyed.groupBy("run_id", *GROUP_KEYS).agg(F.count("id").alias("brewery_count"))


# ---- dedup per run and id -------------------------------------------------------------------

DEDUP = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("run_deadline", T.TimestampType()),
        T.StructField("first_fetched_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)
LATE_COUNTS = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("late_rows", T.LongType())]
)


def entry_dedup_stream(entries: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first receipt and row count per run and id over non-late rows, late rows per run).

    Lateness is judged row by row against the run's start. There is no watermark, so runs may
    arrive in any order, before or after a restart; state holds one entry per run and id.
    """
    timed = with_run_start(entries, runs)
    late = _late(F.col("fetched_at"), F.col("started_at"))
    on_time = (
        timed.where(~late & F.col("id").isNotNull())
        .groupBy("run_id", "id", "run_deadline")
        .agg(F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("rows"))
    )
    late_counts = timed.where(late).groupBy("run_id").agg(F.count(F.lit(1)).alias("late_rows"))
    return on_time, late_counts


# ---- hourly receipts ------------------------------------------------------------------------

HOURLY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("ids", T.LongType()),
    ]
)


def hourly_counts_stream(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Non-late rows per run and UTC hour of receipt.

    Windows stay open, so runs may arrive in any order; state holds one entry per run and hour.
    """
    timed = with_run_start(entries, runs)
    on_time = timed.where(~_late(F.col("fetched_at"), F.col("started_at")))
    return (
        on_time.groupBy("run_id", F.window("fetched_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("id").alias("ids"))
        .select("run_id", F.col("w.start").alias("window_start"), "rows", "ids")
    )


# ---- raw landing from the response log ------------------------------------------------------

LANDED = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)


def landing_stream(responses: DataFrame) -> DataFrame:
    """Records of every valid response as it arrives (status 200, JSON array body).

    An empty array lands one row without a record, since it may be the response that is used.
    No state is kept: which response of a page is used is decided when the landing is read.
    """
    el = responses.select(
        "run_id", "page", "attempt", "response_id", "requested_at", "status_code",
        json_array_elements(F.col("body")).alias("elements"),
    )
    valid = el.where((F.col("status_code") == 200) & F.col("elements").isNotNull())
    return valid.select(
        "run_id", "page", "attempt", "response_id", "requested_at",
        F.posexplode_outer("elements").alias("pos", "record"),
    ).select(
        "run_id", "page", "attempt", "response_id", "requested_at",
        F.col("pos").cast("int").alias("pos"), "record",
    )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The raw snapshot from the landing: per (run_id, page) the response received first
    (ties by attempt, then response_id); log copies landed twice are kept once."""
    log = read_changelog(spark, path, LANDED)
    chosen = log.groupBy("run_id", "page").agg(
        F.min(F.struct("requested_at", "attempt", "response_id")).getField("response_id").alias("response_id")
    )
    used = log.join(chosen, ["run_id", "page", "response_id"], "left_semi").where("pos IS NOT NULL")
    return used.select("run_id", "page", "pos", "record", "response_id").dropDuplicates(
        ["response_id", "pos"]
    ).drop("response_id")


# ---- entry points over the input tables -----------------------------------------------------


def run_streaming_gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary counts per run maintained from the streamed raw records."""
    work = fresh_dir(spark, "stream")
    q = run_stream(gold_counts_stream(stream_table(spark, tables_dir, "directory_entries")), f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark, f"{work}/sink", GOLD_COUNTS, ["run_id", *GROUP_KEYS])


def run_streaming_entry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run and id from the streamed raw records, late rows excluded."""
    work = fresh_dir(spark, "stream")
    runs = load_table(spark, tables_dir, "refresh_runs")
    on_time, late_counts = entry_dedup_stream(stream_table(spark, tables_dir, "directory_entries"), runs)
    q1 = run_stream(on_time, f"{work}/sink", f"{work}/checkpoint")
    q2 = run_stream(late_counts, f"{work}/late", f"{work}/checkpoint-late")
    q1.awaitTermination()
    q2.awaitTermination()
    final = latest_per_key(spark, f"{work}/sink", DEDUP, ["run_id", "id", "run_deadline"])
    return final.select("run_id", "id", "first_fetched_at", "rows")


def run_streaming_hourly_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-late records per run and hour from the streamed raw records."""
    work = fresh_dir(spark, "stream")
    runs = load_table(spark, tables_dir, "refresh_runs")
    stream = hourly_counts_stream(stream_table(spark, tables_dir, "directory_entries"), runs)
    q = run_stream(stream, f"{work}/sink", f"{work}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark, f"{work}/sink", HOURLY, ["run_id", "window_start"])


def run_streaming_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records landed from the streamed response log."""
    work = fresh_dir(spark, "stream")
    q = run_stream(landing_stream(stream_table(spark, tables_dir, "page_responses")), f"{work}/sink", f"{work}/checkpoint", mode="append")
    q.awaitTermination()
    return read_landing(spark, f"{work}/sink")


# ---- DuckDB SQL stating the same final results over the input tables, for tests

STREAMING_GOLD_COUNTS_SQL = """
SELECT run_id, brewery_type, city, coalesce(state_province, 'UNKNOWN') AS state_province, country,
       count(id) AS brewery_count
FROM directory_entries GROUP BY 1, 2, 3, 4, 5
"""

_ON_TIME = """(SELECT e.* FROM directory_entries e JOIN refresh_runs r USING (run_id)
   WHERE epoch_us(e.fetched_at) <= epoch_us(r.started_at) + CAST(21600000000 AS BIGINT))"""

STREAMING_ENTRY_DEDUP_SQL = f"""
SELECT run_id, id, min(fetched_at) AS first_fetched_at, count(*) AS rows
FROM {_ON_TIME} WHERE id IS NOT NULL GROUP BY 1, 2
"""

STREAMING_HOURLY_FETCH_COUNTS_SQL = f"""
SELECT run_id, to_timestamp(CAST(floor(epoch_us(fetched_at) / 3600000000.0) AS BIGINT) * 3600) AS window_start,
       count(*) AS rows, count(id) AS ids
FROM {_ON_TIME} GROUP BY 1, 2
"""
