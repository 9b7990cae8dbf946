"""Streams give the same result in whatever order their input arrives."""

import datetime as dt

from strata.streaming.ingest import DEDUP, HOURLY, entry_dedup_stream, hourly_counts_stream, landing_stream, latest_per_key, read_landing, run_stream

START = dt.datetime(2026, 3, 1, 5)


def test_older_runs_after_newer_ones_and_a_restart(spark, tmp_path):
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    runs = spark.createDataFrame([(r, START + r * day) for r in range(1, 5)], "run_id long, started_at timestamp")
    schema = "run_id long, id string, fetched_at timestamp"
    # Of each run: one id received twice, and a row that comes seven hours after the start.
    rows = {r: [(r, "a", START + r * day), (r, "a", START + r * day + hour), (r, "b", START + r * day + 7 * hour)] for r in range(1, 5)}
    for arriving in ((3, 4), (1, 2)):
        spark.createDataFrame([x for r in arriving for x in rows[r]], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        entries = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        first, late = entry_dedup_stream(entries, runs)
        for name, stream in (("first", first), ("hours", hourly_counts_stream(entries, runs))):
            run_stream(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress").awaitTermination()
    got = latest_per_key(spark, f"{tmp_path}/first", DEDUP, ["run_id", "id", "run_deadline"]).select("run_id", "id", "rows").collect()
    assert sorted(map(tuple, got)) == [(r, "a", 2) for r in range(1, 5)]
    got = latest_per_key(spark, f"{tmp_path}/hours", HOURLY, ["run_id", "window_start"]).groupBy("run_id").sum("rows").collect()
    assert sorted(map(tuple, got)) == [(r, 2) for r in range(1, 5)]


def test_an_empty_first_response_is_the_one_used(spark, tmp_path):
    schema = "run_id long, page int, attempt int, response_id long, requested_at timestamp, status_code int, body string"
    log = [(1, 1, 1, 10, START, 200, "[]"), (1, 1, 2, 11, START + dt.timedelta(minutes=1), 200, '[{"id":"x"}]'), (1, 2, 1, 12, START, 200, '[{"id":"y"}]')]
    spark.createDataFrame(log, schema).write.parquet(f"{tmp_path}/in")
    stream = landing_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"))
    run_stream(stream, f"{tmp_path}/raw", f"{tmp_path}/progress", mode="append").awaitTermination()
    assert [(r["page"], r["record"]) for r in read_landing(spark, f"{tmp_path}/raw").collect()] == [(2, '{"id":"y"}')]
