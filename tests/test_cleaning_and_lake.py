import pytest
from pyspark.sql import functions as F

from strata import lake
from strata.functions.coordinates import coordinate_is_valid, parse_coordinate
from strata.operators.cleaning import cast_coordinates, clean_records, fill_partition_key
from strata.plans.jobs import read_silver, silver_job, write_silver
from strata.schemas import RAW_SCHEMA, RECORD_FIELDS


def raw_rows(spark, rows):
    full = [tuple(r.get(f) for f in RECORD_FIELDS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_coordinate_grammar(spark):
    texts = ["37.5", " 1.5 ", "1e3", "+.5", "-0", "5.", "4.5E-1", None, "N/A", "", "12,5", "NaN", "1.5d", "0x1p3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ok"], r["v"]) for r in df.select("t", coordinate_is_valid("t").alias("ok"), parse_coordinate("t").alias("v")).collect()}
    assert got["37.5"] == (True, 37.5)
    assert got[" 1.5 "] == (True, 1.5)
    assert got["1e3"] == (True, 1000.0)
    assert got["+.5"] == (True, 0.5)
    assert got["5."] == (True, 5.0)
    assert got["4.5E-1"] == (True, 0.45)
    assert got[None] == (True, None)
    for bad in ["N/A", "", "12,5", "NaN", "1.5d", "0x1p3"]:
        assert got[bad] == (False, None), bad


def test_strict_cast_fails_on_bad_text(spark):
    df = raw_rows(spark, [{"id": "1", "latitude": "12,5", "longitude": "1"}])
    with pytest.raises(Exception, match="unparseable latitude"):
        cast_coordinates(df).collect()


def test_raw_to_clean_cases(spark):
    rows = [
        {"id": "full", "state_province": "Tirol", "longitude": " 11.4e0 ", "latitude": "47.27"},
        {"id": "bare"},
        {"id": "half", "state_province": "", "latitude": "-0.5"},
    ]
    got = {r["id"]: (r["state_province"], r["longitude"], r["latitude"], r["state"]) for r in clean_records(raw_rows(spark, rows)).collect()}
    assert got == {"full": ("Tirol", 11.4, 47.27, None), "bare": ("UNKNOWN", None, None, None), "half": ("", None, -0.5, None)}


def test_fill_keeps_empty_and_padded(spark):
    df = raw_rows(spark, [{"state_province": None}, {"state_province": ""}, {"state_province": " California "}])
    got = sorted(r["state_province"] for r in fill_partition_key(df).collect())
    assert got == ["", " California ", "UNKNOWN"]


def test_layer_rewrite_replaces_and_failure_keeps_previous(spark, tmp_root):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    lake.write_layer(a, tmp_root, "gold")
    lake.write_layer(spark.createDataFrame([(3,)], "x int"), tmp_root, "gold")
    assert [r.x for r in lake.read_layer(spark, tmp_root, "gold").collect()] == [3]
    bad = spark.createDataFrame([(4,)], "x int").select(F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        lake.write_layer(bad, tmp_root, "gold")
    assert [r.x for r in lake.read_layer(spark, tmp_root, "gold").collect()] == [3]


def test_unknown_layer_and_empty_payload(spark, tmp_root):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(lake.UnknownLayerError):
        lake.write_layer(df, tmp_root, "platinum")
    with pytest.raises(lake.EmptyPayloadError):
        lake.write_layer(df.where("x > 5"), tmp_root, "gold", allow_empty=False)
    assert lake.layer_location(spark, tmp_root, "gold") is None


def test_partition_values_survive(spark, tmp_root):
    states = ["", "a/b=c", "Kärnten", "01", "1", " padded "]
    df = raw_rows(spark, [{"id": str(i), "state_province": s} for i, s in enumerate(states)])
    got = {r["id"]: r["state_province"] for r in silver_job(spark, df, tmp_root).collect()}
    assert got["0"] is None
    assert [got[str(i)] for i in range(1, 6)] == states[1:]


def test_rewrite_drops_states_no_longer_present(spark, tmp_root):
    first = raw_rows(spark, [{"id": "1", "state_province": "A"}, {"id": "2", "state_province": "B"}])
    write_silver(clean_records(first), tmp_root)
    write_silver(clean_records(raw_rows(spark, [{"id": "3", "state_province": "A"}])), tmp_root)
    got = [(r["id"], r["state_province"]) for r in read_silver(spark, tmp_root).collect()]
    assert got == [("3", "A")]


def test_failed_silver_job_keeps_previous_layer(spark, tmp_root):
    silver_job(spark, raw_rows(spark, [{"id": "1", "state_province": "A", "latitude": "1"}]), tmp_root)
    with pytest.raises(Exception):
        silver_job(spark, raw_rows(spark, [{"id": "2", "state_province": "B", "latitude": "N/A"}]), tmp_root)
    assert [r["id"] for r in read_silver(spark, tmp_root).collect()] == ["1"]


def test_summary_written_twice_keeps_one_sorted_copy(spark, tmp_root):
    from strata.plans.jobs import read_gold, summarize, write_gold

    rows = [("1", "micro", "A", "X"), ("2", "micro", "A", "X"), ("3", None, "B", "X"), (None, "nano", "C", None)]
    clean = spark.createDataFrame(rows, "id string, brewery_type string, city string, state_province string").withColumn("country", F.lit("US"))
    write_gold(summarize(clean), tmp_root)
    first = read_gold(spark, tmp_root).collect()
    write_gold(summarize(clean), tmp_root)
    second = read_gold(spark, tmp_root).collect()
    assert first == second and len(second) == 3
    assert [r.brewery_count for r in second] == [2, 1, 0]
    assert [r.brewery_type for r in second] == ["micro", None, "nano"]


def test_incremental_refresh_is_independent_of_arrival_and_restarts(spark, data_root, tmp_path):
    import os

    from strata.operators.cleaning import clean_records
    from strata.plans.history_jobs import incremental_silver_refresh

    entries = spark.read.parquet(os.path.join(data_root, "sf0.001", "directory_entries.parquet"))
    once, _, _ = incremental_silver_refresh(spark, entries, str(tmp_path / "a"))
    want = sorted(map(tuple, once.collect()), key=repr)

    root = str(tmp_path / "b")
    incremental_silver_refresh(spark, entries.where("run_id <= 10"), root)
    # A stopped invocation: part of run 11's rows written, its completion never recorded.
    part = clean_records(entries.where("run_id = 11").limit(20), keep=("run_id",), strict=False)
    part.write.mode("append").partitionBy("run_id", "state_province").parquet(f"{root}/history/silver/version=stopped")
    incremental_silver_refresh(spark, entries.where("run_id <= 20"), root)
    history, added, _ = incremental_silver_refresh(spark, entries, root)
    again, added_again, _ = incremental_silver_refresh(spark, entries, root)
    assert sorted(map(tuple, history.collect()), key=repr) == want
    assert sorted(map(tuple, again.collect()), key=repr) == want and added_again == []


def test_backfill_of_some_runs_leaves_the_others(spark, data_root, tmp_path):
    import os

    from strata.plans.history_jobs import history_backfill

    tables = os.path.join(data_root, "sf0.001")
    entries = spark.read.parquet(os.path.join(tables, "directory_entries.parquet"))
    runs = spark.read.parquet(os.path.join(tables, "refresh_runs.parquet"))
    root = str(tmp_path)
    full, rejected = history_backfill(spark, entries, runs, root)
    full_sums = {r.run_id: r.n for r in full.groupBy("run_id").agg(F.sum("brewery_count").alias("n")).collect()}
    # Run 3 again, with its first page missing this time.
    changed = entries.where("run_id = 3 AND page > 1")
    part, _ = history_backfill(spark, changed, runs, root)
    after = spark.read.parquet(f"{root}/history/gold").groupBy("run_id").agg(F.sum("brewery_count").alias("n"))
    after = {r.run_id: r.n for r in after.collect()}
    want3 = changed.where("id IS NOT NULL").count()
    assert after[3] == want3
    assert all(after[r] == full_sums[r] for r in full_sums if r != 3)
    assert not set(rejected) & set(after)
