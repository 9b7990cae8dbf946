import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.operators.summary import count_by_type_location, order_by_count_desc
from strata.plans.jobs import bronze_job, medallion_refresh, read_gold, read_silver
from strata.tables import load_table

T0 = dt.datetime(2026, 3, 1, 2, 0, 0)
LOG_SCHEMA = "response_id bigint, page int, run_id bigint, per_page int, attempt int, requested_at timestamp, status_code int, error string, body string, latency_ms int"


def log(spark, pages, run_id=1):
    """pages: list of (page, attempt, status, body) for one run; made-up request log rows."""
    rows = []
    for i, (page, attempt, status, body) in enumerate(pages):
        rows.append((i + 1, page, run_id, 2, attempt, T0 + dt.timedelta(seconds=i), status, None, body, 100))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def recs(n, start=0):
    return json.dumps([{"id": str(start + i), "name": f"n{start + i}", "latitude": "1.5"} for i in range(n)])


def test_record_text_keeps_unknown_keys_and_nulls(spark, tmp_root):
    body = json.dumps([{"id": "1", "meta": {"tags": ["a"]}, "phone": None, "latitude": 37.5}])
    out = bronze_job(spark, log(spark, [(1, 1, 200, body), (2, 1, 200, "[]")]), tmp_root).collect()
    assert json.loads(out[0]["record"]) == json.loads(body)[0]


def test_refresh_twice_is_stable_and_counts(spark, tmp_root):
    body = json.dumps([
        {"id": "1", "brewery_type": "micro", "city": "Denver", "state_province": "Colorado", "country": "US", "latitude": 39.7},
        {"id": "1", "brewery_type": "micro", "city": "Denver", "state_province": "Colorado", "country": "US", "latitude": " 39.7 "},
        {"id": None, "brewery_type": "large", "city": "Denver", "country": "US"},
    ])
    df = log(spark, [(1, 1, 200, body), (2, 1, 200, "[]")])
    c1 = medallion_refresh(spark, df, tmp_root)
    g1 = read_gold(spark, tmp_root).collect()
    c2 = medallion_refresh(spark, df, tmp_root)
    assert read_gold(spark, tmp_root).collect() == g1
    assert c1 == c2 and c1.as_rows() == [("bronze", 3), ("silver", 3), ("silver_read", 3), ("gold", 2)]
    assert [(r.brewery_type, r.state_province, r.brewery_count) for r in g1] == [("micro", "Colorado", 2), ("large", "UNKNOWN", 0)]
    assert read_silver(spark, tmp_root).count() == 3


def test_summary_cases(spark):
    places = {"nano": ["Graz", "Graz", "Graz", "Linz"], "taproom": ["Linz", None], None: ["Graz"]}
    rows = [(None if t == "taproom" and c is None else f"{t}{i}", t, c, "Styria", "Austria") for t, cities in places.items() for i, c in enumerate(cities)]
    df = spark.createDataFrame(rows, "id string, brewery_type string, city string, state_province string, country string")
    got = [(r.brewery_type, r.city, r.brewery_count) for r in order_by_count_desc(count_by_type_location(df)).collect()]
    assert got[0] == ("nano", "Graz", 3) and got[-1] == ("taproom", None, 0)
    assert sorted(got[1:-1], key=str) == [("nano", "Linz", 1), ("taproom", "Linz", 1), (None, "Graz", 1)]
    empty = count_by_type_location(df.where(F.lit(False)))
    assert empty.count() == 0 and "brewery_count" in empty.columns


def test_failed_stage_stops_later_stages_and_keeps_layers(spark, tmp_root):
    good = json.dumps([{"id": "1", "brewery_type": "micro", "city": "A", "latitude": "1.5"}])
    bad = json.dumps([{"id": "2", "brewery_type": "nano", "city": "B", "latitude": "N/A"}])
    medallion_refresh(spark, log(spark, [(1, 1, 200, good), (2, 1, 200, "[]")], run_id=1), tmp_root)
    gold_before = read_gold(spark, tmp_root).collect()
    with pytest.raises(Exception):
        medallion_refresh(spark, log(spark, [(1, 1, 200, bad), (2, 1, 200, "[]")], run_id=2), tmp_root)
    assert [r["id"] for r in read_silver(spark, tmp_root).collect()] == ["1"]
    assert read_gold(spark, tmp_root).collect() == gold_before


def test_long_pages_are_read_few_at_a_time(spark, tmp_root):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.unset(setting)
    spark.range(0, 1000, 1, 1).selectExpr("id response_id", "repeat('x', 100) body").write.parquet(f"{tmp_root}/page_responses.parquet")
    log = load_table(spark, tmp_root, "page_responses")
    assert len(log.collect()) == 1000
    to_rows = log._jdf.queryExecution().executedPlan().children().head()
    assert to_rows.metrics().apply("numInputBatches").value() >= 1000 / 64
    spark.conf.set(setting, 8)
    load_table(spark, tmp_root, "page_responses")
    assert spark.conf.get(setting) == "8"
    spark.conf.unset(setting)
