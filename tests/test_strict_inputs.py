"""Inputs that used to lose or change records, with results written out by hand."""


import pytest
from pyspark.sql import functions as F

from strata.functions.json_records import json_array_elements, match_record, split_array
from strata.operators.approx import stratified_sample
from strata.operators.cleaning import run_cast_coordinates
from strata.operators.fetch_log import api_ids, page_fetch_retry, run_health
from strata.plans import history_jobs
from strata.sources.listing import auto_format_scan, csv_scan

RESPONSE = "response_id long, run_id long, page int, per_page int, attempt int, requested_at timestamp, latency_ms int, status_code int, error string, body string"


@pytest.mark.parametrize(("text", "elements"), [
    ('[{"id":"1"}] <html>', None), ("[1][2]", None), ("[{'id':'1'}]", None), ("[1,]", None), ("[NaN]", None), ('{"a":1}', None), ("", None), (None, None),
    (" [ ] ", []), ("[37.50, 1e3,null]", ["37.50", "1e3", "null"]), ('["abc", "{\\"id\\":1}"]', ['"abc"', '"{\\"id\\":1}"']), ('[{"a": [1, 2]} , true]', ['{"a": [1, 2]}', "true"]),
])
def test_arrays_are_read_strictly_and_kept_as_written(spark, text, elements):
    assert split_array(text) == elements
    assert spark.createDataFrame([(text,)], "t string").select(json_array_elements(F.col("t"))).first()[0] == elements


def test_record_values_keep_their_text():
    got = match_record('{"id": 7.10, "name": "é \\u00e9", "city": null, "phone": true, "street": [1.0, "x"], "other": 1}')
    assert {k: v for k, v in got.items() if v is not None} == {"id": "7.10", "name": "é é", "phone": "true", "street": '[1.0,"x"]'}
    assert match_record('"{}"') is None and match_record("[]") is None


def responses(spark, rows):
    """rows: page, attempt, status, body."""
    import datetime as dt

    at = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, 1, p, 2, a, at, 5, s, None, b) for i, (p, a, s, b) in enumerate(rows)], RESPONSE)


def test_requests_without_status_fail_and_any_valid_attempt_counts(spark):
    runs = spark.createDataFrame([(1, 3)], "run_id long, max_attempts int").withColumn("started_at", F.lit("2026-03-01").cast("timestamp"))
    log = responses(spark, [(1, 1, None, "[1]"), (2, 1, 200, '[{"id":"a"},{"id":5}]'), (2, 2, 200, "[]")])
    assert {r["page"]: r["succeeded"] for r in page_fetch_retry(log, runs).collect()} == {1: False, 2: True}
    health = run_health(log, runs).first()
    assert (health["pages"], health["requests"], health["failed"]) == (1, 3, 1)
    ids = responses(spark, [(1, 1, 200, '[{"id":"a"},{"id":5},{"id":null},{}]')])
    assert [r["id"] for r in api_ids(ids).collect()] == ["a"]


def test_long_fields_and_blank_lines_in_csv(spark):
    text = "id,name\n1," + "x" * 200_000 + "\n\n2,b\n"
    files = spark.createDataFrame([("lake/exports/a.csv", None, len(text), bytearray(text.encode()))], "path string, modification_time timestamp, length long, content binary")
    assert [(r["line"], r["id"], len(r["name"])) for r in csv_scan(files).collect()] == [(1, "1", 200_000), (2, "2", 1)]
    got = auto_format_scan(files).first()
    assert got["valid"] and got["rows"] == 2


def entries(spark, rows):
    """rows: run, id, latitude; other fields are NULL."""
    from strata.schemas import RECORD_FIELDS

    df = spark.createDataFrame(rows, "run_id long, id string, latitude string").withColumns({"page": F.lit(1), "position": F.lit(0)})
    return df.withColumns({f: F.lit(None).cast("string") for f in RECORD_FIELDS if f not in df.columns})


def test_failed_writes_and_quarantine_keep_the_history(spark, tmp_root):
    data = entries(spark, [(1, "a", "1"), (2, "b", "2")])
    history_jobs.incremental_silver_refresh(spark, data, tmp_root)
    path = f"{tmp_root}/history/silver"
    clean = history_jobs.read_clean_history(spark, path)
    broken = clean.withColumn("name", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        history_jobs.replace_runs(spark, broken, path, [2])
    history_jobs.coordinate_quarantine(spark, entries(spark, [(3, "c", "N/A"), (3, "d", "4")]), tmp_root)
    history, added, _ = history_jobs.incremental_silver_refresh(spark, data, tmp_root)
    assert {(r["run_id"], r["id"]) for r in history.collect()} == {(1, "a"), (2, "b")} and added == []


def test_bad_coordinates_fail_even_if_only_counted(spark, tmp_root):
    entries(spark, [(7, "a", "12,5")]).write.parquet(f"{tmp_root}/directory_entries.parquet")
    with pytest.raises(ValueError, match="latitude"):
        run_cast_coordinates(spark, tmp_root).count()


def test_sample_is_the_same_for_any_split(spark):
    rows = entries(spark, [(1, str(i // 2), "1") for i in range(4000)])
    sample = lambda d: sorted(r["id"] for r in stratified_sample(d).collect())
    assert sample(rows.repartition(1)) == sample(rows.repartition(7)) and 300 < len(sample(rows)) < 500


def test_summary_is_stored_in_order(spark, tmp_root):
    import glob

    import pyarrow.parquet as pq

    from strata.plans.jobs import write_gold

    rows = [("micro", f"city{i % 50}", "s", "c", i % 9) for i in range(50)]
    write_gold(spark.createDataFrame(rows, "brewery_type string, city string, state_province string, country string, brewery_count long").repartition(5), tmp_root)
    files = sorted(glob.glob(f"{tmp_root}/gold/**/part-*.parquet", recursive=True))
    counts = [n for f in files for n in pq.ParquetFile(f).read()["brewery_count"].to_pylist()]
    assert len(counts) == 50 and counts == sorted(counts, reverse=True)


def listing(spark, files):
    """A listing of files given by path and bytes, broken ones made up for the test."""
    return spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files.items()], "path string, modification_time timestamp, length long, content binary")


def parquet_bytes(columns):
    import io

    import pyarrow as pa
    import pyarrow.parquet as pq

    out = io.BytesIO()
    pq.write_table(pa.table(columns), out, row_group_size=2)
    return out.getvalue()


def lake_files():
    return {
        "lake/a.json": b'[{"id":"1","name":"x\\ud83d","latitude":1.50,"longitude":" -7e1 "}, 5, {"id":"2","longitude":"N/A"}]',
        "lake/cut.JSON": '[{"id":"é'.encode()[:-1], "lake/cut2.json": '[{"id":"é"}]'.encode().replace(b"\xa9", b""), "lake/nan.json": b"[NaN]", "lake/deep.json": b"[" * 200_000 + b"]" * 200_000,
        "lake/b.csv/": b'id,name,latitude\n007,"a,\nb",2\n\n8,,x\n', "lake/empty.csv": b"", "lake/note.txt": b"[]", "lake/none": b"\xff",
        "lake/state_province=S/c.PARQUET": parquet_bytes({"id": ["1", "2", "3"], "latitude": [1.5, None, 3.0], "extra": [1, 2, 3]}),
        "lake/d.parquet": b"PAR1",
    }


def test_records_by_extension(spark):
    from strata.sources.auto_records import auto_format_records

    records, rejected = auto_format_records(listing(spark, lake_files()))
    got = {(r["path"], r["format"], r["pos"]): (r["id"], r["name"], r["longitude"], r["latitude"], r["state_province"]) for r in records.collect()}
    parquet = ("lake/state_province=S/c.PARQUET", "parquet")
    assert got == {
        ("lake/a.json", "json", 0): ("1", "x�", -70.0, 1.5, None), ("lake/a.json", "json", 2): ("2", None, None, None, None),
        ("lake/b.csv/", "csv", 0): ("007", "a,\nb", None, 2.0, None), ("lake/b.csv/", "csv", 1): ("8", None, None, None, None),
        (*parquet, 0): ("1", None, None, 1.5, None), (*parquet, 1): ("2", None, None, None, None), (*parquet, 2): ("3", None, None, 3.0, None),
    }
    assert {r["path"] for r in rejected.collect()} == {"lake/cut.JSON", "lake/cut2.json", "lake/nan.json", "lake/deep.json", "lake/empty.csv", "lake/d.parquet"}
    with pytest.raises(ValueError, match="unsupported format"):
        auto_format_records(listing(spark, {}), "xml")
    records, rejected = auto_format_records(listing(spark, {"a.txt": b"[{}]", "b.csv": b'[{"id":"1"}]', "c.json": b"id\n1\n"}), "json")
    assert {(r["path"], r["format"], r["id"]) for r in records.collect()} == {("a.txt", "json", None), ("b.csv", "json", "1")}
    assert [r["path"] for r in rejected.collect()] == ["c.json"]


def test_one_bad_file_does_not_fail_the_others(spark):
    from strata.sources.listing import json_array_scan, parquet_file_scan

    files = listing(spark, lake_files())
    records, rejected = json_array_scan(files)
    assert [(r["pos"], r["name"], r["latitude"]) for r in records.collect()] == [(0, "x�", "1.50"), (2, None, None)]
    assert len(rejected.collect()) == 4
    scanned = {r["path"]: (r["valid"], r["rows"]) for r in auto_format_scan(files).collect()}
    assert scanned["lake/nan.json"] == scanned["lake/deep.json"] == scanned["lake/cut2.json"] == (False, None) and scanned["lake/a.json"] == (True, 3)
    stored = parquet_file_scan(files.where("path like '%PARQUET'")).collect()
    assert [(r["id"], r["latitude"], r["name"]) for r in stored] == [("1", 1.5, None), ("2", None, None), ("3", 3.0, None)]


def test_publishing_no_files_gives_no_rows(spark, tmp_root):
    from strata.plans.exports import run_layer_write

    listing(spark, {"lake/exports/a.csv": b"id\n"}).write.parquet(f"{tmp_root}/layer_files.parquet")
    assert run_layer_write(spark, tmp_root).collect() == []
