import datetime as dt
import io
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.sources.listing import LISTING_SCHEMA, auto_format_scan, csv_scan, json_array_scan, layer_json_scan, partitioned_parquet_scan
from strata.streaming.ingest import gold_counts_stream, latest_per_key, run_stream, GOLD_COUNTS
from strata.operators.summary import count_by_type_location
from tests.conftest import normalized

T = dt.datetime(2026, 3, 1)


def listing(spark, files):
    return spark.createDataFrame([(p, T, len(b), b) for p, b in files], LISTING_SCHEMA)


def parquet_bytes(rows):
    buf = io.BytesIO()
    pq.write_table(pa.table(rows), buf)
    return buf.getvalue()


def test_json_files(spark):
    files = [
        ("lake/bronze/a.json", b'[{"id": "1", "latitude": 37.5, "x": 1}, {"id": "2", "phone": null}, "str"]'),
        ("lake/bronze/b.JSON", b'[{"id": "3", "name": "K\\u00e4rnten"}]'),
        ("lake/bronze/c.json", b'[{"id": "4"'),
        ("lake/bronze/d.json", b""),
        ("lake/bronze/_e.json", b'[{"id": "5"}]'),
        ("lake/silver/f.json", b"[]"),
    ]
    recs, rejected = json_array_scan(listing(spark, files))
    got = sorted((r.path, r.pos, r.id, r.latitude, r.name) for r in recs.collect())
    assert got == [("lake/bronze/_e.json", 0, "5", None, None), ("lake/bronze/a.json", 0, "1", "37.5", None),
                   ("lake/bronze/a.json", 1, "2", None, None), ("lake/bronze/b.JSON", 0, "3", None, "Kärnten")]
    assert sorted(r.path for r in rejected.collect()) == ["lake/bronze/c.json", "lake/bronze/d.json"]
    layer_recs, _ = layer_json_scan(listing(spark, files), "bronze")
    assert "lake/bronze/_e.json" not in {r.path for r in layer_recs.collect()}


def test_csv_quotes_breaks_and_nulls(spark):
    # Made-up export text with awkward quoting.
    text = 'id,name,postal_code,phone\n1,"Big ""B"" Brew, Inc.",01234,NA\n2,"two\nlines",,""\n'
    out = csv_scan(listing(spark, [("lake/exports/x.csv/", text.encode()), ("lake/exports/y.csv", b"")])).collect()
    got = sorted((r.line, r.id, r.name, r.postal_code, r.phone, r.city) for r in out)
    assert got == [(1, "1", 'Big "B" Brew, Inc.', "01234", "NA", None), (2, "2", "two\nlines", None, "", None)]


def test_parquet_partition_values_and_auto_format(spark):
    rows = {"id": ["1", "2"], "name": ["a", "b"], "latitude": [1.5, None]}
    files = [
        ("lake/silver/state_province=K%C3%A4rnten/part-0.parquet", parquet_bytes(rows)),
        ("lake/silver/state_province=01/part-1.parquet", parquet_bytes({"id": ["3"]})),
        ("lake/silver/state_province=__HIVE_DEFAULT_PARTITION__/part-2.parquet", parquet_bytes({"id": ["4"]})),
        ("lake/silver/state_province=01/_SUCCESS", b""),
    ]
    got = sorted((r.id, r.state_province, r.latitude) for r in partitioned_parquet_scan(listing(spark, files)).collect())
    assert got == [("1", "Kärnten", 1.5), ("2", "Kärnten", None), ("3", "01", None), ("4", None, None)]
    auto = {r.path: (r.format, r.valid, r.rows) for r in auto_format_scan(listing(spark, files + [("x.json", b"{}"), ("y.csv", b""), ("z", b"\x00")])).collect()}
    assert auto["x.json"] == ("json", True, 1) and auto["y.csv"] == ("csv", False, None) and auto["z"] == ("binary", True, None)
    assert auto["lake/silver/state_province=01/part-1.parquet"] == ("parquet", True, 1)


def test_streaming_counts_equal_batch_and_survive_restart(spark, tables, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    full = spark.read.parquet(os.path.join(tables, "directory_entries.parquet"))
    # Two arrivals: the first half of the runs, then the rest, as separate files.
    full.where("run_id <= 15").coalesce(1).write.parquet(str(src / "directory_entries_a.d"))
    first = next(p for p in os.listdir(src / "directory_entries_a.d") if p.endswith(".parquet"))
    shutil.copy(src / "directory_entries_a.d" / first, src / "directory_entries_1.parquet")
    schema = full.schema
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")

    def once():
        s = spark.readStream.schema(schema).parquet(str(src / "directory_entries*.parquet"))
        run_stream(gold_counts_stream(s), sink, ck).awaitTermination()

    once()
    full.where("run_id > 15").coalesce(1).write.parquet(str(src / "directory_entries_b.d"))
    second = next(p for p in os.listdir(src / "directory_entries_b.d") if p.endswith(".parquet"))
    shutil.copy(src / "directory_entries_b.d" / second, src / "directory_entries_2.parquet")
    once()
    once()
    got = latest_per_key(spark, sink, GOLD_COUNTS, ["run_id", "brewery_type", "city", "state_province", "country"]).collect()
    from strata.functions.text import fill_state
    want = full.withColumn("state_province", fill_state()).groupBy("run_id", "brewery_type", "city", "state_province", "country").agg(F.count("id").alias("brewery_count")).collect()
    assert normalized(got) == normalized(want)


def test_scans_over_a_real_folder(spark, tmp_path):
    from strata.sources.listing import binary_scan, list_files

    root = tmp_path / "lake"
    (root / "bronze").mkdir(parents=True)
    (root / "exports").mkdir()
    (root / "bronze" / "a.json").write_bytes(b'[{"id": "1"}, {"id": "2"}]')
    (root / "exports" / "b.csv").write_bytes(b"id,city\n3,Denver\n")
    (root / "bronze" / "c.bin").write_bytes(b"\x00\x01")
    files = list_files(spark, str(root))
    recs, rejected = json_array_scan(files)
    assert sorted(r.id for r in recs.collect()) == ["1", "2"] and rejected.count() == 0
    assert [(r.id, r.city) for r in csv_scan(files).collect()] == [("3", "Denver")]
    sizes = {r.path.rsplit("/", 1)[1]: r.length for r in binary_scan(files).collect()}
    assert sizes == {"a.json": 26, "b.csv": 17, "c.bin": 2}


def test_layer_scan_in_each_format(spark):
    import pytest

    from strata.lake import UnknownLayerError
    from strata.sources.listing import layer_scan

    files = [
        ("lake/silver/state_province=A/part-0.parquet", parquet_bytes({"id": ["1", "2"]})),
        ("lake/silver/state_province=A/_SUCCESS", b""),
        ("lake/silver/x.csv", b"id,city\n3,B\n"),
        ("lake/gold/y.json", b'[{"id": "9"}]'),
    ]
    df = listing(spark, files)
    assert sorted(r.id for r in layer_scan(df, "silver", "parquet").collect()) == ["1", "2"]
    assert [r.id for r in layer_scan(df, "silver", "csv").collect()] == ["3"]
    assert layer_scan(df, "silver", "json").count() == 0
    assert layer_scan(df, "silver", "binary").count() == 3
    with pytest.raises(UnknownLayerError):
        layer_scan(df, "platinum", "json")
