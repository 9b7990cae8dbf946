import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans.exports import publish_clean_layer
from strata.plans.jobs import gold_job, read_silver
from strata.sources.listing import LISTING_SCHEMA


def parquet_bytes(ids, kind):
    out = io.BytesIO()
    pq.write_table(pa.table({"id": ids, "brewery_type": [kind] * len(ids), "latitude": [1.5] * len(ids)}), out)
    return out.getvalue()


def listing(spark, files):
    return spark.createDataFrame([(path, None, len(data), data) for path, data in files], LISTING_SCHEMA)


def test_published_files_are_the_clean_layer_until_a_good_dataset_replaces_them(spark, tmp_path):
    root = str(tmp_path / "lake")
    files = [
        ("out/state_province=01/a.parquet", parquet_bytes(["1", "2", "2"], "micro")),
        ("out/state_province=K%C3%A4rnten/b.parquet", parquet_bytes(["3", None], "nano")),
        ("out/state_province=__HIVE_DEFAULT_PARTITION__/c.parquet", parquet_bytes(["4"], "micro")),
        ("out/top.parquet", parquet_bytes(["5"], "micro")),
        ("out/state_province=01/.a.parquet", b"hidden"),
        ("out/_SUCCESS", b""),
        ("elsewhere/d.parquet", parquet_bytes(["6"], "micro")),
    ]
    assert publish_clean_layer(listing(spark, files), root, "out/") == 7
    want = [("1", "01"), ("2", "01"), ("2", "01"), ("3", "Kärnten"), ("4", None), ("5", None), (None, "Kärnten")]
    read = lambda: sorted(((r.id, r.state_province) for r in read_silver(spark, root).collect()), key=lambda r: (r[0] is None, r[0]))
    assert read() == want
    counts = [(r.brewery_type, r.state_province, r.brewery_count) for r in gold_job(spark, root).collect()]
    assert counts[0] == ("micro", "01", 3) and set(counts[1:]) == {("micro", None, 2), ("nano", "Kärnten", 1)}
    for broken in (b"", b"PAR1 cut short"):
        with pytest.raises(Exception):
            publish_clean_layer(listing(spark, [files[0], ("out/state_province=01/z.parquet", broken)]), root, "out/")
        assert read() == want
