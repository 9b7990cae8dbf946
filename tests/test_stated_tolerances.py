"""Queries without an exact answer, checked against their stated tolerance or a brute-force
version over the input tables."""

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq

from strata.operators import approx
from strata.operators.classifier import run_brewery_type_classifier
from strata.plans.exports import run_silver_compaction
from strata.plans.jobs import run_medallion_refresh
from strata.sources.listing import partitioned_parquet_scan
from strata.streaming.ingest import run_streaming_bronze_ingest
from strata.tables import load_table
from tests.conftest import normalized


def entries(tables):
    return pq.read_table(os.path.join(tables, "directory_entries.parquet")).to_pylist()


def state(r):
    return r["state_province"] if r["state_province"] is not None else "UNKNOWN"


def test_approx_distinct_ids_within_error(spark, tables):
    exact = {}
    for r in entries(tables):
        if r["id"] is not None:
            exact.setdefault(state(r), set()).add(r["id"])
    got = {r.state_province: r.approx_ids for r in approx.run_approx_distinct_ids_by_state(spark, tables).collect()}
    assert set(got) == set(exact)
    for s, ids in exact.items():
        n = len(ids)
        assert abs(got[s] - n) <= (2 if n < 40 else 0.05 * n), (s, n, got[s])


def test_latitude_quantiles_within_rank_error(spark, tables):
    import re

    rows = entries(tables)
    last = max(r["run_id"] for r in rows)
    by_country = {}
    for r in rows:
        t = re.sub(r"^\s+|\s+$", "", r["latitude"] or "")
        if r["run_id"] == last and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            by_country.setdefault(r["country"], []).append(float(t))
    got = approx.run_approx_coordinate_quantiles(spark, tables).collect()
    assert len(got) == 3 * len(by_country)
    for r in got:
        vals = by_country[r.country]
        n = len(vals)
        assert r.latitude in vals
        assert sum(v < r.latitude for v in vals) <= (r.q + 0.01) * n
        assert sum(v <= r.latitude for v in vals) >= (r.q - 0.01) * n


def test_heavy_cities_within_error(spark, tables):
    counts = Counter((r["country"], state(r), r["city"]) for r in entries(tables))
    c20 = sorted(counts.values(), reverse=True)[19]
    got = {(r.country, r.state_province, r.city): r.approx_rows for r in approx.run_approx_heavy_cities(spark, tables).collect()}
    assert len(got) == 20
    for k, n in counts.items():
        if n > 1.01 * c20:
            assert k in got
        if n < 0.99 * c20:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.01 * counts[k]


def test_sample_is_reproducible_sub_multiset_within_tolerance(spark, tables):
    rows = entries(tables)
    last = max(r["run_id"] for r in rows)
    population = Counter((r["run_id"], r["page"], r["position"], r["id"], state(r)) for r in rows if r["run_id"] == last)
    first = [tuple(r) for r in approx.run_stratified_sample_by_state(spark, tables).collect()]
    again = [tuple(r) for r in approx.run_stratified_sample_by_state(spark, tables).collect()]
    assert sorted(first, key=repr) == sorted(again, key=repr)
    kept = Counter(first)
    assert all(kept[k] <= population[k] for k in kept)
    per_state = Counter(k[4] for k in population.elements())
    kept_state = Counter(k[4] for k in kept.elements())
    for s, n in per_state.items():
        assert abs(kept_state[s] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_classifier_accuracy_on_held_out_ids(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = entries(tables)
    last = max(r["run_id"] for r in rows)
    rep = {}
    for r in rows:
        if r["run_id"] == last and r["id"] is not None and r["id"].endswith("0"):
            key = (r["fetched_at"], r["page"], r["position"])
            if r["id"] not in rep or key < rep[r["id"]][0]:
                rep[r["id"]] = (key, r["brewery_type"])
    truth = {i: t.strip().lower() for i, (_, t) in rep.items() if t is not None}
    pred = {r.id: r.predicted_type for r in run_brewery_type_classifier(spark, tables).collect()}
    assert set(pred) == set(rep)
    labels = {r["brewery_type"].strip().lower() for r in rows if r["brewery_type"] is not None and not (r["id"] or "").endswith("0")}
    assert set(pred.values()) <= labels
    scored = [pred[i] == t for i, t in truth.items()]
    assert len(scored) >= 200 and sum(scored) / len(scored) >= 0.55


def test_compaction_keeps_rows_and_leaves_one_file_per_directory(spark, tables):
    got = run_silver_compaction(spark, tables)
    want = partitioned_parquet_scan(load_table(spark, tables, "layer_files")).collect()
    assert normalized(got.collect()) == normalized(want)
    files = got.inputFiles()
    dirs = Counter(os.path.dirname(f) for f in files)
    assert dirs and all(n == 1 for n in dirs.values())


def test_streaming_landing_matches_python(spark, tables):
    log = pq.read_table(os.path.join(tables, "page_responses.parquet")).to_pylist()
    used = {}
    for r in log:
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            arr = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        key = (r["requested_at"], r["attempt"], r["response_id"])
        k = (r["run_id"], r["page"])
        if k not in used or key < used[k][0]:
            used[k] = (key, arr)
    want = sorted(((run, page, i, e) for (run, page), (_, arr) in used.items() for i, e in enumerate(arr)), key=lambda t: t[:3])
    got = sorted(((r.run_id, r.page, r.pos, json.loads(r.record)) for r in run_streaming_bronze_ingest(spark, tables).collect()), key=lambda t: t[:3])
    assert got == want


def test_refresh_stage_counts(spark, tables):
    got = {r.stage: r.row_count for r in run_medallion_refresh(spark, tables).collect()}
    assert set(got) == {"bronze", "silver", "silver_read", "gold"}
    assert got["bronze"] == got["silver"] == got["silver_read"] > 0
    assert 0 < got["gold"] <= got["silver"]
