"""The response-log sources checked against a plain-Python reading of the same log."""

import json
import os

import pyarrow.parquet as pq

from strata.operators.cleaning import run_enforce_schema
from strata.operators.fetch_log import run_paged_api_scan
from strata.plans.jobs import run_bronze_job
from strata.schemas import RECORD_FIELDS


def _valid_pages(tables):
    log = pq.read_table(os.path.join(tables, "page_responses.parquet")).to_pylist()
    best = {}
    for r in log:
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            arr = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        key = (r["run_id"], r["page"])
        if key not in best or r["attempt"] > best[key][0]:
            best[key] = (r["attempt"], arr)
    logged = {(r["run_id"], r["page"]) for r in log}
    return {k: v[1] for k, v in best.items()}, logged


def _text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def test_paged_scan_matches_python(spark, tables):
    pages, _ = _valid_pages(tables)
    want = []
    for run in sorted({r for r, _ in pages}):
        p = 1
        while (run, p) in pages and len(pages[(run, p)]) > 0:
            want += [(run, p, i, e) for i, e in enumerate(pages[(run, p)])]
            p += 1
    got = [(r.run_id, r.page, r.pos, json.loads(r.record)) for r in run_paged_api_scan(spark, tables).collect()]
    key = lambda t: t[:3]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_record_fields_match_python(spark, tables):
    pages, _ = _valid_pages(tables)
    want = {}
    for (run, page), arr in pages.items():
        for i, e in enumerate(arr):
            if isinstance(e, dict):
                want[(run, page, i)] = tuple(None if e.get(f) is None else _text(e[f]) for f in RECORD_FIELDS)
    got = {(r.run_id, r.page, r.pos): tuple(r[f] for f in RECORD_FIELDS) for r in run_enforce_schema(spark, tables).collect()}
    assert got == want


def test_raw_snapshot_matches_python(spark, tables):
    pages, logged = _valid_pages(tables)
    run = max(r for r, _ in logged)
    want, p = [], 1
    while (run, p) in logged and not ((run, p) in pages and len(pages[(run, p)]) == 0):
        assert (run, p) in pages, "the latest run has an exhausted page"
        want += [(run, p, i, e) for i, e in enumerate(pages[(run, p)])]
        p += 1
    got = [(r.run_id, r.page, r.pos, json.loads(r.record)) for r in run_bronze_job(spark, tables).collect()]
    assert got == want


def test_schema_drift_and_reconciliation_match_python(spark, tables):
    from collections import Counter

    from strata.operators.fetch_log import run_run_record_reconciliation, run_schema_drift_report

    pages, _ = _valid_pages(tables)
    drift = Counter()
    api_ids = {}
    for (run, _page), arr in pages.items():
        for e in arr:
            if not isinstance(e, dict):
                continue
            for k in set(e) - set(RECORD_FIELDS):
                drift[(run, k, "extra")] += 1
            for k in set(RECORD_FIELDS) - set(e):
                drift[(run, k, "missing")] += 1
            if isinstance(e.get("id"), str):
                api_ids.setdefault(run, set()).add(e["id"])
    got = {(r.run_id, r.field, r.kind): r.objects for r in run_schema_drift_report(spark, tables).collect()}
    assert got == dict(drift)
    entries = pq.read_table(os.path.join(tables, "directory_entries.parquet"), columns=["run_id", "id"]).to_pylist()
    ent_ids = {}
    for r in entries:
        if r["id"] is not None:
            ent_ids.setdefault(r["run_id"], set()).add(r["id"])
    logged_runs = {r["run_id"] for r in pq.read_table(os.path.join(tables, "page_responses.parquet"), columns=["run_id"]).to_pylist()}
    want = {}
    for run in logged_runs & set(ent_ids):
        a, b = api_ids.get(run, set()), ent_ids[run]
        want[run] = (len(a & b), len(a - b), len(b - a))
    got = {r.run_id: (r.both, r.only_api, r.only_entries) for r in run_run_record_reconciliation(spark, tables).collect()}
    assert got == want


def test_json_file_scans_match_python(spark, tables):
    from strata.sources.listing import run_json_array_scan, run_layer_scan

    files = pq.read_table(os.path.join(tables, "layer_files.parquet")).to_pylist()
    want_all, want_bronze = {}, {}
    for f in files:
        path = f["path"].rstrip("/")
        if not path.lower().endswith(".json"):
            continue
        try:
            arr = json.loads(f["content"].decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(arr, list):
            continue
        name = path.rsplit("/", 1)[-1]
        for i, e in enumerate(arr):
            if isinstance(e, dict):
                row = tuple(None if e.get(k) is None else _text(e[k]) for k in RECORD_FIELDS)
                want_all[(f["path"], i)] = row
                if f["path"].startswith("lake/bronze/") and not name.startswith(("_", ".")):
                    want_bronze[(f["path"], i)] = row
    for query, want in ((run_json_array_scan, want_all), (run_layer_scan, want_bronze)):
        got = {(r.path, r.pos): tuple(r[k] for k in RECORD_FIELDS) for r in query(spark, tables).collect()}
        assert got == want
