"""Standard spellings, guarded publication and recovery from files, compared with plain Python."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.plans import guarded, jobs, recovery, standardize
from strata.schemas import CONTENT_FIELDS, GROUP_KEYS, RECORD_FIELDS
from strata.sources.auto_records import auto_format_records
from strata.tables import latest_run, load_table

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
ENTRY = "run_id long, id string, fetched_at timestamp, page int, position int, " + ", ".join(f"{f} string" for f in CONTENT_FIELDS)


def spelt(value, field):
    text = " ".join(unicodedata.normalize("NFKC", value or "").split())
    return text or ("UNKNOWN" if field == "state_province" else None)


def expected_summary(entries):
    # In order of runs.
    votes = defaultdict(Counter)
    for row in entries:
        for k in GROUP_KEYS:
            if s := spelt(row[k], k):
                votes[k, s.casefold()][s] += 1
    standard = {name: min(c, key=lambda s: (-c[s], s)) for name, c in votes.items()}
    counts, groups = Counter(), defaultdict(set)
    for row in (r for r in entries if r["run_id"] == entries[-1]["run_id"]):
        served = [spelt(row[k], k) for k in GROUP_KEYS]
        key = tuple(s and standard[k, s.casefold()] for k, s in zip(GROUP_KEYS, served))
        counts[key] += row["id"] is not None
        groups[key].add(tuple("UNKNOWN" if k == "state_province" and row[k] is None else row[k] for k in GROUP_KEYS))
    return {(*k, counts[k], len(g)) for k, g in groups.items()}


def test_standardized_summary(spark, tables, tmp_root):
    entries = load_table(spark, tables, "directory_entries")
    got = standardize.standardized_summary(spark, entries, tmp_root).collect()
    assert {tuple(r) for r in got} == expected_summary(entries.select("run_id", "id", *GROUP_KEYS).orderBy("run_id").collect())
    gold = latest_run(entries).select("brewery_type", "city", F.coalesce("state_province", F.lit("UNKNOWN")), "country").distinct().count()
    assert sum(r["gold_groups"] for r in got) == gold
    assert standardize.standardized_summary(spark, entries.limit(0), f"{tmp_root}/none").collect() == []


def expected_checks(entries):
    runs, out, served = defaultdict(list), [], (None, None, None)
    for row in entries:
        runs[row["run_id"]].append(row)
    for run, rows in sorted(runs.items()):
        ids, pages = len({r["id"] for r in rows} - {None}), {r["page"] for r in rows}
        bad = any(r[c] is not None and not NUMBER.fullmatch(r[c].strip()) for r in rows for c in ("latitude", "longitude"))
        gap = not set(range(1, max(pages) + 1)) <= pages
        failed = [n for n, b in (("coordinates", bad), ("page_gap", gap), ("shrunk", served[2] is not None and 10 * ids < 9 * served[2])) if b]
        served = served if failed else (run, len(rows), ids)
        out.append((run, failed, *served[:2]))
    return out


def small_runs(spark):
    """Made-up runs: one without its second page, one with few ids, one with a coordinate that is no number."""
    rows = []
    for run, pages, ids, latitude in [(1, (1, 3), 20, "1"), (2, (1, 2), 20, "1"), (3, (1, 2), 17, "1"), (4, (1, 2), 18, " 2e1 "), (5, (1,), 30, "N/A"), (6, (2,), 3, None)]:
        for i in range(ids):
            record = dict.fromkeys(CONTENT_FIELDS) | {"latitude": latitude if i == 0 else None}
            rows.append((run, f"id{i}", dt.datetime(2026, 1, run), pages[i % len(pages)], i, *record.values()))
    return spark.createDataFrame(rows, ENTRY)


def test_guarded_publication(spark, tables, tmp_root):
    small = small_runs(spark)
    for name, entries in {"small": small, "tables": load_table(spark, tables, "directory_entries")}.items():
        got = guarded.guarded_publication(spark, entries, f"{tmp_root}/{name}").orderBy("run_id").collect()
        assert [tuple(r) for r in got] == expected_checks(entries.select("run_id", "id", "page", "latitude", "longitude").collect())
        assert jobs.read_silver(spark, f"{tmp_root}/{name}").count() == got[-1]["served_rows"]
    daily = f"{tmp_root}/daily"
    for day in range(1, 7):
        guarded.guarded_publication(spark, small.where(F.col("run_id") <= day), daily)
    again = guarded.guarded_publication(spark, small, daily).orderBy("run_id").collect()
    assert [tuple(r) for r in again] == expected_checks(small.collect())
    assert guarded.guarded_publication(spark, small.limit(0), f"{tmp_root}/none").collect() == []


def test_directory_recovery(spark, tables, tmp_root):
    files = load_table(spark, tables, "layer_files")
    changed = {r["path"]: r["modification_time"] for r in files.select("path", "modification_time").collect()}
    copies = defaultdict(list)
    for r in auto_format_records(files)[0].where("id is not null").collect():
        copies[r["id"]].append(r)
    got = {r["id"]: r for r in recovery.directory_recovery(spark, files, tmp_root).collect()}
    assert got.keys() == copies.keys()
    for i, rows in copies.items():
        best = max(rows, key=lambda r: (changed[r["path"]], [-ord(c) for c in r["path"]] + [1], -r["pos"]))
        assert (got[i]["source_path"], got[i]["copies"]) == (best["path"], len(rows))
        assert all(got[i][f] == best[f] for f in RECORD_FIELDS if f != "state_province")
        if best["format"] != "parquet":
            assert got[i]["state_province"] == (best["state_province"] if best["state_province"] is not None else "UNKNOWN")
    assert jobs.read_silver(spark, tmp_root).count() == len(got)
    assert spark.read.parquet(f"{tmp_root}/unreadable/slot-a").count() > 0
