"""Nearest neighbours, repaired layer, change feed and master records, compared with plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators.nearest import nearest
from strata.plans import change_feed, master, repair
from strata.schemas import CONTENT_FIELDS, RECORD_FIELDS

R = 6_371_008.8
ENTRY = "run_id long, id string, fetched_at timestamp, page int, position int, " + ", ".join(f"{f} string" for f in CONTENT_FIELDS)


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("seed,n", [(1, 400), (2, 3), (3, 1), (4, 0)])
def test_nearest_equals_all_distances(spark, seed, n):
    r, points = random.Random(seed), {}
    for i in range(n):
        kind = i % 4
        city = [(48.1, 11.5), (-17.0, 179.9999), (89.99, 10.0)][i % 3]
        spread = 0.01 if kind else 40
        lon = city[1] + r.gauss(0, spread)
        points[f"b{i:03}"] = (max(-90.0, min(90.0, city[0] + r.gauss(0, spread))), (lon + 180) % 360 - 180)
    if n > 10:
        points |= {f"same{i}": (48.1, 11.5) for i in range(9)} | {"far": (-60.0, -120.0)}
    frame = spark.createDataFrame([(i, *p) for i, p in points.items()], "id string, lat double, lon double")
    got = defaultdict(list)
    for row in nearest(frame).orderBy("id", "rank").collect():
        got[row["id"]].append(row)
    for i, p in points.items():
        want = sorted((metres(p, q), j) for j, q in points.items() if j != i)[:3]
        assert [x["rank"] for x in got[i]] == list(range(1, len(want) + 1))
        assert [x["distance_m"] for x in got[i]] == pytest.approx([d for d, _ in want], abs=1e-3)
        if points[i] == (48.1, 11.5) and n > 10:
            assert [x["neighbor_id"] for x in got[i]] == [j for _, j in want]
    assert sum(map(len, got.values())) == len(points) * min(3, max(len(points) - 1, 0))


def directory(spark, runs=4, seed=7):
    """Made-up runs in which fields change, go blank and come back; rows repeat and ids come and go."""
    r, rows = random.Random(seed), []
    for run in range(1, runs + 1):
        for i in range(40):
            if r.random() < 0.2:
                continue
            for _ in range(r.choice([1, 1, 2])):
                record = {f: r.choice([None, "", " ", f"{f}{r.randrange(2)}", f" {f}2 "]) for f in CONTENT_FIELDS}
                record |= {"latitude": r.choice([None, "1.5", " -2e1"]), "longitude": r.choice([None, "3"]), "phone": r.choice([None, f"555-01{i // 2:02}"])}
                rows.append((run, f"id{i:02}" if i else None, dt.datetime(2026, 1, run, r.randrange(3)), r.randrange(2), r.randrange(9), *[record[f] for f in CONTENT_FIELDS]))
    return spark.createDataFrame(rows, ENTRY)


def spoken(rows):
    """The row that speaks for each run and id: received first, then the smallest content, NULL first."""
    best = {}
    for x in rows:
        if x["id"] is not None:
            key = (x["fetched_at"], x["page"], x["position"], [(x[f] is not None, x[f] or "") for f in CONTENT_FIELDS])
            if (x["run_id"], x["id"]) not in best or key < best[x["run_id"], x["id"]][0]:
                best[x["run_id"], x["id"]] = key, {f: x[f] for f in CONTENT_FIELDS}
    return {k: v for k, (_, v) in best.items()}


def test_repair_takes_the_last_known_value(spark, tmp_root):
    entries = directory(spark)
    rows = entries.collect()
    blank = lambda v: not (v or "").strip()
    want = []
    for x in (x for x in rows if x["run_id"] == 4):
        out, filled = {f: x[f] for f in RECORD_FIELDS}, []
        for f in repair.FILLED:
            known = [y for y in rows if x["id"] and y["id"] == x["id"] and y["run_id"] < 4 and not blank(y[f])]
            if blank(x[f]) and known:
                out[f] = min(known, key=lambda y: (-y["run_id"], y["fetched_at"], y["page"], y["position"], y[f]))[f]
                filled.append(f)
        out["state_province"] = "UNKNOWN" if blank(out["state_province"]) else out["state_province"]
        out |= {c: float(x[c]) if x[c] else None for c in ("latitude", "longitude")}
        want.append((*[out[f] for f in RECORD_FIELDS], filled))
    got = repair.clean_layer_repair(spark, entries, tmp_root)
    assert sorted(map(repr, (tuple(x) for x in got.collect()))) == sorted(map(repr, want))
    assert {f for *_, filled in want for f in filled} == set(repair.FILLED)
    broken = entries.withColumn("latitude", F.when(F.col("run_id") == 4, "12,5"))
    with pytest.raises(Exception, match="unparseable"):
        repair.clean_layer_repair(spark, broken, tmp_root)
    assert repair.lake.read_layer(spark, tmp_root, "silver").count() == len(want)
    assert repair.clean_layer_repair(spark, entries.limit(0), tmp_root).collect() == []


def test_replaying_the_feed_gives_each_run(spark, tmp_root):
    entries, path = directory(spark), f"{tmp_root}/feed"
    best = spoken(entries.collect())
    assert change_feed.extend_feed(spark, entries.where("run_id in (1, 3)"), path) == [1, 3]
    # Run 2 comes late, so run 3 is compared anew; run 4 is new.
    assert change_feed.extend_feed(spark, entries, path) == [2, 3, 4]
    assert change_feed.extend_feed(spark, entries, path) == []
    feed, state = change_feed.read_feed(spark, path).collect(), {}
    assert len({(x["run_id"], x["id"]) for x in feed}) == len(feed)
    for run in (1, 2, 3, 4):
        for x in (x for x in feed if x["run_id"] == run):
            content = {f: x[f] for f in CONTENT_FIELDS}
            if x["op"] == "update":
                assert x["changed_fields"] == [f for f in CONTENT_FIELDS if state[x["id"]][f] != content[f]] != []
            else:
                assert x["changed_fields"] is None and (x["id"] in state) == (x["op"] == "delete")
            state[x["id"]] = content
            if x["op"] == "delete":
                assert set(state.pop(x["id"]).values()) == {None}
        assert state == {i: c for (r, i), c in best.items() if r == run}


def test_master_records_take_the_first_known_value(spark, tmp_root):
    entries = directory(spark, seed=9)
    rows = entries.collect()
    masters, member = master.master_directory(spark, entries, tmp_root)
    groups = defaultdict(list)
    for x in member.collect():
        groups[x["master_id"]].append(x["id"])
    best, first = spoken(rows), {}
    for x in rows:
        if x["id"]:
            first[x["id"]] = min(first.get(x["id"], 99), x["run_id"])
    assert sorted(i for g in groups.values() for i in g) == sorted(i for r, i in best if r == 4) and max(map(len, groups.values())) > 1
    got = {x["master_id"]: x for x in masters.collect()}
    assert set(got) == set(groups)
    for m, ids in groups.items():
        ranked = [best[4, i] for i in sorted(ids, key=lambda i: (first[i], i))]
        assert m == min(ids) and got[m]["listings"] == len(ids)
        for f in master.TEXT_FIELDS:
            known = [x[f].strip() for x in ranked if (x[f] or "").strip()]
            assert got[m][f] == (known[0] if known else "UNKNOWN" if f == "state_province" else None)
        placed = [x for x in ranked if x["latitude"] and x["longitude"]]
        assert (got[m]["latitude"], got[m]["longitude"]) == ((float(placed[0]["latitude"]), 3.0) if placed else (None, None))
