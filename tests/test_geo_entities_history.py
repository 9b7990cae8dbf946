import datetime as dt
import math
import random

from pyspark.sql import functions as F

from strata.operators.entities import connected_components, name_city_duplicates
from strata.operators.geo import EARTH_RADIUS_M, nearby_pairs
from strata.operators.history import change_counts, current_table, scd2_history, type_transitions


def hav(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_nearby_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    centres = [(0.0, 0.0), (89.9995, 10.0), (-45.0, 179.9995), (-45.0, -179.9995), (60.0, 30.0)]
    pts = []
    for i in range(300):
        la, lo = rnd.choice(centres)
        la = max(-90.0, min(90.0, la + rnd.uniform(-0.002, 0.002)))
        lo = lo + rnd.uniform(-0.002, 0.002)
        lo = (lo + 180) % 360 - 180
        pts.append((f"id{i:03d}", la, lo))
    pts.append(("dup", pts[0][1], pts[0][2]))  # identical position, distinct id
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.id_a, r.id_b) for r in nearby_pairs(df).collect()}
    want = set()
    for i in range(len(pts)):
        for j in range(len(pts)):
            a, b = pts[i], pts[j]
            if a[0] < b[0] and hav((a[1], a[2]), (b[1], b[2])) <= 100.0:
                want.add((a[0], b[0]))
    assert got == want and len(want) > 50


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    ids = [f"i{n:03d}" for n in range(120)]
    links = [(rnd.choice(ids), f"k{rnd.randrange(60)}") for _ in range(140)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for i, k in links:
        by_key.setdefault(k, []).append(i)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {i: min(j for j in ids if find(j) == find(i)) for i in ids}
    labels = connected_components(
        spark.createDataFrame([(i,) for i in ids], "id string"),
        spark.createDataFrame(links, "id string, key string"),
    )
    assert {r.id: r.label for r in labels.collect()} == want


def test_name_city_duplicates_ignore_case_and_spacing(spark):
    rows = [("1", "Ｂig  Brew ", "denver", "CO"), ("2", "big brew", " Denver", "CO"), ("3", "big brew", "Denver", "WY"), ("2", "BIG BREW", "DENVER", "CO")]
    df = spark.createDataFrame(rows, "id string, name string, city string, state_province string")
    out = name_city_duplicates(df).collect()
    assert [(r.norm_name, r.norm_city, r.ids) for r in out] == [("big brew", "denver", ["1", "2"])]


def history_rows(spark, rows):
    t = dt.datetime(2026, 3, 1)
    full = []
    for run, rid, typ, page in rows:
        full.append((rid, run, t + dt.timedelta(days=run, seconds=page), page, 0, f"n{rid}", typ))
    return spark.createDataFrame(full, "id string, run_id bigint, fetched_at timestamp, page int, position int, name string, brewery_type string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ["address_1", "address_2", "address_3", "city", "state_province", "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street"]]
    )


def test_history_changes_versions_and_merge(spark):
    # id a: micro, micro, brewpub ; id b: run 1 and 3 only ; id c: new in run 3; repeat of a in run 2 later page
    df = history_rows(spark, [
        (1, "a", "micro", 1), (1, "b", "micro", 1),
        (2, "a", "micro", 1), (2, "a", "large", 5),
        (3, "a", " Brewpub", 1), (3, "b", "micro", 1), (3, "c", "nano", 1),
    ])
    cc = {r.run_id: (r.added, r.removed, r.changed, r.unchanged) for r in change_counts(df).collect()}
    assert cc == {2: (0, 1, 0, 1), 3: (2, 0, 1, 0)}
    versions = sorted((r.id, r.valid_from_run, r.valid_to_run, r.is_current) for r in scd2_history(df).collect())
    assert versions == [("a", 1, 2, False), ("a", 3, 3, True), ("b", 1, 1, False), ("b", 3, 3, True), ("c", 3, 3, True)]
    cur = sorted((r.id, r.inserted_run_id, r.updated_run_id) for r in current_table(df).collect())
    assert cur == [("a", 1, 3), ("b", 3, 3), ("c", 3, 3)]
    tt = {(r.from_type, r.to_type): r.transitions for r in type_transitions(df).collect()}
    assert tt == {("micro", "brewpub"): 1}


def test_merge_run_by_run_equals_one_pass_and_reapply_is_noop(spark, tmp_root):
    from strata.plans.merge import merge_snapshot, read_current

    df = history_rows(spark, [
        (1, "a", "micro", 1), (1, "b", "micro", 1), (1, "d", "bar", 1),
        (2, "a", "micro", 1), (2, "d", "pub", 1),
        (3, "a", " Brewpub", 1), (3, "b", "micro", 1), (3, "c", "nano", 1), (3, "d", "pub", 2),
    ])
    path = f"{tmp_root}/current"
    for run in (1, 2, 3):
        assert merge_snapshot(spark, path, df, run)
    assert not merge_snapshot(spark, path, df, 3)
    assert not merge_snapshot(spark, path, df, 2)
    got = sorted((r.id, r.inserted_run_id, r.updated_run_id, r.brewery_type) for r in read_current(spark, path).collect())
    want = sorted((r.id, r.inserted_run_id, r.updated_run_id, r.brewery_type) for r in current_table(df).collect())
    assert got == want == [("a", 1, 3, " Brewpub"), ("b", 3, 3, "micro"), ("c", 3, 3, "nano"), ("d", 1, 2, "pub")]


def test_components_on_a_long_chain(spark):
    n = 200
    ids = [f"c{i:04d}" for i in range(n)]
    links = [(ids[i], f"k{i}") for i in range(n - 1)] + [(ids[i + 1], f"k{i}") for i in range(n - 1)]
    labels = connected_components(
        spark.createDataFrame([(i,) for i in ids], "id string"),
        spark.createDataFrame(links, "id string, key string"),
        max_iterations=20,
    )
    assert {r.label for r in labels.collect()} == {"c0000"}
