"""Entity queries on the input tables checked against plain-Python versions."""

import os
import re
import unicodedata

import pyarrow.parquet as pq

from strata.operators.entities import run_entity_clusters, run_name_city_duplicates


def _latest(tables):
    rows = pq.read_table(os.path.join(tables, "directory_entries.parquet")).to_pylist()
    last = max(r["run_id"] for r in rows)
    return [r for r in rows if r["run_id"] == last]


def _norm(v):
    return None if v is None else " ".join(unicodedata.normalize("NFKC", v).casefold().split())


def test_name_city_duplicates_match_python(spark, tables):
    groups = {}
    for r in _latest(tables):
        if r["id"] is None or r["name"] is None or r["city"] is None:
            continue
        key = (_norm(r["name"]), _norm(r["city"]), r["state_province"] if r["state_province"] is not None else "UNKNOWN")
        groups.setdefault(key, set()).add(r["id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.norm_name, r.norm_city, r.state_province): r.ids for r in run_name_city_duplicates(spark, tables).collect()}
    assert got == want


def test_entity_clusters_match_union_find(spark, tables):
    rows = [r for r in _latest(tables) if r["id"] is not None]
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)

    first_by_key = {}
    for r in rows:
        keys = []
        digits = re.sub(r"[^0-9]", "", r["phone"] or "")
        if r["phone"] is not None and len(digits) >= 7:
            keys.append(("p", digits))
        if r["name"] is not None and r["city"] is not None:
            keys.append(("n", _norm(r["name"]), _norm(r["city"])))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], r["id"])
            else:
                first_by_key[k] = r["id"]
    comp = {i: find(i) for i in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {i: (c, sizes[c]) for i, c in comp.items()}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in run_entity_clusters(spark, tables).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_listing_twins_match_python(spark, tables):
    import math

    from strata.operators.geo import EARTH_RADIUS_M, run_listing_twins

    def cname(v):
        n = re.sub(r"[.,]", " ", _norm(v))
        n = re.sub(r"\bco\b", "company", n)
        return " ".join(n.split())

    def num(t):
        t = re.sub(r"^\s+|\s+$", "", t or "")
        return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None

    rep = {}
    for r in _latest(tables):
        if r["id"] is None:
            continue
        key = (r["fetched_at"], r["page"], r["position"])
        if r["id"] not in rep or key < rep[r["id"]][0]:
            rep[r["id"]] = (key, r)
    pts = []
    for i, (_, r) in rep.items():
        la, lo = num(r["latitude"]), num(r["longitude"])
        d = re.sub(r"[^0-9]", "", r["phone"] or "")
        if la is not None and lo is not None and r["phone"] is not None and len(d) >= 7 and r["name"] is not None:
            pts.append((i, la, lo, d, cname(r["name"])))
    want = set()
    for x in pts:
        for y in pts:
            if x[0] < y[0] and x[3] == y[3] and x[4] == y[4]:
                p1, p2 = math.radians(x[1]), math.radians(y[1])
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(y[2] - x[2]) / 2) ** 2
                if 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h))) <= 100.0:
                    want.add((x[0], y[0]))
    got = {(r.id_a, r.id_b) for r in run_listing_twins(spark, tables).collect()}
    assert got == want
