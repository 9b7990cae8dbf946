import random

from strata.llm.components import connected_components
from strata.llm.near_duplicates import group_near_duplicates


def shingles(text, size):
    w = (text or "").lower().split()
    return {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def components(pairs, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_groups_equal_all_pairs(make_documents, prose):
    r, texts = random.Random(3), {1: None, 2: "", 3: "one", 4: "ONE", 5: "one two", 6: "  one\ttwo "}
    for group in range(6):
        base = prose(120, group).split()
        for k in range(8):
            w = list(base)
            for _ in range(k * 2):
                w[r.randrange(len(w))] = f"new{r.random()}"
            texts[100 - group * 10 + k] = " ".join(w)
    for size in (2, 5):
        sets = {i: shingles(t, size) for i, t in texts.items()}
        pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = components(pairs, sets)
        rows = group_near_duplicates(make_documents(texts, extra=True), size).collect()
        assert {x["doc_id"]: x["component_id"] for x in rows} == want
        assert {x["doc_id"]: x["n_shingles"] for x in rows} == {i: len(s) for i, s in sets.items()}


def test_edits_of_one_text_at_the_edge_of_likeness(make_documents, prose):
    r, base, other = random.Random(5), prose(100, 50).split(), prose(30, 51).split()
    texts = {}
    for k in range(70):
        w = list(base)
        for i in r.sample(range(100), r.randrange(2, 16)):
            w[i] = r.choice(other)
        texts[k] = " ".join(w)
    sets = {i: shingles(t, 2) for i, t in texts.items()}
    want = components([(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])], sets)
    assert 2 < len(set(want.values())) < 60
    assert {x["doc_id"]: x["component_id"] for x in group_near_duplicates(make_documents(texts), 2).collect()} == want


def test_null_ids_and_empty_tables(make_documents, prose):
    docs = make_documents({None: prose(50, 1), 7: prose(50, 1), 8: prose(50, 1)})
    assert {(r["doc_id"], r["component_id"]) for r in group_near_duplicates(docs).collect()} == {(None, None), (7, 7), (8, 7)}
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_repeated_rows(make_documents, prose):
    near = make_documents({1: prose(50, 1), 2: prose(50, 1) + " more", 3: prose(50, 3), 4: ""})
    rows = group_near_duplicates(near.union(near).union(near)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(1, 1)] * 3 + [(2, 1)] * 3 + [(3, 3)] * 3 + [(4, 4)] * 3


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(map(tuple, got)) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert len(got) == 81
