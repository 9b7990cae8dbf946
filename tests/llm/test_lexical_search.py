"""Ranked search, compared with scoring every document for every query."""

import math
import re
from collections import Counter

import pytest

from strata.llm import lexical_search
from strata.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, k):
    held = {i: Counter(terms(t)) for i, t in texts.items()}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    n_docs, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in held.items():
            m = 10 + (90 * sizes[i] * n_docs) // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if s > 0:
                scores.append((-s, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def texts(prose):
    common = [prose(6, s) for s in range(12)]
    out = {i: " ".join(common[(i * j) % 12] for j in range(1, 2 + i % 9)) + " " + prose(i % 50, i) for i in range(300)}
    copies = {1000 + i: out[17] for i in range(40)}
    return out | copies | {2000: None, 2001: "", 2002: "-- !", 2003: "Ärger ÄRGER x_y X1", 2004: prose(4000, 17) + out[3]}


@pytest.mark.parametrize("block", [16 << 20, 2000])
def test_equals_scoring_everything(spark, make_documents, prose, texts, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    items = {i: f"{prose(6, i)} {prose(5, i * 20)}. {texts[i][:80].upper()}" for i in range(12)} | {50: "ärger", 51: "x Y 1", 52: "", 53: None, 54: "nowhere else"}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    documents = make_documents(texts, extra=True).repartition(3)
    for k in (10, 3):
        assert {tuple(r) for r in search(documents, queries, k=k).collect()} == brute_force(texts, items, k)


def test_blocks_of_queries(spark, make_documents, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 100)
    items = {i: texts[i][:90] for i in range(2, 7)}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {tuple(r) for r in search(make_documents(texts), queries).collect()} == brute_force(texts, items, 10)


def test_repeated_and_null_rows(spark, make_documents):
    documents = make_documents({None: "one two", 1: "one two", 2: "three", 3: "four"})
    queries = spark.createDataFrame([(1, "one"), (1, "one"), (1, "two"), (None, "three")], "item_id long, text string")
    rows = search(documents.union(documents), queries).collect()
    assert [r["doc_id"] for r in sorted((r for r in rows if r["item_id"]), key=lambda r: r["rank"])] == [1, 1, None, None]
    assert [(r["rank"], r["doc_id"]) for r in rows if not r["item_id"]] == [(1, 2), (2, 2)]
    assert search(documents.limit(0), queries).collect() == search(documents, queries.limit(0)).collect() == []
