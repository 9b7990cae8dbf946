"""Removal of repeated text, compared with looking every window up in a dictionary."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import passage_dedup, repeats
from strata.llm.fm_index import FMIndex
from strata.llm.passage_dedup import cut_passages
from strata.llm.substring_dedup import SuffixSort, cut_substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(prose):
    shared, odd = prose(60, 1), "naïve Straße 東京 " * 20
    out = {i: prose(40 + i, 100 + i) for i in range(2, 30)}
    out |= {40: shared, 41: prose(20, 5) + "\n" + shared + "  " + prose(9, 6), 42: shared.replace(" ", "\t"), 43: shared[:49], 44: shared[3:53]}
    out |= {50: odd, 51: odd + "x", 60: None, 61: "", 62: " \n ", 63: "a" * 300, 64: "a" * 120, 70: prose(3000, 7), 71: prose(3000, 7)[5000:] + shared}
    return out


@pytest.fixture(params=[2 << 20, 3000])
def page_bytes(request, monkeypatch):
    monkeypatch.setattr(repeats, "PAGE_BYTES", request.param)


def test_passages(make_documents, texts, page_bytes):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    times = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    got = {r["doc_id"]: tuple(r)[1:] for r in cut_passages(make_documents(texts, extra=True)).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if times[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[i] == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i


def test_substrings(make_documents, texts, page_bytes):
    got = {r["doc_id"]: tuple(r)[1:] for r in cut_substrings(make_documents(texts, extra=True)).collect()}
    seen = set()
    for i, t in sorted(texts.items()):
        b = (t or "").encode()
        windows = [b[j : j + 50] for j in range(len(b) - 49)]
        gone = np.zeros(len(b), int)
        for j, w in enumerate(windows):
            if w in seen:
                gone[j : j + 50] = 1
        seen.update(windows)
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert got[i] == (len(b), gone.sum(), (np.diff(gone, prepend=0) == 1).sum(), hashlib.sha256(kept).hexdigest()), i


def test_null_ids_repeated_rows_and_empty_tables(make_documents, prose):
    docs = make_documents({None: prose(80, 1), 1: prose(80, 1)})
    assert {r["doc_id"]: r["n_removed"] > 0 for r in cut_substrings(docs).collect()} == {None: True, 1: False}
    twice = make_documents({1: prose(80, 1)})
    assert [r["n_removed"] for r in cut_passages(twice.union(twice)).collect()] == [80, 80]
    assert [r["n_removed"] for r in cut_substrings(twice.union(twice)).collect()] == [0, 0]
    assert cut_passages(docs.limit(0)).collect() == cut_substrings(docs.limit(0)).collect() == []


def test_suffix_sort_orders_like_bytes():
    r = np.random.default_rng(1)
    for letters in (2, 12):
        data = np.tile(r.integers(97, 97 + letters, 130), 3).astype(np.uint8)
        text, starts = data.tobytes(), r.permutation(data.size - 50)
        got = [text[i : i + 50] for i in SuffixSort(data, 50).sort(starts)]
        assert got == sorted(text[i : i + 50] for i in starts)


def test_suffix_sort_keeps_up_with_sorting_strings(prose):
    """In text whose words recur it takes no longer than sorting the same strings one by one."""
    r, words = np.random.default_rng(3), prose(3000, 1).split()
    text = " ".join(words[i] for i in r.integers(0, len(words), 40_000)).encode()
    starts = r.permutation(len(text) - 50)
    strings = [text[i : i + 50] for i in starts]
    began = time.process_time()
    sorted(strings)
    plain = time.process_time() - began
    began = time.process_time()
    SuffixSort(np.frombuffer(text, np.uint8), 50).sort(starts)
    assert time.process_time() - began < plain


def test_fm_index_counts_occurrences():
    words = np.random.default_rng(2).integers(0, 3, 200).astype(np.uint64)
    index = FMIndex(words, np.array([0, 80, 200]))
    low, high = index.matches(index.starts, 4)
    for at, a, b in zip((0, 80), low, high):
        places = [*range(77), *range(80, 197)]
        assert b - a == sum((words[p : p + 4] == words[at : at + 4]).all() for p in places)


def test_one_phrase_in_many_surroundings(make_documents, prose, monkeypatch):
    """A phrase shorter than a window, in a third of all texts, makes no shard much larger than others."""
    phrase = prose(30, 1)
    texts = {i: prose(60, 100 + i) + (f" {phrase} " if i % 3 == 0 else " ") + prose(60, 9000 + i) for i in range(1200)}
    texts |= {2000: texts[0], 2001: prose(5, 3) + texts[3][200:900]}
    monkeypatch.setattr(repeats, "PAGE_BYTES", 5_000)
    docs = make_documents(texts).selectExpr("doc_id id", "text")
    search = repeats.Search(35, 8, passage_dedup._read, passage_dedup.repeated_windows)
    parts = sum(map(len, texts.values())) // 5_000 + 1
    crowds = repeats._crowded_shards(docs, search, parts)
    s = passage_dedup._read(pa.array(texts.values()))
    largest = {}
    for name, rule in {"by anchor": None, "crowded ones singly": lambda a: np.isin((a % np.uint64(parts)).astype(int), crowds)}.items():
        p = repeats.cut_pieces(s, 35, 8, rule)
        loads = np.bincount((p.anchor % np.uint64(parts)).astype(int), minlength=parts)
        largest[name] = loads.max() / loads.mean()
    assert crowds.size and largest["by anchor"] > 4 > 2 > largest["crowded ones singly"], largest
    got = {r["doc_id"]: r["n_removed"] for r in cut_passages(make_documents(texts)).collect()}
    words = {i: t.split() for i, t in texts.items()}
    times = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    assert got == {i: len({k for j in range(len(w) - 34) if times[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}) for i, w in words.items()}
