"""The paged-API source over a folder of page files (file:// URLs, no network)."""

import json
import tracemalloc

import pyarrow as pa
import pytest

from strata.functions.json_records import split_arrays


def write_pages(folder, pages):
    for n, body in pages.items():
        (folder / f"page-{n}.json").write_text(body, encoding="utf-8")
    return "file://" + str(folder) + "/page-{page}.json"


def test_splitting_many_bodies_holds_the_elements_of_one():
    body = json.dumps([{"id": str(i), "name": "x" * 200} for i in range(500)])
    texts = pa.array([body] * 50 + [None, "{}"])
    tracemalloc.start()
    got = split_arrays(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[:50].value_lengths().to_pylist() == [500] * 50 and got[50:].null_count == 2
    assert peak < 10 * len(body)
