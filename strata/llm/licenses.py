"""Finding license notices in texts: whole licenses, standard headers and one-line notices.

A run of words that is little longer than a notice counts if it holds enough of the notice's shingles.
Overlapping windows of a text are looked up in an index of all notices by bands of MinHash values; the
shingles of the notices that this retrieves are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.tokens import LETTERS, chunks, find_words, mixed, text_bytes
from strata.session import ship_package
from strata.tables import load_table

#: Headers and one-line notices by which public licenses are declared, under the licenses' SPDX names.
#: The licenses' whole texts are in the folder license_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under either of Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    # The sentence that all BSD licenses begin with, for texts that end before they differ.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("GFDL-1.2", "under the terms of the GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "under the terms of the GNU Free Documentation License, Version 1.3"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
for _name, _title, _versions in [("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))]:
    for _v in _versions:
        _license = f"{_name}-{_v}" if "." in _v else f"{_name}-{_v}.0"
        NOTICES += [
            (_license, f"licensed under the GNU {_title} Public License, version {_v}"),
            (_license, f"under the terms of the GNU {_title} Public License version {_v} as published by the Free Software Foundation"),
            (_license, f"under the terms of the GNU {_title} Public License as published by the Free Software Foundation, either version {_v} of the License"),
        ]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _v, _port in [("4.0", "International"), ("3.0", "Unported")]:
        NOTICES += [
            (f"CC-{_short}-{_v}", f"CC {_short} {_v}"),
            (f"CC-{_short}-{_v}", f"Licensed under CC {_short} {_v}"),
            (f"CC-{_short}-{_v}", f"licensed under a Creative Commons {_long} {_v} {_port} License"),
        ]

SHINGLE = 2
#: Bits of a shingle that the first test looks at.
SIEVE_BITS = 20
#: Windows begin every so many parts of a run's length.
STEPS = 8
#: MinHash values in a band, and the chance that no band agrees for the least similar window that counts.
BAND_ROWS, MISSED = 2, 0.001


@dataclass(frozen=True)
class Notice:
    """A license's notice: the places of its distinct shingles among all notices' ones, and how many
    shingles the runs have that are searched for it, which leaves room for some added words."""

    license: str
    shingles: np.ndarray
    run: int


def _shingles(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


@cache
def _library() -> tuple[list[Notice], np.ndarray, np.ndarray]:
    """All notices, their distinct shingles in order, and marks of the leading bits of these."""
    whole = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files("strata.llm").joinpath("license_texts").iterdir()]
    names = dict.fromkeys(name for name, _ in NOTICES + whole if name != "BSD")
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in names]
    texts = []
    for name, text in NOTICES + tags + sorted(whole):
        data = np.frombuffer(text.encode(), np.uint8)
        texts.append((name, _shingles(find_words(data, np.array([0, data.size]), LETTERS).hash)))
    known = np.unique(np.concatenate([s for _, s in texts]))
    marks = np.zeros(1 << SIEVE_BITS, bool)
    marks[known >> np.uint64(64 - SIEVE_BITS)] = True
    return [Notice(name, np.searchsorted(known, np.unique(s)), s.size + s.size // 4) for name, s in texts], known, marks


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band (row) and column of MinHash values."""
    keys = np.repeat(np.arange(len(minima) // BAND_ROWS, dtype=np.uint64)[:, None], minima.shape[1], axis=1)
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + minima[row::BAND_ROWS])
    return keys


@cache
def _band_index(threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each known shingle, and the notices' band keys in order with the notices they are of.

    A window is up to 1.25 * (1 + 1 / STEPS) times as long as the notice. If it holds `threshold` of the
    notice's shingles, and nothing else but shingles of other notices, they are `least` similar.
    """
    notices, known, _ = _library()
    least = threshold / (1 + 1.25 * (1 + 1 / STEPS) - threshold)
    bands = math.ceil(math.log(MISSED) / math.log(1 - least**BAND_ROWS))
    hashes = np.stack([mixed(known + mixed(np.full(1, k + 1, np.uint64))) for k in range(bands * BAND_ROWS)])
    keys = _band_keys(np.stack([hashes[:, n.shingles].min(axis=1) for n in notices], axis=1))
    order = np.argsort(keys, axis=None)
    return hashes, keys.ravel()[order], order % len(notices)


def _retrieve(at: np.ndarray, which: np.ndarray, document: np.ndarray, threshold: float) -> dict[int, set[int]]:
    """For each notice the documents with a window that shares a band with it.

    Windows with fewer known shingles than a notice of their length needs aren't looked up.
    """
    hashes, keys, owners = _band_index(threshold)
    needs: dict[int, int] = {}
    for n in _library()[0]:
        needs[n.run] = min(needs.get(n.run, n.run), math.ceil(threshold * n.shingles.size - 1e-9))
    found: dict[int, set[int]] = {}
    for run, least in needs.items():
        step = max(run // STEPS, 1)
        starts = np.unique(at - at % step)
        low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + run + step - 1)
        full = np.flatnonzero(high - low >= max(least, 1))
        # Some at a time, as long texts of licenses have many windows.
        for part in np.array_split(full, full.size // 1000 + 1) if full.size else []:
            first, last = low[part[0]], high[part[-1]]
            own = np.pad(hashes[:, which[first:last]], ((0, 0), (0, 1)))
            minima = np.minimum.reduceat(own, np.column_stack([low[part], high[part]]).ravel() - first, axis=1)[:, ::2]
            wanted = _band_keys(minima)
            place, end = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            while (more := place < end).any():
                for notice, d in set(zip(owners[place[more]].tolist(), document[low[part][np.nonzero(more)[1]]].tolist())):
                    found.setdefault(notice, set()).add(d)
                place = place + 1
    return found


def _runs(at: np.ndarray, which: np.ndarray, run: int, least: int) -> Iterator[tuple[int, int, int]]:
    """First place, last place and number of distinct shingles of runs that hold `least` or more.

    Shingle which[i] lies at place at[i]. Runs don't overlap and begin and end with a shingle that
    they hold only once.
    """
    # A shingle counts in the runs that begin after the place where it was last, up to its own.
    order = np.argsort(which, kind="stable")
    last = np.full(at.size, -1)
    again = which[order][1:] == which[order][:-1]
    last[order[1:][again]] = order[:-1][again]
    edges = np.zeros(at.size + 1, np.int64)
    np.add.at(edges, np.maximum(last + 1, np.searchsorted(at, at - run, side="right")), 1)
    edges[1:] -= 1
    held = np.cumsum(edges[:-1])
    good, i = np.flatnonzero(held >= least), 0
    while i < good.size:
        # Runs that begin up to half a notice earlier hold enough of it too; the fullest is taken.
        near = good[i : np.searchsorted(good, np.searchsorted(at, at[good[i]] + max(run // 2, 1)))]
        begin = int(near[np.argmax(held[near])])
        end = int(np.searchsorted(at, at[begin] + run))
        end = begin + int(np.unique(which[begin:end], return_index=True)[1].max()) + 1
        begin = end - 1 - int(np.unique(which[begin:end][::-1], return_index=True)[1].max())
        yield int(at[begin]), int(at[end - 1]), np.unique(which[begin:end]).size
        i = int(np.searchsorted(good, end))


def find_licenses(words: np.ndarray, first: np.ndarray, threshold: float = 0.8) -> list[tuple[int, str, int, int, float]]:
    """Notices in documents whose words follow each other; document d has words first[d] to first[d + 1].

    Gives document, license, first word, the word after the last, and the share of the notice's
    shingles found. Of finds that share half of their words or more, whatever their licenses, the
    one counts that has the most shingles after taking off those it lacks.
    """
    if words.size < SHINGLE:
        return []
    notices, known, marks = _library()
    shingles = _shingles(words)
    at = np.flatnonzero(marks[shingles >> np.uint64(64 - SIEVE_BITS)])
    which = np.minimum(np.searchsorted(known, shingles[at]), known.size - 1)
    document = np.searchsorted(first, at, side="right") - 1
    inside = (known[which] == shingles[at]) & (at + 1 < first[document + 1])
    # Documents are set so far apart that no run reaches from one to the next.
    gap = 2 * max(n.run for n in notices)
    at, which, document = (at + document * gap)[inside], which[inside], document[inside]
    found = []
    for i, documents in _retrieve(at, which, document, threshold).items():
        n = notices[i]
        least = max(math.ceil(threshold * n.shingles.size - 1e-9), 1)
        wanted = np.zeros(known.size, bool)
        wanted[n.shingles] = True
        own = np.flatnonzero(wanted[which] & np.isin(document, list(documents)))
        for begin, end, held in _runs(at[own], which[own], n.run, least):
            d = int(document[np.searchsorted(at, begin)])
            before = d * gap + int(first[d])
            found.append((d, n.license, begin - before, end + SHINGLE - before, held / n.shingles.size, 2 * held - n.shingles.size))
    best, taken = [], np.zeros(words.size, bool)
    for *x, _ in sorted(found, key=lambda x: (-x[5], x)):
        span = taken[int(first[x[0]]) :][x[2] : x[3]]
        if 2 * np.count_nonzero(span) < span.size:
            span[:] = True
            best.append(tuple(x))
    return sorted(best)

def scan_licenses(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """A row for each license notice in a document: doc_id, license, the words it spans (letters and
    digits count as words, case doesn't) and the share of the notice's shingles that are there.

    Documents without a notice, empty and NULL texts give no row. Repeated rows give repeated finds.
    """
    ship_package(documents.sparkSession)
    names = ["doc_id", "license", "first_word", "end_word", "containment"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            words = find_words(*text_bytes(b["text"]), LETTERS)
            rows = find_licenses(words.hash, words.first, threshold)
            if rows:
                d, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays([b["doc_id"].take(pa.array(d)), *map(pa.array, rest)], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, first_word bigint, end_word bigint, containment double")


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return scan_licenses(load_table(spark, tables_dir, "documents"))
