"""Ranked lexical search of many queries over all documents, term by term with few accumulators.

Documents lie in blocks; every task indexes a block at a time and answers all queries on it. A query's
terms are taken rarest first. Each adds its exact part to the running scores (accumulators) of the
documents that hold it. As soon as the terms still to come can't lift an unseen document past the
k-th best running score, no more accumulators are made; those at hand are updated to the end. The k-th
best score carries over from block to block, so later blocks need fewer still.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tokens import LETTERS, chunks, find_words, text_bytes
from strata.session import ship_package
from strata.tables import load_table

#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Bytes of text that a task indexes at a time.
BLOCK_BYTES = 8 << 20


@dataclass
class Queries:
    """Ids of queries, the distinct terms of all of them (hashes, in order), and each query's terms as
    indices into these, rarest first once weights are known."""

    ids: list
    terms: np.ndarray
    wanted: list[np.ndarray]
    weights: np.ndarray


@dataclass
class Postings:
    """Documents (rows of a block) that hold each term, and the term's part in their scores before
    weighting: term t has entries first[t] to first[t + 1]."""

    first: np.ndarray
    document: np.ndarray
    part: np.ndarray


def read_queries(ids: list, texts: pa.Array) -> Queries:
    words = find_words(*text_bytes(texts), LETTERS)
    terms, place = np.unique(words.hash, return_inverse=True)
    wanted = [np.unique(place[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
    return Queries(ids, terms, wanted, np.zeros(terms.size, np.int64))


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and for every text and wanted term that it holds: term, text, times."""
    words = find_words(*text_bytes(texts), LETTERS)
    n = np.diff(words.first)
    at = np.minimum(np.searchsorted(terms, words.hash), max(terms.size - 1, 0))
    known = np.flatnonzero(terms[at] == words.hash) if terms.size else np.zeros(0, np.int64)
    document = np.repeat(np.arange(n.size), n)[known]
    pairs, times = np.unique(at[known] * max(n.size, 1) + document, return_counts=True)
    return n, *np.divmod(pairs, max(n.size, 1)), times


def index_block(texts: pa.Array, terms: np.ndarray, n_documents: int, n_terms: int) -> Postings:
    """Postings of a block; a document's part grows with the term's share of its text, going by the
    corpus's documents with terms (n_documents) and their terms (n_terms)."""
    n, term, document, times = _occurrences(texts, terms)
    damping = 10 + 90 * n * n_documents // max(n_terms, 1)
    part = 1_000_000_000 * times // (1000 * times + 8 * damping[document])
    return Postings(np.searchsorted(term, np.arange(terms.size + 1)), document, part)


def best_documents(wanted: np.ndarray, weights: np.ndarray, block: Postings, n_documents: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the k best for a query, ties included, and their scores.

    wanted: the query's terms, rarest first. floor: a score that k documents elsewhere reach.
    """
    held = [(t, block.first[t], block.first[t + 1]) for t in wanted if block.first[t + 1] > block.first[t]]
    parts = [weights[t] * block.part[a:b] for t, a, b in held]
    to_come = np.cumsum([0, *(int(p.max()) for p in reversed(parts))])[::-1]
    score, survivors = np.zeros(n_documents, np.int64), None
    for (_, a, b), part, most in zip(held, parts, to_come):
        if survivors is None:
            if score.size >= k:
                # Running scores only grow, so the k-th best of them is a floor for the final ones.
                floor = max(floor, int(np.partition(score, -k)[-k]))
            if floor > most:
                survivors = np.flatnonzero(score)
        documents = block.document[a:b]
        if survivors is None:
            score[documents] += part
        elif survivors.size:
            at = np.minimum(np.searchsorted(documents, survivors), documents.size - 1)
            there = documents[at] == survivors
            score[survivors[there]] += part[at[there]]
    found = np.flatnonzero(score >= max(floor, 1))
    if found.size > k:
        found = found[score[found] >= np.partition(score[found], -k)[-k]]
    return found, score[found]


def _query_blocks(queries: DataFrame, key: str) -> Iterator[Queries]:
    """Queries in blocks of bounded size, each small enough for every task. Rows with one id are one query."""
    ids, texts, size = [], [], 0
    rows = queries.groupBy(key).agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    for row in rows.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= QUERY_BYTES:
            yield read_queries(ids, pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield read_queries(ids, pa.array(texts, pa.string()))


def _corpus_counts(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each of `terms`."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        total = np.zeros(terms.size + 2, np.int64)
        for b in chunks(batches):
            n, term, _, _ = _occurrences(b["text"], terms)
            total[:2] += np.count_nonzero(n), n.sum()
            total[2:] += np.bincount(term, minlength=terms.size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "amount"])

    total = np.zeros(terms.size + 2, np.int64)
    # As many rows as the block of queries has distinct terms, at most.
    for cell, amount in documents.select("text").mapInArrow(count, "cell bigint, amount bigint").groupBy("cell").agg(F.sum("amount")).collect():
        total[cell] = amount
    return int(total[0]), int(total[1]), total[2:]


def search(documents: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for each query: its key, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A rare term
    counts more, and so does one that fills more of its document. Equal scores rank by doc_id, NULL
    last. NULL and empty texts are never found and find nothing; each of repeated document rows is a
    document; query rows with one id (or without any) are one query. Large sets of queries take two passes
    over the documents for every QUERY_BYTES.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kinds = {name: table.schema[name].dataType.simpleString() for table, name in ((queries, key), (documents, "doc_id"))}
    schema = f"{key} {kinds[key]}, doc_id {kinds['doc_id']}, score bigint"
    found = spark.createDataFrame([], schema)
    for block in _query_blocks(queries.select(key, "text"), key):
        n_documents, n_terms, holding = _corpus_counts(documents, block.terms)
        block.weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        block.wanted = [w[np.lexsort((w, holding[w]))] for w in block.wanted]
        shared = spark.sparkContext.broadcast((block, n_documents, n_terms))

        def answer(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block, n_documents, n_terms = shared.value
            best = [(np.zeros(0, np.int64), pa.array([], pa.int64()))] * len(block.ids)
            ids_type = None
            for b in chunks(batches, limit=BLOCK_BYTES):
                postings = index_block(b["text"], block.terms, n_documents, n_terms)
                ids_type = b["doc_id"].type
                for q, wanted in enumerate(block.wanted):
                    scores, ids = best[q]
                    floor = int(scores[k - 1]) if scores.size >= k else 0
                    rows, more = best_documents(wanted, block.weights, postings, len(b), k, floor)
                    if rows.size:
                        scores = np.concatenate([scores, more])
                        ids = pa.concat_arrays([ids.cast(ids_type), b["doc_id"].take(pa.array(rows))])
                        order = pc.sort_indices(pa.table({"s": -scores, "id": ids}), sort_keys=[("s", "ascending"), ("id", "ascending")])[:k]
                        best[q] = scores[order.to_numpy()], ids.take(order)
            if ids_type is not None:
                items = np.repeat(np.arange(len(best)), [s.size for s, _ in best])
                columns = [pa.array(block.ids).take(pa.array(items)), pa.concat_arrays([i.cast(ids_type) for _, i in best]), pa.array(np.concatenate([s for s, _ in best]))]
                yield pa.RecordBatch.from_arrays(columns, [key, "doc_id", "score"])

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(answer, schema))
    order = Window.partitionBy(key).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "doc_id", "score")


def run_search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item in their words."""
    return search(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
