"""Scoring document quality with a generalised additive model with pairwise interactions.

Each measure of a text is cut into bins and has a table with a value for each bin. Shallow trees are
boosted over the measures in turn and added up into the tables; then the pairs of measures that
explain most of what is left get tables of their own. A score is a sum of looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labelled import MOST_LABELLED, held_out, labelled_texts
from strata.llm.tokens import chunks
from strata.session import ship_package
from strata.tables import load_table

MEASURES = (
    "words", "word_length", "distinct_words", "symbols", "upper_case", "digits", "sentence_marks",
    "exclamations", "bars", "line_length", "repeated_lines", "repeated_pairs",
)


def measure_text(text: str | None) -> list[float]:
    """The MEASURES of a whole text; all but the number of words are shares, 0 for an empty text."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, size = max(len(words), 1), max(len(text), 1)
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    of = lambda characters: int(count[[ord(c) for c in characters]].sum())
    return [
        float(np.log1p(len(words))), sum(map(len, words)) / n, len(set(words)) / n ** 0.9, of("#*$%&<>@^~_=+") / size,
        int(count[65:91].sum()) / size, int(count[48:58].sum()) / size, of(".,;:?") / n, of("!") / n, of("|") / n,
        float(np.log1p(len(text) / max(len(lines), 1))), 1 - len(set(lines)) / max(len(lines), 1),
        1 - len(set(zip(words, words[1:]))) / max(len(words) - 1, 1) if len(words) > 1 else 0.0,
    ]


def _split(g: np.ndarray, h: np.ndarray, calm: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins with gradient and curvature sums g and h."""
    if g.size < 2:
        return 0.0, 0
    left, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right, right_h = g.sum() - left, h.sum() - left_h
    gain = left**2 / (left_h + calm) + right**2 / (right_h + calm) - g.sum() ** 2 / (h.sum() + calm)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, calm: float) -> np.ndarray:
    """A value for each bin from a tree that cuts the row of bins where that gains most."""
    parts = [(0, g.size)]
    while len(parts) < leaves:
        gain, at, part = max((*_split(g[a:b], h[a:b], calm), (a, b)) for a, b in parts)
        if gain <= 1e-9:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + at), (part[0] + at, part[1])]
    out = np.zeros(g.size)
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + calm)
    return out


@dataclass
class AdditiveModel:
    """bias, and for each measure its cuts and table; pairs have the same on coarser cuts."""

    bins: int = 32
    pair_bins: int = 8
    rounds: int = 120
    n_pairs: int = 6
    rate: float = 0.1
    calm: float = 2.0
    bias: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        share = (y.sum() + 1) / (y.size + 2)
        self.bias = float(np.log(share / (1 - share)))
        quantiles = lambda c, n: np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if c.size else np.zeros(0)
        self.cuts = [quantiles(c, self.bins) for c in x.T]
        self.coarse = [quantiles(c, self.pair_bins) for c in x.T]
        self.tables = [np.zeros(c.size + 1) for c in self.cuts]
        if not y.size:
            return self
        at = [np.searchsorted(c, v, side="right") for c, v in zip(self.cuts, x.T)]
        total = np.full(y.size, self.bias)
        for _ in range(self.rounds):
            for table, b in zip(self.tables, at):
                p = 1 / (1 + np.exp(-total))
                step = self.rate * _tree(np.bincount(b, y - p, table.size), np.bincount(b, p * (1 - p), table.size), 4, self.calm)
                table += step
                total += step[b]
        rough = [np.searchsorted(c, v, side="right") for c, v in zip(self.coarse, x.T)]
        p = 1 / (1 + np.exp(-total))
        worth = {}
        for i, j in combinations(range(x.shape[1]), 2):
            g, h, _ = self._grid(rough, i, j, y - p, p * (1 - p))
            worth[i, j] = float((g**2 / (h + self.calm)).sum())
        for i, j in sorted(worth, key=worth.get)[-self.n_pairs :]:
            self.pairs[i, j] = np.zeros((self.coarse[i].size + 1, self.coarse[j].size + 1))
        for _ in range(self.rounds // 4):
            for (i, j), table in self.pairs.items():
                p = 1 / (1 + np.exp(-total))
                g, h, b = self._grid(rough, i, j, y - p, p * (1 - p))
                _, cut = _split(g.sum(1), h.sum(1), self.calm)
                halves = [_tree(g[s].sum(0), h[s].sum(0), 2, self.calm) for s in (slice(cut), slice(cut, None))]
                step = self.rate * np.concatenate([np.tile(halves[0], (cut, 1)), np.tile(halves[1], (g.shape[0] - cut, 1))])
                table += step
                total += step.ravel()[b]
        return self

    def _grid(self, rough: list[np.ndarray], i: int, j: int, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = self.coarse[i].size + 1, self.coarse[j].size + 1
        b = rough[i] * shape[1] + rough[j]
        return np.bincount(b, g, shape[0] * shape[1]).reshape(shape), np.bincount(b, h, shape[0] * shape[1]).reshape(shape), b

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for c, table, v in zip(self.cuts, self.tables, x.T):
            total += table[np.searchsorted(c, v, side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"), np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _measures(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([measure_text(t.as_py()) for t in batch["text"]], float).reshape(-1, len(MEASURES))


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> AdditiveModel:
    """A model fitted on the measures of at most `most` labelled documents that aren't held out."""
    ship_package(documents.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            yield pa.RecordBatch.from_arrays([b["label"], pa.array(list(_measures(b)), pa.list_(pa.float64()))], ["label", "x"])

    rows = labelled_texts(documents, labels, "quality", most).select("label", "text").mapInArrow(measured, "label int, x array<double>").collect()
    return AdditiveModel().fit(np.array([r["x"] for r in rows], float).reshape(-1, len(MEASURES)), np.array([r["label"] for r in rows], float))


def score_quality(documents: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """A row for each document: doc_id, held_out, score (higher is better) and predicted (0 or 1).

    NULL texts are scored as empty ones. Repeated rows and NULL ids each get their score.
    """
    ship_package(documents.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(model.score(_measures(b)))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, by a model fitted on their labels."""
    documents = load_table(spark, tables_dir, "documents")
    return score_quality(documents, fit_quality(documents, load_table(spark, tables_dir, "labels")))
