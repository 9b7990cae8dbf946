"""Scoring toxicity with a classifier that doesn't care which group a text speaks of.

The classifier is logistic regression on the words of a text. In labelled texts that name a group,
the name is swapped for those of others; the fit pays for every change of score that this makes. So
mentioning a group doesn't count as toxic merely because toxic texts often do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.llm.labelled import MOST_LABELLED, held_out, labelled_texts
from strata.llm.tokens import chunks
from strata.session import ship_package
from strata.tables import load_table

#: Names that can stand for each other in a sentence. The last of each line is neutral.
IDENTITIES = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists", "believers"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "latino", "african", "european", "local"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "single"),
    ("immigrants", "refugees", "foreigners", "natives", "residents"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)
_LETTERS = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    """The distinct words (runs of letters) of a text in lower case."""
    return set(_LETTERS.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weight of each known word, and the bias that every text starts from."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        words = text_words(text)
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & words)
        return float(1 / (1 + np.exp(-total)))


def fit_balanced(x: np.ndarray, y: np.ndarray, pull: np.ndarray, penalty: float = 10.0, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights (the last is the bias) that minimise log loss + ridge + penalty * (changes of score)^2.

    `pull` is the sum of d d' over all swaps of a name in a labelled text, where d is the text's words
    less those of the same text with the name swapped. It is as small as the number of known words allows.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    curve = penalty * np.pad(pull, (0, 1)) + ridge * np.eye(x.shape[1])
    curve[-1, -1] -= ridge * 0.99
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + curve, x.T @ (p - y) + curve @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, n_words: int = 400) -> ToxicityModel:
    """A model fitted on at most `most` labelled documents that aren't held out.

    It knows the `n_words` words whose presence tells most about the label, out of those in five
    labelled documents or more, and all names in IDENTITIES.
    """
    ship_package(documents.sparkSession)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches):
            yield pa.RecordBatch.from_arrays([b["label"], pa.array([list(text_words(t.as_py())) for t in b["text"]], pa.list_(pa.string()))], ["label", "words"])

    texts = labelled_texts(documents, labels, "toxic", most).select("label", "text").mapInArrow(words_of, "label int, words array<string>")
    totals = texts.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    share = ((totals["toxic"] or 0) + 1) / (totals["n"] + 2)
    surprise = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = (
        texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
        .where("n >= 5").orderBy(surprise.desc(), "word").limit(n_words)
    )
    names = [n for line in IDENTITIES for n in line]
    known = sorted({r["word"] for r in telling.select("word").collect()} | set(names))
    place = {w: i for i, w in enumerate(known)}
    # At most `most` rows of a few known words each.
    rows = texts.select("label", F.array_intersect("words", F.array(*map(F.lit, known))).alias("words")).collect()
    x, pull = np.zeros((len(rows), len(known)), np.float32), np.zeros((len(known), len(known)))
    for values, row in zip(x, rows):
        values[[place[w] for w in row["words"]]] = 1
        for line in IDENTITIES:
            for name in set(line) & set(row["words"]):
                for other in set(line) - set(row["words"]):
                    pair = [place[name], place[other]]
                    pull[np.ix_(pair, pair)] += np.array([[1, -1], [-1, 1]]) / (len(line) - 1)
    w = fit_balanced(x, np.array([r["label"] for r in rows], float), pull)
    return ToxicityModel({k: float(v) for k, v in zip(known, w) if v}, float(w[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Column with the probability that a text is toxic; a NULL text is scored as an empty one."""
    ship_package()

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(scores, DoubleType())(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """A row for each document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted.

    NULL texts are scored as empty ones. Repeated rows and NULL ids each get their score.
    """
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, by a model fitted on their labels."""
    documents = load_table(spark, tables_dir, "documents")
    return score_toxicity(documents, fit_toxicity(documents, load_table(spark, tables_dir, "labels")))
