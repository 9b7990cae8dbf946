"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, at most. Scores cover all documents.
MOST_LABELLED = 20_000
#: One document in so many is held out: its label is never learned from.
HELD_OUT = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is held out, by a checksum of its id; a NULL id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0, F.lit(True))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """doc_id, text and label (0 or 1) of labelled documents that aren't held out.

    Where there are more than `most` labels, those with the smallest hashed ids are taken, so the
    choice doesn't depend on the order of rows.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label").limit(most)
    )
    # At most `most` pairs of numbers.
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
