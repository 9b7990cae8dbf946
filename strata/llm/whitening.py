"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Entries are first rounded down to whole steps, so that sums over any number of vectors are exact and
every run gives the same model. Each distinct vector counts once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spectrum import leading_eigenpairs
from strata.session import fresh_dir, ship_package
from strata.tables import load_table

#: Steps in a unit.
STEPS = 256


@dataclass(frozen=True)
class Whitening:
    """n distinct vectors, their sum in each dimension, the variances of the leading components, these
    as unit vectors, the variance in all dimensions, and how far whitened vectors are from white."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_steps(vector: Column) -> Column:
    """Entries in whole steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(STEPS))))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, width: int, values) -> np.ndarray:
    """Sum over all vectors of what `values` makes of a matrix of them, `width` numbers.

    Every task sums up its own vectors first and gives one row for each number.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for b in batches:
            for at in range(0, len(b), 4096):
                total += values(_matrix(b["steps"].slice(at, 4096)).astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["cell", "amount"])

    out = np.zeros(width)
    for cell, amount in vectors.mapInArrow(partial, "cell bigint, amount double").groupBy("cell").agg(F.sum("amount")).collect():
        out[cell] = amount
    return out


def fit_whitening(vectors: DataFrame, vector: str, components: int = 4) -> Whitening | None:
    """The whitening of a column of vectors; None where none is usable.

    Vectors with a NULL or non-finite entry don't count, nor do those of another length than most
    have. There are fewer components where the vectors vary in fewer directions. Sums are exact as
    long as they stay under 2**53 steps (squared ones for the variances); beyond that they are rounded.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = vectors.where(usable(F.col(vector)))
    # Distinct vectors are written once, as the sums take several passes.
    path = f"{fresh_dir(spark, 'whitening')}/distinct"
    good.select(in_steps(F.col(vector)).alias("steps")).distinct().write.parquet(path)
    distinct = spark.read.schema("steps array<bigint>").parquet(path)
    lengths = distinct.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    d, n = lengths
    distinct = distinct.where(F.size("steps") == d)
    sums = _summed(distinct, d, lambda x: x.sum(axis=0))
    # Whole steps near the mean are taken off before anything is multiplied; what is left of the mean
    # is under one step.
    near = np.floor(sums / n)
    rest = sums / n - near

    def products(x: np.ndarray) -> np.ndarray:
        x = x - near
        return (x.T @ x).ravel()

    covariance = _summed(distinct, d * d, products).reshape(d, d) / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    variances, directions = leading_eigenpairs(covariance, components)
    k = len(variances)
    model = Whitening(n, sums, variances, directions, float(np.trace(covariance)), 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        z = whiten(x, model)
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    found = _summed(distinct, k + k * k, whitened_products) / n
    error = found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)
    return Whitening(n, sums, variances, directions, model.total_variance, float(np.abs(error).max(initial=0.0)))


def whiten(steps: np.ndarray, model: Whitening) -> np.ndarray:
    """Vectors (rows, in steps) on the model's components, with unit variance."""
    return (steps - model.sums / model.n) @ (model.components / np.sqrt(model.variances)[:, None]).T


def _deviations(steps: np.ndarray, model: Whitening) -> pa.Array:
    """Sum over dimensions of the squared distance from the sums of n such vectors; NULL beyond 64 bits."""
    apart = steps * np.int64(model.n) - model.sums.astype(np.int64)
    fits = ((steps * float(model.n) - model.sums) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
    return pa.array((apart * apart).sum(axis=1), mask=~fits)


def whiten_embeddings(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """The key of each vector with `deviation` (n * steps - sums, squared and summed up, exact) and
    `whitened`, an array with a number for each component; the model's figures stand beside them.

    Rows that the fit leaves out are left out here too; repeated rows and NULL keys are all given. An
    empty table gives none.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    model = fit_whitening(vectors, vector, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = (model.variances / model.total_variance).tolist() if len(model.variances) else []

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            steps = _matrix(b["steps"])
            z = whiten(steps, model)
            offsets = pa.array(np.arange(len(b) + 1) * z.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b["key"], pa.array(np.full(len(b), model.n)), _deviations(steps, model), pa.ListArray.from_arrays(offsets, pa.array(z.ravel())),
                 pa.array([explained] * len(b), pa.list_(pa.float64())), pa.array(np.full(len(b), model.identity_error))],
                [key, "n", "deviation", "whitened", "explained", "identity_error"],
            )

    good = vectors.where(usable(F.col(vector)) & (F.size(vector) == len(model.sums)))
    return good.select(F.col(key).alias("key"), in_steps(F.col(vector)).alias("steps")).mapInArrow(whitened, schema)


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each usable embedding and component."""
    found = whiten_embeddings(load_table(spark, tables_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    rows = found.select("vec_id", "n", "deviation", "identity_error", each)
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
