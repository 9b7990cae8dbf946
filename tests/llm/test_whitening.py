"""Whitened embeddings, compared with a full eigendecomposition."""

import math

import numpy as np
import pytest

from strata.llm.spectrum import eigenvalues_above, leading_eigenpairs
from strata.llm.whitening import run_whiten_embeddings, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, steps string, key int"


def covariance(seed, d, n=200):
    x = np.random.default_rng(seed).standard_normal((n, d)) * np.arange(1, d + 1)
    return np.cov(x.T, bias=True).reshape(d, d)


@pytest.mark.parametrize("matrix", [covariance(1, 20), covariance(2, 3), np.eye(6), np.diag([5.0, 5, 5, 1, 0, 0]), np.diag([2.0, 2 - 1e-9, 1, 1]),
                                    np.array([[0.0, 1], [1, 0]]), np.zeros((3, 3)), np.zeros((0, 0)), np.ones((5, 5)), covariance(3, 8) * 1e-12])
def test_leading_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1] if len(matrix) else np.zeros(0)
    size = np.abs(want).max(initial=0)
    want = want[want > 1e-13 * size][:4]
    assert len(values) == len(want) and np.allclose(values, want, rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) <= 1e-13 * size


def test_counts_above_any_shift():
    matrix = covariance(4, 12)
    values = np.linalg.eigvalsh(matrix)
    for shift in [-1, 0, *((values[1:] + values[:-1]) / 2), 1e6]:
        assert eigenvalues_above(matrix, shift) == (values > shift).sum()


def test_whitened_rows(spark, tmp_path):
    r = np.random.default_rng(5)
    rows = [(i, (r.standard_normal(6) * [3, 2, 1.5, 1, 0.5, 0.1]).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(500)] + [(None, rows[8][1])]
    left_out = [(1, None), (2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (3, [math.nan] * 6), (4, [math.inf] * 6), (5, []), (6, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + left_out], SCHEMA)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = run_whiten_embeddings(spark, str(tmp_path)).toPandas()
    steps = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for _, v in rows])
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert n == 300 and set(got["n"]) == {300} and len(got) == 4 * len(rows)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    ids = [-1 if i is None else i for i, _ in rows]
    for k in range(4):
        part = got[got["component"] == k + 1].fillna({"vec_id": -1}).set_index("vec_id").loc[ids]
        z = (steps - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        assert min(np.abs(part["whitened"] - z).max(), np.abs(part["whitened"] + z).max()) < 1e-10
        assert (part["deviation"].to_numpy() == ((n * steps - sums) ** 2).sum(axis=1)).all()
        assert np.allclose(part["explained"], values[k] / values.sum())
    assert got["identity_error"].max() < 1e-9


def test_few_directions_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], "x", 1) for i in range(9)], SCHEMA)
    assert [len(r["whitened"]) for r in whiten_embeddings(flat).collect()] == [1] * 9
    assert [r["whitened"] for r in whiten_embeddings(flat.limit(1)).collect()] == [[]]
    assert whiten_embeddings(flat.limit(0)).collect() == []
    far = spark.createDataFrame([(i, [1e30 * i, 1.0], "x", 1) for i in range(3)], SCHEMA)
    assert len(whiten_embeddings(far).collect()) == 3
