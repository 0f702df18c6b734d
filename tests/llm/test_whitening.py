"""Whitening against NumPy's eigenvectors, on small vectors made up for these tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from quarry.llm import whitening
from quarry.llm.bidiagonal import bidiagonalise, leading_directions, squared_singular_values

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def _matrices():
    draw = np.random.default_rng(5)
    turn = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    close_pairs = np.diag(np.abs(np.arange(-10.0, 11)) + 5) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    return {"random": draw.normal(size=(64, 64)), "one": np.array([[3.0]]), "equal values": np.eye(12), "zero": np.zeros((5, 5)),
            "graded": np.diag(10.0 ** -np.arange(30)), "low rank": draw.normal(size=(30, 3)) @ draw.normal(size=(3, 30)),
            "repeated": np.diag(np.r_[np.full(10, 3.0), np.linspace(1, 2, 30)]) @ turn,
            "nearly equal": np.diag(np.r_[3 + 1e-9 * np.arange(10), np.linspace(1, 2, 30)]) @ turn,
            "close pairs": np.linalg.cholesky(close_pairs).T}


@pytest.mark.parametrize("name", _matrices())
def test_singular_values_and_directions(name):
    matrix = _matrices()[name]
    a, b, _ = bidiagonalise(matrix)
    want = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(np.maximum(squared_singular_values(a, b), 0)), want, rtol=0, atol=1e-14 * want[0] * len(a))
    values, vectors = leading_directions(matrix, 6)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-13 * len(a) * want[0] ** 2)


def _check(got, rows, components):
    """Compare with eigenvectors of the covariance of the distinct vectors."""
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(fit), fit.sum(0)
    centred = ((fit * n - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == len(rows) * components
    signs = {}
    for r in got:
        away = np.array(x[r.vec_id], object) * n - sums
        k = r.component - 1
        want = float((away / n).astype(float) @ vectors[:, k] / np.sqrt(values[k]))
        if abs(want) > 1e-6:
            assert signs.setdefault(k, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(abs(want) - abs(r.whitened)) < 1e-8
        assert (r.n, r.deviation) == (n, int((away * away).sum()))
        assert abs(r.explained - values[k] / values.sum()) < 1e-9 and r.identity_error < 1e-9


@pytest.mark.parametrize("parts", [1, 7])
def test_whitened_vectors(spark, monkeypatch, parts):
    monkeypatch.setattr(whitening, "MERGED_TASKS", 3)
    draw = np.random.default_rng(8)
    vectors = (draw.normal(size=(120, 9)) * np.arange(1, 10)).astype(np.float32).tolist()
    rows = list(enumerate(vectors + vectors[:30]))
    odd = [(900, None), (901, [None] * 9), (902, [math.nan] * 9), (903, [math.inf] + [0.0] * 8), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + odd], SCHEMA).repartition(parts)
    _check(whitening.whiten(table).collect(), rows, 4)


def test_table_of_embeddings(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "embeddings.parquet"))
    _check(whitening.whiten(table).collect(), [(r.vec_id, r.embedding) for r in table.collect()], 4)


def test_equal_vectors_have_no_coordinates(spark):
    got = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (None, [1.0, 2.0], "", "")], SCHEMA)).collect()
    assert len(got) == 4 and {(r.n, r.deviation, r.whitened, r.explained) for r in got} == {(1, 0, None, None)}


def test_sums_beyond_64_bits_stay_exact(spark):
    rows = [(i, [float(i * 2 ** 40), float(-i)]) for i in range(5)]
    got = whitening.whiten(spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA)).collect()
    assert {r.vec_id: r.deviation for r in got if r.vec_id == 2} == {2: 0}
    assert {r.deviation for r in got if r.vec_id != 2} == {None} and all(abs(r.whitened) < 3 for r in got if r.component == 1)


def test_no_usable_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, None, "", ""), (2, [], "", "")], SCHEMA)).collect() == []
