"""Whitening against numpy's own eigenvalues."""

import numpy as np
import pytest

from indicata.llm.embedding_whitening import Spectrum, whiten


@pytest.mark.parametrize("kind", ["random", "repeated", "zero", "single"])
def test_leading_eigenpairs(kind):
    draw = np.random.default_rng(3)
    rows = {"random": draw.normal(size=(50, 30)) * np.exp(draw.normal(size=30)), "repeated": np.eye(12) * 3,
            "zero": np.zeros((4, 9)), "single": np.ones((1, 1))}[kind]
    matrix = rows.T @ rows
    spectrum = Spectrum(matrix)
    values, vectors = spectrum.leading(8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=4 * spectrum.error)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values))) and np.allclose(matrix @ vectors, vectors * values)


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    good = (draw.normal(size=(200, 12)) * np.arange(1, 13)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(7, good[7].tolist()), (None, good[8].tolist())]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, size int").repartition(3)
    x = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    got = whiten(frame).toPandas()
    assert len(got) == 8 * n and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    assert sorted(got["deviation"][::8]) == sorted(((n * x - sums) ** 2).sum(1))
    assert np.allclose(np.sort(np.abs(got["whitened"].to_numpy().reshape(-1, 8)), 0), np.sort(np.abs(centred @ axes / np.sqrt(values)), 0))
    assert np.allclose(got["explained"][:8], values / np.trace(centred.T @ centred / n))


def test_vectors_without_variance_and_of_other_lengths(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 2.0]), (3, [1.0, 1.0, 1.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component, r.n, r.whitened and abs(round(r.whitened, 9)), r.explained) for r in got] == [
        (1, 1, 2, 1.0, 1.0), (1, 2, 2, None, 0.0), (2, 1, 2, 1.0, 1.0), (2, 2, 2, None, 0.0),
        (3, 1, 1, None, 0.0), (3, 2, 1, None, 0.0), (3, 3, 1, None, 0.0)]
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
