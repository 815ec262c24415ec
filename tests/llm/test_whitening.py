"""Whitening against numpy's own eigenvectors."""

from math import nan

import numpy as np
import pytest

from cosmoseg.llm import whitening
from tests.conftest import data_dir


def expected(vectors):
    x = np.floor(64 * np.array(vectors, float)) + 1_000_000
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, components = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    return x, fit, mean, values[::-1], components[:, ::-1]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_embeddings_equal_eigenvectors_of_the_covariance(spark, folder):
    rows = [r for r in spark.read.parquet(data_dir(folder) + "/embeddings.parquet").collect()
            if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    x, fit, mean, values, components = expected([r.embedding for r in rows])
    got = {}
    for r in whitening.whitened_embeddings(spark, data_dir(folder)).collect():
        assert r.identity_error < 1e-9 and r.n == len(fit)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        got.setdefault((r.vec_id, r.component), []).append((r.whitened, r.deviation))
    assert len(got) == 16 * len({r.vec_id for r in rows})
    sums = fit.sum(axis=0)
    signs = {}
    for row, steps in zip(rows, x):
        deviation = sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(steps, sums))
        for k in range(16):
            want = (steps - mean) @ components[:, k] / np.sqrt(values[k])
            near = min(got[row.vec_id, k + 1], key=lambda g: abs(abs(g[0]) - abs(want)))
            assert near == (pytest.approx(near[0]), deviation)
            assert abs(near[0]) == pytest.approx(abs(want), rel=1e-6, abs=1e-8)
            if abs(want) > 1e-3:
                assert signs.setdefault(k, near[0] * want > 0) == (near[0] * want > 0)


def test_factor_and_rotations_of_a_singular_matrix():
    data = np.random.default_rng(4).normal(size=(40, 5)) * [1e4, 1, 1e-3, 5, 5]
    data = np.hstack([data, data[:, :2].sum(axis=1, keepdims=True), np.ones((40, 1))])
    data -= data.mean(axis=0)
    matrix = data.T @ data
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (7, 5)
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-6)
    values, vectors = whitening.one_sided_jacobi(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-8, atol=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]), (5, [float("inf"), 0.0]),
            (6, [3.0]), (7, [2.0, 2.0]), (8, [2.0, 2.0]), (9, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    points = whitening.fixed_point(vectors)
    assert sorted(r.vec_id for r in points.collect()) == [1, 7, 8]
    model = whitening.fit(points)
    assert model.n == 2 and model.variances == pytest.approx([32 * 32])
    got = {r.vec_id: r.whitened for r in whitening.whiten(points, model).collect()}
    assert got[7] == got[8] == pytest.approx([-got[1][0]]) and abs(got[1][0]) == pytest.approx(1)
    same = whitening.fixed_point(vectors.filter("vec_id > 6 and vec_id < 9"))
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
    none = whitening.fixed_point(vectors.limit(0))
    assert whitening.whiten(none, whitening.fit(none)).collect() == []
    huge = whitening.fixed_point(spark.createDataFrame([(1, [1e300]), (2, [0.0])], vectors.schema))
    assert whitening.fit(huge).error < 1e-9
