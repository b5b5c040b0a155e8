"""Whitening against a plain eigendecomposition of the covariance."""

import numpy as np

from complaintlake.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, whitened string")


def _whitened(frame, fitted):
    rows = frame.select("vec_id", whitening.whitened(fitted, "embedding").alias("whitened"))
    return rows, {r["vec_id"]: r["whitened"] for r in rows.collect()}


def test_components_far_from_the_origin(spark):
    random = np.random.default_rng(4)
    vectors = 1e5 + random.normal(size=(700, 6)) @ np.diag([50, 20, 9, 3, 1, 0.01]) @ random.normal(size=(6, 6))
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    frame = _frame(spark, vectors.tolist() + odd)
    fitted = whitening.fit_whitening(frame)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert fitted.count == 700
    np.testing.assert_allclose(fitted.variances, values[::-1], rtol=1e-6)
    np.testing.assert_allclose(np.abs((fitted.components * axes.T[::-1]).sum(axis=1)), 1, atol=1e-9)
    np.testing.assert_allclose(fitted.explained().sum(), 1)
    rows, found = _whitened(frame, fitted)
    expected = (vectors - vectors.mean(axis=0)) @ fitted.components.T / np.sqrt(fitted.variances)
    np.testing.assert_allclose([found[i] for i in range(700)], expected, atol=1e-5)
    assert [found[700], found[701], found[704], found[705]] == [None] * 4
    assert whitening.identity_error(rows.where("vec_id < 700")) < 1e-6


def test_vectors_in_a_smaller_space(spark):
    flat = np.random.default_rng(1).normal(size=(200, 2)) @ np.array([[1.0, 2, 0, 1], [0, 1, 0, 3]])
    frame = _frame(spark, flat.tolist())
    fitted = whitening.fit_whitening(frame)
    _, found = _whitened(frame, fitted)
    values = np.array([found[i] for i in range(200)])
    np.testing.assert_allclose(np.cov(values.T, bias=True), np.diag([1, 1, 0, 0]), atol=1e-9)
    same = _frame(spark, [[1.5, 2.5]] * 3)
    fitted = whitening.fit_whitening(same)
    assert fitted.explained().tolist() == [0, 0] and _whitened(same, fitted)[1] == {i: [0, 0] for i in range(3)}


def test_no_vectors(spark):
    empty = _frame(spark, [[1.0]]).limit(0)
    fitted = whitening.fit_whitening(empty)
    rows, found = _whitened(empty, fitted)
    assert fitted.count == 0 and found == {} and whitening.identity_error(rows) == 0
