"""Whitened vectors against a plain eigenvalue decomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfold.llm import whitening

SCHEMA = "vec_id long, vector array<bigint>, line string, gram string, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x", "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def check(spark, vectors: np.ndarray, rank: int):
    """Components, variances, whitened coordinates and deviations of ``vectors``, the copies among them not counting for the fit."""
    rows = frame(spark, [*vectors.tolist(), vectors[0].tolist(), None, [], [1]])
    fitted = whitening.fit_whitening(rows)
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, components = values[::-1][: len(fitted.variances)], components.T[::-1][: len(fitted.variances)]
    assert (fitted.count, fitted.sums.tolist(), len(fitted.components)) == (len(distinct), distinct.sum(axis=0).tolist(), min(16, rank))
    np.testing.assert_allclose(fitted.variances, values, rtol=1e-9)
    np.testing.assert_allclose(fitted.explained, values / np.trace(centred.T @ centred / len(distinct)), rtol=1e-9)
    np.testing.assert_allclose(np.abs((fitted.components * components).sum(axis=1)), 1, atol=1e-9)
    assert fitted.error < 1e-9
    found = whitening.whiten_vectors(rows, fitted).collect()
    assert sorted(r.vec_id for r in found) == list(range(len(vectors) + 1))
    for r in found:
        vector = vectors[r.vec_id % len(vectors)]
        expected = (vector - distinct.mean(axis=0)) @ fitted.components.T / np.sqrt(fitted.variances)
        np.testing.assert_allclose(r.whitened, expected, atol=1e-6)
        assert int(r.deviation) == sum((len(distinct) * x - s) ** 2 for x, s in zip(vector.tolist(), distinct.sum(axis=0).tolist()))


def test_components_far_from_zero(spark):
    rng = np.random.default_rng(1)
    scales = np.geomspace(300, 2, 20)
    vectors = np.floor(rng.normal(size=(400, 20)) * scales @ np.linalg.qr(rng.normal(size=(20, 20)))[0]).astype(np.int64) + 1_000_000
    vectors[50:90] = vectors[3]
    check(spark, vectors, 20)


def test_entries_that_depend_on_each_other(spark):
    """Equal, constant and summed entries add no component."""
    base = np.random.default_rng(2).integers(-50, 50, (60, 4)) + 1000
    check(spark, np.concatenate([base, base[:, :2], base.sum(axis=1, keepdims=True), np.full((60, 1), 7)], axis=1), 4)


def test_variances_far_apart(spark):
    base = np.random.default_rng(3).integers(-9, 9, (500, 3)) * np.array([10**8, 10**4, 1])
    check(spark, base, 3)


@pytest.mark.parametrize("vectors", [[], [None, []], [[5, 6]], [[5, 6], [5, 6]]])
def test_without_variation_there_are_no_components(spark, vectors):
    assert whitening.whitening_report(frame(spark, vectors)).count() == 0


def test_quantised_embeddings(spark):
    odd = [[0.5, -0.51], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [1e300, 1.0], None, []]
    rows = spark.createDataFrame([(e,) for e in odd], "e array<double>").select(whitening.quantised(F.col("e"), 64).alias("v"))
    assert [r.v for r in rows.collect()] == [[32, -33], None, None, None, None, None, []]
