"""Whitening against NumPy's singular vectors and exact integer arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.llm.whitening import fit_whitening, fixed_point, identity_error, whiten


def frame(spark, x, parts=1):
    return spark.createDataFrame([(i, [int(v) for v in r]) for i, r in enumerate(x)], "id long, x array<long>").repartition(parts)


@pytest.mark.parametrize("spread", [1, 1e4])
def test_components_equal_numpy(spark, spread):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(500, 6)) * [spread, 30, 20, 10, 5, 3] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    x = np.floor(mixed * 100).astype(np.int64) + 1_000_000
    df = frame(spark, x, 5)
    fit = fit_whitening(df.select("x"), 4)
    _, lengths, axes = np.linalg.svd(x - x.mean(0), full_matrices=False)
    values = lengths**2 / len(x)
    assert np.allclose(fit.variances, values[:4], rtol=1e-9) and np.isclose(fit.total_variance, values.sum(), rtol=1e-12)
    assert np.allclose(np.abs(fit.components.T @ axes[:4].T), np.eye(4), atol=1e-7)
    assert identity_error(df.select("x"), fit) < 1e-9
    got = {r["key"]: r for r in whiten(df, fit).collect()}
    n, sums = len(x), x.sum(0)
    assert all(got[i]["deviation"] == sum((n * int(v) - int(s))**2 for v, s in zip(x[i], sums)) for i in range(n))
    assert np.allclose([got[i]["whitened"] for i in range(n)], (x - x.mean(0)) @ fit.components / np.sqrt(fit.variances), atol=1e-9)


def test_nearly_and_wholly_dependent_columns(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(0, 10**7, 400)
    b = a.copy()
    b[7] += 1
    x = np.column_stack([a, b, a, np.full(400, 5), -2 * a, rng.integers(0, 3, 400)])
    fit = fit_whitening(frame(spark, x).select("x"))
    assert len(fit.variances) == 3
    # b - a is one in a single row; what is left of it beside the other directions can be worked out by hand.
    y = np.column_stack([a, (b - a).astype(float), x[:, 5]]).astype(float)
    y -= y.mean(0)
    basis = np.array([[1, 1, 1, 0, -2, 0], [0, 1, 0, 0, 0, 0], [0, 0, 0, 0, 0, 1.0]])
    values = np.linalg.svd(np.linalg.qr(y)[1] @ basis, compute_uv=False)[:3]**2 / 400
    assert np.allclose(fit.variances, values, rtol=1e-4)
    assert identity_error(frame(spark, x).select("x"), fit) < 1e-4


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("-inf"), 1.0]), (6, [-0.01, 1.0])]
    df = spark.createDataFrame(rows, "id long, v array<float>").select("id", fixed_point(F.col("v")).alias("x"))
    assert {r["id"]: r["x"] for r in df.where("x IS NOT NULL").collect()} == {1: [1_000_032, 1_000_064], 6: [999_999, 1_000_064]}
    assert fit_whitening(df.where("id = 2 AND x IS NOT NULL").select("x")) is None
    same = frame(spark, np.full((30, 3), 9))
    fit = fit_whitening(same.select("x"))
    assert len(fit.variances) == 0 and identity_error(same.select("x"), fit) == 0
    assert {(r["deviation"], len(r["whitened"])) for r in whiten(same, fit).collect()} == {(0, 0)}
    # One row repeated a thousand times, and a sum of squares beyond a long.
    wide = frame(spark, [[0, 0]] * 1000 + [[10**12, 1]])
    assert [r["deviation"] for r in whiten(wide, fit_whitening(wide.select("x"))).where("key = 1000").collect()] == [None]
