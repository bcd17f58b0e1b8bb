"""Least squares and gradient descent against NumPy and hand-worked cases."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from table_checks import data_dir
from plinth.models.descent import (
    DivergenceError,
    LinearDescentModel,
    LinearDescentRegressor,
    regression_pipeline,
)
from plinth.operators import regression as R
from plinth.plans import regression_jobs as J
from plinth.sources.synthetic import PLANTED_WEIGHTS, linear_rows

FEATURES = ["x1", "x2", "x3"]


def _complete_train(scale="sf0.01"):
    t = pq.read_table(f"{data_dir(scale)}/regression_train.parquet").to_pandas()
    t = t[np.isfinite(t[["y", *FEATURES]]).all(axis=1)]
    return t[FEATURES].to_numpy(), t["y"].to_numpy()


def test_least_squares_matches_numpy(spark):
    x, y = _complete_train()
    norms = np.sqrt((x * x).sum(axis=0))
    w, *_ = np.linalg.lstsq(x / norms, y, rcond=None)
    rows = {r["feature"]: r for r in J.ols_fit_weights(spark, data_dir("sf0.01")).collect()}
    for j, c in enumerate(FEATURES):
        assert math.isclose(rows[c]["norm"], norms[j], rel_tol=1e-12)
        assert math.isclose(rows[c]["weight"], w[j], rel_tol=1e-8)
    r2 = J.ols_r_squared(spark, data_dir("sf0.01")).first()
    resid = y - (x / norms) @ w
    assert r2["n"] == len(y)
    assert math.isclose(r2["r2"], 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)


def test_training_norms_versus_batch_norms(spark):
    train = spark.createDataFrame([(3.0, 6.0), (4.0, 8.0)], "x double, y double")
    fit = R.solve_least_squares(train, ["x"], "y")
    assert fit.norms == (5.0,) and math.isclose(fit.weights[0], 10.0)
    test = spark.createDataFrame([(1, 3.0)], "row_id long, x double")
    assert math.isclose(R.predict_scaled(test, ["x"], fit.weights, fit.norms).first()["prediction"], 6.0)
    batch = R.column_norms(test, ["x"])
    assert math.isclose(R.predict_scaled(test, ["x"], fit.weights, [batch["x"]]).first()["prediction"], 10.0)


def test_centred_r_squared_can_be_negative(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    assert R.r_squared(df, "y", "p").first()["r2"] == -3.0
    same = spark.createDataFrame([(1.0, 3.0), (1.0, 2.0)], "y double, p double")
    assert R.r_squared(same, "y", "p").first()["r2"] is None


def test_zero_norm_and_dependent_features_fail(spark):
    zero = spark.createDataFrame([(0.0, 1.0, 1.0), (0.0, 2.0, 2.0)], "a double, b double, y double")
    with pytest.raises(R.RegressionInputError, match="zero"):
        R.solve_least_squares(zero, ["a", "b"], "y")
    twins = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 2.0, 3.0), (3.0, 3.0, 2.0)],
                                  "a double, b double, y double")
    with pytest.raises(R.RegressionInputError, match="dependent"):
        R.solve_least_squares(twins, ["a", "b"], "y")


def _numpy_descent(x, y, steps, intercept=True, tol=None):
    w, b = np.zeros(x.shape[1]), 0.0
    trace = []
    for k in range(1, steps + 1):
        e = y - x @ w - b
        g = (x * e[:, None]).mean(axis=0)
        gb = e.mean() if intercept else 0.0
        w, b = w + g, b + gb
        trace.append((w.copy(), b))
        if tol is not None and np.abs(g).sum() + abs(gb) < tol:
            break
    return trace


@pytest.mark.parametrize("solver", ["gram", "pass"])
def test_ten_step_trace_matches_per_row_descent(spark, solver):
    x, y = _complete_train()
    expected = _numpy_descent(x, y, 10)
    df = spark.read.parquet(f"{data_dir('sf0.01')}/regression_train.parquet")
    got = LinearDescentRegressor(inputCols=FEATURES, labelCol="y", solver=solver).trace(df, 10)
    assert len(got) == 10
    for (k, w, b), (ew, eb) in zip(got, expected):
        assert np.allclose(w, ew, rtol=1e-9) and math.isclose(b, eb, rel_tol=1e-9)


def test_fit_converges_to_least_squares_with_intercept(spark):
    x, y = _complete_train()
    coef, *_ = np.linalg.lstsq(np.c_[x, np.ones(len(y))], y, rcond=None)
    model = J.fit_descent(spark, data_dir("sf0.01"), True)
    trace = _numpy_descent(x, y, 1000, tol=1e-4)
    assert model.getOrDefault("numIterations") == len(trace)
    assert np.allclose(model.getWeights(), trace[-1][0], rtol=1e-7)
    assert np.allclose([*model.getWeights(), model.getBias()], coef, atol=0.05)


def test_no_intercept_updates_weights_only(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (0.0, 1.0, -1.0)], "x1 double, x2 double, y double")
    model = LinearDescentRegressor(inputCols=["x1", "x2"], labelCol="y", fitIntercept=False).fit(df)
    assert model.getBias() == 0.0
    assert np.allclose(model.getWeights(), [1.0, -1.0], atol=2e-4)
    assert [t for t, _ in model.terms()] == ["x1", "x2"]


def test_divergence_raises(spark):
    df = spark.createDataFrame([(10.0, 1.0), (20.0, 2.0)], "x double, y double")
    for solver in ("gram", "pass"):
        with pytest.raises(DivergenceError):
            LinearDescentRegressor(inputCols=["x"], labelCol="y", solver=solver).fit(df)


def test_saved_model_and_sql_function_score_identically(spark, scratch_dir):
    tables = data_dir("odd")
    model = J.fit_descent(spark, tables, True)
    test = spark.read.parquet(f"{tables}/regression_test.parquet")
    before = {r["row_id"]: r["prediction"] for r in model.transform(test).collect()}
    model.save(f"{scratch_dir}/model")
    loaded = LinearDescentModel.load(f"{scratch_dir}/model")
    assert loaded.getWeights() == model.getWeights() and loaded.getBias() == model.getBias()
    assert loaded.getInputCols() == FEATURES and loaded.getFitIntercept()
    after = {r["row_id"]: r["prediction"] for r in loaded.transform(test).collect()}
    assert after == before
    via_sql = {r["row_id"]: r["prediction"] for r in J.sql_scoring_function(spark, tables).collect()}
    assert via_sql == before
    nulls = test.where(F.col("x1").isNull() | F.col("x2").isNull() | F.col("x3").isNull())
    assert all(before[r["row_id"]] is None for r in nulls.collect())


def test_descent_recovers_planted_weights(spark):
    rows = linear_rows(spark, n=100_000, seed=7, partitions=4)
    again = linear_rows(spark, n=100_000, seed=7, partitions=4)
    assert rows.orderBy("row_id").limit(5).collect() == again.orderBy("row_id").limit(5).collect()
    model = LinearDescentRegressor(inputCols=["x1", "x2", "x3"], labelCol="y", stepSize=1.0,
                                   maxIter=1000, tol=1e-6).fit(rows)
    for got, want in zip(model.getWeights(), PLANTED_WEIGHTS):
        assert abs(got - want) < 0.1
    assert abs(model.getBias() - 2.5) < 0.1


def test_pipeline_with_assembler_matches_named_columns(spark, scratch_dir):
    train = spark.read.parquet(f"{data_dir('odd')}/regression_train.parquet")
    test = spark.read.parquet(f"{data_dir('odd')}/regression_test.parquet")
    named = LinearDescentRegressor(inputCols=FEATURES, labelCol="y").fit(train)
    fitted = regression_pipeline(FEATURES, "y").fit(train)
    model = fitted.stages[-1]
    assert model.usesVector()
    assert np.allclose(model.getWeights(), named.getWeights(), rtol=1e-12, atol=1e-12)
    assert math.isclose(model.getBias(), named.getBias(), rel_tol=1e-12)
    path = f"{scratch_dir}/pipeline"
    fitted.save(path)
    loaded = PipelineModel.load(path)
    want = {r["row_id"]: r["prediction"] for r in named.transform(test).collect()}
    for scorer in (fitted, loaded):
        got = {r["row_id"]: r["prediction"] for r in scorer.transform(test).collect()}
        assert got.keys() == want.keys()
        for k, v in want.items():
            assert (v is None and got[k] is None) or math.isclose(got[k], v, rel_tol=1e-12)
    assert any(v is None for v in want.values())
    model.register_sql_function(spark, "vector_descent_score")
    test.createOrReplaceTempView("vector_scoring_rows")
    via_sql = spark.sql("SELECT row_id, vector_descent_score(array(x1, x2, x3)) AS p "
                        "FROM vector_scoring_rows WHERE x1 IS NOT NULL AND x2 IS NOT NULL "
                        "AND x3 IS NOT NULL").collect()
    for r in via_sql:
        assert math.isclose(r["p"], want[r["row_id"]], rel_tol=1e-12)


def test_least_squares_of_500_features_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1200, 500))
    x[:, 1] = x[:, 0] + 1e-7 * x[:, 1]
    y = x @ rng.normal(size=500) + rng.normal(size=1200)
    names = [f"f{i}" for i in range(500)]
    lists = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "x array<double>, y double").repartition(7)
    fit = R.solve_least_squares(lists.select(*[F.col("x")[i].alias(c) for i, c in enumerate(names)], "y"), names, "y")
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    assert fit.n == 1200 and np.allclose(fit.raw_weights[2:], want[2:], rtol=1e-6, atol=1e-9)
    assert np.allclose(fit.raw_weights[:2], want[:2], rtol=1e-5)


def test_descent_on_5000_sparse_features(spark):
    rng = np.random.default_rng(4)
    width, rows = 5000, []
    x, y = np.zeros((600, width)), rng.normal(size=600)
    for i in range(600):
        at = np.sort(rng.choice(width, 12, replace=False))
        x[i, at] = rng.normal(size=12)
        rows.append((Vectors.sparse(width, at, x[i, at]), float(y[i])))
    # Left out of the fit: no vector, no label, a value that is not finite.
    odd = [(None, 1.0), (Vectors.sparse(width, [3], [1.0]), None), (Vectors.sparse(width, [3], [float("inf")]), 1.0)]
    schema = StructType([StructField("features", VectorUDT()), StructField("y", DoubleType())])
    df = spark.createDataFrame(rows + odd, schema).repartition(3)
    regressor = LinearDescentRegressor(labelCol="y", maxIter=3)
    for (_, w, b), (ew, eb) in zip(regressor.trace(df, 3), _numpy_descent(x, y, 3)):
        assert np.allclose(w, ew, rtol=1e-9, atol=1e-15) and math.isclose(b, eb, rel_tol=1e-9)
    model = regressor.fit(df)
    got = [r["prediction"] for r in model.transform(df.where("y IS NOT NULL")).collect()]
    want = x @ model.getWeights() + model.getBias()
    assert got.count(None) == 2 and np.allclose(sorted(v for v in got if v is not None), sorted(want))
