"""Regression jobs over ``regression_train`` (label y, features x1..x3) and
``regression_test`` (rows to score; its y is a placeholder).

Training rows are those whose label and features are all non-NULL and
finite; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.linear import guarded_prediction
from plinth.functions.text import validation_flag
from plinth.models.descent import (
    LinearDescentModel,
    LinearDescentRegressor,
    model_terms_frame,
    predict_frame,
    regression_pipeline,
    trace_frame,
)
from plinth.operators import regression as R
from plinth.operators.moments import column_summary
from plinth.session import local_frame, new_work_dir, read_table

FEATURES = ["x1", "x2", "x3"]
LABEL = "y"
# The fixed model probed by the gradient and residual reports.
PROBE_WEIGHTS = (0.5, -0.5, 0.25)
PROBE_BIAS = 1.0
# An earlier model, from which descent is continued.
START_WEIGHTS = (1.5, 0.3, -0.7)
START_BIAS = 2.5


def _train(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "regression_train")


def _test(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "regression_test")


def _complete_train(spark, tables_dir) -> DataFrame:
    return R.complete_rows(_train(spark, tables_dir), [LABEL, *FEATURES])


def regression_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``column, n, mean, variance`` of y and each feature over non-NULL values."""
    return column_summary(_train(spark, tables_dir), [LABEL, *FEATURES])


def regression_column_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 norm of each feature over the complete training rows."""
    df = _complete_train(spark, tables_dir)
    wide = df.agg(*[F.sqrt(F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0))).alias(c)
                    for c in FEATURES])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("norm")) for c in FEATURES])
    return wide.select(F.inline(rows))


def regression_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of products of every pair of x1, x2, x3, y over the complete rows."""
    return R.gram_matrix(_complete_train(spark, tables_dir), [*FEATURES, LABEL])


def regression_scaled_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training rows with each feature divided by its L2 norm."""
    df = _complete_train(spark, tables_dir)
    norms = R.column_norms(df, FEATURES)
    scaled = R.scale_columns(df.select("row_id", LABEL, *FEATURES), norms,
                             {c: f"s{i}" for i, c in enumerate(FEATURES, start=1)})
    return scaled.select("row_id", LABEL, "s1", "s2", "s3")


def regression_mean_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared-error gradient terms at the probe weights."""
    return R.mean_gradient(_complete_train(spark, tables_dir), FEATURES, LABEL,
                           PROBE_WEIGHTS, PROBE_BIAS)


def regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted value and residual of the probe model for every training row."""
    return R.residuals(_train(spark, tables_dir), FEATURES, LABEL, PROBE_WEIGHTS, PROBE_BIAS)


def fit_least_squares(spark: SparkSession, tables_dir: str) -> R.LeastSquaresFit:
    return R.solve_least_squares(_complete_train(spark, tables_dir), FEATURES, LABEL)


def ols_fit_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, norm, weight``: least squares on L2-scaled columns, no intercept."""
    fit = fit_least_squares(spark, tables_dir)
    return local_frame(spark, list(zip(fit.features, fit.norms, fit.weights)),
                                 "feature string, norm double, weight double")


def ols_r_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, r2``: centred R-squared of that fit on its training rows."""
    fit = fit_least_squares(spark, tables_dir)
    scored = R.predict_scaled(_complete_train(spark, tables_dir), FEATURES, fit.weights, fit.norms)
    return R.r_squared(scored, LABEL, "prediction")


def ols_predict_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for every scoring row, scaled by the training norms."""
    fit = fit_least_squares(spark, tables_dir)
    return R.predict_scaled(_test(spark, tables_dir), FEATURES, fit.weights, fit.norms).select(
        "row_id", "prediction")


def ols_predict_batch_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions scaled by the scoring batch's own column norms instead of
    the training norms; each prediction then depends on the whole batch."""
    fit = fit_least_squares(spark, tables_dir)
    test = _test(spark, tables_dir)
    batch_norms = R.column_norms(R.complete_rows(test, FEATURES), FEATURES)
    R.require_nonzero(batch_norms)
    return R.predict_scaled(test, FEATURES, fit.weights, [batch_norms[c] for c in FEATURES]).select(
        "row_id", "prediction")


def _regressor(fit_intercept: bool = True, **kw) -> LinearDescentRegressor:
    return LinearDescentRegressor(inputCols=FEATURES, labelCol=LABEL, fitIntercept=fit_intercept,
                                  stepSize=1.0, maxIter=1000, tol=1e-4, **kw)


def fit_descent(spark: SparkSession, tables_dir: str, fit_intercept: bool = True) -> LinearDescentModel:
    return _regressor(fit_intercept).fit(_train(spark, tables_dir))


def gd_fit_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, value``: gradient-descent weights and intercept."""
    return model_terms_frame(spark, fit_descent(spark, tables_dir, True))


def gd_fit_no_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, value``: gradient-descent weights with the bias held at 0."""
    return model_terms_frame(spark, fit_descent(spark, tables_dir, False))


def gd_fit_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, start, value``: descent continued from an earlier model's weights."""
    model = _regressor(initialWeights=list(START_WEIGHTS), initialBias=START_BIAS).fit(_train(spark, tables_dir))
    rows = [(term, start, value) for (term, value), start in zip(model.terms(), [*START_WEIGHTS, START_BIAS])]
    return local_frame(spark, rows, "term string, start double, value double")


def gd_ten_step_trace(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """``step, term, value`` after each of the first ``steps`` updates."""
    trace = _regressor(True).trace(_train(spark, tables_dir), steps)
    return trace_frame(spark, FEATURES, trace)


def gd_predict_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every scoring row with the descent model, bias included."""
    model = fit_descent(spark, tables_dir, True)
    return predict_frame(model, _test(spark, tables_dir))


def gd_pipeline_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit vector assembly and descent as one pipeline on the training rows
    and score every scoring row with the fitted pipeline."""
    pipeline = regression_pipeline(FEATURES, LABEL, stepSize=1.0, maxIter=1000, tol=1e-4)
    fitted = pipeline.fit(_train(spark, tables_dir))
    return fitted.transform(_test(spark, tables_dir)).select("row_id", "prediction")


def sql_scoring_function(spark: SparkSession, tables_dir: str,
                         function_name: str = "descent_score") -> DataFrame:
    """Register the fitted model as a SQL function and score through SQL."""
    model = fit_descent(spark, tables_dir, True)
    model.register_sql_function(spark, function_name)
    view = f"scoring_rows_{function_name}"
    _test(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT row_id, {function_name}(x1, x2, x3) AS prediction FROM {view}")


def saved_model_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted model, load it in a new session and score the rows."""
    model = fit_descent(spark, tables_dir, True)
    path = new_work_dir(spark, "descent-model")
    model.save(path)
    other = spark.newSession()
    loaded = LinearDescentModel.read().session(other).load(path)
    return predict_frame(loaded, read_table(other, tables_dir, "regression_test"))


def regression_holdout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, n_train, n_holdout, rmse, r2``: least squares and descent,
    fitted on 80% of the complete training rows, compared on the rest.

    The side of a row depends on its row_id only.  r2 is NULL when all
    held-out labels are equal; both figures are NULL without held-out rows.
    """
    rows = _complete_train(spark, tables_dir).withColumn("_held_out", validation_flag(F.col("row_id").cast("string")))
    train = rows.where(~F.col("_held_out"))
    squares = R.solve_least_squares(train, FEATURES, LABEL)
    descent = _regressor().fit(train)
    models = {"least_squares": guarded_prediction(FEATURES, squares.raw_weights), "descent": descent.predictionColumn()}
    y = F.col(LABEL)
    wide = rows.where("_held_out").agg(
        F.count(F.lit(1)).alias("n"), (F.var_pop(y) * F.count(y)).alias("sst"), (F.min(y) < F.max(y)).alias("varies"),
        *[F.sum((y - p) * (y - p)).alias(name) for name, p in models.items()])
    return wide.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("model"), F.lit(squares.n).cast("bigint").alias("n_train"), F.col("n").alias("n_holdout"),
        F.when(F.col("n") > 0, F.sqrt(F.col(name) / F.col("n"))).alias("rmse"),
        F.when(F.col("varies"), 1 - F.col(name) / F.col("sst")).alias("r2")) for name in models])))


# Reference SQL (DuckDB dialect) for the reports that plain SQL can state.

_COMPLETE_TRAIN = """
WITH t AS (
    SELECT * FROM regression_train
    WHERE isfinite(y) AND isfinite(x1) AND isfinite(x2) AND isfinite(x3)
)
"""

COLUMN_SUMMARY_SQL = """
SELECT 'y' AS "column", count(y) AS n, avg(y) AS mean, var_pop(y) AS variance FROM regression_train
UNION ALL SELECT 'x1', count(x1), avg(x1), var_pop(x1) FROM regression_train
UNION ALL SELECT 'x2', count(x2), avg(x2), var_pop(x2) FROM regression_train
UNION ALL SELECT 'x3', count(x3), avg(x3), var_pop(x3) FROM regression_train"""

COLUMN_NORMS_SQL = _COMPLETE_TRAIN + """
SELECT 'x1' AS feature, sqrt(coalesce(sum(x1 * x1), 0)) AS norm FROM t
UNION ALL SELECT 'x2', sqrt(coalesce(sum(x2 * x2), 0)) FROM t
UNION ALL SELECT 'x3', sqrt(coalesce(sum(x3 * x3), 0)) FROM t"""

GRAM_MATRIX_SQL = _COMPLETE_TRAIN + """
SELECT a, b, value FROM (
    SELECT 'x1' AS a, 'x1' AS b, sum(x1 * x1) AS value FROM t
    UNION ALL SELECT 'x1', 'x2', sum(x1 * x2) FROM t
    UNION ALL SELECT 'x1', 'x3', sum(x1 * x3) FROM t
    UNION ALL SELECT 'x1', 'y', sum(x1 * y) FROM t
    UNION ALL SELECT 'x2', 'x2', sum(x2 * x2) FROM t
    UNION ALL SELECT 'x2', 'x3', sum(x2 * x3) FROM t
    UNION ALL SELECT 'x2', 'y', sum(x2 * y) FROM t
    UNION ALL SELECT 'x3', 'x3', sum(x3 * x3) FROM t
    UNION ALL SELECT 'x3', 'y', sum(x3 * y) FROM t
    UNION ALL SELECT 'y', 'y', sum(y * y) FROM t
)"""

SCALED_COLUMNS_SQL = _COMPLETE_TRAIN + """
, n AS (SELECT sqrt(sum(x1 * x1)) AS c1, sqrt(sum(x2 * x2)) AS c2, sqrt(sum(x3 * x3)) AS c3 FROM t)
SELECT row_id, y, x1 / c1 AS s1, x2 / c2 AS s2, x3 / c3 AS s3 FROM t, n"""

MEAN_GRADIENT_SQL = _COMPLETE_TRAIN + """
, e AS (SELECT x1, x2, x3, y - (1.0 + 0.5 * x1 - 0.5 * x2 + 0.25 * x3) AS e FROM t)
SELECT 'x1' AS term, avg(x1 * e) AS value FROM e
UNION ALL SELECT 'x2', avg(x2 * e) FROM e
UNION ALL SELECT 'x3', avg(x3 * e) FROM e
UNION ALL SELECT 'intercept', avg(e) FROM e"""

RESIDUALS_SQL = """
SELECT row_id, 1.0 + 0.5 * x1 - 0.5 * x2 + 0.25 * x3 AS fitted,
       y - (1.0 + 0.5 * x1 - 0.5 * x2 + 0.25 * x3) AS residual
FROM regression_train"""

# Least squares on norm-scaled columns: the scaled normal matrix M (unit
# diagonal) and right side r from one pass of sums, solved by Cramer's rule.
_OLS_WEIGHTS = _COMPLETE_TRAIN + """
, s AS (
    SELECT sum(x1 * x1) AS a11, sum(x1 * x2) AS a12, sum(x1 * x3) AS a13, sum(x2 * x2) AS a22,
           sum(x2 * x3) AS a23, sum(x3 * x3) AS a33,
           sum(x1 * y) AS b1, sum(x2 * y) AS b2, sum(x3 * y) AS b3
    FROM t
), c AS (
    SELECT *, sqrt(a11) AS c1, sqrt(a22) AS c2, sqrt(a33) AS c3 FROM s
), m AS (
    SELECT c1, c2, c3, a11 / (c1 * c1) AS m11, a12 / (c1 * c2) AS m12, a13 / (c1 * c3) AS m13,
           a22 / (c2 * c2) AS m22, a23 / (c2 * c3) AS m23, a33 / (c3 * c3) AS m33,
           b1 / c1 AS r1, b2 / c2 AS r2, b3 / c3 AS r3
    FROM c
), d AS (
    SELECT *, m11 * (m22 * m33 - m23 * m23) - m12 * (m12 * m33 - m23 * m13)
              + m13 * (m12 * m23 - m22 * m13) AS det
    FROM m
), w AS (
    SELECT c1, c2, c3,
           (r1 * (m22 * m33 - m23 * m23) - m12 * (r2 * m33 - m23 * r3)
            + m13 * (r2 * m23 - m22 * r3)) / det AS w1,
           (m11 * (r2 * m33 - m23 * r3) - r1 * (m12 * m33 - m23 * m13)
            + m13 * (m12 * r3 - r2 * m13)) / det AS w2,
           (m11 * (m22 * r3 - r2 * m23) - m12 * (m12 * r3 - r2 * m13)
            + r1 * (m12 * m23 - m22 * m13)) / det AS w3
    FROM d
)
"""

OLS_WEIGHTS_SQL = _OLS_WEIGHTS + """
SELECT 'x1' AS feature, c1 AS norm, w1 AS weight FROM w
UNION ALL SELECT 'x2', c2, w2 FROM w
UNION ALL SELECT 'x3', c3, w3 FROM w"""

OLS_R_SQUARED_SQL = _OLS_WEIGHTS + """
, p AS (SELECT y, w1 * x1 / c1 + w2 * x2 / c2 + w3 * x3 / c3 AS yhat FROM t, w),
e AS (SELECT count(*) AS n, sum((y - yhat) * (y - yhat)) AS sse, var_pop(y) * count(*) AS sst FROM p)
SELECT n, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM e"""

_TEST_FINITE = "isfinite(x1) AND isfinite(x2) AND isfinite(x3)"

OLS_PREDICT_TEST_SQL = _OLS_WEIGHTS + f"""
SELECT row_id, CASE WHEN {_TEST_FINITE} THEN w1 * x1 / c1 + w2 * x2 / c2 + w3 * x3 / c3 END
       AS prediction
FROM regression_test, w"""

OLS_PREDICT_BATCH_NORMS_SQL = _OLS_WEIGHTS + f"""
, dn AS (
    SELECT sqrt(sum(x1 * x1)) AS d1, sqrt(sum(x2 * x2)) AS d2, sqrt(sum(x3 * x3)) AS d3
    FROM regression_test WHERE {_TEST_FINITE}
)
SELECT row_id, CASE WHEN {_TEST_FINITE} THEN w1 * x1 / d1 + w2 * x2 / d2 + w3 * x3 / d3 END
       AS prediction
FROM regression_test, w, dn"""

OLS_PREDICTION_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY row_id) AS BIGINT) AS line_no, prediction
FROM ({OLS_PREDICT_TEST_SQL})"""

# Ten descent steps from zero with step 1, as a recursive query over the
# sums that the mean gradient needs.
TEN_STEP_TRACE_SQL = _COMPLETE_TRAIN + """
, s AS (
    SELECT count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(y) AS sy,
           sum(x1 * x1) AS p11, sum(x1 * x2) AS p12, sum(x1 * x3) AS p13, sum(x2 * x2) AS p22,
           sum(x2 * x3) AS p23, sum(x3 * x3) AS p33,
           sum(x1 * y) AS q1, sum(x2 * y) AS q2, sum(x3 * y) AS q3
    FROM t
), steps AS (
    WITH RECURSIVE g(k, w1, w2, w3, b) AS (
        SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
        UNION ALL
        SELECT k + 1,
               w1 + (q1 - (w1 * p11 + w2 * p12 + w3 * p13) - b * s1) / n,
               w2 + (q2 - (w1 * p12 + w2 * p22 + w3 * p23) - b * s2) / n,
               w3 + (q3 - (w1 * p13 + w2 * p23 + w3 * p33) - b * s3) / n,
               b + (sy - (w1 * s1 + w2 * s2 + w3 * s3) - b * n) / n
        FROM g, s WHERE k < 10
    )
    SELECT * FROM g WHERE k > 0
)
SELECT CAST(k AS INTEGER) AS step, 'x1' AS term, w1 AS value FROM steps
UNION ALL SELECT CAST(k AS INTEGER), 'x2', w2 FROM steps
UNION ALL SELECT CAST(k AS INTEGER), 'x3', w3 FROM steps
UNION ALL SELECT CAST(k AS INTEGER), 'intercept', b FROM steps"""


def _descent_sql(fit_intercept: bool) -> str:
    """Descent from zero with step 1 until the first update whose gradient
    has L1 norm below 1e-4, or 1,000 updates; the row of the last update."""
    gb = "(sy - (w1 * s1 + w2 * s2 + w3 * s3) - b * n) / n" if fit_intercept else "0.0"
    return _COMPLETE_TRAIN + f"""
, s AS (
    SELECT count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(y) AS sy,
           sum(x1 * x1) AS p11, sum(x1 * x2) AS p12, sum(x1 * x3) AS p13, sum(x2 * x2) AS p22,
           sum(x2 * x3) AS p23, sum(x3 * x3) AS p33,
           sum(x1 * y) AS q1, sum(x2 * y) AS q2, sum(x3 * y) AS q3
    FROM t
), fit AS (
    WITH RECURSIVE g(k, w1, w2, w3, b, l1) AS (
        SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, NULL::DOUBLE
        UNION ALL
        SELECT k + 1, w1 + g1, w2 + g2, w3 + g3, b + g0,
               abs(g1) + abs(g2) + abs(g3) + abs(g0)
        FROM (
            SELECT k, w1, w2, w3, b,
                   (q1 - (w1 * p11 + w2 * p12 + w3 * p13) - b * s1) / n AS g1,
                   (q2 - (w1 * p12 + w2 * p22 + w3 * p23) - b * s2) / n AS g2,
                   (q3 - (w1 * p13 + w2 * p23 + w3 * p33) - b * s3) / n AS g3,
                   {gb} AS g0
            FROM g, s
            WHERE k < 1000 AND (k = 0 OR l1 >= 1e-4)
        )
    )
    SELECT w1, w2, w3, b FROM g ORDER BY k DESC LIMIT 1
)
"""


GD_FIT_SQL = _descent_sql(True) + """
SELECT 'x1' AS term, w1 AS value FROM fit
UNION ALL SELECT 'x2', w2 FROM fit
UNION ALL SELECT 'x3', w3 FROM fit
UNION ALL SELECT 'intercept', b FROM fit"""

GD_FIT_NO_INTERCEPT_SQL = _descent_sql(False) + """
SELECT 'x1' AS term, w1 AS value FROM fit
UNION ALL SELECT 'x2', w2 FROM fit
UNION ALL SELECT 'x3', w3 FROM fit"""

GD_PREDICT_SQL = _descent_sql(True) + f"""
SELECT row_id, CASE WHEN {_TEST_FINITE} THEN b + x1 * w1 + x2 * w2 + x3 * w3 END AS prediction
FROM regression_test, fit"""


# The fits above on the rows that aren't held out, each in its own subquery.
_KEPT = """
WITH side AS (
    SELECT *, CAST(('0x' || substr(md5('0:' || row_id), 1, 8)) AS BIGINT) % 100 >= 80 AS held_out
    FROM main.regression_train
    WHERE isfinite(y) AND isfinite(x1) AND isfinite(x2) AND isfinite(x3)
), regression_train AS (SELECT * FROM side WHERE NOT held_out)
"""

HOLDOUT_COMPARISON_SQL = _KEPT + f"""
, models AS (
    SELECT 'least_squares' AS model, w1 / c1 AS w1, w2 / c2 AS w2, w3 / c3 AS w3, 0.0 AS b
    FROM ({_OLS_WEIGHTS} SELECT * FROM w)
    UNION ALL SELECT 'descent', w1, w2, w3, b FROM ({_descent_sql(True)} SELECT * FROM fit)
)
SELECT model, (SELECT count(*) FROM regression_train) AS n_train, count(y) AS n_holdout,
       sqrt(avg((y - b - w1 * x1 - w2 * x2 - w3 * x3) ** 2)) AS rmse,
       CASE WHEN min(y) < max(y)
            THEN 1 - avg((y - b - w1 * x1 - w2 * x2 - w3 * x3) ** 2) / var_pop(y) END AS r2
FROM models LEFT JOIN side ON held_out GROUP BY model"""
