"""Jobs that write tables as delimited text and read them back, and the
least-squares job that writes its predictions as a text file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from plinth.operators import regression as R
from plinth.plans.regression_jobs import FEATURES, LABEL, fit_least_squares
from plinth.session import new_work_dir, read_table
from plinth.sources.delimited import (
    COMMENT_SCHEMA,
    read_numeric_csv,
    read_quoted_csv,
    read_regression_csv,
    read_value_lines,
    write_numeric_csv,
    write_quoted_csv,
    write_value_lines,
)

log = logging.getLogger(__name__)


def regression_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write training rows (ordered by row_id) as ';'-separated text with the
    header 'y;x1;x2;x3', then read them back as doubles."""
    path = new_work_dir(spark, "regression-csv")
    cols = [LABEL, *FEATURES]
    write_numeric_csv(read_table(spark, tables_dir, "regression_train"), path, cols, order_by="row_id")
    return read_numeric_csv(spark, path, cols)


def comments_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write comments as quoted multi-line CSV with a header and read them back."""
    path = new_work_dir(spark, "comments-csv")
    write_quoted_csv(read_table(spark, tables_dir, "comments"), path)
    return read_quoted_csv(spark, path, COMMENT_SCHEMA)


def _ols_predictions(spark: SparkSession, tables_dir: str):
    fit = fit_least_squares(spark, tables_dir)
    test = read_table(spark, tables_dir, "regression_test")
    return fit, R.predict_scaled(test, FEATURES, fit.weights, fit.norms).select("row_id", "prediction")


def predictions_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write least-squares predictions one per line in row_id order and read
    the files back as ``line_no, prediction``."""
    _, preds = _ols_predictions(spark, tables_dir)
    path = new_work_dir(spark, "predictions")
    write_value_lines(preds, path, "prediction", order_by="row_id")
    return read_value_lines(spark, path)


def ols_fit_predict_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole least-squares job: fit on norm-scaled training features, report
    the training R-squared, write a prediction per scoring row (one per
    line, row_id order) and return ``row_id, prediction``."""
    fit, preds = _ols_predictions(spark, tables_dir)
    train = R.complete_rows(read_table(spark, tables_dir, "regression_train"), [LABEL, *FEATURES])
    r2 = R.r_squared(R.predict_scaled(train, FEATURES, fit.weights, fit.norms), LABEL, "prediction").first()
    log.warning("least squares on %d training rows: R-squared %s", r2["n"], r2["r2"])
    path = output_path or new_work_dir(spark, "ols-predictions")
    write_value_lines(preds, path, "prediction", order_by="row_id")
    return preds


def ols_files(spark: SparkSession, train_path: str, test_path: str, output_path: str) -> DataFrame:
    """Least squares straight from text files to a prediction file.

    Both inputs are ``;``-separated with one header line, the label first and
    then any number of features; header names don't matter.  Training lines
    with an empty or non-finite field are left out.  The training R-squared
    is logged.  ``output_path`` gets one line per test line, in the same
    order, empty where a feature is missing or not finite; it is returned as
    ``line_no, prediction``.
    """
    lines, features = read_regression_csv(spark, train_path)
    train = R.complete_rows(lines, ["label", *features])
    fit = R.solve_least_squares(train, features, "label")
    r2 = R.r_squared(R.predict_scaled(train, features, fit.weights, fit.norms), "label", "prediction").first()
    log.warning("least squares on %d training lines: R-squared %s", r2["n"], r2["r2"])
    test, test_features = read_regression_csv(spark, test_path)
    if test_features != features:
        raise R.RegressionInputError(f"{len(features)} training features but {len(test_features)} in the test file")
    preds = R.predict_scaled(test, features, fit.weights, fit.norms)
    write_value_lines(preds, output_path, "prediction", order_by=["file", "block", "seq"])
    return read_value_lines(spark, output_path)


# Reference SQL (DuckDB dialect): a lossless round trip returns its input.
REGRESSION_ROUNDTRIP_SQL = "SELECT y, x1, x2, x3 FROM regression_train"

COMMENTS_ROUNDTRIP_SQL = """
SELECT comment_id, comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate
FROM comments"""
