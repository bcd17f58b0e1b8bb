"""Price parsing and moments: hand-worked cases and NumPy comparisons."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from plinth.operators.moments import column_summary, mean_variance, merge_moments, partial_moments
from plinth.plans import price_jobs
from plinth.sources.price_feed import parse_price_lines, with_price


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")


def test_unparsable_lines_are_skipped(spark):
    parsed = with_price(_lines(spark, ["price", "10", " 20 ", "", "3e1", "1d"]))
    row = merge_moments(partial_moments(parsed, "price", shard=F.col("line_id") % 2)).first()
    assert row["n"] == 3 and row["mean"] == 20.0
    assert math.isclose(row["variance"], 200 / 3, rel_tol=1e-12)


def test_stable_variance_on_large_offset(spark):
    df = spark.createDataFrame([(1e9,), (1e9 + 1,), (1e9 + 2,)], "x double")
    assert math.isclose(mean_variance(df, "x").first()["variance"], 2 / 3, rel_tol=1e-9)


def test_no_rows_gives_nulls(spark):
    parsed = with_price(_lines(spark, ["price", "n/a"]))
    row = merge_moments(partial_moments(parsed, "price", shard=F.col("line_id"))).first()
    assert (row["n"], row["mean"], row["variance"]) == (0, None, None)
    assert tuple(mean_variance(parse_price_lines(_lines(spark, ["x"])), "price").first()) == (None, None)


def _python_prices(scale):
    out = []
    for s in pq.read_table(f"{data_dir(scale)}/price_lines.parquet").column("line").to_pylist():
        try:
            out.append(float(s))
        except ValueError:
            pass
    return np.array(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_jobs_match_numpy(spark, scale):
    x = _python_prices(scale)
    job = price_jobs.price_moments_job(spark, data_dir(scale)).first()
    assert job["n"] == len(x)
    assert math.isclose(job["mean"], x.mean(), rel_tol=1e-9)
    assert math.isclose(job["variance"], x.var(), rel_tol=1e-6)
    stable = price_jobs.price_mean_variance(spark, data_dir(scale)).first()
    assert math.isclose(stable["mean"], x.mean(), rel_tol=1e-9)
    assert math.isclose(stable["variance"], x.var(), rel_tol=1e-9)


def test_merge_does_not_depend_on_sharding(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/price_lines.parquet")
    parsed = with_price(lines)
    results = [merge_moments(partial_moments(parsed, "price", shard=s)).first()
               for s in (F.col("line_id") % 8, F.col("line_id") % 3, F.lit(0), F.col("line_id"))]
    for r in results[1:]:
        assert r["n"] == results[0]["n"]
        assert math.isclose(r["mean"], results[0]["mean"], rel_tol=1e-12)
        assert math.isclose(r["variance"], results[0]["variance"], rel_tol=1e-9)


def test_moments_by_day_sum_to_total(spark):
    days = price_jobs.price_moments_by_day(spark, data_dir("odd")).collect()
    total = price_jobs.price_moments_job(spark, data_dir("odd")).first()
    assert sum(r["n"] for r in days) == total["n"]
    assert math.isclose(sum(r["total"] for r in days), total["mean"] * total["n"], rel_tol=1e-9)
    lines = pq.read_table(f"{data_dir('odd')}/price_lines.parquet").to_pandas()
    expected_days = set(lines["received_at"].dt.tz_convert("UTC").dt.date.dropna()) | (
        {None} if lines["received_at"].isna().any() else set())
    assert {r["day"] for r in days} == expected_days


def test_column_summary_propagates_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), None), (3.0, 4.0)], "a double, b double")
    rows = {r["column"]: r for r in column_summary(df, ["a", "b"]).collect()}
    assert rows["a"]["n"] == 3 and math.isnan(rows["a"]["mean"])
    assert rows["b"]["n"] == 2 and rows["b"]["mean"] == 3.0 and rows["b"]["variance"] == 1.0


def test_moments_of_text_files_match_python(spark, scratch_dir):
    """Several headerless files, each read in several splits."""
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    values = []
    rnd = np.random.default_rng(3)
    # Made-up feed lines for the test, with junk among the numbers.
    junk = ["price", "", "n/a", "12,50", "$19.99", "1.2.3", "0x1A", "1e"]
    for f in range(3):
        lines = []
        for i in range(4000):
            if i % 97 == 0:
                lines.append(junk[i % len(junk)])
            else:
                v = float(rnd.lognormal(4.6, 0.5))
                values.append(v)
                lines.append(f" {v!r} " if i % 5 == 0 else repr(v))
        with open(os.path.join(folder, f"feed-{f}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        r = price_jobs.price_moments_of_text(spark, folder).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    arr = np.array(values)
    assert r["n"] == len(values)
    assert math.isclose(r["mean"], arr.mean(), rel_tol=1e-12)
    assert math.isclose(r["variance"], arr.var(), rel_tol=1e-9)
