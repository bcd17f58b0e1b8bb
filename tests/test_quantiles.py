"""Exact quantiles against a plain sort."""

import math

import numpy as np
import pytest

from table_checks import data_dir
from plinth.operators.quantiles import exact_quantiles
from plinth.plans import price_jobs

PERCENTS = (0, 1, 5, 25, 50, 75, 95, 99, 100)


def by_sorting(values):
    kept = sorted(v for v in values if v is not None and not math.isnan(v))
    return [kept[max(1, -(-p * len(kept) // 100)) - 1] if kept else None for p in PERCENTS]


@pytest.mark.parametrize("values", [
    [], [None, float("nan")], [3.5], [2.0, 1.0, 2.0, 2.0], [-0.0, 0.0, 5e-324, -5e-324],
    [float("inf"), float("-inf"), 1e308, -1e308, None, 7.0],
    [float(v) for v in np.random.default_rng(5).normal(size=3000) ** 5] + [1.25] * 1000])
def test_quantiles_equal_a_sort(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    assert exact_quantiles(df, PERCENTS) == by_sorting(values)


def test_price_feed_quantiles(spark):
    for scale in ("odd", "sf0.001"):
        prices = [r["price"] for r in price_jobs.price_lines_parse(spark, data_dir(scale)).collect()]
        got = price_jobs.price_quantiles(spark, data_dir(scale)).collect()
        assert [(r["percent"], r["price"]) for r in got] == list(zip(PERCENTS, by_sorting(prices)))
