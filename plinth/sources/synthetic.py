"""Seeded synthetic regression rows for checking that a fit recovers known weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Planted model of the descent example: y = 1.5 x1 + 0.3 x2 - 0.7 x3 + 5 u,
# with x and u uniform on [0, 1), so the best intercept is 5 * 0.5 = 2.5.
PLANTED_WEIGHTS = (1.5, 0.3, -0.7)
PLANTED_NOISE = 5.0


def linear_rows(spark: SparkSession, n: int = 100_000, weights: Sequence[float] = PLANTED_WEIGHTS,
                noise: float = PLANTED_NOISE, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``row_id, x1..xd, y`` with uniform features and y = x.w + noise * u.

    Every column draws from its own seed and the partition count is fixed,
    so the same arguments give the same rows on any cluster.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    base = spark.range(0, n, 1, parts).withColumnRenamed("id", "row_id")
    xs = [F.rand(seed * 1000 + j + 1).alias(f"x{j + 1}") for j in range(len(weights))]
    df = base.select("row_id", *xs, F.rand(seed * 1000).alias("_u"))
    y = F.lit(0.0)
    for j, w in enumerate(weights):
        y = y + F.lit(float(w)) * F.col(f"x{j + 1}")
    return df.select("row_id", *[f"x{j + 1}" for j in range(len(weights))],
                     (y + F.lit(float(noise)) * F.col("_u")).alias("y"))
