"""Count, mean and population variance, as mergeable partial moments or as
numerically stable aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partial_moments(df: DataFrame, value: str, shard: Column | str | None = None,
                    shard_name: str = "shard") -> DataFrame:
    """Per shard: ``n`` (non-NULL values), ``total`` = sum x, ``total_sq`` = sum x^2.

    Rows whose value is NULL still make their shard appear, with n = 0 and
    zero totals, so every shard key present in the input gets a row.
    """
    x = F.col(value)
    aggs = [
        F.count(x).alias("n"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(x * x), F.lit(0.0)).alias("total_sq"),
    ]
    if shard is None:
        return df.agg(*aggs)
    s = F.col(shard) if isinstance(shard, str) else shard
    return df.groupBy(s.alias(shard_name)).agg(*aggs)


def merge_moments(partials: DataFrame) -> DataFrame:
    """Merge partial moments into ``n, mean, variance`` (population).

    variance = (sum x^2 - (sum x)^2 / n) / n, from power sums, so it loses
    precision when values share a large offset; see :func:`mean_variance`
    for the stable form.  NULL mean and variance when n is 0.
    """
    t = partials.agg(F.sum("n").cast("bigint").alias("n"),
                     F.sum("total").alias("total"), F.sum("total_sq").alias("total_sq"))
    n = F.col("n")
    return t.select(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.when(n > 0, F.col("total") / n).alias("mean"),
        F.when(n > 0, (F.col("total_sq") - F.col("total") * F.col("total") / n) / n).alias("variance"),
    )


def mean_variance(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """``mean`` and population ``variance`` with Spark's streaming-update
    moment aggregates, which do not cancel on a large common offset."""
    x = F.col(value)
    aggs = [F.avg(x).alias("mean"), F.var_pop(x).alias("variance")]
    return df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column, n, mean, variance`` over non-NULL values,
    all columns in a single pass."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.var_pop(c).alias(f"{c}__var")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").cast("bigint").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__var").alias("variance"))
        for c in cols
    ])
    return wide.select(F.inline(rows))
