"""Count, mean and population variance of a price feed, kept up to date as
lines arrive (late lines simply join the running totals)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources.price_feed import with_price
from plinth.streaming.common import BatchFolderSink, file_stream, latest_rows, run_to_end, start

TOTALS = ["n", "total", "total_sq"]


def running_totals(stream: DataFrame, line_col: str = "line") -> DataFrame:
    """Streaming global aggregate of n, sum and sum of squares of parsed prices."""
    parsed = with_price(stream.select(line_col), line_col)
    x = F.col("price")
    return parsed.agg(F.count(x).alias("n"), F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
                      F.coalesce(F.sum(x * x), F.lit(0.0)).alias("total_sq"))


def run_price_moments(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    totals = running_totals(file_stream(spark, source, schema, max_files_per_trigger))
    writer = totals.writeStream.outputMode("update").foreachBatch(BatchFolderSink(out_dir, [], TOTALS))
    run_to_end(start(writer, checkpoint))


def current_moments(spark: SparkSession, out_dir: str) -> DataFrame:
    """``n, mean, variance`` from the latest running totals (power sums;
    NULL mean and variance when n is 0)."""
    t = latest_rows(spark, out_dir, [], TOTALS,
                    "n bigint, total double, total_sq double")
    # A global aggregate always yields one row, also before any batch ran.
    whole = t.agg(F.max("n").alias("n"), F.max("total").alias("total"),
                  F.max("total_sq").alias("total_sq"))
    nn = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return whole.select(
        nn.alias("n"),
        F.when(nn > 0, F.col("total") / nn).alias("mean"),
        F.when(nn > 0, (F.col("total_sq") - F.col("total") * F.col("total") / nn) / nn).alias("variance"))
