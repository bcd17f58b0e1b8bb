"""The raw price feed: one number per text line, as sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.numbers import parse_float_text


def read_price_text(spark: SparkSession, path: str) -> DataFrame:
    """``split, line``: every line of the headerless text files under
    ``path``, with the input split that read it (file and start offset).

    The split is the natural shard for partial moments: each task reads one
    split and its totals combine with the others in any order.
    """
    split = F.concat_ws("@", F.col("_metadata.file_path"),
                        F.col("_metadata.file_block_start").cast("string"))
    return spark.read.text(path).select(split.alias("split"), F.col("value").alias("line"))


def with_price(lines: DataFrame, line_col: str = "line", out: str = "price") -> DataFrame:
    """Append the parsed number (NULL when the line is not a number)."""
    return lines.withColumn(out, parse_float_text(line_col))


def parse_price_lines(lines: DataFrame, key: str = "line_id", line_col: str = "line") -> DataFrame:
    """``key, price`` for every line that parses; other lines are skipped."""
    return (lines.select(key, parse_float_text(line_col).alias("price"))
            .where(F.col("price").isNotNull()))


def utc_day(ts_col: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts_col))
    day_micros = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day_micros)) / day_micros).cast("int"))
