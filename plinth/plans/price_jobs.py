"""Price feed jobs: parse raw lines, then count, mean and population variance.

Unparsable lines are skipped silently.  Partial moments (count, sum, sum of
squares) are mergeable, so shards can be combined in any grouping; the
stable variant uses Spark's moment aggregates instead of power sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.numbers import unicode_digit_table
from plinth.operators.moments import mean_variance, merge_moments, partial_moments
from plinth.operators.quantiles import exact_quantiles
from plinth.session import local_frame, read_table, staged
from plinth.sources.price_feed import parse_price_lines, read_price_text, utc_day, with_price


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_lines")


def price_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, price`` for every line that is a number."""
    return parse_price_lines(_lines(spark, tables_dir))


def price_moments_job(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """``n, mean, variance`` of the parsed prices: count, sum and sum of
    squares per shard, then the shard totals merged into one row."""
    parsed = with_price(_lines(spark, tables_dir).select("line_id", "line"))
    partials = partial_moments(parsed, "price", shard=F.pmod(F.col("line_id"), F.lit(shards)))
    return merge_moments(partials)


def price_quantiles(spark: SparkSession, tables_dir: str, percents: Sequence[int] = (0, 1, 5, 25, 50, 75, 95, 99, 100)) -> DataFrame:
    """``percent, price``: exact quantiles of the parsed prices, always values
    of the feed; NULL without prices."""
    prices = staged(with_price(_lines(spark, tables_dir).select("line_id", "line")).select("price"), "prices")
    return local_frame(spark, list(zip(percents, exact_quantiles(prices, percents))), "percent int, price double")


def price_moments_of_text(spark: SparkSession, path: str) -> DataFrame:
    """``n, mean, variance`` of a price feed kept as headerless text files,
    one number per line: partial moments per input split, then merged."""
    parsed = with_price(read_price_text(spark, path))
    return merge_moments(partial_moments(parsed, "price", shard="split"))


def price_moments_merge(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Merge per-shard partial moments (shard = line_id mod ``shards``)."""
    return price_moments_job(spark, tables_dir, shards)


def price_moments_shard_invariance(spark: SparkSession, tables_dir: str,
                                   shard_counts: tuple[int, ...] = (1, 8, 64, 512)) -> DataFrame:
    """``n_shards, n, mean, variance`` merged from several shard counts side by side.

    The lines are parsed and summed once, for the least common multiple of the
    shard counts; coarser shards are sums of those."""
    finest = lcm(*shard_counts)
    parsed = with_price(_lines(spark, tables_dir).select("line_id", "line"))
    fine = partial_moments(parsed, "price", shard=F.pmod(F.col("line_id"), F.lit(finest)))
    counts = F.explode(F.array(*[F.lit(s) for s in shard_counts])).alias("n_shards")
    shards = (fine.select(counts, "*").groupBy("n_shards", F.pmod("shard", "n_shards").alias("shard"))
              .agg(*[F.sum(c).alias(c) for c in ("n", "total", "total_sq")]))
    merged = [merge_moments(shards.where(F.col("n_shards") == s)).select(F.lit(s).cast("int").alias("n_shards"), "*")
              for s in shard_counts]
    return reduce(DataFrame.unionByName, merged)


def price_moments_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial moments per UTC arrival day; NULL arrival times form one shard."""
    parsed = with_price(_lines(spark, tables_dir).select("received_at", "line"))
    return partial_moments(parsed, "price", shard=utc_day("received_at"), shard_name="day")


def price_mean_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mean, variance`` without cancellation error on a large offset."""
    parsed = parse_price_lines(_lines(spark, tables_dir))
    return mean_variance(parsed, "price")


# Reference SQL (DuckDB dialect).  A line parses when, trimmed of Unicode
# white space, it matches the float grammar (any Unicode decimal digit,
# single underscores between digits) or is nan / inf / infinity; the value is
# the nearest double of the text with its digits mapped to ASCII.
def _parse_sql() -> str:
    src, dst = unicode_digit_table()
    ws = ("[\\t\\n\\x{0B}\\f\\r\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
          "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
    digits = "(?:\\p{Nd}(?:_?\\p{Nd})*)"
    number = (f"[+-]?(?:{digits}(?:\\.{digits}?)?|\\.{digits})(?:[eE][+-]?{digits})?")
    return f"""
WITH trimmed AS (
    SELECT line_id, received_at, regexp_replace(line, '^{ws}+|{ws}+$', '', 'g') AS s
    FROM price_lines
), parsed AS (
    SELECT line_id, received_at,
           CASE WHEN regexp_full_match(s, '{number}')
                    THEN TRY_CAST(replace(translate(s, '{src}', '{dst}'), '_', '') AS DOUBLE)
                WHEN regexp_full_match(s, '(?i)[+-]?(?:nan|inf|infinity)') AND contains(lower(s), 'nan')
                    THEN 'NaN'::DOUBLE
                WHEN regexp_full_match(s, '(?i)-(?:inf|infinity)') THEN '-Infinity'::DOUBLE
                WHEN regexp_full_match(s, '(?i)[+]?(?:inf|infinity)') THEN 'Infinity'::DOUBLE
           END AS price
    FROM trimmed
)
"""


_PARSED = _parse_sql()

PRICE_LINES_PARSE_SQL = _PARSED + "SELECT line_id, price FROM parsed WHERE price IS NOT NULL"

PRICE_MOMENTS_SQL = _PARSED + """
, shards AS (
    SELECT line_id % 8 AS shard, count(price) AS n, coalesce(sum(price), 0) AS total,
           coalesce(sum(price * price), 0) AS total_sq
    FROM parsed GROUP BY line_id % 8
), merged AS (
    SELECT sum(n) AS n, sum(total) AS total, sum(total_sq) AS total_sq FROM shards
)
SELECT CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN n > 0 THEN total / n END AS mean,
       CASE WHEN n > 0 THEN (total_sq - total * total / n) / n END AS variance
FROM merged"""

PRICE_MOMENTS_BY_DAY_SQL = _PARSED + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(price) AS n,
       coalesce(sum(price), 0) AS total, coalesce(sum(price * price), 0) AS total_sq
FROM parsed GROUP BY 1"""

PRICE_MEAN_VARIANCE_SQL = _PARSED + """
SELECT avg(price) AS mean, var_pop(price) AS variance FROM parsed"""
