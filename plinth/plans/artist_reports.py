"""Reports over the artists catalogue: tags, rankings and per-country leaders.

Tags are the pieces of a ``;``-separated list kept exactly as written (so
``' rock'`` and ``'rock'`` are different tags) unless a job says it trims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import tags as T
from plinth.operators.crawls import daily_chart, latest_crawls, monthly_growth
from plinth.operators.pairs import name_variants
from plinth.operators.pairs import related_tags as most_related
from plinth.operators.ranking import OrderSpec, leader_per_group, sort_columns, top_per_group, top_rows
from plinth.session import read_table

# Most plays first (NULL last), then mbid, then the listening-site name.
SCROBBLE_ORDER: OrderSpec = (
    ("scrobbles_lastfm", True, True),
    ("mbid", False, True),
    ("artist_lastfm", False, True),
)

def _artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artists")


def explode_lastfm_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence: mbid, 1-based position in the list, tag."""
    occ = T.explode_tags(_artists(spark, tables_dir), "tags_lastfm", keep=["mbid"], with_pos=True)
    return occ.select("mbid", "pos", "tag")


def lastfm_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every listening-site tag."""
    return T.tag_counts(_artists(spark, tables_dir), "tags_lastfm")


def lastfm_tag_counts_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every tag after trimming surrounding spaces."""
    return T.tag_counts(_artists(spark, tables_dir), "tags_lastfm", trim=True)


def top_lastfm_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent listening-site tags."""
    return T.top_tags(_artists(spark, tables_dir), k, "tags_lastfm")


def most_common_lastfm_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most frequent listening-site tag and its count."""
    return T.top_tags(_artists(spark, tables_dir), 1, "tags_lastfm")


def _leaders(spark, tables_dir, tags_col, trim, k):
    out = T.top_tag_leaders(_artists(spark, tables_dir), k, tags_col, trim=trim)
    return out.select("tag", "artist_lastfm", "rn", "listeners_lastfm")


def top_tag_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each of the ``k`` most common listening-site tags, the artist row
    with the most listeners (flagship report)."""
    return _leaders(spark, tables_dir, "tags_lastfm", False, k)


def top_tag_leaders_mb(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The same report over the catalogue's own tags."""
    return _leaders(spark, tables_dir, "tags_mb", False, k)


def top_tag_leaders_trimmed(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The same report with surrounding spaces removed from each tag."""
    return _leaders(spark, tables_dir, "tags_lastfm", True, k)


def rank_artists_within_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag occurrence numbered within its tag by listeners."""
    return T.rank_within_tag(_artists(spark, tables_dir), "tags_lastfm")


def top_artist_by_scrobbles(spark: SparkSession, tables_dir: str, offset: int = 0) -> DataFrame:
    """The artist row with the most plays, after skipping ``offset`` rows."""
    df = _artists(spark, tables_dir).select("mbid", "artist_lastfm", "scrobbles_lastfm")
    return top_rows(df, SCROBBLE_ORDER, 1, offset).select("artist_lastfm", "scrobbles_lastfm")


def top_artists_by_listeners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` artist rows with the most listeners, ranked 1..k."""
    df = _artists(spark, tables_dir).select("mbid", "artist_lastfm", "listeners_lastfm")
    top = top_rows(df, T.ARTIST_ORDER, k)
    # The window below runs over the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(*sort_columns(T.ARTIST_ORDER))).cast("int"))
    return ranked.select("rank", "artist_lastfm", "listeners_lastfm")


def artists_latest_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's latest crawl: the highest ``crawled_at``, NULL counting as
    earliest, then the highest ``crawl_id``.  Its NULLs stay NULL."""
    return latest_crawls(read_table(spark, tables_dir, "artist_crawls"))


def top_artist_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artist row with the most listeners in each catalogue country."""
    df = (_artists(spark, tables_dir)
          .select("country_mb", "mbid", "artist_lastfm", "listeners_lastfm")
          .where(F.col("country_mb").isNotNull()))
    return leader_per_group(df, ["country_mb"], T.ARTIST_ORDER,
                            payload=["mbid", "artist_lastfm", "listeners_lastfm"])


def top10_artists_per_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` artist rows with the most listeners in each catalogue country."""
    df = (_artists(spark, tables_dir)
          .select("country_mb", "mbid", "artist_lastfm", "listeners_lastfm")
          .where(F.col("country_mb").isNotNull()))
    out = top_per_group(df, ["country_mb"], T.ARTIST_ORDER, k, rank_col="rn")
    return out.select("country_mb", "rn", "mbid", "artist_lastfm", "listeners_lastfm")


def listeners_moments_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, listener count, mean and population variance per catalogue
    country; NULL countries form one group."""
    df = _artists(spark, tables_dir).select("country_mb", "listeners_lastfm")
    x = F.col("listeners_lastfm").cast("double")
    return df.groupBy("country_mb").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(x).alias("n"),
        F.avg(x).alias("mean"), F.var_pop(x).alias("variance"))


def lastfm_tag_counts_approx(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` most frequent tags in bounded memory per task."""
    return T.top_tags_approx(_artists(spark, tables_dir), k, "tags_lastfm")


def distinct_lastfm_tags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct listening-site tags (HyperLogLog++)."""
    return T.distinct_tags_approx(_artists(spark, tables_dir), "tags_lastfm")


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tag, the five tags whose artists overlap most with its own."""
    return most_related(_artists(spark, tables_dir))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of artist names that are probably two spellings of one name."""
    return name_variants(_artists(spark, tables_dir))


def artist_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's listeners and plays as of every month's end, and their changes."""
    return monthly_growth(read_table(spark, tables_dir, "artist_crawls"))


def listener_chart_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most listened artists on every day, with their places the day before."""
    return daily_chart(read_table(spark, tables_dir, "artist_crawls"))


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what the reports above return; the tests compare the two.

_TAG_OCCURRENCES = """
WITH pieces AS (
    SELECT mbid, artist_lastfm, listeners_lastfm,
           unnest(parts) AS tag, unnest(generate_series(1, len(parts))) AS pos
    FROM (SELECT *, string_split({tags}, ';') AS parts FROM artists WHERE {tags} IS NOT NULL)
), occ AS (
    SELECT mbid, artist_lastfm, listeners_lastfm, pos, {tag_expr} AS tag FROM pieces
), tags AS (
    SELECT * FROM occ WHERE tag <> ''
)
"""


def _occurrences(tags: str = "tags_lastfm", trim: bool = False) -> str:
    return _TAG_OCCURRENCES.format(tags=tags, tag_expr="trim(tag, ' ')" if trim else "tag")


EXPLODE_TAGS_SQL = _occurrences() + "SELECT mbid, CAST(pos AS INTEGER) AS pos, tag FROM tags"

TAG_COUNTS_SQL = _occurrences() + "SELECT tag, count(*) AS tag_count FROM tags GROUP BY tag"

TRIMMED_TAG_COUNTS_SQL = (_occurrences(trim=True)
                          + "SELECT tag, count(*) AS tag_count FROM tags GROUP BY tag")

TOP_TAGS_SQL = _occurrences() + """
SELECT tag, count(*) AS tag_count FROM tags GROUP BY tag
ORDER BY tag_count DESC, tag ASC LIMIT 10"""

MOST_COMMON_TAG_SQL = _occurrences() + """
SELECT tag, count(*) AS tag_count FROM tags GROUP BY tag
ORDER BY tag_count DESC, tag ASC LIMIT 1"""

_LEADERS_TAIL = """
, counts AS (SELECT tag, count(*) AS tag_count FROM tags GROUP BY tag),
top AS (SELECT tag FROM counts ORDER BY tag_count DESC, tag ASC LIMIT 10),
ranked AS (
    SELECT t.tag, t.artist_lastfm, t.listeners_lastfm,
           row_number() OVER (PARTITION BY t.tag ORDER BY t.listeners_lastfm DESC NULLS LAST,
                              t.mbid ASC NULLS LAST, t.artist_lastfm ASC NULLS LAST) AS rn
    FROM tags t JOIN top USING (tag)
)
SELECT tag, artist_lastfm, CAST(rn AS INTEGER) AS rn, listeners_lastfm FROM ranked WHERE rn = 1"""

TOP_TAG_LEADERS_SQL = _occurrences() + _LEADERS_TAIL
CATALOG_TAG_LEADERS_SQL = _occurrences("tags_mb") + _LEADERS_TAIL
TRIMMED_TAG_LEADERS_SQL = _occurrences(trim=True) + _LEADERS_TAIL

RANK_WITHIN_TAG_SQL = _occurrences() + """
SELECT tag,
       CAST(row_number() OVER (PARTITION BY tag ORDER BY listeners_lastfm DESC NULLS LAST,
                               mbid ASC NULLS LAST, artist_lastfm ASC NULLS LAST) AS INTEGER) AS rn,
       mbid, artist_lastfm, listeners_lastfm
FROM tags"""

TOP_ARTIST_BY_SCROBBLES_SQL = """
SELECT artist_lastfm, scrobbles_lastfm FROM artists
ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid ASC NULLS LAST, artist_lastfm ASC NULLS LAST
LIMIT 1"""

TOP_ARTISTS_BY_LISTENERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listeners_lastfm DESC NULLS LAST, mbid ASC NULLS LAST,
                               artist_lastfm ASC NULLS LAST) AS INTEGER) AS rank,
       artist_lastfm, listeners_lastfm
FROM artists
ORDER BY listeners_lastfm DESC NULLS LAST, mbid ASC NULLS LAST, artist_lastfm ASC NULLS LAST
LIMIT 10"""

_COUNTRY_RANKED = """
WITH ranked AS (
    SELECT country_mb, mbid, artist_lastfm, listeners_lastfm,
           row_number() OVER (PARTITION BY country_mb ORDER BY listeners_lastfm DESC NULLS LAST,
                              mbid ASC NULLS LAST, artist_lastfm ASC NULLS LAST) AS rn
    FROM artists WHERE country_mb IS NOT NULL
)
"""

TOP_ARTIST_PER_COUNTRY_SQL = _COUNTRY_RANKED + """
SELECT country_mb, mbid, artist_lastfm, listeners_lastfm FROM ranked WHERE rn = 1"""

TOP10_ARTISTS_PER_COUNTRY_SQL = _COUNTRY_RANKED + """
SELECT country_mb, CAST(rn AS INTEGER) AS rn, mbid, artist_lastfm, listeners_lastfm
FROM ranked WHERE rn <= 10"""

LISTENER_MOMENTS_BY_COUNTRY_SQL = """
SELECT country_mb, count(*) AS n_rows, count(listeners_lastfm) AS n,
       avg(listeners_lastfm) AS mean, var_pop(listeners_lastfm) AS variance
FROM artists GROUP BY country_mb"""

LATEST_CRAWL_SQL = """
SELECT mbid, crawled_at AT TIME ZONE 'UTC' AS crawled_at, artist_lastfm, tags_lastfm, listeners_lastfm, scrobbles_lastfm
FROM artist_crawls
QUALIFY row_number() OVER (PARTITION BY mbid ORDER BY artist_crawls.crawled_at DESC NULLS LAST, crawl_id DESC) = 1"""


RELATED_TAGS_SQL = _occurrences(trim=True) + """
, carried AS (SELECT DISTINCT mbid, tag FROM tags),
sizes AS (SELECT tag, count(*) AS n FROM carried GROUP BY tag),
both_tags AS (
    SELECT a.tag, b.tag AS related_tag, count(*) AS n_both
    FROM carried a JOIN carried b ON a.mbid = b.mbid AND a.tag <> b.tag GROUP BY 1, 2
), rated AS (
    SELECT p.*, n_both / (s.n + r.n - n_both) AS similarity
    FROM both_tags p JOIN sizes s ON s.tag = p.tag JOIN sizes r ON r.tag = p.related_tag
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag) AS INTEGER) AS rn,
       related_tag, n_both, similarity
FROM rated QUALIFY rn <= 5"""

_TIMED_CRAWLS = """
WITH timed AS (
    SELECT * REPLACE (crawled_at AT TIME ZONE 'UTC' AS crawled_at) FROM artist_crawls WHERE crawled_at IS NOT NULL
), ends AS (SELECT min(crawled_at) AS first, max(crawled_at) AS last FROM timed)
"""

MONTHLY_GROWTH_SQL = _TIMED_CRAWLS + """
, months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', first), date_trunc('month', last), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM ends
), figures AS (
    SELECT month, mbid, listeners_lastfm, scrobbles_lastfm
    FROM months JOIN timed ON crawled_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, mbid ORDER BY crawled_at DESC, crawl_id DESC) = 1
)
SELECT *, CAST(listeners_lastfm AS BIGINT) - lag(listeners_lastfm) OVER w AS listeners_change,
       CAST(scrobbles_lastfm AS BIGINT) - lag(scrobbles_lastfm) OVER w AS scrobbles_change
FROM figures WINDOW w AS (PARTITION BY mbid ORDER BY month)"""

DAILY_CHART_SQL = _TIMED_CRAWLS + """
, days AS (
    SELECT CAST(unnest(generate_series(date_trunc('day', first), date_trunc('day', last), INTERVAL 1 DAY)) AS DATE) AS day
    FROM ends
), states AS (
    SELECT day, mbid, artist_lastfm, listeners_lastfm FROM days JOIN timed ON crawled_at < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, mbid ORDER BY crawled_at DESC, crawl_id DESC) = 1
), chart AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY listeners_lastfm DESC, mbid) AS INTEGER) AS rank,
           mbid, artist_lastfm, listeners_lastfm
    FROM states WHERE listeners_lastfm IS NOT NULL QUALIFY rank <= 10
)
SELECT c.*, p.rank AS previous_rank FROM chart c LEFT JOIN chart p ON p.mbid = c.mbid AND p.day = c.day - 1"""
