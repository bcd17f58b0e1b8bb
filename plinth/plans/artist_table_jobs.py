"""Whole jobs on the typed artists table: load it and report on it, or bring
it up to date with a crawl history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.operators import tags as T
from plinth.operators.crawls import refresh_artists
from plinth.operators.ranking import OrderSpec, sort_columns, top_rows
from plinth.plans import artist_reports as A
from plinth.plans.artist_load_jobs import QUOTED_LOAD_SQL, artists_table_load
from plinth.session import new_work_dir, read_table, work_root
from plinth.sources.artist_export import ARTIST_SCHEMA, replace_table_contents


def _report(name: str, top: DataFrame, order: OrderSpec, value: str) -> DataFrame:
    """The few rows of one report, ranked 1, 2, ... in ``order``."""
    def text(column: str):
        return F.col(column) if column in top.columns else F.lit(None).cast("string").alias(column)

    rank = F.row_number().over(Window.orderBy(*sort_columns(order))).cast("int")
    return top.select(F.lit(name).alias("report"), rank.alias("rank"), text("tag"), text("artist_lastfm"),
                      F.col(value).cast("bigint").alias("value"))


def popularity_reports(artists: DataFrame, k: int = 10) -> DataFrame:
    """``report, rank, tag, artist_lastfm, value`` of four reports.

    ``top_scrobbles``: the artist row with the most plays; ``top_tag``: the
    most common listening-site tag; ``tag_leaders``: for each of the ``k``
    most common tags the artist row with the most listeners;
    ``top_listeners``: the ``k`` artist rows with the most listeners.
    """
    leaders = T.top_tag_leaders(artists, k)
    return (_report("top_scrobbles", top_rows(artists.select("mbid", "artist_lastfm", "scrobbles_lastfm"),
                                              A.SCROBBLE_ORDER, 1), A.SCROBBLE_ORDER, "scrobbles_lastfm")
            .unionByName(_report("top_tag", T.top_tags(artists, 1), T.TAG_COUNT_ORDER, "tag_count"))
            .unionByName(_report("tag_leaders", leaders, T.TAG_COUNT_ORDER, "listeners_lastfm"))
            .unionByName(_report("top_listeners",
                                 top_rows(artists.select("mbid", "artist_lastfm", "listeners_lastfm"),
                                          T.ARTIST_ORDER, k), T.ARTIST_ORDER, "listeners_lastfm")))


def artist_reports_job(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                       name: str = "artists") -> DataFrame:
    """Load the export lines into the artists table, replacing earlier rows,
    write all four popularity reports of the loaded rows to files and return
    what the files hold."""
    artists = artists_table_load(spark, tables_dir, name)
    path = output_path or new_work_dir(spark, "artist-reports")
    popularity_reports(artists).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def artists_crawl_refresh(spark: SparkSession, tables_dir: str, name: str = "artists_refreshed") -> DataFrame:
    """Write the artists, brought up to date with the crawl history, to the
    table ``name`` and return its rows.  The table changes only once all rows
    are written, so a second run, also after a failed one, gives the same."""
    rows = refresh_artists(read_table(spark, tables_dir, "artists"), read_table(spark, tables_dir, "artist_crawls"))
    replace_table_contents(spark, name, ARTIST_SCHEMA, rows, f"{work_root(spark)}/tables/{name}")
    return spark.table(name)


# Reference SQL (DuckDB dialect).  The reports read the loaded rows, which
# stand in for the artists table.
ARTIST_REPORTS_SQL = f"""
WITH artists AS ({QUOTED_LOAD_SQL})
SELECT 'top_scrobbles' AS report, 1 AS rank, NULL AS tag, artist_lastfm, CAST(scrobbles_lastfm AS BIGINT) AS value
FROM ({A.TOP_ARTIST_BY_SCROBBLES_SQL})
UNION ALL SELECT 'top_tag', 1, tag, NULL, tag_count FROM ({A.MOST_COMMON_TAG_SQL})
UNION ALL
SELECT 'tag_leaders', CAST(row_number() OVER (ORDER BY c.tag_count DESC, l.tag) AS INTEGER), l.tag, l.artist_lastfm,
       l.listeners_lastfm
FROM ({A.TOP_TAG_LEADERS_SQL}) l JOIN ({A.TAG_COUNTS_SQL}) c ON l.tag = c.tag
UNION ALL SELECT 'top_listeners', rank, NULL, artist_lastfm, listeners_lastfm FROM ({A.TOP_ARTISTS_BY_LISTENERS_SQL})"""

CRAWL_REFRESH_SQL = f"""
WITH latest AS ({A.LATEST_CRAWL_SQL})
SELECT a.mbid, a.artist_mb, a.artist_lastfm, a.country_mb, a.country_lastfm, a.tags_mb, a.tags_lastfm,
       CASE WHEN l.mbid IS NULL THEN a.listeners_lastfm ELSE l.listeners_lastfm END AS listeners_lastfm,
       CASE WHEN l.mbid IS NULL THEN a.scrobbles_lastfm ELSE l.scrobbles_lastfm END AS scrobbles_lastfm,
       a.ambiguous_artist
FROM artists a LEFT JOIN latest l ON a.mbid = l.mbid
UNION ALL
SELECT mbid, NULL, artist_lastfm, NULL, NULL, NULL, tags_lastfm, listeners_lastfm, scrobbles_lastfm, NULL
FROM latest WHERE mbid NOT IN (SELECT mbid FROM artists)"""
