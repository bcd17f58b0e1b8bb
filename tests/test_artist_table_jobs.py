"""The catalogue brought up to date with crawls, and reports on loaded rows."""

from datetime import datetime

from plinth.operators.crawls import refresh_artists
from plinth.plans.artist_table_jobs import popularity_reports
from plinth.sources.artist_export import ARTIST_SCHEMA

CRAWLS = "crawl_id long, mbid string, crawled_at timestamp, artist_lastfm string, tags_lastfm string, " \
         "listeners_lastfm int, scrobbles_lastfm int"


def _artist(mbid, listeners, scrobbles, name="n", tags="rock"):
    return (mbid, "catalogue name", name, None, None, None, tags, listeners, scrobbles, False)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refresh_takes_the_latest_crawl_and_can_be_repeated(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    artists = spark.createDataFrame(
        [_artist("a", 1, 2), _artist("a", 3, 4), _artist("b", 5, 6), _artist("c", 7, 8), _artist(None, 9, 9)], ARTIST_SCHEMA)
    crawls = spark.createDataFrame([
        (1, "a", late, "x", "t", 10, None), (2, "a", early, "y", "t", 99, 99), (3, "a", None, "z", "t", 98, 98),
        (4, "b", late, "x", "t", 97, 97), (5, "b", late, "x", "t", 20, 21),
        (6, "new", None, "fresh", "jazz", 30, 31), (7, None, late, "nobody", "t", 1, 1)], CRAWLS)
    once = refresh_artists(artists, crawls)
    assert once.columns == artists.columns
    assert _rows(once) == sorted([
        _artist("a", 10, None), _artist("a", 10, None), _artist("b", 20, 21), _artist("c", 7, 8), _artist(None, 9, 9),
        ("new", None, "fresh", None, None, None, "jazz", 30, 31, None)], key=str)
    assert _rows(refresh_artists(once, crawls)) == _rows(once)
    assert _rows(refresh_artists(artists, crawls.limit(0))) == _rows(artists)


def test_reports_order_ties_and_missing_ids(spark):
    artists = spark.createDataFrame([
        _artist(None, 5, 9, "no id", "b;a"), _artist("m2", 5, 9, "second", "a;b"), _artist("m1", None, None, "first", "c"),
    ], ARTIST_SCHEMA)
    assert _rows(popularity_reports(artists)) == sorted([
        ("top_scrobbles", 1, None, "second", 9), ("top_tag", 1, "a", None, 2),
        ("tag_leaders", 1, "a", "second", 5), ("tag_leaders", 2, "b", "second", 5), ("tag_leaders", 3, "c", "first", None),
        ("top_listeners", 1, None, "second", 5), ("top_listeners", 2, None, "no id", 5),
        ("top_listeners", 3, None, "first", None)], key=str)
    assert popularity_reports(artists.limit(0)).count() == 0
