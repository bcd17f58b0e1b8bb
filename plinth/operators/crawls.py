"""Crawl histories: each artist's latest crawl, a catalogue brought up to date
with it, and figures as of earlier days and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.operators.ranking import OrderSpec, top_per_group

CRAWL_VALUES = ["crawled_at", "artist_lastfm", "tags_lastfm", "listeners_lastfm", "scrobbles_lastfm"]
COUNTS = ["listeners_lastfm", "scrobbles_lastfm"]


def latest_crawls(crawls: DataFrame) -> DataFrame:
    """One row per ``mbid`` with the values of its latest crawl: the highest
    ``crawled_at``, NULL counting as earliest, then the highest ``crawl_id``."""
    latest = crawls.groupBy("mbid").agg(
        F.max_by(F.struct(*CRAWL_VALUES), F.struct("crawled_at", "crawl_id")).alias("_last"))
    return latest.select("mbid", *[f"_last.{c}" for c in CRAWL_VALUES])


def refresh_artists(artists: DataFrame, crawls: DataFrame) -> DataFrame:
    """``artists`` with the counts of each artist's latest crawl.

    Every row of a crawled artist takes both counts, NULLs included; rows
    never crawled stay as they are, and repeated rows stay repeated.  A
    crawled artist that ``artists`` lacks adds one row, whose catalogue
    columns are NULL.  Crawls without an mbid belong to nobody and are left
    out.  Doing it twice changes nothing.

    The catalogue is on the outer side of a left join, which Spark can split
    when one artist holds many rows.
    """
    latest = latest_crawls(crawls.where(F.col("mbid").isNotNull()))
    counts = latest.select("mbid", F.struct(*COUNTS).alias("_crawl"))
    updated = artists.join(counts, "mbid", "left").select(*[
        F.when(F.col("_crawl").isNotNull(), F.col(f"_crawl.{c}")).otherwise(F.col(c)).alias(c)
        if c in COUNTS else F.col(c) for c in artists.columns])
    added = latest.join(artists.select("mbid").distinct(), "mbid", "left_anti")
    return updated.unionByName(added.select("mbid", "artist_lastfm", "tags_lastfm", *COUNTS),
                               allowMissingColumns=True)


def _utc_day(time: Column) -> Column:
    """Days since 1970-01-01 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def monthly_growth(crawls: DataFrame) -> DataFrame:
    """``month, mbid``, both counts as of the month's end, and their changes.

    A month's figures are those of the artist's latest crawl before its end,
    from whatever month; NULL counts stay NULL.  Every artist has a row for
    each UTC month from its first crawl to the history's last month.  A change
    is NULL where either month's figure is.  Crawls without a time or an mbid
    are left out.

    Crawls are first reduced to one row per artist and month, so an artist
    crawled very often fills no task.
    """
    timed = crawls.where(F.col("crawled_at").isNotNull() & F.col("mbid").isNotNull())
    timed = timed.withColumn("month", F.trunc(F.date_from_unix_date(_utc_day(F.col("crawled_at"))), "month"))
    ends = timed.groupBy("mbid", "month").agg(F.max_by(F.struct(*COUNTS), F.struct("crawled_at", "crawl_id")).alias("_now"))
    history = Window.partitionBy("mbid").orderBy("month")
    last = crawls.where(F.col("mbid").isNotNull()).agg(F.max("crawled_at").alias("t")).select(
        F.trunc(F.date_from_unix_date(_utc_day(F.col("t"))), "month")).scalar()
    runs = ends.select("mbid", F.col("month").alias("_from"), "_now", F.lag("_now").over(history).alias("_before"),
                       F.coalesce(F.add_months(F.lead("month").over(history), -1), last).alias("_to"))
    months = runs.select("*", F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("month"))

    def change(count: str) -> Column:
        before = F.when(F.col("month") == F.col("_from"), F.col(f"_before.{count}")).otherwise(F.col(f"_now.{count}"))
        return F.col(f"_now.{count}").cast("bigint") - before

    return months.select("month", "mbid", *[F.col(f"_now.{c}").alias(c) for c in COUNTS],
                         change("listeners_lastfm").alias("listeners_change"),
                         change("scrobbles_lastfm").alias("scrobbles_change"))


CHART_ORDER: OrderSpec = (("listeners_lastfm", True, True), ("mbid", False, True))


def daily_chart(crawls: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, mbid, artist_lastfm, listeners_lastfm, previous_rank``: the
    ``k`` artists with the most listeners on each UTC day of the history.

    An artist counts with its latest crawl up to the day's end, and not at all
    while that has no listener count.  Ties go to the lower mbid.  Crawls
    without a time or an mbid are left out.

    A crawl holds from its day to the artist's next one.  Instead of a row for
    each of these days, it enters the few spans of 1, 2, 4, 8, ... days that
    make up its time.  Only the best ``k`` of each span are then written out by
    day, so the work doesn't grow with artists times days.
    """
    timed = crawls.where(F.col("crawled_at").isNotNull() & F.col("mbid").isNotNull())
    days = timed.withColumn("_day", _utc_day(F.col("crawled_at")))
    states = days.groupBy("mbid", "_day").agg(
        F.max_by(F.struct("artist_lastfm", "listeners_lastfm"), F.struct("crawled_at", "crawl_id")).alias("_s"))
    ends = days.agg(F.min("_day").alias("first"), F.max("_day").alias("last"))
    first, last = ends.select("first").scalar(), ends.select("last").scalar()
    until = F.coalesce(F.lead("_day").over(Window.partitionBy("mbid").orderBy("_day")), last + 1)
    held = (states.select("mbid", "_s.*", (F.col("_day") - first).alias("_from"), (until - first).alias("_to"))
            .where(F.col("listeners_lastfm").isNotNull()))

    def spans(level: Column) -> Column:
        """The spans of 2^level days at either end that no longer span covers."""
        size = F.pow(F.lit(2.0), level)
        start, end = F.ceil(F.col("_from") / size), F.floor(F.col("_to") / size)
        return F.array(F.when((start < end) & (start % 2 == 1), F.struct(size.cast("bigint").alias("size"), start.alias("at"))),
                       F.when((start < end) & (end % 2 == 1), F.struct(size.cast("bigint").alias("size"), (end - 1).alias("at"))))

    # 2^22 days are more than Spark's 10,000 years.
    parts = F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(22)), spans)), lambda s: s.isNotNull())
    entries = held.select("mbid", "artist_lastfm", "listeners_lastfm", F.inline(parts))
    best = top_per_group(entries, ["size", "at"], CHART_ORDER, k).drop("rn")
    by_day = best.select("mbid", "artist_lastfm", "listeners_lastfm", F.explode(F.sequence(
        F.col("at") * F.col("size"), (F.col("at") + 1) * F.col("size") - 1)).alias("_n"))
    chart = top_per_group(by_day, ["_n"], CHART_ORDER, k, "rank")
    seen = Window.partitionBy("mbid").orderBy("_n").rangeBetween(-1, -1)
    return chart.select(F.date_from_unix_date((F.col("_n") + first).cast("int")).alias("day"), "rank", "mbid",
                        "artist_lastfm", "listeners_lastfm", F.max("rank").over(seen).alias("previous_rank"))
