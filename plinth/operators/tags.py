"""Tag analytics over rows that carry a packed ``;``-separated tag list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.tags import clean_tag, split_tags
from plinth.operators.ranking import (
    OrderSpec,
    leader_per_group,
    number_within_groups,
    top_rows,
)
from plinth.session import local_frame

# Artist order used by every "leader" and ranking query: most listeners
# first (NULL last), then mbid ascending, then the listening-site name
# ascending with NULL last.
ARTIST_ORDER: OrderSpec = (
    ("listeners_lastfm", True, True),
    ("mbid", False, True),
    ("artist_lastfm", False, True),
)

TAG_COUNT_ORDER: OrderSpec = (("tag_count", True, True), ("tag", False, True))


def explode_tags(df: DataFrame, tags_col: str = "tags_lastfm", keep: Sequence[str] = (),
                 trim: bool = False, with_pos: bool = False, sep: str = ";") -> DataFrame:
    """One row per non-empty tag piece, with the ``keep`` columns of its row.

    ``pos`` (with ``with_pos``) is the piece's 1-based position among all
    pieces of the list, empty ones included.  A piece that is empty (after
    trimming, if asked) is dropped; a NULL list gives no rows.  Split,
    explode and filter are all compiled built-ins.
    """
    exploded = df.select(*keep, F.posexplode(split_tags(tags_col, sep)).alias("_pos0", "_piece"))
    tag = clean_tag(F.col("_piece"), trim)
    pos = [(F.col("_pos0") + 1).cast("int").alias("pos")] if with_pos else []
    return exploded.select(*keep, *pos, tag.alias("tag")).where(F.col("tag") != "")


def tag_counts(df: DataFrame, tags_col: str = "tags_lastfm", trim: bool = False) -> DataFrame:
    """``tag, tag_count``: occurrences of every tag (partial aggregation first)."""
    return (explode_tags(df, tags_col, trim=trim)
            .groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count")))


def top_tags(df: DataFrame, k: int, tags_col: str = "tags_lastfm", trim: bool = False) -> DataFrame:
    """The ``k`` most frequent tags, ties broken by tag in code-point order."""
    return top_rows(tag_counts(df, tags_col, trim), TAG_COUNT_ORDER, k)


def top_tag_leaders(df: DataFrame, k: int = 10, tags_col: str = "tags_lastfm",
                    trim: bool = False, order: OrderSpec = ARTIST_ORDER) -> DataFrame:
    """For each of the ``k`` most common tags, the leading artist row.

    Columns: tag, artist_lastfm, rn (always 1), listeners_lastfm, tag_count.

    Two hash-aggregated passes, no sort of the occurrences:

    1. per tag, the occurrence count and the best value of the first order
       key (combined on the map side); the top ``k`` tags of that small
       result are kept, so at most ``k`` rows are ever broadcast;
    2. occurrences of those tags that reach the best value are joined to
       them, and the remaining order keys break the (few) ties.

    No tag, however popular, is gathered into one task.  Orders whose first
    key is not "highest, NULL last" use the one-pass form instead.
    """
    first, descending, nulls_last = order[0]
    payload = ["artist_lastfm", "listeners_lastfm"]
    keep = list(dict.fromkeys([c for c, _, _ in order] + payload))
    if not (descending and nulls_last):
        occ = explode_tags(df, tags_col, keep=keep, trim=trim)
        per_tag = leader_per_group(occ, ["tag"], order, payload=payload,
                                   extra_aggs=[F.count(F.lit(1)).alias("tag_count")])
        best = top_rows(per_tag, TAG_COUNT_ORDER, k)
        return best.select("tag", "artist_lastfm", F.lit(1).cast("int").alias("rn"),
                           "listeners_lastfm", "tag_count")
    stats = (explode_tags(df, tags_col, keep=[first], trim=trim)
             .groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"), F.max(first).alias("_best")))
    top = top_rows(stats, TAG_COUNT_ORDER, k).withColumnRenamed("tag", "_top_tag")
    occ = explode_tags(df, tags_col, keep=keep, trim=trim)
    # If every row of a tag has a NULL key, the best is NULL and all tie.
    tied = occ.join(F.broadcast(top), (F.col("tag") == F.col("_top_tag"))
                    & F.col(first).eqNullSafe(F.col("_best")))
    lead = leader_per_group(tied, ["tag"], order, payload=payload,
                            extra_aggs=[F.max("tag_count").alias("tag_count")])
    return lead.select("tag", "artist_lastfm", F.lit(1).cast("int").alias("rn"),
                       "listeners_lastfm", "tag_count")


def rank_within_tag(df: DataFrame, tags_col: str = "tags_lastfm",
                    order: OrderSpec = ARTIST_ORDER) -> DataFrame:
    """Every tag occurrence numbered within its tag by the artist order."""
    occ = explode_tags(df, tags_col, keep=["mbid", "artist_lastfm", "listeners_lastfm"])
    ranked = number_within_groups(occ, ["tag"], order, out="rn")
    return ranked.select("tag", "rn", "mbid", "artist_lastfm", "listeners_lastfm")


def distinct_tags_approx(df: DataFrame, tags_col: str = "tags_lastfm", rsd: float = 0.01) -> DataFrame:
    """``n_tags``: HyperLogLog++ estimate of the number of distinct tags."""
    return explode_tags(df, tags_col).agg(
        F.approx_count_distinct("tag", rsd=rsd).cast("bigint").alias("n_tags"))


def top_tags_approx(df: DataFrame, k: int = 10, tags_col: str = "tags_lastfm",
                    max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate ``k`` most frequent tags with estimated counts.

    Uses Spark's frequent-items sketch aggregate (``approx_top_k``): every
    task keeps one sketch of at most ``max_items_tracked`` counters, and the
    sketches are merged on the way to the single result row, so memory does
    not grow with the data.  An estimate is off by at most
    ``3.5 * occurrences / max_items_tracked``.  The sketch lists only tags
    that stand out from that error.  The list is completed with tags that it
    lacks, which are all rarer than about twice the error; they are counted
    exactly.  So ``k`` rows come back whenever there are ``k`` tags.
    """
    if not 0 < k <= max_items_tracked <= 1_000_000:
        raise ValueError("need 0 < k <= max_items_tracked <= 1000000")
    occ = explode_tags(df, tags_col)
    top = occ.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(max_items_tracked)})").alias("_top"))
    listed = local_frame(df.sparkSession, [tuple(r) for r in top.select(F.inline("_top")).collect()],
                         "tag string, est_count bigint")
    # One tag of each hash bucket is enough to choose from; at most k are counted.
    others = (occ.join(F.broadcast(listed), "tag", "left_anti")
              .groupBy(F.pmod(F.xxhash64("tag"), F.lit(64 * k)).alias("_bucket")).agg(F.min("tag").alias("tag"))
              .select("tag").limit(k))
    counted = occ.join(F.broadcast(others), "tag").groupBy("tag").agg(F.count(F.lit(1)).alias("est_count"))
    return top_rows(listed.unionByName(counted), (("est_count", True, True), ("tag", False, True)), k)
