"""Pairs of things that have something in common, without a task that holds a
whole large group: related tags, and spelling variants of names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.operators.ranking import top_per_group
from plinth.operators.tags import explode_tags
from plinth.session import staged

# Names of fewer letters are compared by what is left after deletions, others by segments.
SHORT = 30
# So many names that share a part are compared outright, which costs less than
# filing each under up to 400 remainders.
FEW = 10


def pairs_in_groups(members: DataFrame, group: str | Sequence[str], item: str, block: int = 1000,
                    where: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``a, b``: every two different items that share a group, ``a`` the lesser.

    ``members`` holds no row twice, and ``group`` names one column or several.
    A pair comes back once for each group it shares.  A group of more than
    ``block`` items is dealt into blocks, and each two blocks meet in a join
    key of their own, so a key holds about two blocks however large its group
    is.  Both sides of the join are the same rows, which are shuffled once.
    ``where`` is a symmetric condition on two items, tested inside the join.
    """
    keys = [group] if isinstance(group, str) else [*group]
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*keys)) / block).cast("int")
    dealt = (members.select(*keys, item).withColumn("_blocks", blocks)
             .withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")))
    left, right = (dealt.select(*keys, F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"),
                                F.col("_own").alias(f"_own{x}"), F.col(item).alias(x)) for x in ("_l", "_r"))
    met = left.join(right, [*keys, "_i", "_j"]).where(
        (F.col("_own_l") < F.col("_own_r")) | ((F.col("_i") == F.col("_j")) & (F.col("_l") < F.col("_r"))))
    if where is not None:
        met = met.where(where(F.col("_l"), F.col("_r")))
    return met.select(F.least("_l", "_r").alias("a"), F.greatest("_l", "_r").alias("b"))


def related_tags(df: DataFrame, k: int = 5, tags_col: str = "tags_lastfm", id_col: str = "mbid",
                 block: int = 1000) -> DataFrame:
    """``tag, rn, related_tag, n_both, similarity``: the ``k`` tags whose
    carriers overlap most with a tag's own.

    Similarity is the number of carriers of both tags over those of either;
    ties go to the tag first in code-point order.  Tags are trimmed, and
    repeated rows and tags count once.  Rows without an id are left out.

    Tags with exactly the same carriers are alike in every respect but their
    name, so they are compared as one.  An artist with thousands of tags of
    its own therefore adds one tag to the comparison, not millions of pairs;
    its other tags are compared in blocks.  Ids are told by a 128-bit hash,
    which is shorter than their text, and equal sets by their size and the
    hashes of their ids.
    """
    artist = ["_id1", "_id2"]
    hashed = df.where(F.col(id_col).isNotNull()).select(
        tags_col, F.xxhash64(id_col).alias("_id1"), F.xxhash64(F.lit("second"), id_col).alias("_id2"))
    occ = explode_tags(hashed, tags_col, keep=artist, trim=True).distinct()
    carriers = ["n", "_h1", "_h2"]
    sets = occ.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("_id1").alias("_h1"), F.bit_xor("_id2").alias("_h2"))
    # A tag may stand in its own list, so lists are one longer until it is taken out.
    classes = (top_per_group(sets, carriers, [("tag", False, True)], k + 1)
               .groupBy(*carriers).agg(F.min("tag").alias("cls"), F.collect_list("tag").alias("names")))
    item = F.struct(F.col("tag").alias("cls"), "n").alias("item")
    met = pairs_in_groups(occ.join(classes.select(F.col("cls").alias("tag"), "n"), "tag").select(*artist, item), artist, "item", block)
    both = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    similarity = F.col("n_both") / (F.col("a.n") + F.col("b.n") - F.col("n_both"))
    ways = [F.struct(F.col(f"{x}.cls").alias("cls"), F.col(f"{y}.cls").alias("other"), "n_both", similarity.alias("similarity"))
            for x, y in (("a", "b"), ("b", "a"))]
    near = top_per_group(both.select(F.inline(F.array(*ways))), ["cls"], [("similarity", True, True), ("other", False, True)], k + 1)
    own = classes.select("cls", F.col("cls").alias("other"), F.col("n").alias("n_both"), F.lit(1.0).alias("similarity"))
    named = (near.drop("rn").unionByName(own).join(classes.select(F.col("cls").alias("other"), "names"), "other")
             .select("cls", "n_both", "similarity", F.explode("names").alias("related_tag")))
    lists = (top_per_group(named, ["cls"], [("similarity", True, True), ("related_tag", False, True)], k + 1)
             .groupBy("cls").agg(F.array_sort(F.collect_list(F.struct("rn", "related_tag", "n_both", "similarity"))).alias("near")))
    members = sets.join(classes.select(*carriers, "cls"), carriers).select("tag", "cls").join(lists, "cls")
    others = F.slice(F.filter("near", lambda x: x["related_tag"] != F.col("tag")), 1, k)
    return (members.select("tag", F.posexplode(others).alias("_at", "_near"))
            .select("tag", (F.col("_at") + 1).cast("int").alias("rn"), "_near.related_tag", "_near.n_both", "_near.similarity"))


def _without(text: Column, at: Column) -> Column:
    """``text`` without its letter ``at``, counted from 1; all of it at 0."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))


def _parts(names: DataFrame) -> DataFrame:
    """``key, id``: names of 14 to 29 letters under two thirds of themselves.

    Cut a name into three parts, and leave out the one with most edits.  One
    edit then leaves none in the other two, and two edits leave one at most.
    So variants share their first letters, their last ones, or some of both,
    once a letter is deleted if they may be two edits apart.
    """
    name, length = F.col("name"), F.char_length("name")

    def texts(two: int, one: int) -> Column:
        return F.posexplode(F.array(F.left(name, F.lit(two)), F.right(name, F.lit(two)),
                                    F.concat(F.left(name, F.lit(one)), F.right(name, F.lit(one))))).alias("part", "text")

    # The shorter variant may be in the range of lengths below.
    whole = names.where(length.between(14, 19)).select("id", texts(10, 5), F.lit(0).alias("i"))
    less = (names.where(length.between(18, SHORT - 1)).select("id", texts(13, 7))
            .select("*", F.explode(F.sequence(F.lit(1), F.char_length("text"))).alias("i")))
    return whole.unionByName(less).select("id", F.xxhash64("part", _without(F.col("text"), F.col("i"))).alias("key"))


def _remainders(names: DataFrame) -> DataFrame:
    """``key, id``: names under every text that is left after as many
    deletions as their own length allows, which are two at most."""
    length = F.char_length("name")
    once = (names.select("id", length.alias("length"), "name", F.explode(
        F.sequence(F.lit(0), F.when(length < 10, 0).otherwise(length))).alias("i"))
        .select("id", "length", "i", _without(F.col("name"), F.col("i")).alias("rest")))
    # The second letter to go stands behind the first, so no two letters are deleted twice.
    again = F.when((F.col("length") >= 20) & F.col("i").between(1, F.col("length") - 1),
                   F.concat(F.array(F.lit(0)), F.sequence("i", F.col("length") - 1))).otherwise(F.array(F.lit(0)))
    return (once.select("id", "rest", F.explode(again).alias("j"))
            .select("id", F.xxhash64(_without(F.col("rest"), F.col("j"))).alias("key")))


def _shared(keys: DataFrame) -> DataFrame:
    """``key, id, n``: the keys of several names, with the number of their rows.

    Nearly all keys belong to one name only, so the few others are written
    once, and later steps don't sort all keys again.
    """
    key = Window.partitionBy("key")
    return staged(keys.withColumns({"_least": F.min("id").over(key), "_most": F.max("id").over(key), "n": F.count("id").over(key)})
                  .where("_least < _most").select("key", "id", "n").distinct(), "names")


def _pairs_by_deletion(names: DataFrame, block: int) -> DataFrame:
    """``a, b``: ids of names of under 30 letters that may be variants.

    Names that are ``k`` edits apart become equal once at most ``k`` letters
    are deleted from each, and the shorter name loses fewer.  That takes up to
    400 texts a name.  So names of 15 letters or more are filed under a few
    parts first, and only those with a part that many names share are filed
    under all that is left of them.
    """
    short, length = names.where(F.char_length("name") < SHORT), F.char_length("name")
    parts = _shared(_parts(short))
    crowded = parts.where(F.col("n") > FEW).select("id").distinct()
    filed = short.where(length < 15).unionByName(short.where(length >= 15).join(crowded, "id", "left_semi"))
    return pairs_in_groups(parts.where(F.col("n") <= FEW).unionByName(_shared(_remainders(filed))), "key", "id", block)


def _pairs_by_segment(names: DataFrame) -> DataFrame:
    """``a, b``: ids of names that may be variants, the longer of 30 letters or more.

    A name that allows ``k`` edits has ``k + 1`` segments of equal length.  Go
    through them from the left, up to the first place ``i`` where no more than
    ``i`` edits have been met: segment ``i`` is free of edits, and ``i`` edits
    stand before it.  So the variant has this segment too, moved by ``i``
    letters at most.
    """
    length = F.char_length("name")
    size = F.floor(F.col("k") * 10 / (F.col("k") + 1)).cast("int")
    long = (names.where(length >= SHORT).select("id", "name", length.alias("length"), F.floor(length / 10).cast("int").alias("k"))
            .select("*", F.explode(F.sequence(F.lit(0), "k")).alias("i"))
            .select("k", "i", F.substring("name", F.col("i") * size + 1, size).alias("segment"), F.col("id").alias("_l"), F.col("length").alias("_n")))
    # A shorter variant may be in the range of lengths below.
    first, last = F.greatest(F.floor(length / 10), F.lit(SHORT // 10)).cast("int"), F.floor(length / 9).cast("int")
    other = (names.where(last >= SHORT // 10).select("id", "name", length.alias("length"), F.explode(F.sequence(first, last)).alias("k"))
             .select("*", F.explode(F.sequence(F.lit(0), "k")).alias("i"))
             .select("*", F.explode(F.sequence(-F.col("i"), F.col("i"))).alias("moved"))
             .select("k", "i", F.substring("name", F.col("i") * size + F.col("moved") + 1, size).alias("segment"), F.col("id").alias("_r"), F.col("length").alias("_m")))
    met = long.join(other, ["k", "i", "segment"]).where((F.col("_l") != F.col("_r")) & F.col("_n").between(F.col("_m"), F.col("_m") + F.col("k")))
    return met.select(F.least("_l", "_r").alias("a"), F.greatest("_l", "_r").alias("b"))


def name_variants(df: DataFrame, name_col: str = "artist_lastfm", id_col: str = "mbid", block: int = 1000) -> DataFrame:
    """``name_a, name_b, edits, n_artists_a, n_artists_b``: names that differ
    in at most a tenth of the longer one's letters.

    Names are compared in lower case without outer spaces; NULL and empty ones
    are left out.  An edit inserts, deletes or replaces one code point.

    Only names that have a long text in common are compared letter by letter:
    two thirds of a name that few others share, what is left after a few
    deletions, or a segment of a long name.  Together they miss no pair.
    """
    name = F.lower(F.btrim(F.col(name_col), F.lit(" ")))
    # A variant of a nine-letter name may have ten letters, and so one edit.
    names = staged(df.select(name.alias("name"), F.col(id_col).alias("_id")).where(F.char_length("name") >= 9)
                   .groupBy("name").agg(F.count_distinct("_id").alias("n_artists"))
                   .withColumn("id", F.monotonically_increasing_id()), "names")
    met = _pairs_by_deletion(names, block).unionByName(_pairs_by_segment(names)).distinct()
    one, two = (names.select(F.col("id").alias(x), F.struct("name", "n_artists").alias(f"_{x}")) for x in "ab")
    both = met.join(one, "a").join(two, "b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
    limit = F.floor(F.greatest(F.char_length("a.name"), F.char_length("b.name")) / 10).cast("int")
    # -1 beyond the limit, which ends most comparisons early.
    return (both.withColumn("edits", F.call_function("levenshtein", F.col("a.name"), F.col("b.name"), limit)).where("edits >= 0")
            .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "edits",
                    F.col("a.n_artists").alias("n_artists_a"), F.col("b.n_artists").alias("n_artists_b")))
