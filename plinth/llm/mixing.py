"""Mixing sources to target weights, counted in words.

Each document gets a hash-random key.  Within its source, documents are
sorted by key over many tasks and their sizes are added up; the mix takes
whole passes over a source as long as its budget lasts, then the documents up
to the place where the running sum meets the rest of it.  Documents are taken
whole, so what is left at that place goes to the one document behind it whose
size comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.staging import staged
from plinth.operators.ranking import running_totals
from plinth.session import local_frame

WEIGHTS, MAX_REPEATS = (1, 2, 3), 3
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Words of the whole text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> list[float]:
    """Shares of the summed sizes by repeating weights, none above ``repeats`` times its
    source's size; what a source can't take is shared among the others by weight."""
    total, targets = float(sum(sizes)), [0.0] * len(sizes)
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    free, left = set(range(len(sizes))), total
    while free:
        unit = left / sum(weight[i] for i in free)
        full = {i for i in free if weight[i] * unit > repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else weight[i] * unit
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def mixing_key(doc_id: Column, seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each source of ``sized`` (``source``, ``key``, ``size``).

    ``source_size`` and ``target``; ``passes``: how often it is taken whole;
    ``last_key``: documents up to this key are taken once more, and so is the
    one with ``extra_key`` (null: none).  Copies of one document have the same
    key and are taken together.
    The list of sources is held on the driver; null counts as a source, sorted
    last.
    """
    spark = sized.sparkSession
    keyed = staged(sized.groupBy("source", "key").agg(F.sum("size").alias("size")), "mixing-keys")
    sources = keyed.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources = sorted(sources, key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    rows = []
    for r, target in zip(sources, source_targets([r["n"] for r in sources], weights, repeats)):
        budget = round(target)
        passes = min(repeats, budget // r["n"]) if r["n"] else 0
        rows.append((r["source"], r["n"], target, passes, budget - passes * r["n"]))
    plan = local_frame(spark, rows, "source string, source_size long, target double, passes long, rest long")
    named = keyed.select(F.coalesce("source", F.lit("")).alias("_s"), F.col("source").isNull().alias("_null"), "key", "size")
    sums = running_totals(named, ["_null", "_s"], [("key", False, False)], {"upto": F.col("size")})
    sums = sums.select(F.when(~F.col("_null"), F.col("_s")).alias("_source"), "key", "size", "upto")
    # One row for each source: broadcast like the plan itself.
    same = F.col("_source").eqNullSafe(F.col("source"))
    filled = (sums.join(F.broadcast(plan), same).where(F.col("upto") <= F.col("rest"))
              .groupBy(F.col("source").alias("_source")).agg(F.max("key").alias("last_key"), F.max("upto").alias("_filled")))
    plan = staged(plan.join(filled, same, "left").drop("_source")
                  .withColumn("_gap", F.col("rest") - F.coalesce("_filled", F.lit(0))), "mixing-plan")
    behind = (F.col("last_key").isNull() | (F.col("key") > F.col("last_key"))) & (F.abs(F.col("size") - F.col("_gap")) < F.col("_gap"))
    extra = (keyed.withColumnRenamed("source", "_source").join(F.broadcast(plan), same).where(behind)
             .groupBy("_source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")), "key"))["key"].alias("extra_key")))
    return plan.join(extra, same, "left").select("source", "source_size", "target", "passes", "last_key", "extra_key")


def _mixed(docs: DataFrame, weights: tuple[int, ...], repeats: int, seed: int) -> DataFrame:
    """Structs ``_doc``, a row of ``docs``, and ``_mix``; see :func:`mix_sources`."""
    key = mixing_key(F.col("doc_id"), seed)
    plan = staged(mixing_plan(docs.select("source", key.alias("key"), word_count(F.col("text")).alias("size")), weights, repeats), "mixing-plan")
    plan = plan.select(F.struct("*").alias("_plan"))
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                        word_count(F.col("text")).alias("_size"), key.alias("_key"))
    # A row for each source, which the driver has already held.
    joined = sized.join(F.broadcast(plan), F.col("_doc.source").eqNullSafe(F.col("_plan.source")), "left")
    once_more = (F.coalesce(F.col("_key") <= F.col("_plan.last_key"), F.lit(False)) | F.col("_key").eqNullSafe(F.col("_plan.extra_key"))).cast("long")
    taken = F.least(F.col("_plan.passes") + once_more, F.lit(repeats)) * F.col("_size")
    return joined.select("_doc", F.struct(F.col("_size").alias("size"), "_plan.source_size", "_plan.target", taken.alias("taken")).alias("_mix"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``_mix`` behind them, which takes the place of a column of that name.

    ``_mix`` has ``size`` (words), ``source_size``, ``target`` (of the
    document's source) and ``taken``: the words that the mix takes of the
    document, repeats counted, a multiple of its size up to ``repeats * size``.
    The same rows give the same mix in any partitioning.
    """
    mixed = _mixed(docs, weights, repeats, seed)
    return mixed.select(*[F.col(f"_doc.`{c}`") for c in docs.columns if c != "_mix"], "_mix")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a whole row for each time a document is taken.

    Documents without words are not taken.
    """
    mixed = _mixed(docs, weights, repeats, seed)
    copies = F.when(F.col("_mix.size") > 0, F.col("_mix.taken") / F.col("_mix.size")).otherwise(0).cast("int")
    return mixed.select(F.explode(F.array_repeat("_doc", copies)).alias("_doc")).select("_doc.*")
