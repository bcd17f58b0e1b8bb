"""Ordering, top-k and per-group ranking that hold up under skewed groups.

Orders are given as lists of ``(column, descending, nulls_last)`` triples so
that one description drives sorts, windows and the aggregate-based leader
search alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import ensure_checkpoint_dir

OrderSpec = Sequence[tuple[str, bool, bool]]


def sort_columns(order: OrderSpec) -> list[Column]:
    out = []
    for name, descending, nulls_last in order:
        c = F.col(name)
        if descending:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def top_rows(df: DataFrame, order: OrderSpec, k: int, offset: int = 0) -> DataFrame:
    """The first ``k`` rows of a total order after skipping ``offset``.

    Planned as a per-partition top-k followed by one small merge
    (``TakeOrderedAndProject``); the input is never fully sorted.
    """
    out = df.orderBy(*sort_columns(order))
    if offset:
        out = out.offset(offset)
    return out.limit(k)


def top_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, k: int,
                  rank_col: str = "rn") -> DataFrame:
    """Up to ``k`` best rows per group, numbered 1..k in ``rank_col``.

    The rank filter sits directly on ``row_number`` so Spark plans a
    ``WindowGroupLimit`` on the map side: at most ``k`` rows per group and
    input partition cross the shuffle, so a group holding a large share of
    the rows does not funnel them all into one task.
    """
    w = Window.partitionBy(*group).orderBy(*sort_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def min_key(order: OrderSpec, payload: Sequence[str] = ()) -> Column:
    """A struct whose minimum is the first row of ``order``.

    NULL placement is encoded in leading flags and descending numeric
    columns are negated, so no compared field is NULL.  Descending order is
    supported for numeric columns only.  ``payload`` columns ride along
    unchanged at the end.
    """
    fields = []
    for i, (name, descending, nulls_last) in enumerate(order):
        c = F.col(name)
        flag = c.isNull() if nulls_last else c.isNotNull()
        fields.append(flag.alias(f"_k{i}_null"))
        if descending:
            fields.append(F.coalesce(-c.cast("double"), F.lit(0.0)).alias(f"_k{i}"))
        else:
            fields.append(c.alias(f"_k{i}"))
    for p in payload:
        fields.append(F.col(p).alias(p))
    return F.struct(*fields)


def leader_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec,
                     payload: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """The first row of ``order`` in each group, as one aggregate.

    A ``min`` over a struct key combines partially on the map side, so every
    group, however large, leaves each input partition as a single row.
    Returns ``group`` columns, ``payload`` columns and any ``extra_aggs``.
    """
    agg = df.groupBy(*group).agg(F.min(min_key(order, payload)).alias("_lead"), *extra_aggs)
    extra_names = [c for c in agg.columns if c not in set(group) | {"_lead"}]
    return agg.select(*group, *[F.col("_lead")[p].alias(p) for p in payload], *extra_names)


def running_totals(df: DataFrame, group: Sequence[str], order: OrderSpec,
                   sums: dict[str, Column], num_chunks: int | None = None) -> DataFrame:
    """Append, for each ``name: column`` in ``sums``, the inclusive running sum
    of the column within ``group`` in ``order`` (a ROWS frame, so tied rows
    are summed one at a time in some order).

    Equivalent to ``sum(column) OVER (PARTITION BY group ORDER BY order ROWS
    UNBOUNDED PRECEDING)`` but safe when one group holds a large share of all
    rows: the rows are range-partitioned on (group, order), so a hot group is
    spread over many chunks.  Each chunk sums locally; per-(chunk, group)
    totals (at most one row per group and chunk) give each chunk's offset.
    The chunk assignment is checkpointed so both uses of it agree even if a
    task is re-run.  Group keys must not be NULL.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + sort_columns(order)
    names = list(sums)
    chunked = (df.select("*", *[sums[k].alias(f"_v_{k}") for k in names])
               .repartitionByRange(n, *keys)
               .withColumn("_chunk", F.spark_partition_id())
               .checkpoint(eager=True))
    upto = (Window.partitionBy("_chunk", *group).orderBy(*sort_columns(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.select("*", *[F.sum(f"_v_{k}").over(upto).alias(f"_l_{k}") for k in names])
    totals = chunked.groupBy("_chunk", *group).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in names])
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", *group, *[
        F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in names])
    joined = local.join(offsets, on=["_chunk", *group], how="inner")
    return joined.select(*df.columns, *[(F.col(f"_l_{k}") + F.col(f"_o_{k}")).alias(k) for k in names])


def number_within_groups(df: DataFrame, group: Sequence[str], order: OrderSpec,
                         out: str = "rn", num_chunks: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... within its group in ``order``: a skew-safe
    ``row_number()``.  Rows with a NULL group key are left out.

    Most groups fit into one task and are numbered there, after one shuffle.
    Only groups with more rows than an average chunk, of which there are
    fewer than chunks, are spread over several (see :func:`running_totals`).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for key in group:
        df = df.where(F.col(key).isNotNull())
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    chunk = sizes.agg((F.sum("_rows") / n).alias("_chunk"))
    large = F.broadcast(sizes.join(F.broadcast(chunk), F.col("_rows") > F.col("_chunk")).select(*group).checkpoint())
    within = Window.partitionBy(*group).orderBy(*sort_columns(order))
    whole = df.join(large, [*group], "left_anti").withColumn(out, F.row_number().over(within))
    spread = running_totals(df.join(large, [*group], "left_semi"), group, order, {out: F.lit(1)}, n)
    return whole.unionByName(spread.withColumn(out, F.col(out).cast("int")))
