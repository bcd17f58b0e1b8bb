"""A Merkle manifest of a table, and proofs that its rows are unchanged.

Every row is a leaf, hashed from its fields.  The leaves of a group, in order,
are joined two by two until one hash is left, the group's subroot; the
subroots, in order of their groups, are joined in the same way to the root.

The tree is stored as node rows.  A row names its parent, eight levels up, and
holds the hashes of the levels below it, so a table of a billion rows needs
four steps from leaf to subroot.  To check rows, a recursive query climbs from
every leaf: each step appends its siblings to the leaf's proof, as a row of
their own, and folds them into the hash of the row as received, which ends at
the root if the row is intact.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.staging import staged
from plinth.operators.ranking import running_totals

_LEVELS = 8
# Leaves that climb through one copy of a node row.  All leaves pass the top
# row, so it is offered once for each 65,536 of them.
_SLICE_BITS = 16

_CLIMB = f"""
WITH RECURSIVE climb (leaf, step, node, place, folded, siblings) AS (
    SELECT leaf, 0, node, place, received, X'' FROM {{leaves}}
    UNION ALL
    SELECT leaf, step + 1, parent, parent_place,
           aggregate(steps, folded, (h, s) -> unhex(sha2(CASE
               WHEN s.before THEN concat(lower(hex(s.sibling)), lower(hex(h)))
               ELSE concat(lower(hex(h)), lower(hex(s.sibling))) END, 256))),
           aggregate(steps, X'', (all, s) -> concat(all, s.sibling))
    FROM (SELECT c.leaf, c.step, c.folded, n.parent, n.parent_place, transform(n.levels, (level, k) -> struct(
                     coalesce(get(level, shiftright(c.place, k) ^ 1), X'') AS sibling,
                     shiftright(c.place, k) % 2 = 1 AS before)) AS steps
          FROM climb c JOIN {{nodes}} n ON c.node = n.node AND shiftright(c.leaf, {_SLICE_BITS}) = n.slice)
)
SELECT leaf, step, folded, siblings FROM climb LIMIT ALL
"""


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256, as 32 bytes, of a row's fields: ``-`` for a null, else the length in bytes, ``:`` and the value as text."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(level: Column) -> Column:
    """The level above: the hash of every two hashes, and of the last one alone if it is left over."""
    return F.transform(F.filter(level, lambda _, i: i % 2 == 0), lambda h, i: F.unhex(F.sha2(F.concat(
        hex_text(h), F.coalesce(hex_text(F.get(level, 2 * i + 1)), F.lit(""))), 256)))


def _run(tree: Column, place: Column, height: int, sign: int) -> Column:
    """The number of the node row above a node: unique for its tree, place and height."""
    first = F.shiftleft(F.shiftright(place, _LEVELS), height + _LEVELS)
    return sign * ((tree + first) * 64 + height)


def build_trees(nodes: DataFrame, largest: int, sign: int = 1) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of one tree for each ``first``, and the trees' tops.

    ``nodes``: ``first`` (a number for the tree, so that ``first + place`` is
    unique), ``size`` (the tree's lowest nodes), ``place`` from 0, ``hash``,
    and ``leaf`` to ``last_leaf``, the leaves of the whole table below the
    node.  ``largest`` is the greatest size.  A tree of one node has no rows.
    """
    stored, tops, height = [], [nodes.where("size = 1")], 0
    while largest > 1:
        runs = nodes.where("size > 1").groupBy("first", "size", _run(F.col("first"), F.col("place"), height, sign).alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("run"), F.min("leaf").alias("leaf"), F.max("last_leaf").alias("last_leaf"))
        runs = runs.select("*", F.shiftright(F.get("run", F.lit(0))["place"], _LEVELS).alias("place"), F.col("run.hash").alias("level_0")).drop("run")
        for k in range(_LEVELS):
            # A level is joined as long as the whole tree has several nodes on it.
            runs = runs.withColumn(f"level_{k + 1}", F.when(F.col("size") > 1 << k, _joined(F.col(f"level_{k}"))).otherwise(F.col(f"level_{k}")))
        runs = runs.withColumn("levels", F.filter(F.array(*[f"level_{k}" for k in range(_LEVELS)]), lambda _, k: F.col("size") > F.pow(F.lit(2), k)))
        runs = staged(runs.select("first", F.ceil(F.col("size") / (1 << _LEVELS)).cast("long").alias("size"), "node", "place", "leaf", "last_leaf",
                                  "levels", F.get(f"level_{_LEVELS}", F.lit(0)).alias("hash")), "merkle-runs")
        largest, height = -(-largest >> _LEVELS), height + _LEVELS
        above = F.when(F.col("size") > 1, _run(F.col("first"), F.col("place"), height, sign))
        stored.append(runs.select("first", "node", above.alias("parent"), "place", "leaf", "last_leaf", "levels"))
        nodes = runs.drop("node", "levels")
        tops.append(nodes.where("size = 1"))
    return stored, functools.reduce(DataFrame.unionByName, [t.select("first", "leaf", "last_leaf", "hash") for t in tops])


def verify_rows(rows: DataFrame, group: str, order: Sequence[str], stored: Sequence[Column], received: Sequence[Column]) -> DataFrame:
    """Build the manifest of ``rows`` from the fields ``stored`` and check each row's fields ``received`` against it.

    Trees are built by ``group`` (null first, then by UTF-8 bytes), their
    leaves in ``order``; rows equal in it follow by hash.  Returns the columns
    ``order`` with ``leaf``, ``subroot``, ``root`` and ``folded_root``,
    32-byte digests, and ``proof``: the siblings' digests from leaf to root,
    some behind each other in each binary value.  Equal rows
    are leaves of their own.  An empty table gives an empty result.
    """
    keys = [f"key_{i}" for i in range(len(order))]
    hashed = staged(rows.select(
        F.col(f"`{group}`").isNotNull().alias("named"), F.coalesce(F.col(f"`{group}`").cast("string"), F.lit("")).alias("tree"),
        *[F.col(f"`{c}`").alias(k) for c, k in zip(order, keys)], row_hash(stored).alias("hash"), row_hash(received).alias("received")), "merkle-rows")
    sizes = hashed.groupBy("named", "tree").agg(F.count(F.lit(1)).alias("size")).withColumn("all", F.lit(0))
    trees = staged(running_totals(sizes, ["all"], [("named", False, False), ("tree", False, False)], {"rank": F.lit(1), "upto": F.col("size")})
                   .select("named", "tree", "size", (F.col("upto") - F.col("size")).alias("first"), (F.col("rank") - 1).cast("long").alias("rank")), "merkle-trees")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    if not n_trees:
        digests = [F.lit(None).cast("binary").alias(c) for c in ("leaf", "subroot", "root")]
        return hashed.select(*[F.col(k).alias(c) for c, k in zip(order, keys)], *digests, F.array().cast("array<binary>").alias("proof"), F.col("received").alias("folded_root"))
    # The row above a tree's top is in the tree of subroots, if there are several.
    over = F.when(F.lit(n_trees > 1), _run(F.lit(1), F.col("rank"), 0, -1))
    placed = running_totals(hashed, ["named", "tree"], [*[(k, False, False) for k in keys], ("hash", False, False)], {"at": F.lit(1)})
    placed = placed.join(trees, ["named", "tree"]).withColumn("place", (F.col("at") - 1).cast("long"))
    alone = F.col("size") == 1
    leaves = staged(placed.select("first", "size", "place", (F.col("first") + F.col("place")).alias("leaf"), "hash", "received", *keys,
                                  F.when(alone, over).otherwise(_run(F.col("first"), F.col("place"), 0, 1)).alias("node"),
                                  (F.when(alone, F.col("rank")).otherwise(F.col("place")) % (1 << _LEVELS)).cast("int").alias("at")), "merkle-leaves")
    lower, subroots = build_trees(leaves.select("first", "size", "place", "hash", "leaf", F.col("leaf").alias("last_leaf")), largest)
    subroots = staged(subroots, "merkle-subroots")
    ranks = trees.select("first", "rank")
    upper, top = build_trees(ranks.join(subroots, "first").select(
        F.lit(1).cast("long").alias("first"), F.lit(n_trees).cast("long").alias("size"), F.col("rank").alias("place"), "hash", "leaf", "last_leaf"), n_trees, -1)
    top = top.first()
    linked = [n.join(ranks, "first").withColumns({"place": F.when(F.col("parent").isNull(), F.col("rank")).otherwise(F.col("place")),
                                                  "parent": F.coalesce("parent", over)}) for n in lower] + upper
    slices = F.explode(F.sequence(*[F.shiftright(c, _SLICE_BITS) for c in ("leaf", "last_leaf")]))
    nodes = [n.select("node", "parent", (F.col("place") % (1 << _LEVELS)).cast("int").alias("parent_place"), "levels", slices.alias("slice")) for n in linked]
    climbed = leaves.select("leaf", F.lit(0).alias("step"), F.col("received").alias("folded"), F.lit(b"").alias("siblings"))
    if nodes:
        climbed = rows.sparkSession.sql(_CLIMB, leaves=leaves.select("leaf", "node", F.col("at").alias("place"), "received"),
                                        nodes=functools.reduce(DataFrame.unionByName, nodes))
    # Each step's siblings cross the network once, however long the climb.
    climbed = climbed.groupBy("leaf").agg(F.max(F.struct("step", "folded"))["folded"].alias("folded_root"),
                                          F.array_sort(F.collect_list(F.struct("step", "siblings")))["siblings"].alias("proof"))
    return (leaves.drop("node", "size", "place").join(climbed, "leaf").join(subroots.select("first", F.col("hash").alias("subroot")), "first")
            .select(*[F.col(k).alias(c) for c, k in zip(order, keys)], F.col("hash").alias("leaf"), "subroot",
                    F.lit(bytes(top["hash"])).alias("root"), "proof", "folded_root"))
