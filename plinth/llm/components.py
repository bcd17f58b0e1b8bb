"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.staging import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest of them.  Each step shortens paths, so the number of rounds grows
    with the logarithm of a component's size.  A node with very many links is
    summed up where its links lie and is joined like any other key, which
    Spark may split.  Nulls and links of a node with itself are left out.
    """
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    pairs = staged(known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("_m")).select("node", F.least("node", "_m").alias("_m"))
        large = (both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("_m").alias("low")).distinct())
        root = large.groupBy("node").agg(F.min("low").alias("_m"))
        small = (large.join(root, "node").where("low != _m").select(F.col("low").alias("node"), F.col("_m").alias("low"))
                 .unionByName(root.select("node", F.col("_m").alias("low"))).distinct())
        pairs = staged(small, "links")
        now = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("low").alias("node")).distinct()
    return pairs.select("node", F.col("low").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
