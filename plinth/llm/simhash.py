"""Near-duplicates by SimHash, found with vantage-point trees.

Fingerprints are dealt to shards by a tree whose nodes compare the Hamming
distance to a vantage point with a radius.  By the triangle inequality a
neighbour within k bits lies at a distance that differs by at most k, so only
fingerprints in a ring of that width outside the radius are also handed
inside; every pair then meets in one shard at least.  A pair within k bits
has one 32-bit half within k // 2 bits.  There is a tree for each half, whose
rings are that much narrower.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.staging import staged

SHINGLE, SEED, MAX_BITS = 3, 42, 3
_SHARD, _SAMPLE, _BLOCK = 2000, 65_536, 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, width: int = SHINGLE, seed: int = SEED) -> int:
    """The 64-bit fingerprint of a whole text; zero if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), ends[min(width, len(words)) - 1:].tolist())]
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], "<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def simhash_column(text: Column, width: int = SHINGLE, seed: int = SEED) -> Column:
    """The fingerprint's 64 bits as a long."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width, seed) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


@dataclass
class VantageTree:
    """Inner nodes as arrays; a child below zero is shard ``-1 - child``."""

    half: int
    point: np.ndarray
    radius: np.ndarray
    inside: np.ndarray
    outside: np.ndarray
    shards: int

    def shards_of(self, values: np.ndarray, ring: int) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``values``, shard) pairs; a row goes to each shard that may hold a neighbour."""
        own = (values >> np.uint64(32 * self.half) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        row, node = np.arange(len(values)), np.full(len(values), 0 if len(self.point) else -1)
        rows, shards = [], []
        while len(row):
            done = node < 0
            rows.append(row[done])
            shards.append(-1 - node[done])
            row, node = row[~done], node[~done]
            far = np.bitwise_count(own[row] ^ self.point[node]).astype(int) - self.radius[node]
            near = far <= ring
            row, node = (np.concatenate([row[far > 0], row[near]]),
                         np.concatenate([self.outside[node[far > 0]], self.inside[node[near]]]))
        return np.concatenate(rows or [row]), np.concatenate(shards or [row])


def grow_tree(sample: np.ndarray, total: int, half: int, ring: int, shard: int = _SHARD, seed: int = 1) -> VantageTree:
    """Split the sample until a shard would hold about ``shard`` of all ``total`` fingerprints.

    A node's vantage point is one of its own fingerprints.  A node whose ring
    would hand over half of it stays whole: its members are neighbours anyway.
    """
    rng = np.random.default_rng(seed)
    own = (np.sort(sample) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    each = max(1.0, total / max(1, len(own)))
    nodes: list[list[int]] = []
    shards = 0

    def grow(members: np.ndarray) -> int:
        nonlocal shards
        best = None
        if len(members) * each > shard and len(members) >= 8:
            for point in rng.choice(members, 4):
                far = np.bitwise_count(members ^ point).astype(int)
                radius = int(np.median(far)) - 1
                handed = ((far > radius) & (far <= radius + ring)).mean()
                share = (far <= radius).mean()
                if 0 < share < 1 and handed < 0.5 and share + handed < 0.95 and (best is None or handed < best[0]):
                    best = (handed, point, radius, far)
        if best is None:
            shards += 1
            return -shards
        _, point, radius, far = best
        at = len(nodes)
        nodes.append([int(point), radius, 0, 0])
        nodes[at][2] = grow(members[far <= radius + ring])
        nodes[at][3] = grow(members[far > radius])
        return at

    grow(own)
    table = np.array(nodes, np.int64).reshape(-1, 4).T
    return VantageTree(half, table[0].astype(np.uint32), table[1], table[2], table[3], shards)


def near_links(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that join all values within ``max_bits`` of each other into their components.

    Compares blocks of values, and keeps of each block's answers only what
    joins parts that were separate; no pair of values is skipped.
    """
    root = np.arange(len(values))
    kept = [np.zeros((0, 2), int)]
    for a in range(0, len(values), _BLOCK):
        for b in range(a, len(values), _BLOCK):
            i, j = np.nonzero(np.bitwise_count(values[a:a + _BLOCK, None] ^ values[None, b:b + _BLOCK]) <= max_bits)
            i, j = i + a, j + b
            while len(apart := np.flatnonzero(root[i] != root[j])):
                i, j = i[apart], j[apart]
                high, low = np.maximum(root[i], root[j]), np.minimum(root[i], root[j])
                order = np.lexsort((low, high))
                first = order[np.append(True, high[order][1:] != high[order][:-1])]
                root[high[first]] = low[first]
                kept.append(np.column_stack([i[first], j[first]]))
                while (root[root] != root).any():
                    root = root[root]
    return values[np.concatenate(kept)]


def fingerprint_components(fingerprints: DataFrame, max_bits: int = MAX_BITS, shard: int = _SHARD) -> DataFrame:
    """``fingerprint`` and ``root`` for every distinct fingerprint that has a neighbour.

    The trees are grown on the driver from at most 65,536 fingerprints, those
    with the smallest hashes; all fingerprints then go through them.
    """
    distinct = staged(fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct(), "fingerprints")
    total, ring = distinct.count(), max_bits // 2
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(_SAMPLE).collect()], np.int64).view(np.uint64)
    trees = [grow_tree(sample, total, half, ring, shard) for half in (0, 1)]

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            values = part["fingerprint"].to_numpy(np.int64)
            for k, tree in enumerate(trees):
                rows, shards = tree.shards_of(values.view(np.uint64), ring)
                yield pd.DataFrame({"shard": 2 * shards + k, "fingerprint": values[rows]})

    def link(part: pd.DataFrame) -> pd.DataFrame:
        pairs = near_links(np.sort(part["fingerprint"].to_numpy(np.int64)).view(np.uint64), max_bits)
        return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

    links = (distinct.mapInPandas(deal, "shard long, fingerprint long")
             .groupBy("shard").applyInPandas(link, "a long, b long"))
    return connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Texts without words have fingerprint zero and are linked like any others.
    Equal fingerprints are one node, so a group of copies costs no pairs.
    """
    marked = staged(docs.select("doc_id", simhash_column(F.col("text"), width).alias("fingerprint")), "simhash")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    roots = fingerprint_components(marked, max_bits)
    joined = classes.join(roots, "fingerprint", "left").select("fingerprint", "_first", F.coalesce("root", "fingerprint").alias("_root"))
    least = joined.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = staged(joined.join(least, "_root").select("fingerprint", "component_id"), "simhash-classes")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
