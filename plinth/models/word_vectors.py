"""Word vectors from a vocabulary of any size, learned block against block.

Skip-gram with negative sampling learns two vectors a word: one for the word
itself and one for it as a neighbour.  Both tables are split into blocks of
words.  The corpus is read once, to add up how often each two words are near
each other; these sums are dealt to pairs of blocks.  Training takes turns: in
each turn every block of words meets another block of neighbours, so all blocks
train side by side and no two tasks change the same vector.  After as many
turns as there are blocks, every pair of blocks has met once.

A task holds two blocks and streams its sums, the driver holds no word at all,
and a word that is everywhere has at most one sum for each neighbour.  The
vectors depend on the corpus and the settings, not on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import staged

_CHUNK = 1000
_SHARED_NEGATIVES = 16
_PAIRS = "array<struct<word: int, near: int, weight: long>>"
_WORDS = "block int, side int, counts array<long>, data binary"


def _with_row(texts: DataFrame) -> DataFrame:
    """Number the rows, in a step of its own so that all tokens of a row share its number."""
    return texts.withColumn("_row", F.monotonically_increasing_id())


@dataclass(frozen=True)
class SkipGram:
    """Settings of the training.

    Words seen fewer than ``min_count`` times are left out.  ``negatives`` is
    how much weight words that aren't neighbours have, ``batch`` the number of
    pairs a step learns from.  ``block_words`` bounds
    the words of a block; there are at least ``min_blocks`` blocks.
    """

    size: int = 40
    window: int = 10
    min_count: int = 5
    seed: int = 17
    negatives: int = 5
    step: float = 0.1
    batch: int = 2048
    block_words: int = 1 << 15
    min_blocks: int = 2

    def fit(self, tokens: DataFrame, column: str = "tokens") -> DataFrame:
        """``word, vector`` for every frequent word of the token lists in ``column``; empty if there is none."""
        words = staged(self._numbered(tokens.select(F.explode(column).alias("word"))), "words")
        blocks = words.agg(F.max("blocks")).first()[0]
        if blocks is None:
            return tokens.sparkSession.createDataFrame([], "word string, vector array<double>")
        pairs = staged(self._pairs(tokens.select(F.col(column).alias("tokens")), words, blocks), "word-pairs", "turn")
        lots = max(1, round(pairs.count() / (blocks * blocks * self.batch)))
        counts = words.groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "n"))), lambda w: w["n"]).alias("counts"))
        state = counts.select("block", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"), "counts", F.lit(None).cast("binary").alias("data"))
        for turn in range(blocks):
            state = staged(self._turn(state, pairs.where(F.col("turn") == turn), turn, blocks, lots), "word-blocks")
        vectors = state.where("side = 0").select("block", "data").mapInArrow(self._vectors, "block int, slot int, vector array<double>")
        return words.join(vectors, ["block", "slot"]).select("word", "vector")

    def _numbered(self, words: DataFrame) -> DataFrame:
        """``word, n, blocks, block, slot``: each frequent word's place in its block."""
        frequent = staged(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= self.min_count), "word-counts")
        blocks = max(self.min_blocks, -(-frequent.count() // self.block_words))
        dealt = frequent.withColumns({"blocks": F.lit(blocks), "block": F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int")})
        return dealt.withColumn("slot", F.row_number().over(Window.partitionBy("block").orderBy("word")) - 1)

    def _pairs(self, tokens: DataFrame, words: DataFrame, blocks: int) -> DataFrame:
        """``turn, word_block, word, near, weight``: how often two words are near each other.

        Nearer neighbours weigh more, as if the window's width were drawn
        anew for each word.  Texts are read in parts of 1,000 tokens.
        """
        placed = _with_row(tokens).select("_row", F.posexplode("tokens").alias("at", "word"))
        known = placed.join(words.select("word", F.struct("block", "slot").alias("w")), "word")
        parts = known.groupBy("_row", F.floor(F.col("at") / _CHUNK).alias("part")).agg(F.array_sort(F.collect_list(F.struct("at", "w"))).alias("part_words"))
        at = parts.select(F.col("part_words.w").alias("ws"))
        near = at.select("ws", F.posexplode("ws").alias("i", "a")).select("a", F.posexplode(F.slice("ws", F.col("i") + 2, self.window)).alias("d", "b"))
        one_way = near.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum(self.window - F.col("d")).alias("weight"))
        both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        return one_way.select(both.alias("p"), "weight").select(
            F.pmod(F.col("p.b.block") - F.col("p.a.block"), F.lit(blocks)).alias("turn"), F.col("p.a.block").alias("word_block"),
            F.col("p.a.slot").alias("word"), F.col("p.b.slot").alias("near"), "weight")

    def _turn(self, state: DataFrame, pairs: DataFrame, turn: int, blocks: int, lots: int) -> DataFrame:
        """Train each block of words against the block of neighbours that is ``turn`` blocks on.

        The pairs come in ``lots`` drawn by hash, each of them one step.
        """
        task = F.when(F.col("side") == 0, F.col("block")).otherwise(F.pmod(F.col("block") - turn, F.lit(blocks)))
        held = state.select(task.alias("task"), F.lit(-1).alias("lot"), "side", "block", "counts", "data", F.lit(None).cast(_PAIRS).alias("pairs"))
        lot = F.pmod(F.xxhash64("word", "near"), F.lit(lots)).cast("int")
        met = pairs.groupBy(F.col("word_block").alias("task"), lot.alias("lot")).agg(F.array_sort(F.collect_list(F.struct("word", "near", "weight"))).alias("pairs"))
        dealt = held.unionByName(met, allowMissingColumns=True).repartitionById(blocks, F.col("task")).sortWithinPartitions("task", "lot", "side")
        return dealt.select("block", "side", "counts", "data", "pairs").mapInArrow(self._train, _WORDS)

    def _start(self, row: dict) -> np.ndarray:
        """A block's vectors with, in the last column, the sum of squared gradients."""
        shape = (len(row["counts"]), self.size + 1)
        if row["data"] is not None:
            return np.frombuffer(row["data"], np.float32).reshape(shape).copy()
        table = np.zeros(shape, np.float32)
        if row["side"] == 0:
            table[:, :-1] = np.random.default_rng([self.seed, row["block"]]).uniform(-0.5, 0.5, (shape[0], self.size)) / self.size
        return table

    def _train(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tables = [], []
        for batch in batches:
            first = 0
            for row in batch.slice(0, 2).to_pylist() if len(held) < 2 else []:
                if row.pop("pairs") is None:
                    first += 1
                    held.append(row)
                    tables.append(self._start(row))
            if first:
                noise = np.cumsum(np.array(held[-1]["counts"], float) ** 0.75)
                rng = np.random.default_rng([self.seed, held[0]["block"], held[-1]["block"]])
            for lot in batch.column("pairs").slice(first):
                word, near, weight = (lot.values.field(c).to_numpy() for c in ("word", "near", "weight"))
                self._update(*tables, word, near, weight.astype(np.float32) / self.window, noise, rng)
        for row, table in zip(held, tables):
            yield pa.RecordBatch.from_pylist([{**row, "data": table.tobytes()}],
                                             pa.schema([("block", pa.int32()), ("side", pa.int32()), ("counts", pa.list_(pa.int64())), ("data", pa.binary())]))

    def _update(self, words, nears, a, b, weight, noise, rng) -> None:
        """One step for pairs ``a``, ``b`` seen ``weight`` times, against words drawn by frequency."""
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        u, v = words[a, :-1], nears[b, :-1]
        others = np.searchsorted(noise, rng.random(_SHARED_NEGATIVES) * noise[-1])
        w = nears[others, :-1]
        pull = (weight * (1 - sigmoid((u * v).sum(1))))[:, None]
        push = weight[:, None] * (self.negatives / _SHARED_NEGATIVES) * sigmoid(np.einsum("id,jd->ij", u, w))
        self._move(words, a, pull * v - np.einsum("ij,jd->id", push, w))
        self._move(nears, np.concatenate([b, others]), np.concatenate([pull * u, -np.einsum("ij,id->jd", push, u)]))

    def _move(self, table, rows, change) -> None:
        """Add up the changes of each row and scale them by the row's history."""
        order = np.argsort(rows, kind="stable")
        found, first = np.unique(rows[order], return_index=True)
        total = np.add.reduceat(change[order], first)
        table[found, -1] += (total * total).mean(1)
        table[found, :-1] += self.step * total / np.sqrt(table[found, -1:] + 1e-12)

    def _vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.frombuffer(row["data"], np.float32).reshape(-1, self.size + 1)[:, :-1].astype(float)
                for i in range(0, len(table), 10_000):
                    part = table[i:i + 10_000]
                    ends = np.arange(len(part) + 1, dtype=np.int32) * self.size
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), row["block"], np.int32)), pa.array(np.arange(i, i + len(part), dtype=np.int32)),
                                                      pa.ListArray.from_arrays(ends, part.ravel())], ["block", "slot", "vector"])


def average_vectors(texts: DataFrame, vectors: DataFrame, keep: Sequence[str], size: int, column: str = "tokens", out: str = "embedding") -> DataFrame:
    """``keep`` columns and the mean vector of each text; unknown words count as zeros, a text without words is zero."""
    each = _with_row(texts).select("_row", F.greatest(F.size(column), F.lit(1)).alias("_n"), *keep, F.explode_outer(column).alias("word"))
    sums = (each.join(vectors, "word", "left").groupBy("_row", "_n", *keep)
            .agg(*[F.sum(F.col("vector")[i]).alias(f"_{i}") for i in range(size)]))
    return sums.select(*keep, F.array(*[F.coalesce(F.col(f"_{i}") / F.col("_n"), F.lit(0.0)) for i in range(size)]).alias(out))
