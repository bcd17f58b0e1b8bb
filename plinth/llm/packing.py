"""Best-fit packing of token pieces into sequences, improved by local search.

Pieces of one length are interchangeable, so the packing is worked out on how
many pieces of each length there are.  What it handles is a bin pattern (the
lengths in a sequence) and how many sequences have it; its size depends on the
number of different lengths, not on the number of documents.  The pieces are
then numbered within their length and take their places in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.token_encoding import encoded_documents
from plinth.operators.ranking import running_totals

Bins = dict[tuple[int, ...], int]


def best_fit(counts: dict[int, int], capacity: int) -> Bins:
    """Longest pieces first, each into the fullest sequence that still holds it."""
    by_gap: dict[int, Bins] = defaultdict(dict)
    by_gap[capacity][()] = sum(counts.values())
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = min(g for g in by_gap if g >= length)
            pattern, bins = next(iter(by_gap[gap].items()))
            each = min(gap // length, left)
            used = min(bins, left // each)
            left -= used * each
            _shift(by_gap[gap], pattern, -used)
            if not by_gap[gap]:
                del by_gap[gap]
            _shift(by_gap[gap - each * length], pattern + (length,) * each, used)
    return {p: n for bins in by_gap.values() for p, n in bins.items() if p}


def _shift(bins: Bins, pattern: tuple[int, ...], n: int) -> None:
    bins[pattern] = bins.get(pattern, 0) + n
    if not bins[pattern]:
        del bins[pattern]


def _gives(pattern: tuple[int, ...]) -> dict[int, tuple[int, ...]]:
    """One or two pieces of a sequence for each length that they can have together."""
    kinds = sorted(set(pattern))
    pairs = {x + y: (x, y) for i, x in enumerate(kinds) for y in kinds[i:] if x != y or pattern.count(x) > 1}
    return pairs | {x: (x,) for x in kinds}


def _exchange(a: tuple[int, ...], b: tuple[int, ...], gap: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """What ``a`` gives and gets so that ``b`` gains most, at most ``gap``."""
    gives, backs = _gives(a), [0, *sorted(set(b))]
    _, total, back = max((s - m, s, m) for s in gives for m in backs if s - m <= gap)
    return gives[total], (back,) if back else ()


class _Underfull:
    """The underfull patterns, with what each can give and take as bits for lengths.

    A sequence can take a length if it has room for it once it gives nothing
    or one piece back, and is fuller afterwards.
    """

    def __init__(self, capacity: int):
        self.capacity, self.words = capacity, capacity // 64 + 1
        self.slot: dict[tuple[int, ...], int] = {}
        self.patterns: list[tuple[int, ...] | None] = []
        self.free: list[int] = []
        self._grow(256)

    def _grow(self, n: int) -> None:
        old = len(self.patterns)
        self.free += range(n - 1, old - 1, -1)
        self.patterns += [None] * (n - old)
        bits, fill = np.zeros((2, n, self.words), np.uint64), np.full(n, -1)
        if old:
            bits[:, :old], fill[:old] = self.bits, self.fill
        self.bits, self.fill = bits, fill

    def add(self, pattern: tuple[int, ...]) -> None:
        if not self.free:
            self._grow(2 * len(self.patterns))
        at = self.slot[pattern] = self.free.pop()
        gap = self.capacity - sum(pattern)
        give = sum(1 << s for s in _gives(pattern))
        take = 0
        for back in {0, *pattern}:
            take |= ((1 << gap) - 1) << (back + 1)
        for kind, value in enumerate((give, take)):
            self.bits[kind, at] = np.frombuffer(value.to_bytes(8 * self.words, "little"), "<u8")
        self.patterns[at], self.fill[at] = pattern, sum(pattern)

    def remove(self, pattern: tuple[int, ...]) -> None:
        at = self.slot.pop(pattern)
        self.bits[:, at], self.fill[at], self.patterns[at] = 0, -1, None
        self.free.append(at)

    def partner(self, pattern: tuple[int, ...], alone: bool) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
        """A giver and a taker at least as full, one of which is ``pattern``; ``alone`` if it has no second sequence."""
        at = self.slot[pattern]
        takers = (self.bits[1] & self.bits[0, at]).any(1) & (self.fill >= self.fill[at])
        takers[at] &= not alone
        if takers.any():
            return pattern, self.patterns[int(np.where(takers, self.fill, -1).argmax())]
        givers = (self.bits[0] & self.bits[1, at]).any(1) & (self.fill <= self.fill[at])
        givers[at] = False
        if givers.any():
            return self.patterns[int(np.where(givers, self.fill, self.capacity).argmin())], pattern
        return None


def _without(pattern: tuple[int, ...], gone: tuple[int, ...]) -> list[int]:
    rest = list(pattern)
    for x in gone:
        rest.remove(x)
    return rest


def local_search(bins: Bins, capacity: int) -> Bins:
    """Move and exchange pieces between underfull sequences while the sum of
    squared fills grows, which drains the emptiest ones until they are gone.

    A sequence gives one or two pieces to one at least as full, for none or
    one.  Ends when no such exchange is left, or when no packing could use
    fewer sequences.  A pattern that found no partner is looked at again only
    from the side of patterns that are new since.
    """
    bins = dict(bins)
    fewest = -(-sum(sum(p) * n for p, n in bins.items()) // capacity)
    total = sum(bins.values())
    under = _Underfull(capacity)
    waiting: list[tuple[int, tuple[int, ...]]] = []

    def change(pattern: tuple[int, ...], n: int) -> None:
        before = bins.get(pattern, 0)
        _shift(bins, pattern, n)
        if sum(pattern) == capacity:
            return
        if not before:
            under.add(pattern)
        if pattern not in bins:
            under.remove(pattern)
        elif n > 0 and before < 2:
            heappush(waiting, (sum(pattern), pattern))

    for pattern in bins:
        if sum(pattern) < capacity:
            under.add(pattern)
            waiting.append((sum(pattern), pattern))
    heapify(waiting)
    while waiting and total > fewest:
        pattern = waiting[0][1]
        found = under.partner(pattern, bins[pattern] < 2) if pattern in bins else None
        if not found:
            heappop(waiting)
            continue
        a, b = found
        give, back = _exchange(a, b, capacity - sum(b))
        n = bins[a] // 2 if a == b else min(bins[a], bins[b])
        change(a, -n)
        change(b, -n)
        rest = tuple(sorted([*_without(a, give), *back], reverse=True))
        if rest:
            change(rest, n)
        else:
            total -= n
        change(tuple(sorted([*_without(b, back), *give], reverse=True)), n)
    return bins


def places(bins: Bins) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: from piece number ``first`` of a
    ``length`` on, into sequences from ``sequence`` on, at ``offset``."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, n in sorted(bins.items(), reverse=True):
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    rows.sort()
    return dict(zip(("length", "first", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    ``order`` names the columns that number the pieces of one length; rows
    that tie there may swap places.  No piece is cut, left out or repeated.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = places(local_search(best_fit(counts, capacity), capacity))
    keys = table["length"] << 44 | table["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"][row] + number.to_numpy() - table["first"][row], "offset": table["offset"][row]})

    numbered = running_totals(pieces, ["length"], [(c, False, False) for c in order], {"_number": F.lit(1).cast("long")})
    return numbered.withColumn("_at", place("length", F.col("_number") - 1)).select(*pieces.columns, "_at.*")


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 1024) -> DataFrame:
    """Cut each document's ids into pieces of ``capacity``; the first takes what is left over.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (bytes).
    A null text gives one piece that holds the end id alone.
    """
    ids = encoded_documents(docs, tokenizer_json).withColumnRenamed("ids", "_ids")
    n = (F.octet_length("_ids") / 4).cast("long")
    last = F.ceil(n / capacity) - 1
    short = n - last * capacity

    def piece(i):
        start = F.when(i == 0, F.lit(0)).otherwise(short + (i - 1) * capacity).cast("long")
        length = F.when(i == 0, short).otherwise(F.lit(capacity)).cast("long")
        return F.struct(i.cast("int").alias("piece"), start.alias("start"), length.alias("length"),
                        F.substring("_ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    cut = F.transform(F.sequence(F.lit(0).cast("long"), last), piece)
    return ids.select("doc_id", F.explode(cut).alias("_piece")).select("doc_id", "_piece.*")
