"""Exact quantiles without a sort.

A double's bits, read as a whole number, keep its order.  Each pass counts the
values by the next 16 of the 64 bits, only where the bits before are those of a
wanted quantile, so four passes find every quantile exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plinth.operators.partials import merge_parts

_DIGIT = 16


def _ordered_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers in the order of the values; both zeros are equal."""
    bits = (values + 0.0).view(np.uint64)
    top = np.uint64(1 << 63)
    return np.where(bits & top, ~bits, bits | top)


def _value(bits: int) -> float:
    top = 1 << 63
    return float(np.array([bits ^ top if bits & top else ~bits & (1 << 64) - 1], np.uint64).view(np.float64)[0])


def exact_quantiles(values: DataFrame, percents: Sequence[int]) -> list[float | None]:
    """For each percent, the smallest value with at least that share of all values at or below it.

    ``values`` has one double column; NULL and NaN are left out.  Without
    values every quantile is None.
    """
    return values_at(values, lambda n: [max(1, -(-p * n // 100)) for p in percents])


def values_at(values: DataFrame, places: Callable[[int], list[int]]) -> list[float | None]:
    """The values at some places of their order, counted from 1.

    ``places`` names them, given the number of values.  ``values`` is as in
    :func:`exact_quantiles`.
    """
    ranks, found = None, [0]
    for shift in range(64 - _DIGIT, -1, -_DIGIT):
        prefixes = np.array(sorted(set(found)), np.uint64)

        def count(batches: Iterator[pa.RecordBatch], shift=shift, prefixes=prefixes) -> np.ndarray:
            total = np.zeros((len(prefixes), 1 << _DIGIT), np.int64)
            for batch in batches:
                v = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
                digits = _ordered_bits(v[~np.isnan(v)]) >> np.uint64(shift)
                before = digits >> np.uint64(_DIGIT)
                at = np.minimum(np.searchsorted(prefixes, before), len(prefixes) - 1)
                met = prefixes[at] == before
                cells = at[met] << _DIGIT | (digits[met] & np.uint64((1 << _DIGIT) - 1)).astype(np.int64)
                total += np.bincount(cells, minlength=total.size).reshape(total.shape)
            return total

        counts = merge_parts(values, count)
        if ranks is None:
            n = 0 if counts is None else int(counts.sum())
            ranks = places(n)
            if not n:
                return [None] * len(ranks)
            found = [0] * len(ranks)
        upto = dict(zip(prefixes.tolist(), counts.cumsum(axis=1)))
        for i, prefix in enumerate(found):
            digit = int(np.searchsorted(upto[prefix], ranks[i]))
            ranks[i] -= int(upto[prefix][digit - 1]) if digit else 0
            found[i] = prefix << _DIGIT | digit
    return [_value(bits) for bits in found]
