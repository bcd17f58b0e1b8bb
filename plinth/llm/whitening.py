"""Whitening of embeddings by shifted Cholesky QR.

Vectors are whole numbers (see :func:`fixed_point`), so their sums are exact
and rows can be centred before anything is multiplied.  Each pass over the
centred rows sums up their Gram matrix; its Cholesky factor, solved against
the rows in the next pass, makes their columns more nearly orthogonal.  The
first factors are shifted, so they exist even for nearly dependent columns.
The product of the factors is the R of a QR decomposition, and its singular
vectors and values are the principal components and their spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.partials import merge_parts, number_rows

#: Spread, as a part of the whole, below which a direction counts as constant.
CONSTANT = 1e-10
_EPS = np.finfo(float).eps


def fixed_point(vector: Column, scale: float = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * x) + offset`` for every entry, as longs; null for a vector that is null or has a null or non-finite entry."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: (F.floor(x.cast("double") * scale) + offset).cast("long")))


@dataclass
class Whitening:
    """What was learned: ``n`` rows with these ``sums``, and by component its unit vector (a column) and variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` less the mean, with the whole part taken off exactly."""
        whole, rest = np.divmod(self.sums, max(1, self.n))
        return (rows - whole).astype(float) - rest / max(1, self.n)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """Sum over the dimensions of (n x - sum)^2, exact; null where it exceeds a long."""
        whole, rest = np.divmod(self.sums, max(1, self.n))
        apart = (rows - whole) * self.n - rest
        fits = (apart.astype(float)**2).sum(1) < 2.0**63 * (1 - 1e-9)
        return pa.array((np.where(fits[:, None], apart, 0)**2).sum(1), mask=~fits)


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def _gram(vectors: DataFrame, transform) -> np.ndarray:
    def reduce(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = transform(number_rows(batch))
                total = rows.T @ rows + (0 if total is None else total)
        return total

    return merge_parts(vectors, reduce)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from all rows of ``vectors``, one column of equally long arrays of longs without nulls.

    At most ``components`` are returned, by falling variance, each with its
    largest entry positive.  Constant directions have none, so the result may
    have fewer.  Returns None for a table without rows.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        parts = [np.append(number_rows(b).sum(0), b.num_rows) for b in batches if b.num_rows]
        return np.sum(parts, 0)[None] if parts else None

    sums = merge_parts(vectors, add_up)
    if sums is None:
        return None
    n, d = int(sums[0, -1]), sums.shape[1] - 1
    fit = Whitening(n, sums[0, :-1], np.zeros((d, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []
    gram = _gram(vectors, fit.centred)
    fit.total_variance = float(np.trace(gram)) / n
    size = np.trace(gram)
    if size == 0:
        return fit
    # A tiny multiple of the identity stands below the rows: with it every column has some length of its own.
    below = np.eye(d) * CONSTANT * 1e-2 * np.sqrt(size)
    gram = gram + below.T @ below
    shift = 11 * (n * d + d * (d + 1)) * _EPS * size
    while True:
        try:
            near = np.abs(gram - np.eye(d)).max() < 0.01
            factors.append(np.linalg.cholesky(gram + (0 if near else min(shift, 0.1 * np.trace(gram)) * np.eye(d))).T)
        except np.linalg.LinAlgError:
            shift *= 100
            continue
        if near:
            break
        gram = _gram(vectors, lambda rows: _solved(fit.centred(rows), factors))
        own = _solved(below, factors)
        gram = gram + own.T @ own
        shift = 11 * (n * d + d * (d + 1)) * _EPS * np.trace(gram)
    r = np.eye(d)
    for factor in factors:
        r = factor @ r
    _, spread, axes = np.linalg.svd(r)
    keep = (spread > CONSTANT * np.sqrt(size)) & (np.arange(d) < components)
    axes = axes[keep] * np.sign(axes[keep, np.abs(axes[keep]).argmax(1)])[:, None]
    fit.components, fit.variances = axes.T, spread[keep]**2 / n
    return fit


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    k = len(fit.variances)
    sums = _gram(vectors, lambda rows: np.column_stack([fit.whitened(rows), np.ones(len(rows))])) / fit.n
    mean = sums[-1, :k]
    return float(np.abs(sums[:k, :k] - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Two columns (a key and the vector) become ``key``, ``deviation`` and ``whitened``, an array by component."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = number_rows(batch, 1)
            values = fit.whitened(rows)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), fit.deviations(rows), pa.ListArray.from_arrays(ends, values.ravel())], ["key", "deviation", "whitened"])

    key = vectors.schema[0].dataType.simpleString()
    return vectors.mapInArrow(project, f"key {key}, deviation long, whitened array<double>")
