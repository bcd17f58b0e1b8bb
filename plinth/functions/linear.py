"""Column arithmetic for linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def linear_combination(cols: Sequence[str], weights: Sequence[float], bias: float = 0.0) -> Column:
    """``sum_j w_j * col_j + bias``; NULL when any input is NULL."""
    if len(cols) != len(weights):
        raise ValueError(f"{len(cols)} columns but {len(weights)} weights")
    expr = F.lit(float(bias))
    for c, w in zip(cols, weights):
        expr = expr + F.col(c) * F.lit(float(w))
    return expr


def guarded_prediction(cols: Sequence[str], weights: Sequence[float], bias: float = 0.0) -> Column:
    """The linear prediction, NULL for a row with a NULL or non-finite input."""
    return F.when(all_finite(cols), linear_combination(cols, weights, bias))
