"""Linear regression building blocks: complete rows, norms, Gram matrix,
exact least squares on L2-scaled columns, R-squared and gradients.

Every statistic is one distributed aggregate, however many features there
are; only model-sized results reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.linear import all_finite, guarded_prediction, linear_combination
from plinth.operators.partials import merge_parts
from plinth.session import local_frame


class RegressionInputError(ValueError):
    """Raised for inputs on which a fit is undefined (zero norm, dependent
    features, no rows)."""


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-NULL and finite."""
    return df.where(all_finite(cols))


@dataclass(frozen=True)
class CrossProducts:
    """Sufficient statistics of a linear model: n, sums and cross-products."""

    names: tuple[str, ...]
    n: int
    sums: np.ndarray
    gram: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)


def column_entries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``index, value``: each row's ``cols`` as one list; ``index`` is NULL as every place is filled."""
    return df.select(F.lit(None).cast("array<int>").alias("index"), F.array(*[F.col(c).cast("double") for c in cols]).alias("value"))


def vector_entries(df: DataFrame, vector_col: str, label: str, width: int) -> DataFrame:
    """``index, value``: the stored entries of each row's feature vector, and the label behind them at ``width``.

    Rows with a vector of another size are left out.
    """
    v = F.unwrap_udt(vector_col)
    index = F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1))
    return df.where(F.coalesce(v["size"], F.size(v["values"])) == width).select(
        F.concat(index, F.array(F.lit(width))).alias("index"), F.concat(v["values"], F.array(F.col(label).cast("double"))).alias("value"))


def _complete_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of rows, and row, index and value of their entries; rows with a NULL or non-finite value are left out."""
    for batch in batches:
        lists = batch.column("value")
        lengths = lists.value_lengths().to_numpy()
        row, value = np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False)
        if batch.column("index").null_count:
            index = np.arange(len(value)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        else:
            index = batch.column("index").flatten().to_numpy()
        complete = np.ones(len(lists), bool)
        complete[row[~np.isfinite(value)]] = False
        kept = complete[row]
        yield int(complete.sum()), (np.cumsum(complete) - 1)[row[kept]], index[kept], value[kept]


def _dense(entries: tuple[int, np.ndarray, np.ndarray, np.ndarray], width: int) -> np.ndarray:
    n, row, index, value = entries
    out = np.zeros((n, width))
    out[row, index] = value
    return out


def product_sums(entries: DataFrame, names: Sequence[str]) -> CrossProducts:
    """n, sum of each column and sum of each product of two columns, in one pass over ``index, value`` rows."""
    d = len(names)

    def reduce(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((d + 1, d + 1))
        for part in _complete_entries(batches):
            x = np.column_stack([_dense(part, d), np.ones(part[0])])
            total += x.T @ x
        return total

    total = merge_parts(entries, reduce)
    total = np.zeros((d + 1, d + 1)) if total is None else total
    return CrossProducts(tuple(names), int(total[d, d]), total[:d, d], total[:d, :d])


def cross_products(df: DataFrame, cols: Sequence[str]) -> CrossProducts:
    """:func:`product_sums` of named columns, over the rows where all of them are finite."""
    return product_sums(column_entries(df, cols), cols)


def residual_sums(entries: DataFrame, weights: Sequence[float], bias: float) -> tuple[np.ndarray, float, float, int]:
    """Sums of x_j * e for each feature, of e and of e * e, and n, with e = y - x.w - b.

    Rows are ``index, value`` with the label behind the features.  Only stored
    entries are touched, and each is added at its own index, so the features
    may be many and sparse.
    """
    d = len(weights)
    factors = np.append(-np.asarray(weights, float), 1.0)

    def reduce(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((1, d + 4))
        for n, row, index, value in _complete_entries(batches):
            e = np.bincount(row, value * factors[index], n) - bias
            total[0, :d + 1] += np.bincount(index, value * e[row], d + 1)
            total[0, d + 1:] += e.sum(), e @ e, n
        return total

    total = merge_parts(entries, reduce)
    if total is None:
        return np.zeros(d), 0.0, 0.0, 0
    return total[0, :d], float(total[0, d + 1]), float(total[0, d + 2]), int(total[0, d + 3])


def triangle(entries: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """R of the QR decomposition of all complete rows, and their number.

    Each task reduces its rows to a triangle; triangles are merged two by two
    by decomposing them stacked.  Nothing is squared, so columns that are
    nearly equal keep their digits.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        r, n = np.zeros((width, width)), 0
        for part in _complete_entries(batches):
            r, n = _stacked(r, _dense(part, width)), n + part[0]
        return np.vstack([r, np.full(width, n)])

    total = merge_parts(entries, reduce, lambda a, b: np.vstack([_stacked(a[:-1], b[:-1]), a[-1] + b[-1]]))
    return (np.zeros((width, width)), 0) if total is None else (total[:-1], int(total[-1, 0]))


def _stacked(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([upper, lower]), mode="r")


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``a, b, value``: sum of a*b for every pair with a at or before b."""
    gram = cross_products(df, cols).gram
    return local_frame(df.sparkSession, [(a, cols[j], float(gram[i, j])) for i, a in enumerate(cols) for j in range(i, len(cols))],
                       "a string, b string, value double")


def column_norms(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """L2 norm of each column, sqrt(sum x^2); 0 when there are no rows."""
    row = df.agg(*[F.sum(F.col(c) * F.col(c)).alias(c) for c in cols]).first()
    return {c: float(np.sqrt(row[c] or 0.0)) for c in cols}


def require_nonzero(norms: dict[str, float]) -> None:
    zero = [c for c, v in norms.items() if not v > 0.0]
    if zero:
        raise RegressionInputError(f"column L2 norm is zero for {zero}; cannot scale")


def scale_columns(df: DataFrame, norms: dict[str, float], out_names: dict[str, str] | None = None) -> DataFrame:
    """Divide each column by its norm (a column operation, not a row one)."""
    require_nonzero(norms)
    out_names = out_names or {c: c for c in norms}
    return df.select(*[c for c in df.columns if c not in norms],
                     *[(F.col(c) / F.lit(v)).alias(out_names[c]) for c, v in norms.items()])


@dataclass(frozen=True)
class LeastSquaresFit:
    """No-intercept least squares on L2-scaled feature columns."""

    features: tuple[str, ...]
    norms: tuple[float, ...]
    weights: tuple[float, ...]
    n: int

    @property
    def raw_weights(self) -> tuple[float, ...]:
        return tuple(w / c for w, c in zip(self.weights, self.norms))


def solve_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LeastSquaresFit:
    """Exact least squares on norm-scaled columns, without intercept.

    One pass reduces features and label to a triangle R with the same norms
    and angles (see :func:`triangle`), on which the problem is solved.  A zero
    norm or linearly dependent features raise :class:`RegressionInputError`.
    """
    features = list(features)
    d = len(features)
    r, n = triangle(column_entries(df, [*features, label]), d + 1)
    norms = np.sqrt((r[:, :d] ** 2).sum(axis=0))
    require_nonzero(dict(zip(features, norms)))
    scaled = r[:, :d] / norms
    lengths = np.linalg.svd(scaled, compute_uv=False)
    if lengths.min() <= 10 * d * np.finfo(float).eps * lengths.max():
        raise RegressionInputError(
            f"features {features} are linearly dependent on the training rows")
    w_scaled = np.linalg.lstsq(scaled, r[:, d], rcond=None)[0]
    return LeastSquaresFit(tuple(features), tuple(float(c) for c in norms), tuple(float(w) for w in w_scaled), n)


def predict_scaled(df: DataFrame, features: Sequence[str], weights: Sequence[float],
                   norms: Sequence[float], out: str = "prediction") -> DataFrame:
    """``sum_j w_j x_j / c_j``; NULL for a row with a NULL or non-finite feature."""
    raw = [w / c for w, c in zip(weights, norms)]
    return df.withColumn(out, guarded_prediction(features, raw))


def r_squared(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``n, r2`` with r2 = 1 - SSE / SST, centred; NULL when all labels are equal."""
    y, p = F.col(label), F.col(prediction)
    t = df.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
               F.var_pop(y).alias("var_y"), (F.min(y) < F.max(y)).alias("varies"))
    sst = F.col("var_y") * F.col("n")
    return t.select(F.col("n").cast("bigint").alias("n"),
                    F.when(F.col("varies"), 1 - F.col("sse") / sst).alias("r2"))


def mean_gradient(df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float],
                  bias: float, bias_term: str = "intercept") -> DataFrame:
    """``term, value``: mean of x_j * e per feature and mean of e, with
    e = y - x.w - b; NULL values when there are no rows."""
    sums, e, _, n = residual_sums(column_entries(df, [*features, label]), weights, bias)
    rows = [(term, float(total) / n if n else None) for term, total in zip([*features, bias_term], [*sums, e])]
    return local_frame(df.sparkSession, rows, "term string, value double")


def residuals(df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float],
              bias: float, key: str = "row_id") -> DataFrame:
    """``key, fitted, residual`` for every row; NULLs propagate."""
    fitted = linear_combination(features, weights, bias)
    return df.select(key, fitted.alias("fitted"), (F.col(label) - fitted).alias("residual"))
