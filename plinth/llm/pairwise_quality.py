"""Quality scores learned from preference pairs (Bradley-Terry).

The chance that document a is preferred to b is the logistic function of the
difference of their scores; a score is linear in the text's statistics.
Every labelled document is compared with every one of the other label.  Scores
are cut at the quantile that leaves out as large a share of the documents as
their labels do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.labelled import labelled
from plinth.llm.text_statistics import FEATURES, shape_features, text_counts
from plinth.operators.partials import merge_parts, number_rows
from plinth.operators.quantiles import values_at
from plinth.session import staged

#: The score at which a document is accepted.
ACCEPT = 0.3
# Scores are told apart in so many steps while learning.
_CELLS = 512


@dataclass
class Preference:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.inputs(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, with the quantile cut at :data:`ACCEPT`."""
        z = np.clip(self.raw(x) - self.cut, -30, 30) + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-z))


def _score_sums(model: Preference, reach: float, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Rows of either label summed up by score: their number, features and products of features.

    Scores beyond ``reach`` on either side share a cell.
    """
    z = model.inputs(x)
    cell = np.clip((z @ model.weights / reach + 1) / 2 * _CELLS, 0, _CELLS - 1).astype(int) + _CELLS * (y == 1)
    order = np.argsort(cell, kind="stable")
    found, first = np.unique(cell[order], return_index=True)
    rows = np.column_stack([np.ones(len(z)), z, (z[:, :, None] * z[:, None]).reshape(len(z), z.shape[1] ** 2)])[order]
    out = np.zeros((2 * _CELLS, rows.shape[1]))
    if len(found):
        out[found] = np.add.reduceat(rows, first)
    return out


def _learn(model: Preference, sums: Callable[[Preference, float], np.ndarray], pairs: float, l2: float, steps: int) -> None:
    """Newton steps on the logistic loss of all pairs of a row labelled 1 and one labelled 0.

    Rows with nearly the same score have nearly the same chance against any
    other row, so ``sums`` of :func:`_score_sums` stand for all pairs.
    """
    d, reach = len(model.weights), 1.0
    for _ in range(steps):
        (n0, x0, xx0), (n1, x1, xx1) = ((t[:, 0], t[:, 1:d + 1], t[:, d + 1:]) for t in (t[t[:, 0] > 0] for t in np.split(sums(model, reach), 2)))
        ahead = (x1 @ model.weights / n1)[:, None] - x0 @ model.weights / n0
        p = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
        q, share = p * (1 - p), pairs / (n0.sum() * n1.sum())
        gradient = share * (x0.T @ (n1 @ p) - x1.T @ (p @ n0)) + l2 * model.weights
        mixed = x1.T @ q @ x0
        hessian = share * (((q @ n0) @ xx1 + (n1 @ q) @ xx0).reshape(d, d) - mixed - mixed.T) + (l2 + 1e-3) * np.eye(d)
        step = np.linalg.solve(hessian, gradient)
        model.weights = model.weights - step * min(1.0, 2.0 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-3 * np.abs(model.weights).max():
            break
        # Eight times the scores' spread.
        spread = (xx0.sum(0) + xx1.sum(0)).reshape(d, d) / (n0.sum() + n1.sum())
        reach = 8 * float(np.sqrt(model.weights @ spread @ model.weights)) + 1e-9


def _undecided(d: int, passes: bool) -> Preference:
    """With one class only there is nothing to prefer: all rows pass, or none."""
    return Preference(np.zeros(d), np.ones(d), np.zeros(d), -1.0 if passes else 1.0)


def fit_preference(x: np.ndarray, y: np.ndarray, pairs: float = 100_000, l2: float = 1.0, steps: int = 25) -> Preference:
    """Learn from all pairs of a row labelled 1 and one labelled 0.

    Together they weigh as much as ``pairs`` pairs against the penalty ``l2``.
    """
    if not 0 < y.sum() < len(y):
        return _undecided(x.shape[1], not len(y) or bool(y.all()))
    model = Preference(x.mean(0), x.std(0) + 1e-6, np.zeros(x.shape[1]), 0.0)
    _learn(model, lambda m, reach: _score_sums(m, reach, x, y), pairs, l2, steps)
    scores = np.sort(model.raw(x))
    model.cut = float(scores[_cut_places(len(y), int((y == 0).sum()))].mean())
    return model


def _cut_places(n: int, n_bad: int) -> np.ndarray:
    return np.array([max(n_bad - 1, 0), min(n_bad, n - 1)])


def fit_document_preference(docs: DataFrame, labels: DataFrame, pairs: float = 100_000, l2: float = 1.0,
                            steps: int = 25) -> Preference:
    """:func:`fit_preference` on every document with a ``quality`` label of 0 or 1."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shape_features(text_counts(texts))))

    # Texts are summed up before the join, so that it moves no text.
    rows = staged(docs.select("doc_id", features("text").alias("x")).join(labelled(labels, "quality"), "doc_id").select("x", "y"), "shapes")
    d = len(FEATURES)
    found = rows.agg(F.count("y"), F.coalesce(F.sum("y"), F.lit(0)), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(d)]).first()
    n, good = found[:2]
    if not 0 < good < n:
        return _undecided(d, good == n)
    model = Preference(np.array(found[2:d + 2]), np.array(found[d + 2:]) + 1e-6, np.zeros(d), 0.0)

    def sums(model: Preference, reach: float) -> np.ndarray:
        def one_part(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            parts = [_score_sums(model, reach, number_rows(b), b.column(1).to_numpy()) for b in batches if len(b)]
            return sum(parts) if parts else None

        return merge_parts(rows, one_part)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(number_rows(b)))], ["score"])

    _learn(model, sums, pairs, l2, steps)
    model.cut = float(np.mean(values_at(rows.mapInArrow(scores, "score double"), lambda n: (_cut_places(n, n - good) + 1).tolist())))
    return model


def preference_score(text: Column, model: Preference) -> Column:
    """Each text's score; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(shape_features(text_counts(texts))))

    return score(text)
