"""Quality rules: fixed limits, then boosted trees over document statistics.

The trees are fitted with logistic loss on a bounded sample of labelled
documents and flattened into node arrays, so a batch of documents walks all
trees at once.  More symbols, repetition, capitals or exclamation marks can
never raise a document's score, whatever the sample holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.labelled import labelled_sample
from plinth.llm.text_statistics import COUNTS, FEATURES, shape_features, text_counts

#: The direction in which a feature may move the score; others are free.
MONOTONE = {"symbols_per_word": -1, "dup_lines_per_word": -1, "repeat_share": -1,
            "upper_share": -1, "marks_per_word": -1, "pipes_per_word": -1}
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


@dataclass
class Trees:
    """All nodes of all trees; ``feature`` is -1 at a leaf, whose children are itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        node = np.repeat(self.roots[None, :], len(x), 0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            high = x[rows, self.feature[node]] > self.threshold[node]
            node = np.where(high, self.right[node], self.left[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 40, depth: int = 3,
              bins: int = 64, rate: float = 0.2, l2: float = 5.0, min_rows: int = 5) -> Trees:
    """Second-order boosting on quantile bins.

    A split is allowed only if the values of its sides are in the order that
    ``monotone`` (-1, 0 or 1 for each feature) asks for; the midpoint then
    bounds all values below either side.  Without rows, or with one class
    only, the model is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []
    roots = []
    margin = np.full(len(y), base)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]) if len(y) else x.astype(int)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        value = float(np.clip(-g[rows].sum() / (h[rows].sum() + l2), low, high))
        nodes.append([0, np.inf, at, at, rate * value])
        if level == depth or len(rows) < 2 * min_rows:
            return at
        best = (1e-6, None)
        for f, e in enumerate(edges):
            if not len(e):
                continue
            own = binned[rows, f]
            gl, hl, nl = (np.cumsum(np.bincount(own, v, len(e) + 1))[:-1] for v in (g[rows], h[rows], np.ones(len(rows))))
            gr, hr = g[rows].sum() - gl, h[rows].sum() - hl
            vl, vr = np.clip(-gl / (hl + l2), low, high), np.clip(-gr / (hr + l2), low, high)
            gain = -(gl * vl + (hl + l2) * vl**2 / 2) - (gr * vr + (hr + l2) * vr**2 / 2)
            gain += g[rows].sum() * value + (h[rows].sum() + l2) * value**2 / 2
            gain[(nl < min_rows) | (len(rows) - nl < min_rows) | (monotone[f] * (vr - vl) < 0)] = -1
            if gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), (f, k, float(vl[k]), float(vr[k])))
        if best[1]:
            f, k, vl, vr = best[1]
            middle, go = (vl + vr) / 2, binned[rows, f] > k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            of_left, of_right = bounds[int(monotone[f])]
            nodes[at][:2] = [f, edges[f][k]]
            nodes[at][2] = grow(rows[~go], g, h, level + 1, *of_left)
            nodes[at][3] = grow(rows[go], g, h, level + 1, *of_right)
        return at

    if 0 < y.sum() < len(y):
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            first = len(nodes)
            roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -4.0, 4.0))
            one = _arrays([first], nodes, 0.0, depth)
            margin += np.log(s := np.clip(one.score(x), 1e-12, 1 - 1e-12)) - np.log(1 - s)
    return _arrays(roots, nodes or [[0, np.inf, 0, 0, 0.0]], base, depth)


def _arrays(roots: list[int], nodes: list[list], base: float, depth: int) -> Trees:
    f, t, left, right, v = zip(*nodes)
    return Trees(np.array(roots, int), np.array(f), np.array(t, float), np.array(left), np.array(right), np.array(v), base, depth)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, rows_per_class: int = 8000) -> Trees:
    """Fit on at most ``rows_per_class`` documents of each ``quality`` label."""
    sample = labelled_sample(docs, labels, "quality", rows_per_class)
    rows = sample.select("y", _counts_udf()(F.col("text")).alias("c")).select("y", "c.*").toPandas()
    rows = rows.sort_values(list(rows.columns))
    return fit_trees(shape_features(rows[list(COUNTS)].to_numpy()), rows["y"].to_numpy(float),
                     np.array([MONOTONE.get(f, 0) for f in FEATURES]))


def _counts_udf():
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(text_counts(texts), columns=list(COUNTS))

    return counts


def quality_verdict(text: Column, trees: Trees, min_score: float = 0.5) -> Column:
    """A struct for each text: its counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  ``kept``: not ``base_failed`` and scored at least
    ``min_score``.  A null text is treated as empty and fails.
    """
    fields = ", ".join(f"{c} long" for c in COUNTS)

    @F.pandas_udf(f"{fields}, base_failed boolean, score double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = text_counts(texts)
        out = pd.DataFrame(counts, columns=list(COUNTS))
        out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEAT_PERCENT * out.n_words)
        out["score"] = trees.score(shape_features(counts))
        out["kept"] = ~out.base_failed & (out.score >= min_score)
        return out

    return judge(text)
