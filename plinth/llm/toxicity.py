"""Toxicity: a small convolutional text classifier.

A word's embedding is the sum of rows of one hashed table: two for the word
(so that one collision alone says little) and one for its first letters (so
that inflected forms share what is learned).  Filters one, two and three
words wide run over the whole text, the largest answer of each filter is
kept, and a logistic layer turns them into a score.

Every labelled document counts.  Documents are dealt to parts by hash, each
part is trained on by one task, and each weight moves by the mean of its
changes in the parts that changed it.  Decision thresholds are set for each
language from the scores of all labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.labelled import labelled
from plinth.llm.staging import staged
from plinth.llm.worker_memory import forget_kept

BUCKETS, DIM, WIDTHS, FILTERS = 1 << 18, 8, (1, 2, 3), 8
#: The score at which a document counts as toxic where its language has no threshold of its own.
DECISION = 0.3
_STEM = 5
_KNOWN_WORDS = 400_000
_TEXTS_AT_ONCE = 200
#: Bytes of text in a part, about.
_PART_BYTES = 16_000_000
#: Weights that leave a task in one row.
_VALUES_AT_ONCE = 1 << 14
#: Logits are told apart in so many steps for each unit when cuts are chosen.
_CELLS = 1000


def word_rows(word: bytes) -> tuple[int, int, int]:
    """The table rows of a word, with case and outer punctuation set aside."""
    text = word.decode("utf-8", "replace").lower().strip("!?.,;:|#*$%&<>\"'()[]{}-_") or " "
    h = xxhash.xxh64_intdigest(text)
    return h % BUCKETS, (h >> 32) % BUCKETS, xxhash.xxh64_intdigest(text[:_STEM], 1) % BUCKETS


class WordRows:
    """Looks words up in memory; forgets all when it holds too many."""

    def __init__(self, embeddings: np.ndarray | None = None):
        self.embeddings = embeddings
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.table = np.zeros((1024, DIM if self.embeddings is not None else 3),
                              np.float32 if self.embeddings is not None else np.int32)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        new = {w for w in words if w not in self.number}
        if new:
            if len(self.number) > _KNOWN_WORDS:
                self.clear()
                new = set(words)
            new = sorted(new)
            first = len(self.number)
            self.number.update(zip(new, range(first, first + len(new))))
            if len(self.number) > len(self.table):
                larger = np.zeros((2 * len(self.number), self.table.shape[1]), self.table.dtype)
                larger[:first] = self.table[:first]
                self.table = larger
            rows = np.array([word_rows(w) for w in new], np.int64)
            self.table[first:first + len(new)] = rows if self.embeddings is None else self.embeddings[rows].sum(1)
        return self.table[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))]


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    bias: float
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest filter answers of each text.

        ``flat`` holds the embeddings of all texts, two rows of zeros after
        each; ``starts`` has the first row of each text.
        """
        sides = np.ascontiguousarray(flat.T)
        each = np.concatenate([w.transpose(0, 2, 1).reshape(-1, DIM) for w in self.filters]) @ sides
        answers, first = [], 0
        for width, b in zip(WIDTHS, self.biases):
            a = each[first:first + FILTERS] + b[:, None]
            for i in range(1, width):
                a[:, :-i] += each[first + i * FILTERS:first + (i + 1) * FILTERS, i:]
            answers.append(a)
            first += width * FILTERS
        pooled = np.concatenate([np.maximum.reduceat(a, starts, 1) for a in answers]).T
        return np.maximum(pooled, 0), answers

    def logits(self, texts: list[list[bytes]], look: WordRows, words_at_once: int = 200_000) -> np.ndarray:
        out, batch, size = [], [], 0
        for text in [*texts, None]:
            if batch and (text is None or size + len(text) > words_at_once):
                flat, starts = _laid_out([look(t) for t in batch], DIM, np.float32)
                out.append(self.pooled(flat, starts)[0] @ self.out + self.bias)
                batch, size = [], 0
            if text is not None:
                batch.append(text)
                size += len(text)
        return np.concatenate(out) if out else np.zeros(0)

    @property
    def weights(self) -> np.ndarray:
        """All that is trained, in one row."""
        return np.concatenate([np.ravel(p) for p in (self.embeddings, *self.filters, *self.biases, self.out, self.bias)]).astype(np.float32)

    def moved(self, change: np.ndarray) -> ToxicityModel:
        """The model with ``change`` added to its :attr:`weights`."""
        own = [self.embeddings, *self.filters, *self.biases, self.out]
        parts = np.split(change, np.cumsum([p.size for p in own]))
        table, *dense = [p + c.reshape(p.shape).astype(p.dtype) for p, c in zip(own, parts)]
        n = len(WIDTHS)
        return ToxicityModel(table, dense[:n], dense[n:2 * n], dense[-1], self.bias + float(parts[-1][0]))

    def score(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits.astype(float) + self.shift, -30, 30)))


def _laid_out(parts: list[np.ndarray], columns: int, kind) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(p) + 2 for p in parts])
    flat = np.zeros((starts[-1], columns), kind)
    for p, s in zip(parts, starts):
        flat[s:s + len(p)] = p
    return flat, starts[:-1]


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _best_cut(low: np.ndarray, high: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The cut with the best F1; in the middle of the gap above the rest.

    Each group of logits has its ``low`` and ``high`` end, its number of
    ``toxic`` texts and of all.
    """
    order = np.argsort(-high, kind="stable")
    low, high, hits = low[order], high[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(n[order]) + hits[-1])
    f1[:-1][low[:-1] == high[1:]] = -1
    k = int(f1.argmax())
    return float((low[k] + (high[k + 1] if k + 1 < len(low) else low[k] - 1)) / 2)


def _first_model(seed: int) -> tuple[ToxicityModel, np.random.Generator]:
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (BUCKETS, DIM)).astype(np.float32)
    filters = [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    return ToxicityModel(table, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                         np.abs(rng.normal(0, 0.1, FILTERS * len(WIDTHS))), -2.0), rng


def _seen_rows(texts: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """How many texts of each label have each table row."""
    seen = np.zeros((2, BUCKETS))
    for r, label in zip(texts, y):
        seen[int(label)][np.unique(r)] += 1
    return seen


def _mark_rows(model: ToxicityModel, seen: np.ndarray, n: tuple[float, float]) -> None:
    """Start from how much more often each table row occurs in toxic texts, given the number of texts of each label."""
    (rate_0, rate_1), (n_0, n_1) = (seen[0] / n[0], seen[1] / n[1]), n
    excess = (rate_1 - rate_0) / np.sqrt((rate_1 + rate_0 + 1e-9) * (1 / n_1 + 1 / n_0))
    model.embeddings[:, 0] = np.clip(excess, -3, 10) / 10 * (np.abs(excess) > 2)
    for w in model.filters:
        w[:, 0] = np.abs(w[:, 0]) + 0.5
    model.biases = [np.full(FILTERS, -0.3 * w, np.float32) for w in WIDTHS]


def _train(model: ToxicityModel, rows: list[np.ndarray], y: np.ndarray, toxic_share: float, rng: np.random.Generator,
           epochs: int, batch: int, rate: float) -> None:
    """Train on texts given as table rows; both labels weigh the same where ``toxic_share`` of all texts are toxic."""
    table, filters = model.embeddings, model.filters
    weight = np.where(y == 1, 0.5 / toxic_share, 0.5 / (1 - toxic_share))
    dense = [*filters, *model.biases, model.out]
    squares = [np.full_like(p, 1e-3) for p in dense]
    bias_square, table_square = 1e-3, np.full(BUCKETS, 1e-3, np.float32)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), -(-len(y) // batch)):
            ids, starts = _laid_out([rows[i] for i in part], 3, np.int64)
            inside = np.ones(len(ids), bool)
            ends = np.append(starts[1:], len(ids))
            inside[ends - 1] = inside[ends - 2] = False
            flat = (table[ids[:, 0]] + table[ids[:, 1]] + table[ids[:, 2]]) * inside[:, None]
            pooled, answers = model.pooled(flat, starts)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.out + model.bias, -30, 30)))
            d = (p - y[part]) * weight[part] / len(part)
            d_pool = d[:, None] * model.out * (pooled > 0)
            steps = [np.zeros_like(q) for q in dense]
            steps[-1] = pooled.T @ d
            touched, moves = [], []
            for k, (width, answer) in enumerate(zip(WIDTHS, answers)):
                own = d_pool[:, k * FILTERS:(k + 1) * FILTERS]
                at = np.array([s + answer[:, s:e].argmax(1) for s, e in zip(starts, ends)])
                steps[len(WIDTHS) + k] = own.sum(0)
                for i in range(width):
                    where = np.minimum(at + i, len(ids) - 1)
                    steps[k][i] = np.einsum("nfd,nf->df", flat[where], own)
                    move = own[:, :, None] * filters[k][i].T[None] * inside[where][:, :, None]
                    touched.append(ids[where].reshape(-1, 3))
                    moves.append(move.reshape(-1, DIM))
            for q, s, g in zip(dense, squares, steps):
                s += g**2
                q -= rate * g / np.sqrt(s)
            bias_square += d.sum() ** 2
            model.bias -= rate * d.sum() / np.sqrt(bias_square)
            touched, moves = np.concatenate(touched), np.concatenate(moves)
            order = np.argsort(touched, axis=None, kind="stable")
            unique, first = np.unique(touched.reshape(-1)[order], return_index=True)
            total = np.add.reduceat(moves[order // 3], first)
            table_square[unique] += (total**2).mean(1)
            table[unique] -= rate * total / np.sqrt(table_square[unique])[:, None]


def fit_toxicity(texts: list[str | None], y: np.ndarray, langs: list[str | None], epochs: int = 3,
                 batch: int = 32, rate: float = 0.05, seed: int = 3, min_of_language: int = 50) -> ToxicityModel:
    """Train on texts with labels; set the overall cut and one for each language.

    The first embedding column starts from how much more often a hashed row
    occurs in toxic texts, the rest from small noise.  Languages with fewer
    than ``min_of_language`` toxic or other texts use the overall cut.  With
    one class only, every text gets a score below :data:`DECISION`.
    """
    model, rng = _first_model(seed)
    y = np.asarray(y, float)
    if not 0 < y.sum() < len(y):
        return model
    look = WordRows()
    rows = [look(_split(t)) for t in texts]
    _mark_rows(model, _seen_rows(rows, y), (len(y) - y.sum(), y.sum()))
    _train(model, rows, y, y.mean(), rng, epochs, batch, rate)
    z, one = model.logits([_split(t) for t in texts], WordRows(model.embeddings)), np.ones(len(y))
    cuts = {}
    for lang in sorted({x for x in langs if x is not None}):
        own = np.array([x == lang for x in langs])
        if min(y[own].sum(), own.sum() - y[own].sum()) >= min_of_language:
            cuts[lang] = _best_cut(z[own], z[own], y[own], one[own])
    _set_cuts(model, _best_cut(z, z, y, one), cuts)
    return model


def _set_cuts(model: ToxicityModel, overall: float, cuts: dict[str, float]) -> None:
    model.shift = float(np.log(DECISION / (1 - DECISION)) - overall)
    model.thresholds = {lang: float(model.score(np.array([cut]))[0]) for lang, cut in cuts.items()}


def fit_document_toxicity(docs: DataFrame, labels: DataFrame, epochs: int = 3, batch: int = 32, rate: float = 0.05,
                          seed: int = 3, min_of_language: int = 50, part_bytes: int = _PART_BYTES) -> ToxicityModel:
    """:func:`fit_toxicity` on every document with a ``toxic`` label of 0 or 1, in parts of about ``part_bytes``."""
    model, _ = _first_model(seed)
    # Labels grow with the documents, so they are dealt by hash at any size, and texts needn't be sorted.
    texts = staged(docs.select("doc_id", "lang", "text").join(labelled(labels, "toxic").hint("shuffle_hash"), "doc_id")
                   .select("y", "lang", "text", F.xxhash64("doc_id", "text").alias("order")), "labelled-texts")
    found = {r["y"]: r for r in texts.groupBy("y").agg(F.count("y").alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()}
    if len(found) < 2:
        return model
    n = found[0]["n"], found[1]["n"]
    seen = np.zeros((2, BUCKETS))
    rows = texts.select("text", "y").mapInPandas(_count_rows, "row int, other long, toxic long")
    counts = rows.groupBy("row").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()
    seen[:, counts["row"].to_numpy()] = counts["other"].to_numpy(), counts["toxic"].to_numpy()
    _mark_rows(model, seen, n)

    def train(frames: Iterator[pd.DataFrame], start: ToxicityModel = model) -> Iterator[pd.DataFrame]:
        forget_kept()
        look, rows, y = WordRows(), [], []
        for frame in frames:
            rows += [look(_split(t)) for t in frame["text"]]
            y += frame["y"].to_list()
        if rows:
            own = start.moved(np.zeros(len(start.weights), np.float32))
            _train(own, rows, np.array(y, float), n[1] / sum(n), np.random.default_rng(seed), epochs, batch, rate)
            change = own.weights - start.weights
            at = range(0, len(change), _VALUES_AT_ONCE)
            yield pd.DataFrame({"at": at, "change": [change[i:i + _VALUES_AT_ONCE].tobytes() for i in at]})

    parts = max(1, math.ceil(sum(r["size"] or 0 for r in found.values()) / part_bytes))
    changes = (texts.repartition(parts, "order").sortWithinPartitions("order", "text").select("text", "y")
               .mapInPandas(train, "at int, change binary").groupBy("at").applyInPandas(_mean_change, "at int, change binary").collect())
    model = model.moved(np.frombuffer(b"".join(r["change"] for r in sorted(changes, key=lambda r: r["at"])), np.float32))

    logits = texts.select("y", "lang", _of_each_text(F.col("text"), model, np.asarray).alias("z"))
    cells = staged(logits.groupBy("lang", F.floor(F.greatest(F.least("z", F.lit(30)), F.lit(-30)) * _CELLS).alias("cell"))
                   .agg(F.min("z").alias("low"), F.max("z").alias("high"), F.sum("y").alias("toxic"), F.count("y").alias("n")), "toxicity-logits")

    def cut(cells: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": cells["lang"].iloc[:1], "cut": _best_cut(*(cells[c].to_numpy() for c in ("low", "high", "toxic", "n")))})

    overall = cells.groupBy("cell").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    frequent = cells.groupBy("lang").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.least("toxic", F.col("n") - F.col("toxic")) >= min_of_language)
    every = cells.join(frequent.select("lang"), "lang").unionByName(overall.withColumn("lang", F.lit(None).cast("string")))
    cuts = {r["lang"]: r["cut"] for r in every.groupBy("lang").applyInPandas(cut, "lang string, cut double").collect()}
    _set_cuts(model, cuts.pop(None), dict(sorted(cuts.items())))
    return model


def _count_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    forget_kept()
    look, seen = WordRows(), np.zeros((2, BUCKETS))
    for frame in frames:
        seen += _seen_rows([look(_split(t)) for t in frame["text"]], frame["y"].to_numpy())
    rows = np.flatnonzero(seen.any(0))
    yield pd.DataFrame({"row": rows, "other": seen[0, rows], "toxic": seen[1, rows]}).astype(int)


def _mean_change(parts: pd.DataFrame) -> pd.DataFrame:
    """The mean change of each weight over the parts that changed it."""
    total = times = 0
    for data in parts.sort_values("change")["change"]:
        change = np.frombuffer(data, np.float32)
        total, times = total + change.astype(float), times + (change != 0)
    return pd.DataFrame({"at": parts["at"].iloc[:1], "change": [(total / np.maximum(times, 1)).astype(np.float32).tobytes()]})


def _of_each_text(text: Column, model: ToxicityModel, result: Callable[[np.ndarray], np.ndarray]) -> Column:
    """``result`` of each whole text's logit; a null text counts as an empty one."""
    @F.pandas_udf("double")
    def answer(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_kept()
        look = WordRows(model.embeddings)
        for texts in parts:
            answers = []
            # A whole batch split into words would take many times its texts' memory.
            for i in range(0, len(texts), _TEXTS_AT_ONCE):
                answers.append(result(model.logits([_split(t) for t in texts.iloc[i:i + _TEXTS_AT_ONCE]], look)))
            yield pd.Series(np.concatenate(answers or [np.zeros(0)]))

    return answer(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Each whole text's score from 0 to 1; a null text is scored as an empty one."""
    return _of_each_text(text, model, model.score)


def is_toxic(score: Column, lang: Column, model: ToxicityModel) -> Column:
    """The verdict at the threshold of the document's language."""
    cut = F.lit(DECISION)
    for name, threshold in model.thresholds.items():
        cut = F.when(lang == name, F.lit(threshold)).otherwise(cut)
    return score >= cut
