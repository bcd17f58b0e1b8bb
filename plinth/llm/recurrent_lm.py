"""Scoring documents with a gated recurrent language model.

Every token is predicted from all tokens before it in its document: the
network's state is carried from window to window and reset only where a
document begins.  The network's symbols are the leaves of a tree with three
levels, and the output is a softmax over the branches at each node on the way
to the symbol.  So the work for one token grows more slowly than the symbols,
and these more slowly than the different words in training.  Three quarters of
the symbols are the end of a document and the most frequent words.  All other
words, new ones too, are dealt to the last quarter by their hash: they change
the state and are predicted from it like any symbol, and within a symbol each
has the probability of its smoothed count.

Counts come from all training documents.  The network is trained on all of
them too: each part of them is trained on by backpropagation through windows
of 16 tokens or more, and the parts' weights are averaged after each round.  A
task takes one part after another and hands on their average.  Documents are
dealt to parts by hash, so the weights don't follow the partitions that the
documents come in.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.staging import staged

HIDDEN, LEAST_SIDE = 16, 16
END, FIRST_WORD = 0, 1
#: Counts of this many most frequent words go to every task; other words' counts are joined.
COMMON_WORDS = 131_072
#: Shares of the training documents in the rounds between which weights are averaged.
ROUNDS = (1 / 16, 3 / 16, 12 / 16)
_WINDOW, _LANES = 16, 1024
_STATES_AT_ONCE, _SCORED_AT_ONCE = 4096, 16_384
_WORDS_AT_ONCE, _TRAINED_AT_ONCE = 1_000_000, 2_500_000
#: Tokens in a part, about.
_PART_TOKENS = 2_000_000
#: Tasks in a round, if it has as many parts.
_LEAST_TASKS = 12
#: Weights that leave a task in one row.
_VALUES_AT_ONCE = 1 << 14

Weights = dict[str, np.ndarray]


def split_words(text: str | None) -> list[bytes]:
    """Words of a whole text, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the whole column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(split_words(text.as_py()))
                if len(seen) > _WORDS_AT_ONCE:
                    yield from tables(seen)
                    seen.clear()
        yield from tables(seen)

    def tables(seen: Counter[bytes]) -> Iterator[pa.RecordBatch]:
        yield from pa.table({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())}).to_batches(100_000)

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def tree_widths(symbols: int) -> tuple[int, int, int]:
    """Branches of a node at each level of a tree with at least so many leaves.

    Most of the width is at the last level: many small nodes would cost more than they save.
    """
    leaves = math.ceil(math.sqrt(symbols) / 2)
    nodes = -(-symbols // leaves)
    top = math.ceil(math.sqrt(nodes))
    return top, -(-nodes // top), leaves


def first_weights(counts: np.ndarray, seed: int = 5) -> Weights:
    """Small random weights; output biases that give each symbol its share of ``counts``.

    ``out0`` to ``out2`` are the tree's levels: for each node, a row of weights
    for each feature of the state and, last, the biases.
    """
    rng = np.random.default_rng(seed)
    widths = tree_widths(counts.size)
    # Places of the tree without a symbol get next to nothing.
    share = np.full(math.prod(widths), 1e-12)
    share[:counts.size] = (counts.reshape(-1) + 0.01) / (counts.sum() + 0.01 * counts.size)
    w = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in {"x": (counts.size, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN)}.items()}
    w["b"] = np.zeros(3 * HIDDEN, np.float32)
    for level, width in enumerate(widths):
        branches = share.reshape(math.prod(widths[:level]), width, -1).sum(2)
        own = rng.normal(0, 0.1, (len(branches), HIDDEN + 1, width))
        own[:, HIDDEN] = np.log(branches / branches.sum(1, keepdims=True))
        w[f"out{level}"] = own.astype(np.float32)
    return w


@dataclass
class Lanes:
    """Documents laid end to end in lanes, longest lane first, so that a step handles one token of each."""

    symbols: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, documents: list[np.ndarray], lanes: int = _LANES) -> Lanes:
        lanes = max(1, min(lanes, len(documents)))
        filled, own = np.zeros(lanes, np.int64), [[] for _ in range(lanes)]
        for d in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
            lane = int(filled.argmin())
            own[lane].append(d)
            filled[lane] += len(documents[d])
        order = np.argsort(-filled, kind="stable")
        steps = int(filled.max())
        symbols, first = np.zeros((steps, lanes), np.int32), np.zeros((steps, lanes), bool)
        place = np.zeros((len(documents), 2), np.int64)
        for column, lane in enumerate(order):
            at = 0
            for d in own[lane]:
                symbols[at:at + len(documents[d]), column] = documents[d]
                first[at, column] = True
                place[d] = at, column
                at += len(documents[d])
        return cls(symbols, first, filled[order], place)


def _sorted_order(numbers: np.ndarray, below: int) -> np.ndarray:
    """The order that sorts ``numbers``; short integers are sorted in linear time."""
    return np.argsort(numbers.astype(np.uint16) if below <= 1 << 16 else numbers, kind="stable")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Through exp, which takes half the time of tanh."""
    x = np.minimum(-x, 80)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


# Below, arrays hold one row for each feature and one column for each token or
# lane, so that every operation runs along memory.


def _run(w: Weights, symbols: np.ndarray, first: np.ndarray, h: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray, list]:
    """States before each token of a window, with a constant 1 for the biases; the state behind it; what training needs of each step."""
    states, steps = np.ones((HIDDEN + 1, *symbols.shape), np.float32), []
    bias, u, starting = w["b"][:, None], np.ascontiguousarray(w["u"].T), first.any(1).tolist()
    for t in range(len(symbols)):
        if starting[t]:
            h = h * ~first[t]
        states[:HIDDEN, t] = h
        mixed, own = u @ h, np.ascontiguousarray(w["x"].take(symbols[t], 0).T)
        own += bias
        own[:2 * HIDDEN] += mixed[:2 * HIDDEN]
        gates = _sigmoid(own[:2 * HIDDEN])
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        new = 2 * _sigmoid(2 * (own[2 * HIDDEN:] + r * mixed[2 * HIDDEN:])) - 1
        if keep:
            steps.append((h, z, r, new, mixed[2 * HIDDEN:]))
        h = new + z * (h - new)
    return states, h, steps


def _choose(w: np.ndarray, states: np.ndarray, node: np.ndarray, chosen: np.ndarray, grad: np.ndarray | None, slope: np.ndarray | None) -> np.ndarray:
    """Natural log-probability of the ``chosen`` branch of each state's node, for states in the order of their nodes.

    With ``grad`` and ``slope``, adds the loss's slopes at the weights and at
    the states to them.  Works in blocks that fit the processor's cache.
    """
    out = np.empty(len(chosen), np.float32)
    for i in range(0, len(chosen), _STATES_AT_ONCE):
        own, row, at = states[:, i:i + _STATES_AT_ONCE], chosen[i:i + _STATES_AT_ONCE], node[i:i + _STATES_AT_ONCE]
        columns, starts = np.arange(len(row)), np.flatnonzero(np.diff(at, prepend=-1))
        parts = list(zip(at[starts].tolist(), map(slice, starts.tolist(), [*starts[1:].tolist(), len(at)])))
        x = np.empty((w.shape[2], len(row)), np.float32)
        for n, part in parts:
            np.matmul(w[n].T, own[:, part], out=x[:, part])
        x -= x.max(0)
        picked = x[row, columns]
        np.exp(x, out=x)
        total = x.sum(0)
        out[i:i + len(row)] = picked - np.log(total)
        if grad is not None:
            x *= 1 / total
            x[row, columns] -= 1
            more = np.empty_like(own)
            for n, part in parts:
                at_part = x[:, part]
                np.matmul(w[n], at_part, out=more[:, part])
                grad[n] += own[:, part] @ at_part.T
            slope[:, i:i + len(row)] += more[:HIDDEN]
    return out


def _outputs(w: Weights, states: np.ndarray, symbols: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each symbol; with ``grads``, also the loss's slope at the states."""
    order = _sorted_order(symbols, len(w["x"]))
    rest, states = symbols[order], states.take(order, 1)
    out, slope = np.zeros(len(order), np.float32), None if grads is None else np.zeros((HIDDEN, len(order)), np.float32)
    for level in ("out2", "out1", "out0"):
        rest, branch = np.divmod(rest, w[level].shape[2])
        out += _choose(w[level], states, rest, branch, None if grads is None else grads[level], slope)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return out[back], None if slope is None else slope.take(back, 1)


def log_probabilities(w: Weights, documents: list[np.ndarray]) -> np.ndarray:
    """The natural log-probability of each document's symbols."""
    if not documents:
        return np.zeros(0)
    lanes = Lanes.of(documents)
    steps, width = lanes.symbols.shape
    each, h = np.zeros((width, steps), np.float32), np.zeros((HIDDEN, width), np.float32)
    end = 0
    while end < steps:
        # The fewer lanes are left, the longer the window, so that each has work for all classes.
        t, live = end, int((lanes.lengths > end).sum())
        end = min(t + max(_WINDOW, _SCORED_AT_ONCE // live), steps)
        symbols = lanes.symbols[t:end, :live].astype(np.int64)
        states, h, _ = _run(w, symbols, lanes.first[t:end, :live], h[:, :live], False)
        each[:live, t:end] = _outputs(w, states.reshape(HIDDEN + 1, -1), symbols.reshape(-1))[0].reshape(end - t, live).T
    return np.array([each[column, at:at + len(d)].sum(dtype=np.float64) for (at, column), d in zip(lanes.place.tolist(), documents)])


def _adam(values: np.ndarray, g: np.ndarray, first: np.ndarray, second: np.ndarray, rows: np.ndarray | slice, n: int, rate: float, tokens: int) -> None:
    """The ``n``-th step of Adam for some rows of the weights; ``g`` is summed over the tokens, and overwritten."""
    m, v = first[rows], second[rows]
    m *= 0.9
    m += np.multiply(g, 0.1 / tokens, out=(scratch := np.empty_like(g)))
    v *= 0.99
    g *= g
    g *= 0.01 / tokens**2
    v += g
    if not isinstance(rows, slice):
        first[rows], second[rows] = m, v
    np.sqrt(v, out=g)
    g *= 1 / math.sqrt(1 - 0.99**n)
    g += 1e-6
    np.divide(m, g, out=scratch)
    scratch *= rate / (1 - 0.9**n)
    values[rows] -= scratch


def train(w: Weights, documents: list[np.ndarray], rate: float = 0.01, moments: dict | None = None) -> Weights:
    """One pass of truncated backpropagation over the documents, with Adam."""
    if not documents:
        return w
    w, lanes = {k: v.copy() for k, v in w.items()}, Lanes.of(documents)
    moments = moments if moments is not None else {}
    for k, v in w.items():
        moments.setdefault(k, (np.zeros_like(v), np.zeros_like(v)))
    h = np.zeros((HIDDEN, lanes.symbols.shape[1]), np.float32)
    end = 0
    while end < len(lanes.symbols):
        # The fewer lanes are left, the longer the window, so that each step of Adam sees as many tokens.
        t, live = end, int((lanes.lengths > end).sum())
        end = min(t + _WINDOW * lanes.symbols.shape[1] // live, len(lanes.symbols))
        symbols, first = lanes.symbols[t:end, :live].astype(np.int64), lanes.first[t:end, :live]
        inside = np.arange(t, end)[:, None] < lanes.lengths[:live]
        states, h, steps = _run(w, symbols, first, h[:, :live], True)
        grads = {k: np.zeros_like(v) for k, v in w.items() if k != "x"}
        use = np.flatnonzero(inside)
        if len(use) == symbols.size:
            slope = _outputs(w, states.reshape(HIDDEN + 1, -1), symbols.reshape(-1), grads)[1]
        else:
            slope = np.zeros((HIDDEN, symbols.size), np.float32)
            slope[:, use] = _outputs(w, states.reshape(HIDDEN + 1, -1)[:, use], symbols.reshape(-1)[use], grads)[1]
        slope, back = slope.reshape(HIDDEN, *symbols.shape), np.zeros((HIDDEN, live), np.float32)
        inputs = np.empty((*symbols.shape, 3 * HIDDEN), np.float32)
        to_inputs, to_mixed = np.empty((2, 3 * HIDDEN, live), np.float32)
        for i in range(len(symbols) - 1, -1, -1):
            before, z, r, new, mixed = steps[i]
            d_new = back * (1 - z) * (1 - new * new)
            to_inputs[:HIDDEN] = back * (before - new) * z * (1 - z)
            to_inputs[HIDDEN:2 * HIDDEN] = d_new * mixed * r * (1 - r)
            to_inputs[2 * HIDDEN:] = d_new
            inputs[i] = to_inputs.T
            to_mixed[:2 * HIDDEN], to_mixed[2 * HIDDEN:] = to_inputs[:2 * HIDDEN], d_new * r
            grads["u"] += before @ to_mixed.T
            back = (back * z + w["u"] @ to_mixed + slope[:, i]) * ~first[i]
        order = _sorted_order(symbols.reshape(-1), len(w["x"]))
        seen, at = np.unique(symbols.reshape(-1)[order], return_index=True)
        grads["x"] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN).take(order, 0), at, 0)
        grads["b"] = grads["x"].sum(0)
        moments["n"] = n = moments.get("n", 0) + 1
        for k, g in grads.items():
            # Only symbols of this window have a slope at the inputs.
            _adam(w[k], g, *moments[k], seen if k == "x" else slice(None), n, rate, max(1, len(use)))
    return w


def _hashes(words: list[bytes]) -> np.ndarray:
    """Spark's ``xxhash64`` of each word."""
    return np.array([xxhash.xxh64_intdigest(w, 42) for w in words], np.uint64).view(np.int64)


def network_side(distinct: int) -> int:
    """The square root of the number of symbols for so many different words."""
    return max(LEAST_SIDE, math.ceil(distinct ** (1 / 3)))


@dataclass
class Vocabulary:
    """Counts over the training tokens, and what each word is to the model.

    ``symbols`` has the model's symbol of each common word.  ``shared_counts``
    and ``shared_words`` tell how many tokens and different words share each
    of the last symbols.
    """

    number: dict[bytes, int]
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int
    symbols: np.ndarray
    shared_counts: np.ndarray
    shared_words: np.ndarray

    @property
    def first_shared(self) -> int:
        return network_side(self.distinct) ** 2 - len(self.shared_counts)

    @property
    def symbol_counts(self) -> np.ndarray:
        """Training tokens of each symbol."""
        own = np.zeros(network_side(self.distinct) ** 2)
        words = self.counts[:self.first_shared - FIRST_WORD]
        own[FIRST_WORD:FIRST_WORD + len(words)] = words
        own[END] = self.ends
        own[self.first_shared:] = self.shared_counts
        return own

    @property
    def shared_logs(self) -> np.ndarray:
        """For each symbol, log10 of the smoothed count of its words, with one place for unseen ones; 0 if it has one word."""
        return np.append(np.zeros(self.first_shared), np.log10(self.shared_counts + self.shared_words + 1))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each common word, -1 for others; the symbols, with the end behind them; the hashes of the others."""
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        symbols = np.full(len(words) + 1, END, np.int32)
        rare = np.flatnonzero(numbers < 0)
        hashes = _hashes([words[i] for i in rare.tolist()])
        if len(self.symbols):
            symbols[:-1] = self.symbols[numbers]
        symbols[rare] = self.first_shared + hashes % len(self.shared_counts)
        return numbers, symbols, hashes


def read_vocabulary(counts: DataFrame, documents: int, common: int = COMMON_WORDS) -> Vocabulary:
    """Totals, and the words that are as frequent as at most ``common`` words are, or more if the network has more symbols."""
    total = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    distinct = total[0] + (documents > 0)
    symbols = network_side(distinct) ** 2
    common = max(common, symbols)
    # How many words have each count: a short list, from which the least count to take follows.
    least, taken = 1, 0
    for r in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        taken += r["count"]
        if taken > common:
            least = r["n"] + 1
            break
    top = sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r["n"], bytes(r["word"])))
    words, n = [bytes(r["word"]) for r in top], np.array([r["n"] for r in top], np.int64)
    shared = symbols // 4
    named = symbols - shared - FIRST_WORD
    place = _hashes(words) % shared
    numbers = np.arange(len(words)) + FIRST_WORD
    numbers[named:] = symbols - shared + place[named:]
    # All words by their hash, without those that have a symbol of their own.
    sums = np.zeros((2, shared), np.int64)
    for r in counts.groupBy(F.pmod(F.xxhash64("word"), F.lit(shared)).alias("at")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sums[:, r["at"]] = r["n"], r["words"]
    np.subtract.at(sums[0], place[:named], n[:named])
    np.subtract.at(sums[1], place[:named], 1)
    return Vocabulary({w: i for i, w in enumerate(words)}, n, documents, (total[1] or 0) + documents, distinct, numbers, *sums)


def parts_and_tasks(tokens: float, weights: int) -> tuple[int, int]:
    """Parts of a round with so many tokens, and the tasks that train on them.

    Every task hands on all weights.  Beyond the least number of tasks, each has
    two tokens for each weight, so the weights stay smaller than the texts.
    """
    parts = max(1, math.ceil(tokens / _PART_TOKENS))
    return parts, min(parts, max(_LEAST_TASKS, int(tokens / (2 * weights))))


def fit_recurrent_model(texts: DataFrame, vocabulary: Vocabulary, order: Column, rounds: tuple[float, ...] = ROUNDS) -> Weights:
    """Train on all of ``texts``, each text whole and in one round.

    ``order`` is a hash that deals texts to rounds and parts and orders them
    there; it should differ for different rows.
    """
    w = first_weights(vocabulary.symbol_counts)
    dealt = texts.select("text", order.alias("_order"), (F.pmod(order, F.lit(1 << 20)) / (1 << 20)).alias("_u"))
    low = 0.0
    for i, share in enumerate(rounds):
        high = 2.0 if i == len(rounds) - 1 else low + share

        def run(parts: Iterator[pd.DataFrame], start: Weights = w, rate: float = 0.014 / (1 + i)) -> Iterator[pd.DataFrame]:
            total, tokens = 0, 0
            for texts in _each_part(parts):
                own, moments, docs, size, seen = start, {}, [], 0, 0
                for text in texts:
                    docs.append(vocabulary.encode(split_words(text))[1])
                    size += len(docs[-1])
                    if size > _TRAINED_AT_ONCE:
                        own, seen, docs, size = train(own, docs, rate, moments), seen + size, [], 0
                own, seen = train(own, docs, rate, moments), seen + size
                total, tokens = total + seen * np.concatenate([own[k].reshape(-1) for k in start]).astype(float), tokens + seen
            if tokens:
                values = (total / tokens).astype(np.float32)
                starts = range(0, len(values), _VALUES_AT_ONCE)
                yield pd.DataFrame({"at": starts, "value": [values[i:i + _VALUES_AT_ONCE].tobytes() for i in starts], "tokens": tokens})

        parts, tasks = parts_and_tasks(share * vocabulary.tokens, sum(v.size for v in w.values()))
        rows = (dealt.where((F.col("_u") >= low) & (F.col("_u") < high)).withColumn("_part", F.pmod(F.hash("_order"), F.lit(parts)))
                .repartitionById(tasks, F.pmod("_part", F.lit(tasks))).sortWithinPartitions("_part", "_order", "text").select("_part", "text")
                .mapInPandas(run, "at int, value binary, tokens long")
                .groupBy("at").applyInPandas(_average, "at int, value binary").collect())
        low = high
        if rows:
            values, at = np.frombuffer(b"".join(r["value"] for r in sorted(rows, key=lambda r: r["at"])), np.float32), 0
            shapes, w = {k: v.shape for k, v in w.items()}, {}
            for k, shape in shapes.items():
                w[k] = values[at:at + math.prod(shape)].reshape(shape).copy()
                at += w[k].size
    return w


def _each_part(frames: Iterator[pd.DataFrame]) -> Iterator[Iterator[str | None]]:
    """The texts of each part, from rows in the order of their parts."""
    rows = (row for frame in frames for row in zip(frame["_part"], frame["text"]))
    for _, own in groupby(rows, lambda row: row[0]):
        yield (text for _, text in own)


def _average(part: pd.DataFrame) -> pd.DataFrame:
    """The tasks' values for the same weights, each task counted by its tokens."""
    total = sum(np.frombuffer(v, np.float32).astype(float) * n for v, n in zip(part["value"], part["tokens"]))
    return pd.DataFrame({"at": part["at"].iloc[:1], "value": [(total / part["tokens"].sum()).astype(np.float32).tobytes()]})


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigram log10 probability) and ``score`` (the model's).  A null
    text is an empty one: its end is all there is to predict.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = staged(count_words(training), "word-counts")
    vocabulary = read_vocabulary(counts, training.select("doc_id").count())
    weights = fit_recurrent_model(training, vocabulary, F.xxhash64("doc_id", "text"))
    common_logs = np.append(np.log10(vocabulary.counts + 1.0), 0.0)

    @F.pandas_udf("n_tokens long, n_common long, logs double, shared_logs double, model double, rare array<long>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shared_logs, first_shared = vocabulary.shared_logs, vocabulary.first_shared
        for texts in parts:
            rows, documents, rare = [], [], []
            for text in texts:
                numbers, symbols, hashes = vocabulary.encode(split_words(text))
                logs = common_logs[numbers]
                # The share of each word within its symbol; counts of rare words are joined below.
                within = logs[symbols[:-1] >= first_shared].sum() - shared_logs[symbols].sum()
                rare.append(hashes)
                documents.append(symbols)
                rows.append((len(symbols), int((numbers >= 0).sum()), logs.sum(), within))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_common", "logs", "shared_logs"])
            out["model"] = log_probabilities(weights, documents) / np.log(10)
            out["rare"] = pd.Series(rare, dtype=object)
            yield out

    scored = docs.select("doc_id", "held_out", score("text").alias("_s"))
    scored = staged(scored.select("doc_id", "held_out", "_s.*", F.monotonically_increasing_id().alias("_row")), "document-scores")
    # Words of which training saw nothing add log10(0 + 1) = 0, so an inner join loses nothing.
    known = counts.select(F.xxhash64(F.col("word")).alias("_word"), F.log10(F.col("n") + 1).alias("_log"))
    rare = (scored.select("_row", F.explode("rare").alias("_word")).join(known, "_word")
            .groupBy("_row").agg(F.sum("_log").alias("_logs"), F.count(F.lit(1)).alias("_known")))
    more = F.coalesce("_logs", F.lit(0.0))
    end_log = float(np.log10(vocabulary.ends + 1))
    base_mass = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(rare, "_row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("_known", F.lit(0)) + int(vocabulary.ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more + end_log - F.col("n_tokens") * base_mass).alias("base_score"),
        (F.col("model") + F.col("shared_logs") + more).alias("score"))
