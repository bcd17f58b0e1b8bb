"""Tokens, hashed buckets, IDF, split, AUC and skew-safe ranking helpers."""

import hashlib
import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import data_dir
from plinth.operators import ranking
from plinth.operators import text as X
from plinth.operators.classification import best_thresholds, roc_auc
from plinth.operators.ranking import number_within_groups, running_totals
from plinth.plans import comment_jobs as C


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def py_tokens(text):
    text = "" if text is None else text.lower()
    import re
    parts = re.split(r"[ \t\n\x0b\f\r]", text)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and text != "" else parts


@pytest.mark.parametrize("text,expected", [
    (" A  b,\nC  ", ["", "a", "", "b,", "c"]), ("", [""]), ("   ", []), (None, [""]),
    ("x y​z", ["x y​z"]), ("ÀB\tc", ["àb", "c"]),
])
def test_tokenizer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "comment_text string")
    assert X.tokenize(df).first()["tokens"] == expected


def test_tokens_match_python_on_comments(spark):
    t = pq.read_table(f"{data_dir('odd')}/comments.parquet").to_pandas()
    got = {r["comment_id"]: r["tokens"] for r in C.tokenize_comments(spark, data_dir("odd")).collect()}
    for cid, text in zip(t["comment_id"], t["comment_text"]):
        assert got[cid] == py_tokens(text), (cid, text)


def test_hashed_buckets_match_murmur3(spark):
    df = C.comments_hashed_tf(spark, data_dir("sf0.001")).collect()
    t = pq.read_table(f"{data_dir('sf0.001')}/comments.parquet").to_pandas().drop_duplicates("comment_id")
    expected = {}
    for cid, text in zip(t["comment_id"], t["comment_text"]):
        for tok in py_tokens(text):
            key = (cid, murmur3_32(tok.encode("utf-8")) % 100)
            expected[key] = expected.get(key, 0) + 1
    assert {(r["comment_id"], r["bucket"]): r["tf"] for r in df} == expected


def test_idf_formula(spark):
    docs = spark.createDataFrame([("a b",), ("a",), ("a",)], "comment_text string")
    toks = X.tokenize(docs)
    tf = X.hashed_tf_long(toks, 100, keep=[])
    idf = {r["bucket"]: r["idf"] for r in X.idf_table(tf, 3, 100).collect()}
    a, b = (murmur3_32(w.encode()) % 100 for w in "ab")
    assert idf[a] == 0.0 and math.isclose(idf[b], math.log(2))
    assert len(idf) == 100 and math.isclose(idf[(a + 1) % 100 if (a + 1) % 100 != b else (a + 2) % 100],
                                            math.log(4))


def test_split_matches_md5(spark):
    got = dict(C.comments_train_validation_split(spark, data_dir("sf0.01")).collect())
    for cid, flag in got.items():
        bucket = int(hashlib.md5(f"0:{cid}".encode()).hexdigest()[:8], 16) % 100
        assert flag == (bucket >= 80)


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_small_cases(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.2, 1), (1, 0.4, 0), (1, 0.9, 1)], "y int, s double, p int")
    assert roc_auc(df, "y", "s").first()["auc"] == 1.0
    assert roc_auc(df, "y", "p").first()["auc"] == 0.5
    one_class = spark.createDataFrame([(1, 0.3)], "y int, s double")
    assert roc_auc(one_class, "y", "s").first()["auc"] is None


def test_auc_matches_brute_force_with_ties_and_chunks(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 1), float(rng.randint(0, 20))) for g in ("a", "b") for _ in range(300)]
    rows += [("c", 1, 1.0)] * 5 + [("c", 0, 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r["g"]: r["auc"] for r in roc_auc(df, "y", "s", ["g"]).collect()}
    for g in ("a", "b", "c"):
        sel = [(y, s) for gg, y, s in rows if gg == g]
        assert math.isclose(got[g], brute_auc([y for y, _ in sel], [s for _, s in sel]), rel_tol=1e-12)


def test_skew_safe_numbering_matches_row_number(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 9)}", rng.randint(0, 50), f"m{i}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, m string")
    order = [("v", True, True), ("m", False, True)]
    got = number_within_groups(df, ["g"], order, num_chunks=6)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("m").asc_nulls_last())
    expected = df.withColumn("rn", F.row_number().over(w).cast("int"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    sums = running_totals(df, ["g"], order, {"cv": F.col("v")}, num_chunks=5)
    exp = df.withColumn("cv", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, exp.collect()))


def test_only_large_groups_are_spread_for_numbering(spark, monkeypatch):
    spread = []
    monkeypatch.setattr(ranking, "running_totals", lambda df, *rest: (spread.append(df), running_totals(df, *rest))[1])
    order = [("v", True, True), ("m", False, True)]
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("m").asc_nulls_last())
    small = [(f"k{i % 50}", None if i % 7 == 0 else i % 9, None if i % 5 == 0 else f"m{i % 4}") for i in range(400)]
    hot = [("hot", i % 30 or None, f"m{i % 3}") for i in range(300)]
    for rows, large in ((small + hot, 300), (small, 0), ([], 0)):
        df = spark.createDataFrame(rows + [(None, 1, "m")], "g string, v int, m string").repartition(3)
        got = number_within_groups(df, ["g"], order, num_chunks=5)
        expected = df.where("g IS NOT NULL").withColumn("rn", F.row_number().over(w).cast("int"))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
        assert got.schema["rn"].dataType.simpleString() == "int"
        assert spread.pop().count() == large


def test_thresholds_equal_a_search_over_all_scores(spark):
    rows = [("a", int(s * 7 % 3 == 0), s / 40) for s in range(30)] + [("a", 1, 0.1), ("a", 0, 0.1)]
    rows += [("b", 1, 0.9), ("b", 0, 0.2)] + [("one class", 0, 0.3)] * 3
    got = {r["label_name"]: tuple(r)[1:] for r in best_thresholds(
        spark.createDataFrame(rows, "label_name string, label int, score double").repartition(3)).collect()}
    for label in ("a", "b"):
        pos = [s for n, y, s in rows if n == label and y == 1]
        neg = [s for n, y, s in rows if n == label and y == 0]

        def accuracy(t):
            return Fraction(sum(s > t for s in pos), len(pos)) / 2 + Fraction(sum(s <= t for s in neg), len(neg)) / 2

        best = max([0.5, *pos, *neg], key=lambda t: (accuracy(t), -t))
        assert got[label] == pytest.approx((best, float(accuracy(0.5)), float(accuracy(best))))
    assert got["one class"] == (0.5, None, None)
