"""Rows at the edges of what the jobs promise; all of them are made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import data_dir

from plinth.functions.csv_fields import strip_final_cr
from plinth.functions.numbers import parse_bool_text, parse_float_text, parse_int32_text
from plinth.models.descent import LinearDescentModel, LinearDescentRegressor
from plinth.operators import ranking, regression, tags, text
from plinth.plans import artist_reports, comment_jobs, price_jobs, regression_jobs


def test_very_long_number_lines(spark):
    lines = {"1" * 5000: float("inf"), "0" * 100_000 + "7": 7.0, "1_" * 5000 + "1": float("inf"),
             "1" * 5000 + "x": None, "0." + "1" * 100_000: 1 / 9, "1_" * 50_000: None}
    got = spark.createDataFrame([(k,) for k in lines], "line string").select("line", parse_float_text("line").alias("v")).collect()
    for row in got:
        want = lines[row["line"]]
        assert row["v"] == want or abs(row["v"] - want) < 1e-15


def test_carriage_returns_count_as_text(spark):
    df = spark.createDataFrame([("8\r", "False\r\r"), ("8", "False\r"), ("8\n", "true")], "n string, b string")
    got = df.select(parse_int32_text("n"), parse_bool_text(strip_final_cr(F.col("b")))).collect()
    assert [tuple(r) for r in got] == [(None, None), (8, False), (None, True)]


def test_constant_label_has_no_r_squared(spark):
    df = spark.range(0, 2410, 1, 5).select(F.lit(7.64).alias("y"), (F.col("id") * 0.1).alias("prediction"))
    assert tuple(regression.r_squared(df, "y", "prediction").first()) == (2410, None)


def test_nearly_equal_features_match_numpy(spark):
    rng = np.random.default_rng(0)
    a, noise = rng.random(400), rng.random(400)
    x = np.column_stack([a, a + 1e-6 * noise])
    y = x @ [2.0, -1.0] + 0.01 * rng.random(400)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, y double")
    fit = regression.solve_least_squares(df, ["a", "b"], "y")
    assert np.allclose(fit.raw_weights, np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-4)
    with pytest.raises(regression.RegressionInputError):
        regression.solve_least_squares(df.withColumn("b", F.col("a") * 3), ["a", "b"], "y")


def test_sql_function_equals_the_model_on_odd_values(spark):
    model = LinearDescentModel(inputCols=["x1", "x2"], weights=[2.0, 1.0], bias=0.5)
    model.register_sql_function(spark, "edge_score")
    rows = [(1.0, 2.0), (None, 1.0), (float("nan"), 1.0), (1.0, float("-inf"))]
    df = spark.createDataFrame(rows, "x1 double, x2 double")
    assert [r[0] for r in df.select(F.expr("edge_score(x1, x2)")).collect()] == [4.5, None, None, None]
    assert [r["prediction"] for r in model.transform(df).collect()] == [4.5, None, None, None]


def test_descent_checks_columns_and_start(spark):
    df = spark.createDataFrame([(1.0, "2", 3.0)], "y double, x1 string, x2 double")
    fit = lambda **k: LinearDescentRegressor(labelCol="y", **k).fit(df)
    with pytest.raises(ValueError, match="'x1' is string"):
        fit(inputCols=["x1"])
    with pytest.raises(ValueError, match="'gone' is missing"):
        fit(inputCols=["gone"])
    with pytest.raises(ValueError, match="2 starting weights for 1"):
        fit(inputCols=["x2"], initialWeights=[1.0, 2.0])


def test_descent_goes_on_from_its_own_result(spark):
    got = {r["term"]: (r["start"], r["value"]) for r in regression_jobs.gd_fit_from_start(spark, data_dir("sf0.001")).collect()}
    plain = {r["term"]: r["value"] for r in regression_jobs.gd_fit_weights(spark, data_dir("sf0.001")).collect()}
    assert {k: v[0] for k, v in got.items()} == {"x1": 1.5, "x2": 0.3, "x3": -0.7, "intercept": 2.5}
    assert all(abs(got[k][1] - plain[k]) < 0.05 for k in plain)


@pytest.mark.parametrize("hot", [0, 50_000])
def test_approximate_top_tags_with_a_long_tail(spark, hot):
    rare = spark.range(20_000).select(F.explode(F.array_repeat(F.concat(F.lit("t"), "id"), 3)).alias("tags_lastfm"))
    df = rare.unionByName(spark.range(hot).select(F.lit("rock").alias("tags_lastfm")))
    got = {r["tag"]: r["est_count"] for r in tags.top_tags_approx(df).collect()}
    total = 60_000 + hot
    assert len(got) == 10
    assert all(abs(n - (hot if t == "rock" else 3)) <= max(3.5 * total / 10_000, 0) for t, n in got.items())
    assert not hot or "rock" in got


def test_top_rows_skips_the_offset(spark):
    df = spark.createDataFrame([("a", 3), ("b", None), ("c", 3), ("c", 3), ("d", 9)], "k string, n int")
    order = (("n", True, True), ("k", False, True))
    assert [r["k"] for r in ranking.top_rows(df, order, 2, offset=1).collect()] == ["a", "c"]
    assert [r["k"] for r in ranking.top_rows(df, order, 9, offset=4).collect()] == ["b"]


def test_latest_crawl_keeps_its_nulls(spark, scratch_dir):
    rows = [(1, "m", "2026-01-02", 5), (2, "m", "2026-01-03", None), (3, "m", "2026-01-01", 9), (4, "m", None, 8),
            (5, "n", None, 1), (6, "n", None, 2)]
    df = spark.createDataFrame(rows, "crawl_id long, mbid string, at string, listeners_lastfm int").select(
        "crawl_id", "mbid", F.to_timestamp("at").alias("crawled_at"), F.lit("x").alias("artist_lastfm"),
        F.lit("t").alias("tags_lastfm"), "listeners_lastfm", F.lit(1).alias("scrobbles_lastfm"))
    df.write.parquet(f"{scratch_dir}/artist_crawls.parquet")
    got = {r["mbid"]: r["listeners_lastfm"] for r in artist_reports.artists_latest_crawl(spark, scratch_dir).collect()}
    assert got == {"m": None, "n": 2}


def test_shard_counts_do_not_matter(spark):
    whole = price_jobs.price_moments_job(spark, data_dir("sf0.001")).first()
    got = price_jobs.price_moments_shard_invariance(spark, data_dir("sf0.001")).collect()
    assert sorted(r["n_shards"] for r in got) == [1, 8, 64, 512]
    for r in got:
        assert r["n"] == whole["n"] and abs(r["mean"] - whole["mean"]) < 1e-9 * abs(whole["mean"])
        assert abs(r["variance"] - whole["variance"]) < 1e-9 * whole["variance"]


def test_tokens_do_not_follow_the_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        df = spark.createDataFrame([("TITLE I",)], "comment_text string")
        assert text.tokenize(df).first()["tokens"] == ["title", "i"]
    finally:
        locale.setDefault(before)


def test_word_vectors_and_embeddings_agree(spark):
    folder = data_dir("sf0.001")
    table = comment_jobs.comment_word_vectors(spark, folder)
    vectors = {r["word"]: np.array(r["vector"]) for r in table.collect()}
    assert set(vectors) == {r["word"] for r in comment_jobs.comment_vocabulary(spark, folder).collect()}
    tokens = {r["comment_id"]: r["tokens"] for r in comment_jobs.tokenize_comments(spark, folder).collect()}
    embedded = comment_jobs.embed_comments(spark, folder, table).collect()
    assert {r["comment_id"] for r in embedded} == set(tokens)
    for r in embedded:
        own = tokens[r["comment_id"]]
        want = sum((vectors.get(t, np.zeros(40)) for t in own), np.zeros(40)) / max(1, len(own))
        assert np.allclose(r["embedding"], want, atol=1e-12)


def _comments(spark, folder, rows):
    names = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
    schema = "comment_id string, comment_text string, " + ", ".join(f"{n} int" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/comments.parquet")


def test_separable_comments_are_ranked_perfectly(spark, scratch_dir):
    _comments(spark, scratch_dir, [(f"{i:016x}", f"{'bad' if i % 2 else 'good'} word w{i % 7}", *[i % 2] * 6) for i in range(200)])
    got = comment_jobs.tfidf_sweep(spark, scratch_dir, [500]).collect()
    assert len(got) == 6 and all(r["auc_score"] == 1.0 for r in got)
    predicted = comment_jobs.toxic_multilabel_predictions(spark, scratch_dir)
    valid = comment_jobs.comments_train_validation_split(spark, scratch_dir).where("is_validation").count()
    assert predicted.count() == 6 * valid == predicted.select("comment_id", "label_name").distinct().count()
    assert len(comment_jobs.toxic_multilabel_fit(spark, scratch_dir).collect()) == 6 * 101


def test_no_validation_comments(spark, scratch_dir):
    split = spark.range(400).select(F.format_string("%016x", "id").alias("comment_id"))
    train = [r[0] for r in text.with_split(split).where("NOT is_validation").limit(40).collect()]
    _comments(spark, scratch_dir, [(k, f"word w{i % 3}", *[i % 2] * 6) for i, k in enumerate(train)])
    assert [r["auc_score"] for r in comment_jobs.tfidf_sweep(spark, scratch_dir, [50]).collect()] == [None] * 6
    counts = comment_jobs.comments_split_label_counts(spark, scratch_dir).collect()
    assert len(counts) == 12 and sum(r["n_rows"] for r in counts) == 240
