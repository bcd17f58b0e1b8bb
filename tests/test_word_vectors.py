"""Word vectors trained in blocks, on made-up texts."""

import numpy as np
import pytest

from plinth.models.word_vectors import SkipGram, average_vectors
from plinth.plans import comment_jobs


@pytest.fixture(scope="module")
def texts(spark):
    """Texts of four topics with 30 words each, between words that all texts share."""
    rng = np.random.default_rng(0)
    rows = []
    for i in range(2000):
        words = [f"t{i % 4}w{k}" for k in rng.integers(0, 30, 20)] + [f"c{k}" for k in rng.integers(0, 5, 5)]
        rows.append((i, [str(w) for w in rng.permutation(words)]))
    return spark.createDataFrame(rows, "id int, tokens array<string>")


def _vectors(table):
    return {r["word"]: np.array(r["vector"]) for r in table.collect()}


def test_words_of_a_topic_are_close_whatever_the_blocks(texts):
    # Of five words drawn at random, 1.2 have the topic.  Blocks of about 20
    # words, so that no task holds the vocabulary, learn from few pairs at a time.
    for settings, share in ((SkipGram(), 0.95), (SkipGram(block_words=20), 0.7)):
        vectors = _vectors(settings.fit(texts))
        assert len(vectors) == 125
        words = [w for w in vectors if w[0] == "t"]
        table = np.array([vectors[w] / np.linalg.norm(vectors[w]) for w in words])
        likeness = table @ table.T - 9 * np.eye(len(words))
        nearest = np.argsort(-likeness, axis=1)[:, :5]
        assert np.mean([[words[j][:2] == w[:2] for j in row] for w, row in zip(words, nearest)]) > share


def test_vectors_do_not_depend_on_partitions(texts):
    one, many = _vectors(SkipGram().fit(texts.coalesce(1))), _vectors(SkipGram().fit(texts.repartition(5)))
    assert one.keys() == many.keys() and all(np.array_equal(one[w], many[w]) for w in one)


def test_average_keeps_repeated_rows_and_texts_without_words(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 0.0])], "word string, vector array<double>")
    rows = [(1, ["a", "b", "x", "x"]), (1, ["a", "b", "x", "x"]), (2, []), (3, None), (None, ["a"])]
    got = average_vectors(spark.createDataFrame(rows, "id int, tokens array<string>"), vectors, ["id"], 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, [1.0, 0.5])] * 2 + [(2, [0.0, 0.0]), (3, [0.0, 0.0]), (None, [1.0, 2.0])], key=str)


def test_jobs_without_a_frequent_word(spark, scratch_dir):
    labels = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
    rows = [(f"id{i}", f"word{i} other{i}", *[i % 2] * 6) for i in range(4)]
    schema = "comment_id string, comment_text string, " + ", ".join(f"{c} int" for c in labels)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/comments.parquet")
    assert comment_jobs.comment_word_vectors(spark, scratch_dir).collect() == []
    embedded = comment_jobs.comment_embeddings(spark, scratch_dir).collect()
    assert len(embedded) == 4 and all(r["embedding"] == [0.0] * 40 for r in embedded)
    assert len(comment_jobs.toxic_word_vector_eval(spark, scratch_dir).collect()) == 6
