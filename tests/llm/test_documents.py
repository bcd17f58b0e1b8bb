"""Operators on a few made-up documents, odd ones included."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.fs as fs
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plinth.llm.boosted_rules import fit_trees, quality_verdict
from plinth.llm.components import connected_components
from plinth.llm.labelled import labelled_sample
from plinth.llm.mixing import mix_sources, mixed_documents, source_targets
from plinth.llm.order_minhash import likeness, order_minhash
from plinth.llm.packing import best_fit, local_search, pack_pieces, token_pieces
from plinth.llm.pairwise_quality import fit_document_preference, fit_preference
from plinth.llm.recurrent_lm import (
    count_words,
    first_weights,
    fit_recurrent_model,
    log_probabilities,
    network_side,
    parts_and_tasks,
    read_vocabulary,
    score_documents,
    tree_widths,
)
from plinth.llm.simhash import fingerprint_components, near_duplicates, near_links, simhash
from plinth.llm.text_statistics import shape_features, text_counts
from plinth.llm.token_encoding import TextEncoder, read_tokenizer
from plinth.llm.token_files import TokenFile, pack_blocks, read_token_files, unpack_blocks, write_token_files
from plinth.llm.toxicity import DECISION, WordRows, fit_document_toxicity, fit_toxicity
from plinth.llm.url_equivalence import declared_aliases, judge_pages
from plinth.llm.worker_memory import forget_kept, kept_by_worker

SCHEMA = "doc_id long, text string, source string, lang string, key string, size int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("n", "r", "st", "m", "ll", "")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty and blank texts, a long one, copies and near copies."""
    own = {0: None, 1: "", 2: " \n\t ", 3: "word", 4: prose(4, 30_000), 5: prose(5, 80), 6: prose(5, 80), 7: prose(5, 80) + " end",
           8: "É #*$ a\na\n\na é", 9: "a b c a b c", 10: "x y  z q"}
    return own | {i: prose(i, i % 90 + 1) for i in range(11, 60)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "en", "clash", -1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_counts():
    rows = text_counts([None, "É #*$ a\na\n\na é", "a b c a b c", "a b a b"])
    assert rows[:, :5].tolist() == [[0, 0, 0, 0, 0], [6, 8, 3, 0, 0], [6, 6, 0, 0, 6], [4, 4, 0, 0, 0]]
    assert text_counts(["x y\nx y\n \n "])[0, 3] == 1


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(0)
    x = rng.random((800, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(800) < 0.1)).astype(float)
    trees = fit_trees(x, y, np.array([-1, 0]))
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.95
    line = np.column_stack([np.linspace(-1, 2, 200), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert np.allclose(fit_trees(x[:0], y[:0], np.array([-1, 0])).score(x[:3]), 0.5)


def test_quality_verdict_on_odd_texts(docs, texts):
    trees = fit_trees(np.zeros((0, 10)), np.zeros(0), np.zeros(10))
    got = {r["doc_id"]: r["q"] for r in docs.select("doc_id", quality_verdict(F.col("text"), trees).alias("q")).collect()}
    assert len(got) == len(texts) and got[0]["base_failed"] and got[0]["n_words"] == 0
    assert got[5]["kept"] and not got[3]["kept"] and got[4]["n_words"] == 30_000


def test_labelled_sample_ignores_missing_labels(spark, docs):
    labels = spark.createDataFrame([(5, 1), (6, 0), (7, None), (None, 1), (999, 1)], "doc_id long, quality int")
    assert sorted(r["y"] for r in labelled_sample(docs, labels, "quality", 10).collect()) == [0, 1]


def test_preferences_rank_and_cut():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3))
    y = (x[:, 0] > -1).astype(float)
    model = fit_preference(x, y, pairs=5000)
    assert ((model.score(x) >= 0.3) == (y == 1)).mean() > 0.97
    assert (fit_preference(x, np.ones(600)).score(x) >= 0.3).all()


def test_preferences_learn_from_all_pairs():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 3))
    y = (x @ [1, -0.5, 0] + rng.normal(size=500) > 0.8).astype(float)
    model = fit_preference(x, y)
    z = (x - model.mean) / model.scale
    diff = (z[y == 1][:, None] - z[y == 0]).reshape(-1, 3)
    slope = -(diff / (1 + np.exp(diff @ model.weights))[:, None]).mean(0) + model.weights / 100_000
    assert np.abs(slope).max() < 5e-4


def test_document_preferences_use_every_label(spark):
    texts = [prose(i, 5 + i % 40) + " #|" * (i % 7) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    y = [int(i % 7 < 3 or i % 11 == 0) for i in range(300)]
    labels = spark.createDataFrame([*enumerate(y), (None, 1), (999, 1)], "doc_id long, quality int")
    got, expected = fit_document_preference(docs, labels), fit_preference(shape_features(text_counts(texts)), np.array(y, float))
    assert np.allclose(got.weights, expected.weights, atol=1e-4) and abs(got.cut - expected.cut) < 1e-3
    assert fit_document_preference(docs, labels.limit(0)).cut < 0 < fit_document_preference(docs, labels.where("quality = 0")).cut


def test_toxicity_on_unseen_texts():
    rng = random.Random(2)
    make = lambda i, bad: prose(i, 40) + (" " + rng.choice(["Vilefoo", "nastybar!", "grimbaz"]) if bad else "") + " " + prose(i + 10**6, 20)
    texts, y = [make(i, i % 2) for i in range(600)], np.arange(600) % 2
    model = fit_toxicity(texts, y, ["en"] * 600)
    words = [make(i, i % 2).encode().split() for i in range(1000, 1200)] + [[]]
    score = model.score(model.logits(words, WordRows(model.embeddings)))
    assert ((score[:-1] >= DECISION) == (np.arange(200) % 2 == 1)).mean() > 0.97 and score[-1] < DECISION
    assert fit_toxicity([None, "a"], np.zeros(2), [None, None]).score(np.zeros(1)) >= 0


def test_tasks_hand_on_fewer_weights_than_tokens():
    for tokens, weights in ((10**8, 10**6), (10**10, 10**7), (10**10, 10**4)):
        parts, tasks = parts_and_tasks(tokens, weights)
        assert tasks * weights <= max(tokens / 2, 12 * weights) and tasks <= parts
    assert parts_and_tasks(0, 1000) == (1, 1)


def test_weights_do_not_follow_the_number_of_tasks(docs, monkeypatch):
    vocabulary = read_vocabulary(count_words(docs), docs.count())
    monkeypatch.setattr("plinth.llm.recurrent_lm._PART_TOKENS", 3000)
    found = []
    for least in (1, 100):
        monkeypatch.setattr("plinth.llm.recurrent_lm._LEAST_TASKS", least)
        found.append(fit_recurrent_model(docs, vocabulary, F.xxhash64("doc_id", "text")))
    assert all(np.allclose(found[0][k], found[1][k], atol=1e-5) for k in found[0])


def test_document_toxicity_uses_every_label(spark):
    # Made up for the test: each marker is in 12 of 6,000 toxic documents.
    texts = [" ".join([*prose(i, 10).split(), f"{i // 2 % 500:03}vile" if i % 2 else "mild"]) for i in range(12_000)]
    docs = spark.createDataFrame([(i, "en" if i % 3 else None, t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(12_000)), (None, 1), (20_000, 1)], "doc_id long, toxic int")
    model = fit_document_toxicity(docs, labels, part_bytes=300_000)
    score = model.score(model.logits([f"so {i:03}vile he said".encode().split() for i in range(500)] + [[b"so", b"mild"]], WordRows(model.embeddings)))
    assert (score[:-1] >= DECISION).mean() > 0.97 and score[-1] < DECISION and list(model.thresholds) == ["en"]
    again = fit_document_toxicity(docs.repartition(7), labels, part_bytes=300_000)
    assert np.allclose(again.weights, model.weights, atol=1e-6) and abs(again.shift - model.shift) < 1e-4
    assert fit_document_toxicity(docs, labels.where("toxic = 1")).score(np.zeros(1)) >= 0


def test_encoder_equals_the_whole_text(spark):
    encoder = TextEncoder(read_tokenizer(spark))
    odd = ["", "\n", " ", "a  b", "a\n\nb", "'s it 's\n's", "x y z", "<|endoftext|> a", "a\tb", "end ", "1 2,3\n6", "́ \U0001f600 a", prose(1, 500)]
    assert list(encoder(odd)) == [encoder.whole(t) for t in odd]


def test_new_words_are_learned_without_a_walk_over_known_ones(spark):
    class Known(dict):
        def keys(self):
            raise AssertionError("walks over all known words")

    encoder = TextEncoder(read_tokenizer(spark))
    encoder.known = Known()
    some = ["one two\nthree", "one four, é\ntwo", "\U0001f600 five"]
    assert list(encoder(some)) + list(encoder(["six one"])) == [encoder.whole(t) for t in [*some, "six one"]]


def test_a_worker_keeps_one_object():
    first = kept_by_worker("a", list)
    assert kept_by_worker("a", list) is first
    kept_by_worker("b", list)
    second = kept_by_worker("a", list)
    assert second is not first
    forget_kept()
    assert kept_by_worker("a", list) is not second


def test_added_tokens_keep_their_ids(spark):
    spec = read_tokenizer(spark)
    plain, encoder = Tokenizer.from_str(spec), TextEncoder(spec)
    # Made up for the test: texts that spell out the tokenizer's end mark.
    marked = ["a b<|endoftext|>c d", "<|endoftext|>", "one <|endoftext|> two", "<|endoftext|", prose(2, 50), "a\nb <|endoftext|>\nc"]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(marked)]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in marked]
    assert got[1] == [plain.token_to_id("<|endoftext|>")]


@pytest.mark.parametrize("ids", [[], [7], [2**32 - 1, 0, 5], list(range(1300)), [3] * 512 + [50_000] * 3])
def test_blocks_round_trip(ids):
    data, table = pack_blocks(np.array(ids, "<u4"))
    assert unpack_blocks(np.frombuffer(data, np.uint8), table)[:len(ids)].tolist() == ids


def test_token_files_round_trip(spark, docs, no_docs, texts):
    tokenizer = read_tokenizer(spark)
    encoder, start = TextEncoder(tokenizer), 0
    files = write_token_files(docs, tokenizer)
    got = {r["doc_id"]: tuple(r)[1:] for r in read_token_files(files).collect()}
    for k in sorted(texts):
        ids = encoder.whole(texts[k] or "") + b"\2\0\0\0"
        assert got[k] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    first = files.orderBy("shard").first()
    source, path = fs.FileSystem.from_uri(first["path"])
    with source.open_input_file(path) as file:
        one = TokenFile(file)
        whole = one.ids(0, int(one.lengths.sum()))
        assert (one.ids(3, 5) == whole[3:5]).all()
    assert read_token_files(write_token_files(no_docs, tokenizer)).collect() == []


def test_packing_is_gapless_and_tight(spark, docs, no_docs):
    pieces = token_pieces(docs, read_tokenizer(spark), 128).drop("ids")
    rows = pack_pieces(pieces, ["doc_id", "piece"], 128).collect()
    assert len(rows) == pieces.count()
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in bins.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128
    assert len(bins) <= math.ceil(sum(r["length"] for r in rows) / 128) + 1
    assert pack_pieces(token_pieces(no_docs, read_tokenizer(spark)).drop("ids"), ["doc_id"]).collect() == []


def test_local_search_empties_bins():
    counts = {6: 2, 5: 2, 4: 2, 3: 4, 2: 1}
    before = best_fit(counts, 12)
    after = local_search(before, 12)
    items = Counter()
    for pattern, n in after.items():
        assert sum(pattern) <= 12
        items.update({x: pattern.count(x) * n for x in set(pattern)})
    assert items == counts and sum(after.values()) <= sum(before.values())
    assert sum(local_search({(5, 3): 1, (5, 4): 1, (3,): 1, (4,): 1}, 12).values()) == 2


def test_local_search_leaves_no_exchange():
    lengths = np.random.default_rng(1).normal(500, 120, 20_000).clip(1, 1024).astype(int)
    before = best_fit(dict(Counter(lengths.tolist())), 1024)
    after = local_search(before, 1024)
    assert Counter({x: sum(p.count(x) * n for p, n in after.items()) for x in set(lengths.tolist())}) == Counter(lengths.tolist())
    assert math.ceil(lengths.sum() / 1024) < sum(after.values()) < sum(before.values())
    under = [p for p in after if sum(p) < 1024]
    gives = {p: {*p, *(p[i] + p[j] for i in range(len(p)) for j in range(i))} for p in under}
    for a in under:
        for b in under:
            if sum(a) <= sum(b) and (a != b or after[a] > 1):
                assert not any(0 < x - y <= 1024 - sum(b) for x in gives[a] for y in (0, *b))


def test_simhash_by_hand():
    text = "A b\tC d"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert simhash(text) == hashes[0] & hashes[1] and simhash(None) == simhash(" ") == 0
    assert simhash("One two") == xxhash.xxh64_intdigest("one two", 42)


def test_near_duplicates_equal_brute_force(spark, docs, no_docs, texts):
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {k: simhash(t) for k, t in texts.items()}
    parent = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if parent[a] > parent[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    parent[a], changed = parent[b], True
    assert {k: r["component_id"] for k, r in got.items()} == parent
    assert parent[6] == 5 and parent[2] == 0
    assert near_duplicates(no_docs).collect() == []


def test_trees_find_all_links(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = base[:900].copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)
    values = np.concatenate([base, near, base[:1] ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))])
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    got = {r["fingerprint"]: r["root"] for r in fingerprint_components(df, shard=100).collect()}
    want = np.concatenate([near_links(np.unique(values), 3)]).view(np.int64)
    assert all(got[int(a)] == got[int(b)] for a, b in want)
    assert len(want) == len(got) - len(set(got.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(None, 3), (7, 7), (200, None)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_order_minhash_notices_order_and_edits(spark):
    words = prose(1, 400).split()
    rows = [("same", " ".join(words)), ("edited", " ".join(words[:300] + prose(9, 100).split())), ("reversed", " ".join(words[::-1])),
            ("other", " ".join(w + "x" for w in words)), ("null", None), ("empty", " ")]
    df = spark.createDataFrame(rows, "name string, text string").crossJoin(spark.createDataFrame([(" ".join(words),)], "base string"))
    got = {r["name"]: r["v"] for r in df.select("name", likeness(order_minhash(F.col("text")), order_minhash(F.col("base"))).alias("v")).collect()}
    assert got["same"] == 1 and got["other"] == got["null"] == got["empty"] == 0
    assert got["reversed"] < got["edited"] < 1
    assert df.where("text IS NULL").select(likeness(order_minhash(F.col("text")), order_minhash(F.lit("")))).first()[0] == 1


def test_order_minhash_tells_short_texts_from_their_reversal(spark):
    rows = [(" ".join(w), " ".join(w[::-1])) for w in (prose(i, 2 + i % 9).split() for i in range(300)) if len(set(w)) == len(w)]
    alike = spark.createDataFrame(rows, "a string, b string").select(likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))).alias("v"))
    assert len(rows) > 100 and alike.agg(F.max("v")).first()[0] == 0


def test_likelihoods(docs, no_docs, texts):
    held = F.col("doc_id") % 5 == 0
    got = {r["doc_id"]: r for r in score_documents(docs, held).collect()}
    tokens = {k: [w.lower() for w in (t or "").encode().split()] + [None] for k, t in texts.items()}
    seen = Counter(w for k, t in tokens.items() if k % 5 for w in t)
    total = sum(seen.values())
    for k, own in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert math.isclose(got[k]["base_score"], base, rel_tol=1e-9)
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert got[k]["score"] < 0
    assert score_documents(no_docs, held).collect() == []


def test_scores_do_not_follow_the_partitions(spark):
    rows = [(i, prose(i, 5000 if i == 3 else 120)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = ({r["doc_id"]: r["score"] for r in score_documents(df.repartition(n), F.col("doc_id") % 7 == 2).collect()} for n in (1, 8))
    assert one == pytest.approx(many, rel=1e-4)


def test_places_of_rare_words_change_the_score(spark):
    # Made up for the test: 2,000 different words, half of them seen once.
    rare = [f"word{i}" for i in range(2000)]
    rng = random.Random(4)
    rows = [(5 * i + 1, " ".join(rng.sample(rare[:1000], 200) + rare[1000 + 50 * i:1050 + 50 * i])) for i in range(20)]
    rows += [(5, " ".join(rare[1900:1950])), (10, " ".join(rare[1900:1950][::-1])), (15, " ".join(rare[1900:1950]))]
    got = {r["doc_id"]: r["score"] for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0).collect()}
    assert math.isclose(got[5], got[15], rel_tol=1e-7) and not math.isclose(got[5], got[10], rel_tol=1e-6)


def test_symbols_share_out_all_probability():
    counts = np.random.default_rng(1).integers(0, 50, (20, 20))
    w = first_weights(counts)
    logs = log_probabilities(w, [np.array([i], np.int32) for i in range(400)])
    assert math.isclose(np.exp(logs).sum(), 1, rel_tol=1e-4)
    assert network_side(10**6) == 100 and network_side(3) == 16


def test_a_token_is_compared_with_few_branches():
    for side in (16, 17, 152, 1000):
        widths = tree_widths(side * side)
        assert math.prod(widths) >= side * side
        w = first_weights(np.ones((side, side)))
        # Softmax outputs for one token: two steps of a square would need 2 * side.
        assert sum(v.shape[-1] for k, v in w.items() if k.startswith("out")) == sum(widths) < 1.6 * side


def test_targets_are_capped_and_reshared():
    assert source_targets([100, 100, 100]) == [50, 100, 150]
    got = source_targets([1000, 10, 10])
    assert got == [960, 30, 30] and source_targets([0, 0]) == [0, 0] and source_targets([]) == []


def test_mix_meets_every_budget(docs, no_docs, texts):
    rows = mix_sources(docs).select("doc_id", "source", "_mix").collect()
    assert len(rows) == len(texts)
    by_source = {}
    for r in rows:
        m = r["_mix"]
        assert m["size"] == len((texts[r["doc_id"]] or "").encode().split()) and 0 <= m["taken"] <= 3 * m["size"]
        by_source.setdefault(r["source"], []).append(m)
    for own in by_source.values():
        assert sum(m["size"] for m in own) == own[0]["source_size"]
        assert all(m["taken"] % max(1, m["size"]) == 0 for m in own)
        # Documents are whole, so the mix may miss its target by half of the one at which the budget ends.
        assert abs(sum(m["taken"] for m in own) - own[0]["target"]) <= 1 + max(m["size"] for m in own) / 2
    taken = Counter()
    for r in mixed_documents(docs).collect():
        taken[r["doc_id"]] += len((r["text"] or "").encode().split())
    assert +taken == +Counter({r["doc_id"]: r["_mix"]["taken"] for r in rows})
    assert {r["text"] for r in mixed_documents(docs).collect()} <= set(texts.values())
    assert mix_sources(no_docs).collect() == []


def test_mix_of_oddly_named_sources(spark):
    # Made up for the test: names that look like configuration variables or clash with the mix's own columns.
    rows = [(i, "a b c", ("${spark.app.name}", "${env:HOME}", "_doc")[i % 3], 7, 8) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _mix int, _doc int")
    got = mix_sources(docs).select("source", "_mix").collect()
    assert len(got) == 60 and {r["source"]: r["_mix"]["target"] for r in got} == {"${env:HOME}": 30, "${spark.app.name}": 60, "_doc": 90}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {(r["_mix"], r["_doc"]) for r in mixed.collect()} == {(7, 8)}


def test_aliases_share_verdicts(spark):
    link = lambda to: f'<head><link rel="canonical" href="{to}"></head>'
    pages = [
        (1, "http://a.net/1", link("https://example.org/es/1")),
        (2, "http://b.net/1", '<meta http-equiv="refresh" content="0; url=http://a.net/1">'),
        (3, "http://c.com/fr/1", link("https://example.org/es/1")),
        (4, "http://d.net/x", link("/y")),
        (5, None, None),
        (6, "http://WWW.Example.org/en/12?q#f", "<p>"),
        (7, "http://e.net/1", link("http://shop.com/de/7")),
        (8, "no host", link("http://shop.com/de/7")),
        (7, "http://e.net/1", link("http://shop.com/de/7")),
    ]
    got = {r["page_id"]: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    # The class of 1, 2 and 3 holds a blocked and an allowed address: allow comes first.
    assert {k: (r["rule"], r["verdict"]) for k, r in got.items()} == {
        1: (None, "allow"), 2: (None, "allow"), 3: ("com/fr/", "allow"), 4: (None, "allow"), 5: (None, "allow"),
        6: ("example.org/en/1", "block"), 7: (None, "block"), 8: (None, "allow")}
    assert (got[6]["host"], got[6]["path"]) == ("www.example.org", "/en/12")


def test_aliases_of_all_tags(spark):
    # Made-up pages: relative targets, attributes in any order, several links, and links that don't count.
    html = {
        "http://a.net/x/y.html?q": "<LINK href='z.html' rel=canonical><meta content=\"3; URL='../up?a=1&amp;b=2'\" http-equiv=Refresh>",
        "http://A.net": '<link rel="alternate canonical" href="one/./two/.."><link rel="canonical" href="//b.net/3#top">',
        "http://c.net/d/": '<!-- <link rel="canonical" href="/no"> --><link rel="canonicals" href="/no"><link data-rel="canonical" href="/no">'
                           '<link rel="canonical"><link rel="canonical" href="mailto:x"><meta name="refresh" content="url=/no"><link rel="canonical" href="?p=1">',
        "nowhere": '<link rel="canonical" href="http://d.net/">',
    }
    got = declared_aliases(spark.createDataFrame([*html.items(), ("http://e.net/", None), (None, "<link>")], "url string, html string"))
    assert {tuple(r) for r in got.collect()} == {
        ("http://a.net/x/y.html?q", "http://a.net/x/z.html"), ("http://a.net/x/y.html?q", "http://a.net/up?a=1&b=2"),
        ("http://a.net", "http://a.net/one/"), ("http://a.net", "http://b.net/3"), ("http://c.net/d/", "http://c.net/d/?p=1")}


def test_pages_without_rows(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, tmp_path_factory):
    import corpus_pipeline

    folder = str(tmp_path_factory.mktemp("tables"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(300).withColumn("_kept", F.lit(1))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns or name == "packing"
        docs = spark.createDataFrame(out.collect(), out.schema)
        assert docs.count() > 0


def test_near_copies_keep_one_row_of_each_group(spark):
    import corpus_pipeline

    one, two, three, four = (prose(i, 60) for i in range(50, 54))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (8, four), (None, four), (9, "a b c"), (9, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert Counter(got) == Counter([(None, one), (None, two), (7, three), (7, four), (9, "a b c")])
