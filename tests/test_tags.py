"""Tag operators against brute-force Python over hand-built catalogues."""

import random
from collections import Counter

import pytest

from table_checks import data_dir
from plinth.operators import tags as T

SCHEMA = "mbid string, artist_lastfm string, tags_lastfm string, listeners_lastfm int"

# Made-up artists for the test: ties at the top, NULL names and counts,
# repeated tags in one row, untrimmed pieces and a space-only piece.
ROWS = [
    ("m1", "Alpha", "rock; pop; rock", 100),
    ("m2", "Beta", "rock;pop", 100),
    ("m0", None, " pop; rock", 100),
    ("m3", "Gamma", "jazz", None),
    ("m4", None, "jazz; ;;", None),
    ("m5", "Delta", "a; ; b", 7),
    ("m6", "Eps", None, 5000),
    ("m7", "Zeta", "", 9000),
    ("m8", "Eta", "ROCK;rock ", 50),
    ("m8", "Eta", "ROCK;rock ", 60),
]


def _pieces(tags, trim=False):
    if tags is None:
        return []
    out = []
    for i, p in enumerate(tags.split(";"), start=1):
        t = p.strip(" ") if trim else p
        if t != "":
            out.append((i, t))
    return out


def _artist_key(row):
    mbid, name, _, listeners = row
    return (listeners is None, -(listeners or 0), mbid, name is None, name or "")


def brute_leaders(rows, k, trim=False):
    counts = Counter(t for r in rows for _, t in _pieces(r[2], trim))
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    out = []
    for tag, _ in top:
        carriers = [r for r in rows for _, t in _pieces(r[2], trim) if t == tag]
        best = min(carriers, key=_artist_key)
        out.append((tag, best[1], 1, best[3]))
    return sorted(out, key=lambda r: r[0])


def _leaders(df, k, trim=False, order=T.ARTIST_ORDER):
    res = T.top_tag_leaders(df, k, "tags_lastfm", trim=trim, order=order)
    return sorted((tuple(r) for r in res.select("tag", "artist_lastfm", "rn", "listeners_lastfm")
                   .collect()), key=lambda r: r[0])


@pytest.mark.parametrize("trim", [False, True])
@pytest.mark.parametrize("k", [1, 3, 10, 50])
def test_leaders_match_brute_force(spark, k, trim):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    assert _leaders(df, k, trim) == brute_leaders(ROWS, k, trim)


def test_leaders_one_pass_form_agrees(spark):
    """An order whose first key is ascending takes the one-pass route."""
    df = spark.createDataFrame(ROWS, SCHEMA)
    order = (("mbid", False, True), ("artist_lastfm", False, True))
    got = _leaders(df, 10, order=order)
    counts = Counter(t for r in ROWS for _, t in _pieces(r[2]))
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = []
    for tag, _ in top:
        carriers = [r for r in ROWS for _, t in _pieces(r[2]) if t == tag]
        best = min(carriers, key=lambda r: (r[0], r[1] is None, r[1] or ""))
        want.append((tag, best[1], 1, best[3]))
    assert got == sorted(want, key=lambda r: r[0])


def test_leader_of_all_null_tag_breaks_ties_by_mbid(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = dict((r[0], r) for r in _leaders(df, 50))
    assert got["jazz"] == ("jazz", "Gamma", 1, None)
    assert got["rock"] == ("rock", "Alpha", 1, 100)
    assert got[" pop"] == (" pop", None, 1, 100)
    assert got[" "] == (" ", "Delta", 1, 7)


def test_random_catalogue(spark):
    rnd = random.Random(5)
    vocab = ["rock", " rock", "pop", " pop", "ROCK", "jazz", " ", "", "metal "]
    rows = []
    for i in range(400):
        tags = None if rnd.random() < 0.1 else ";".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 6)))
        listeners = None if rnd.random() < 0.2 else rnd.choice([1, 2, 3, 1000])
        name = None if rnd.random() < 0.2 else rnd.choice(["x", "y", "z"])
        rows.append((f"m{rnd.randint(0, 150):03d}", name, tags, listeners))
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for k in (1, 4, 10):
        assert _leaders(df, k) == brute_leaders(rows, k)
        assert _leaders(df, k, trim=True) == brute_leaders(rows, k, trim=True)


def test_explode_positions_and_counts(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in T.explode_tags(df, keep=["mbid"], with_pos=True).collect())
    want = sorted((r[0], p, t) for r in ROWS for p, t in _pieces(r[2]))
    assert got == want
    counts = {r["tag"]: r["tag_count"] for r in T.tag_counts(df).collect()}
    assert counts == dict(Counter(t for r in ROWS for _, t in _pieces(r[2])))
    trimmed = {r["tag"]: r["tag_count"] for r in T.tag_counts(df, trim=True).collect()}
    assert trimmed == dict(Counter(t for r in ROWS for _, t in _pieces(r[2], True)))


def test_rank_within_tag_numbers_every_occurrence(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    got = sorted((r["tag"], r["rn"], r["mbid"], r["listeners_lastfm"])
                 for r in T.rank_within_tag(df).collect())
    want = []
    for tag in {t for r in ROWS for _, t in _pieces(r[2])}:
        carriers = sorted((r for r in ROWS for _, t in _pieces(r[2]) if t == tag), key=_artist_key)
        want += [(tag, i, r[0], r[3]) for i, r in enumerate(carriers, start=1)]
    assert got == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_top_tags_within_bounds(spark, scale):
    df = spark.read.parquet(f"{data_dir(scale)}/artists.parquet")
    exact = {r["tag"]: r["tag_count"] for r in T.tag_counts(df).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    # 64 tracked items, far fewer than the distinct tags, forces evictions;
    # the sketch then lists only tags counted above its error threshold.
    for tracked in (64, 10_000):
        approx = {r["tag"]: r["est_count"]
                  for r in T.top_tags_approx(df, 10, max_items_tracked=tracked).collect()}
        assert 0 < len(approx) <= 10
        for tag, est in approx.items():
            assert abs(exact.get(tag, 0) - est) <= 3.5 * total / tracked
    assert len(approx) == 10
    for tag, est in approx.items():
        assert abs(exact[tag] - est) <= 0.001 * total
        assert exact[tag] >= c10 - 0.002 * total
    for tag, c in exact.items():
        if c > c10 + 0.002 * total:
            assert tag in approx


def test_approximate_top_tags_on_skewed_input(spark):
    """One tag in a third of all rows, a long tail of rare tags."""
    rows = [(f"m{i}", None, "hot;" + f"t{i % 997};u{i}", 1) for i in range(30_000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {r["tag"]: r["est_count"] for r in T.top_tags_approx(df, 3, max_items_tracked=256).collect()}
    total = 3 * len(rows)
    assert "hot" in got and abs(got["hot"] - len(rows)) <= 3.5 * total / 256


def test_distinct_tags_estimate(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/artists.parquet")
    exact = T.tag_counts(df).count()
    est = T.distinct_tags_approx(df).first()["n_tags"]
    assert abs(est - exact) <= 0.05 * exact


def test_approximate_top_tags_keep_placeholder_text(spark):
    # Made up for the test: a tag that looks like a configuration variable.
    rows = [("${spark.app.name};rock",)] * 50 + [("rock",)] * 10
    df = spark.createDataFrame(rows, "tags_lastfm string")
    got = {r["tag"]: r["est_count"] for r in T.top_tags_approx(df, 10).collect()}
    assert got == {"${spark.app.name}": 50, "rock": 60}
