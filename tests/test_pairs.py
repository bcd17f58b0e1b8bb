"""Related tags and name variants against comparisons of all pairs."""

import random
from collections import defaultdict

from plinth.operators import pairs
from plinth.operators.pairs import _pairs_by_deletion, _pairs_by_segment, name_variants, pairs_in_groups, related_tags


def _brute_related(rows, k):
    carriers = defaultdict(set)
    for mbid, tags in rows:
        for tag in (tags or "").split(";"):
            if mbid is not None and tag.strip(" "):
                carriers[tag.strip(" ")].add(mbid)
    out = set()
    for tag, own in carriers.items():
        near = [(-len(own & c) / len(own | c), t, len(own & c)) for t, c in carriers.items() if t != tag and own & c]
        out |= {(tag, i, t, n, -s) for i, (s, t, n) in enumerate(sorted(near)[:k], 1)}
    return out


def test_pairs_of_a_large_group_come_once_each(spark):
    members = spark.createDataFrame([("g", i) for i in range(40)] + [("h", 1), ("h", 2), ("i", 7)], "g string, item int")
    got = sorted(tuple(r) for r in pairs_in_groups(members, "g", "item", block=6).collect())
    assert got == sorted([(a, b) for b in range(40) for a in range(b)] + [(1, 2)])


def test_pairs_need_two_shuffles(spark):
    members = spark.range(1000).selectExpr("id % 90 as g", "id % 7 as h", "id as item")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for group in ("g", ["g", "h"]):
            met = pairs_in_groups(members, group, "item", block=5)
            plan = met._jdf.queryExecution().executedPlan().toString()
            assert plan.count("+- Exchange hashpartitioning") == 2
            assert met.count() == sum(a % 90 == b % 90 and (group == "g" or a % 7 == b % 7) for b in range(1000) for a in range(b))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_related_tags_equal_all_pairs(spark):
    pick = random.Random(5)
    rows = [(f"m{pick.randrange(40)}", ";".join(f" t{int(pick.expovariate(0.15))}" for _ in range(pick.randrange(7))))
            for _ in range(80)]
    # Made up: an artist with many tags of its own, one with shared ones, and rows without id or tags.
    rows += [("many", ";".join(f"own{i}" for i in range(300))), ("many", "t1;t2; "), ("wide", ";".join(f"t{i}" for i in range(40))),
             (None, "t1;t9"), ("none", None), ("alone", "single")]
    df = spark.createDataFrame(rows, "mbid string, tags_lastfm string")
    for k in (1, 5):
        got = related_tags(df, k, block=10).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == _brute_related(rows, k)
    assert related_tags(df.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_variants_equal_all_pairs(spark):
    pick = random.Random(6)
    letters = "abcdé𝄞 "
    names = ["aaaaaaaaaa", "aaaaaaaaa", "aaaaabaaaa", "nine char", "nine chars", None, "", "   ", "short", "shore"]
    for _ in range(60):
        name = "".join(pick.choice(letters) for _ in range(pick.choice([9, 10, 11, 19, 20, 30, 45])))
        names.append(name)
        for _ in range(3):
            changed = list(name)
            for _ in range(pick.randrange(1, 5)):
                at = pick.randrange(len(changed))
                changed[at:at + 1] = pick.choice([[], ["b"], [changed[at], "c"]])
            names.append(" " + "".join(changed).upper())
    rows = [(f"m{i % 50}", n) for i, n in enumerate(names)] + [("m1", "NINE CHAR "), ("m1", "nine char")]
    carriers = defaultdict(set)
    for mbid, name in rows:
        if name and name.strip(" "):
            carriers[name.strip(" ").lower()].add(mbid)
    expected = set()
    for a in carriers:
        for b in carriers:
            if a < b and _edits(a, b) <= max(len(a), len(b)) // 10:
                expected.add((a, b, _edits(a, b), len(carriers[a]), len(carriers[b])))
    df = spark.createDataFrame(rows, "mbid string, artist_lastfm string")
    for block in (7, 1000):
        got = [tuple(r) for r in name_variants(df, block=block).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    assert len(expected) > 50
    assert name_variants(df.limit(0)).count() == 0


def test_long_name_variants_equal_all_pairs(spark):
    pick = random.Random(8)
    names = []
    for length in (29, 30, 39, 40, 58, 77, 99, 100, 121):
        name = ("".join(pick.choice("abcdé𝄞") for _ in range(12)) * 12)[:length]
        names += [name, "x" * (length // 10) + name, name + "y" * (length // 10)]
        for _ in range(4):
            changed = list(name)
            for _ in range(length // 10 + pick.randrange(2)):
                at = pick.randrange(len(changed))
                changed[at:at + 1] = pick.choice([[], ["z"], [changed[at], "z"]])
            names.append("".join(changed))
    expected = {(a, b, e) for a in set(names) for b in set(names) if a < b and abs(len(a) - len(b)) < 13
                and (e := _edits(a, b)) <= max(len(a), len(b)) // 10}
    df = spark.createDataFrame([("m", n) for n in names], "mbid string, artist_lastfm string")
    got = [tuple(r)[:3] for r in name_variants(df).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 40


def test_variants_among_many_names_with_a_common_part(spark):
    pick = random.Random(10)
    names = set()
    for length in (14, 15, 18, 19, 20, 21, 28, 30):
        for common in ("first", "last", "ends", "none"):
            base = "".join(pick.choice("abcdefgh") for _ in range(length))
            # Many names of one family share two thirds of their letters, few of the last one do.
            for _ in range(3 if common == "none" else 14):
                cut = {"first": (length - 4, length), "last": (0, 4), "ends": (length // 2 - 2, length // 2 + 2), "none": (0, 0)}[common]
                name = base[:cut[0]] + "".join(pick.choice("abcdefgh") for _ in range(cut[1] - cut[0])) + base[cut[1]:]
                changed = list(name)
                for _ in range(pick.randrange(1, 3)):
                    at = pick.randrange(len(changed))
                    changed[at:at + 1] = pick.choice([[], ["z"], [changed[at], "y"]])
                names |= {name, "".join(changed)}
    expected = {(a, b, e) for a in names for b in names if a < b and abs(len(a) - len(b)) < 4
                and (e := _edits(a, b)) <= max(len(a), len(b)) // 10}
    df = spark.createDataFrame([("m", n) for n in names], "mbid string, artist_lastfm string")
    got = [tuple(r)[:3] for r in name_variants(df).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 200


def test_names_without_a_common_part_are_not_filed_under_all_remainders(spark, monkeypatch):
    pick = random.Random(11)
    names = ["".join(pick.choice("abcdefghijklmnop") for _ in range(25)) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate([*names, names[0][:-2]])), "id long, name string")
    rows, shared = [], pairs._shared
    monkeypatch.setattr(pairs, "_shared", lambda keys: (rows.append(keys.count()), shared(keys))[1])
    assert [tuple(r) for r in _pairs_by_deletion(df, 1000).distinct().collect()] == [(0, 200)]
    assert sum(rows) <= 40 * 201


def test_common_letter_groups_do_not_bring_names_together(spark):
    pick = random.Random(9)
    syllables = ["".join(s) for s in zip("bdfgklmnprst" * 2, "aeiou" * 5, "lnrs" * 6)]
    names = sorted({"the " + "".join(pick.choice(syllables) for _ in range(size)) for size in (4, 6, 12) for _ in range(1000)})
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    assert _pairs_by_deletion(df, 1000).distinct().count() + _pairs_by_segment(df).distinct().count() < 3 * len(names)
