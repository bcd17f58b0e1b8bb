"""Merkle manifest against a tree built with plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from plinth.llm.merkle import verify_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """The top and, for each leaf, its siblings with whether they stand before it."""
    paths, where = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for leaf, at in enumerate(where):
            if (at ^ 1) < len(hashes):
                paths[leaf].append((hashes[at ^ 1], at % 2 == 1))
            else:
                paths[leaf].append(("", False))
            where[leaf] = at // 2
        hashes = [sha("".join(hashes[i:i + 2])) for i in range(0, len(hashes), 2)]
    return hashes[0], paths


def expected(rows):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted([(r[0] is not None, r[0] or 0, sha("".join(map(field, r[:3]))), r) for r in rows if r[1] == g], key=lambda x: x[:3]) for g in groups}
    built = {g: tree([x[2] for x in leaves[g]]) for g in groups}
    root, upper = tree([built[g][0] for g in groups])
    out = []
    for g, over in zip(groups, upper):
        for (_, _, leaf, r), path in zip(leaves[g], built[g][1]):
            folded = sha("".join(map(field, [*r[:2], r[3]])))
            for sibling, before in path + over:
                folded = sha(sibling + folded if before else folded + sibling)
            out.append((r[0], leaf, built[g][0], root, "".join(s for s, _ in path + over), folded))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [1, 1, 1], [300, 5, 1, 257], [513, 0, 12, 64, 7]])
def test_manifest_equals_plain_python(spark, sizes):
    groups = [None, "é", "a", "${spark.app.name}", ""]
    # Made up for the test: every fifth row arrives with a changed value.
    rows = [(i * 7 % 1009, groups[g], f"text {i}", f"text {i}" + ("!" if i % 5 == 0 else "")) for g, n in enumerate(sizes) for i in range(g * 1000, g * 1000 + n)]
    rows += [rows[0], (None, groups[0], None, None)]
    df = spark.createDataFrame(rows, "id long, grp string, text string, now string").repartition(3)
    got = verify_rows(df, "grp", ["id"], [F.col("id"), F.col("grp"), F.col("text")], [F.col("id"), F.col("grp"), F.col("now")]).collect()
    plain = [(r["id"], r["leaf"].hex(), r["subroot"].hex(), r["root"].hex(), "".join(s.hex() for s in r["proof"]), r["folded_root"].hex()) for r in got]
    assert sorted(plain, key=str) == expected(rows)
    assert {r["folded_root"] == r["root"] for r in got if r["id"] is None} == {True}


def test_manifest_of_nothing(spark):
    df = spark.createDataFrame([], "id long, grp string")
    assert verify_rows(df, "grp", ["id"], [F.col("id")], [F.col("id")]).collect() == []
