"""Loading the raw artist export: parsing rules, rejects, atomic replace."""

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from plinth.sources.artist_export import (
    ARTIST_COLUMNS,
    load_artists_table,
    parse_artist_lines,
    parse_artist_lines_unquoted,
    reject_artist_lines,
)
from test_parsing import split_quoted

LINES = "line_id bigint, file_name string, line_no int, line string"


def _int32(s):
    import re
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _bool(s):
    return {"true": True, "false": False}.get(s.lower()) if s is not None else None


def _expected_row(line):
    line = line[:-1] if line.endswith("\r") else line
    values = [f[0] for f in split_quoted(line)] + [None] * 10
    row = values[:10]
    return tuple(row[:7]) + (_int32(row[7]), _int32(row[8]), _bool(row[9]))


def _expected_reason(line):
    line = line[:-1] if line.endswith("\r") else line
    fields = split_quoted(line)
    if len(fields) != 10 or any(not f[2] for f in fields):
        return "field_count"
    v = [f[0] for f in fields]
    if any(x not in (None, "") and _int32(x) is None for x in (v[7], v[8])):
        return "bad_int"
    if v[9] not in (None, "") and _bool(v[9]) is None:
        return "bad_boolean"
    return None


def _is_data(r):
    text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
    return r["line_no"] > 1 and text.strip() != ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parsed_rows_and_rejects_match_brute_force(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/artist_lines.parquet")
    raw = [r.asDict() for r in lines.collect()]
    expected = sorted((_expected_row(r["line"]) for r in raw if _is_data(r)), key=repr)
    got = sorted((tuple(r) for r in parse_artist_lines(lines).collect()), key=repr)
    assert got == expected
    expected_rejects = sorted((r["line_id"], r["file_name"], r["line_no"], _expected_reason(r["line"]),
                               r["line"]) for r in raw if _is_data(r) and _expected_reason(r["line"]))
    got_rejects = sorted(tuple(r) for r in reject_artist_lines(lines).collect())
    assert got_rejects == expected_rejects


def test_small_export(spark):
    # Invented export lines for the test.
    rows = [
        (1, "f1", 1, ",".join(ARTIST_COLUMNS)),
        (2, "f1", 2, 'id1,"x,y",n1,US,,,a; b,5,7,true'),
        (3, "f1", 3, "id2,,n2,,,,,812k,,yes\r"),
        (4, "f1", 4, ""),
        (5, "f1", 5, 'id3,"open'),
        (6, "f2", 1, ",".join(ARTIST_COLUMNS)),
        (7, "f2", 2, 'id4,"",n4,,,,,+12,-3,FALSE'),
    ]
    lines = spark.createDataFrame(rows, LINES)
    got = {r["mbid"]: r for r in parse_artist_lines(lines).collect()}
    assert set(got) == {"id1", "id2", "id3", "id4"}
    assert got["id1"]["artist_mb"] == "x,y" and got["id1"]["listeners_lastfm"] == 5
    assert got["id1"]["ambiguous_artist"] is True and got["id1"]["country_lastfm"] is None
    assert got["id2"]["listeners_lastfm"] is None and got["id2"]["ambiguous_artist"] is None
    assert got["id3"]["artist_mb"] == "open" and got["id3"]["artist_lastfm"] is None
    assert got["id4"]["artist_mb"] == "" and got["id4"]["scrobbles_lastfm"] == -3
    reasons = {r["line_id"]: r["reason"] for r in reject_artist_lines(lines).collect()}
    assert reasons == {3: "bad_int", 5: "field_count"}
    unquoted = {r["mbid"]: r for r in parse_artist_lines_unquoted(lines).collect()}
    assert unquoted["id1"]["artist_mb"] == '"x' and unquoted["id1"]["artist_lastfm"] == 'y"'
    assert unquoted["id2"]["ambiguous_artist"] is None and unquoted["id2"]["artist_mb"] == ""
    assert unquoted["id4"]["artist_mb"] == '""'


def test_load_replaces_and_rerun_keeps_one_copy(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/artist_lines.parquet")
    expected = sorted(tuple(r) for r in parse_artist_lines(lines).collect())
    name = "artists_rerun_test"
    first = load_artists_table(spark, lines, scratch_dir, name=name, rejects_name=f"{name}_rejects")
    assert sorted(tuple(r) for r in first.collect()) == expected
    assert name in [t.name for t in spark.catalog.listTables()]
    second = load_artists_table(spark, lines, scratch_dir, name=name)
    assert sorted(tuple(r) for r in second.collect()) == expected
    assert spark.table(name).columns == ARTIST_COLUMNS


def test_failed_load_leaves_previous_contents(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/artist_lines.parquet")
    name = "artists_atomic_test"
    load_artists_table(spark, lines, scratch_dir, name=name)
    before = sorted(tuple(r) for r in spark.table(name).collect())
    broken = lines.withColumn(
        "line", F.when(F.col("line_no") == 40, F.raise_error(F.lit("disk gone"))).otherwise(F.col("line")))
    with pytest.raises(Exception):
        load_artists_table(spark, broken, scratch_dir, name=name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == before
