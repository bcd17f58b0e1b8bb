"""Delimited writers and readers round-trip exactly; ordered sinks keep order."""

import os

import numpy as np
import pytest

from table_checks import data_dir
from plinth.plans import file_jobs, regression_jobs
from plinth.sources.delimited import (
    COMMENT_SCHEMA,
    numbered_lines,
    read_numeric_csv,
    read_quoted_csv,
    read_value_lines,
    write_numeric_csv,
    write_quoted_csv,
    write_value_lines,
)

# Made-up comments for the test, chosen for awkward characters.
ODD_COMMENTS = [
    ("a1", "plain words", 0, 0, 0, 0, 0, 0),
    ("a2", "comma, inside", 1, 0, 0, 0, 0, 0),
    ("a3", 'a "quoted" word and ""double""', 0, 0, 1, 0, 0, 0),
    ("a4", "line one\nline two\r\nline three", 1, 1, 0, 0, 1, 0),
    ("a5", "   leading and trailing   ", 0, 0, 0, 0, 0, 1),
    ("a6", "   ", 0, 0, 0, 1, 0, 0),
    ("a7", "", 0, 0, 0, 0, 0, 0),
    ("a8", None, 0, 0, 0, 0, 0, 0),
    ("a9", "Кириллица, émigré  no-break​zero-width 😀", 1, 0, 1, 0, 1, 0),
    ("a9", "Кириллица, émigré  no-break​zero-width 😀", 1, 0, 1, 0, 1, 0),
    ("b1", '"starts with a quote', 0, 0, 0, 0, 0, 0),
    ("b2", "ends with CR\r", 0, 0, 0, 0, 0, 0),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_quoted_csv_round_trip_keeps_every_character(spark, scratch_dir):
    df = spark.createDataFrame(ODD_COMMENTS, COMMENT_SCHEMA).repartition(3)
    path = os.path.join(scratch_dir, "comments")
    write_quoted_csv(df, path, max_records_per_file=2)
    back = read_quoted_csv(spark, path, COMMENT_SCHEMA)
    assert back.columns == df.columns
    assert _sorted(back.collect()) == _sorted(ODD_COMMENTS)


def test_comments_table_round_trip(spark):
    for scale in ("sf0.001", "odd"):
        tables = data_dir(scale)
        original = spark.read.parquet(f"{tables}/comments.parquet").collect()
        back = file_jobs.comments_csv_roundtrip(spark, tables).collect()
        assert _sorted(back) == _sorted(original)


def test_numeric_csv_round_trip_is_exact(spark, scratch_dir):
    rows = [(1, 0.1, None, 1e-300), (2, -2.5, 3.0, 1.7976931348623157e308),
            (3, 1 / 3, 2 / 3, -0.0), (4, None, None, None)]
    df = spark.createDataFrame(rows, "row_id long, y double, x1 double, x2 double")
    path = os.path.join(scratch_dir, "numeric")
    write_numeric_csv(df, path, ["y", "x1", "x2"], order_by="row_id", max_records_per_file=1)
    back = read_numeric_csv(spark, path, ["y", "x1", "x2"]).collect()
    assert sorted(map(tuple, back), key=str) == sorted([r[1:] for r in rows], key=str)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "y;x1;x2"


@pytest.mark.parametrize("per_file", [0, 1, 7])
def test_value_lines_keep_global_order(spark, scratch_dir, per_file):
    n = 50
    rows = [(i, None if i % 11 == 0 else i * 0.5) for i in range(n)]
    df = spark.createDataFrame(rows, "row_id long, prediction double").repartition(5)
    path = os.path.join(scratch_dir, f"values-{per_file}")
    write_value_lines(df, path, "prediction", order_by="row_id", max_records_per_file=per_file)
    back = sorted(read_value_lines(spark, path).collect())
    assert [r["line_no"] for r in back] == list(range(1, n + 1))
    assert [r["prediction"] for r in back] == [v for _, v in rows]


def test_value_lines_split_inside_a_file(spark, scratch_dir):
    """A file larger than the split size is read by several tasks and still
    numbered in order."""
    n = 20000
    df = spark.range(n).selectExpr("id AS row_id", "id * 1.25 AS prediction").coalesce(1)
    path = os.path.join(scratch_dir, "values-big")
    write_value_lines(df, path, "prediction", order_by="row_id")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_value_lines(spark, path)
        back = sorted(lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(back) == n
    assert all(r["line_no"] == i + 1 and r["prediction"] == i * 1.25 for i, r in enumerate(back))


def test_predictions_sink_follows_row_order(spark):
    tables = data_dir("sf0.01")
    expected = regression_jobs.ols_predict_test(spark, tables).orderBy("row_id").collect()
    back = sorted(file_jobs.predictions_csv_sink(spark, tables).collect())
    assert [r["line_no"] for r in back] == list(range(1, len(expected) + 1))
    for got, want in zip(back, expected):
        if want["prediction"] is None:
            assert got["prediction"] is None
        else:
            assert got["prediction"] == want["prediction"]


def test_numbered_lines_count_within_each_file(spark, scratch_dir):
    """Several files, each larger than the split size, with LF, CRLF and CR
    line ends; numbering restarts at 1 in every file."""
    folder = os.path.join(scratch_dir, "export")
    os.makedirs(folder)
    expected = {}
    for f, (n, end) in enumerate([(3000, "\n"), (2500, "\r\n"), (10, "\r"), (1, "\n")]):
        lines = ["header,a,b"] + [f"{f},{i},x{i % 7}" for i in range(1, n)]
        name = os.path.join(folder, f"export-{f}.csv")
        with open(name, "w", newline="") as fh:
            fh.write(end.join(lines) + end)
        expected[name] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r["file"].removeprefix("file:"), []).append((r["line_no"], r["line"]))
    assert sorted(by_file) == sorted(expected)
    for name, lines in expected.items():
        assert sorted(by_file[name]) == list(enumerate(lines, start=1))


def test_least_squares_from_files(spark, scratch_dir):
    """Two features under names of their own, several files, empty and
    non-finite fields; predictions keep the order of the test lines."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2))
    y = x @ [2.0, -1.0] + rng.normal(size=60)
    for part, rows in (("train", range(60)), ("test", range(40))):
        os.makedirs(os.path.join(scratch_dir, part))
        for f in range(2):
            with open(os.path.join(scratch_dir, part, f"{f}.csv"), "w") as out:
                out.write("target;length;length\n")
                half = len(rows) // 2
                out.writelines(f"{float(y[i])!r};{float(x[i, 0])!r};{float(x[i, 1])!r}\n" for i in rows[f * half:(f + 1) * half])
                out.write("1.5;;2.0\n1.5;NaN;2.0\n")
    out = os.path.join(scratch_dir, "predictions")
    back = sorted(file_jobs.ols_files(spark, os.path.join(scratch_dir, "train"), os.path.join(scratch_dir, "test"), out).collect())
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    want = [*(x[:20] @ w), None, None, *(x[20:40] @ w), None, None]
    assert [r["line_no"] for r in back] == list(range(1, 45))
    assert [r["prediction"] for r in back] == [None if v is None else pytest.approx(v, rel=1e-9) for v in want]
