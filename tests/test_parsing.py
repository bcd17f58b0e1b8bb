"""Text parsers against brute-force Python versions of the same rules."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from plinth.functions.csv_fields import plain_fields, quoted_fields
from plinth.functions.numbers import parse_bool_text, parse_float_text, parse_int32_text

ODD_NUMBERS = [
    "price", "10", " 20 ", "", "3e1", "1d", "2f", "0x1p3", "0x1A", "１２", "1_000.5", "1__0", "_1",
    "1_", "1_.5", "1._5", "1e1_0", "nan", "NaN", "-Infinity", "+inf", "infinity ", "-nan", "inf1",
    "1e", "1.2.3", "12,50", "$19.99", ".5", "5.", "1.e5", ".", "+", "-", "--5", "e5", "٣٫٥", "٣",
    " 12 ", "1e400", "-0", "​1", "65.08\r", "+91.8", "6.257e+01", "  ", "\t7\n",
    "1E-3", "0001", "1 000", "9" * 400, "\x1c3\x1f", "12\u0085",
]


def _python_float(s):
    try:
        return float(s)
    except ValueError:
        return None


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_float_parser_matches_python_float(spark):
    lines = list(pq.read_table(f"{data_dir('sf0.01')}/price_lines.parquet").column("line").to_pylist())
    lines += list(pq.read_table(f"{data_dir('odd')}/price_lines.parquet").column("line").to_pylist())
    lines += ODD_NUMBERS
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, s string")
    got = dict(df.select("i", parse_float_text("s").alias("v")).collect())
    bad = [(s, got[i], _python_float(s)) for i, s in enumerate(lines) if not _same(got[i], _python_float(s))]
    assert not bad, bad[:10]


@pytest.mark.parametrize("text,expected", [
    ("+5", 5), ("-0", 0), ("2147483647", 2147483647), ("2147483648", None),
    ("-2147483648", -2147483648), ("-2147483649", None), ("812k", None), (" 5", None), ("5 ", None),
    ("", None), ("00012", 12), ("+", None), ("１２", None), ("1.0", None), ("99999999999999999999999", None),
])
def test_int32_parser(spark, text, expected):
    assert spark.range(1).select(parse_int32_text(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("True", True), ("false", False), ("TRUE", True), ("False\r", None), ("yes", None), ("", None),
    (" true", None),
])
def test_bool_parser(spark, text, expected):
    assert spark.range(1).select(parse_bool_text(F.lit(text))).first()[0] is expected


def split_quoted(line):
    """Brute-force reading of one line: (value, quoted, closed) per field."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j) if closed else -1
            trailing = (line[j:] if k < 0 else line[j:k]) if closed else ""
            fields.append(("".join(buf) + trailing, True, closed))
        else:
            k = line.find(",", i)
            text = line[i:] if k < 0 else line[i:k]
            fields.append((text if text else None, False, True))
        if k < 0:
            return fields
        i = k + 1


QUOTED_CASES = [
    'a,"b,c",d', '"x""y",z', '"unclosed,a,b', "", ",", "a,", '"a"b,c', '"",x', 'a,""', '"abc""',
    '"abc"""', 'a b , c ', '""""', '"', 'x,"', '"a,b"c"d,e', 'é,"ж,ш",🙂', ",,,",
    'a,"' + "x" * 5000 + '",b',
]


def test_quoted_fields_match_brute_force(spark):
    lines = list(pq.read_table(f"{data_dir('sf0.01')}/artist_lines.parquet").column("line").to_pylist())
    lines += list(pq.read_table(f"{data_dir('odd')}/artist_lines.parquet").column("line").to_pylist())
    lines += QUOTED_CASES
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, s string")
    got = {r["i"]: [tuple(f) for f in r["f"]] for r in
           df.select("i", quoted_fields(F.col("s")).alias("f")).collect()}
    bad = [(s, got[i]) for i, s in enumerate(lines) if got[i] != split_quoted(s)]
    assert not bad, bad[:5]


def test_plain_fields_keep_everything(spark):
    line = '"x,y",5,true\r'
    assert spark.range(1).select(plain_fields(F.lit(line))).first()[0] == ['"x', 'y"', "5", "true\r"]
