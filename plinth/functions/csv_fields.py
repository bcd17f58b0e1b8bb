"""Splitting one line of comma-separated text into fields, in the JVM.

Two readings of a line are offered:

* :func:`quoted_fields` honours double quotes: a field that starts with
  ``"`` is quoted, ``""`` inside it is one quote, the enclosing quotes are
  removed, text after the closing quote is kept, and an unclosed quote runs
  to the end of the line.  An unquoted empty field is NULL.
* :func:`plain_fields` splits at every comma and keeps every character,
  quotes included, the way a delimited table without quote handling does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each match starting at the comma before the field (a
# comma is put in front of the line).  \G chains the matches so no text is
# skipped.  Groups: 1 opening quote, 2 quoted content, 3 closing quote,
# 4 text after the closing quote, 5 an unquoted field.  Possessive
# quantifiers keep the matcher linear and free of deep recursion.
_FIELD_PATTERN = '\\G,(?:(")((?:[^"]++|"")*+)("?)([^,]*+)|([^,]*+))'


def quoted_fields(line: Column) -> Column:
    """``array<struct<value string, quoted boolean, closed boolean>>``."""
    text = F.concat(F.lit(","), line)
    groups = [F.regexp_extract_all(text, F.lit(_FIELD_PATTERN), F.lit(i)) for i in range(1, 6)]
    zipped = F.arrays_zip(*[g.alias(f"g{i}") for i, g in enumerate(groups, start=1)])
    return F.transform(
        zipped,
        lambda z: F.struct(
            F.when(
                z["g1"] == '"',
                F.concat(F.replace(z["g2"], F.lit('""'), F.lit('"')), z["g4"]),
            )
            .when(z["g5"] != "", z["g5"])
            .alias("value"),
            (z["g1"] == '"').alias("quoted"),
            ((z["g1"] != '"') | (z["g3"] == '"')).alias("closed"),
        ),
    )


def plain_fields(line: Column) -> Column:
    """``array<string>``: the line split at every comma, nothing removed."""
    return F.split(line, ",", -1)


def strip_final_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\\r\\z", "")
