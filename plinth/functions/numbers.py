"""Strict text-to-number parsing, written as JVM-side regular expressions.

Spark's own casts are lenient in places (``CAST(' 5' AS INT)`` trims,
``CAST('1d' AS DOUBLE)`` accepts a Java type suffix), so the parsers below
first validate the text against an explicit grammar and only then cast.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a general float reader strips from both ends of its input:
# the Unicode White_Space property (tab to carriage return, space, next line,
# no-break space, Ogham space mark, the en quad to hair spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# spaces).  Zero-width space is not among them.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# Possessive, so that a line of any length is matched without recursion.
_DIGITS = "(?:\\p{Nd}++(?:_\\p{Nd}++)*+)"
# Decimal float grammar: sign, digits with an optional fraction (either side
# of the point may be empty, not both) and an optional exponent.  Any Unicode
# decimal digit counts and single underscores may separate digits.
FLOAT_PATTERN = (
    "^[+-]?(?:" + _DIGITS + "(?:\\." + _DIGITS + "?)?|\\." + _DIGITS + ")"
    "(?:[eE][+-]?" + _DIGITS + ")?\\z"
)
SPECIAL_PATTERN = "^[+-]?(?i:nan|inf|infinity)\\z"
INT_PATTERN = "^[+-]?[0-9]++\\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


@lru_cache(maxsize=1)
def unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}++|{WHITESPACE_CLASS}++\\z", "")


def parse_float_text(col: Column | str) -> Column:
    """The double a general float reader makes of the text, else NULL.

    Surrounding white space (a carriage return included) is ignored.  Accepts
    an optional sign, digits with optional fraction and exponent, Unicode
    decimal digits (full-width '１２' is 12), single underscores between
    digits, and nan / inf / infinity in any case.  Everything else (hex,
    type suffixes, thousands separators, currency signs, ...) gives NULL.
    The value is the nearest double.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip_whitespace(c)
    src, dst = unicode_digit_table()
    ascii_digits = F.regexp_replace(F.translate(s, src, dst), "_", "")
    low = F.lower(s)
    return (
        F.when(s.rlike(FLOAT_PATTERN), ascii_digits.try_cast("double"))
        .when(s.rlike(SPECIAL_PATTERN) & low.contains("nan"), F.lit(float("nan")))
        .when(s.rlike(SPECIAL_PATTERN) & s.startswith("-"), F.lit(float("-inf")))
        .when(s.rlike(SPECIAL_PATTERN), F.lit(float("inf")))
    )


def parse_int32_text(col: Column | str) -> Column:
    """An optional sign and ASCII digits within 32-bit range, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    wide = F.when(c.rlike(INT_PATTERN), c.try_cast("decimal(38,0)"))
    return F.when(wide.between(INT32_MIN, INT32_MAX), wide.cast("int"))


def parse_bool_text(col: Column | str) -> Column:
    """``true`` or ``false`` in any case, else NULL; nothing is trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
