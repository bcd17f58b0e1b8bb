"""Splitting packed multi-valued tag strings into tag pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(col: Column | str, sep: str = ";") -> Column:
    """``array<string>`` of every piece of ``col`` between ``sep`` separators.

    Nothing is trimmed or case-folded and empty pieces are kept, so
    ``'rock; pop;'`` gives ``['rock', ' pop', '']``.  ``sep`` is taken
    literally, not as a pattern.  NULL gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, "\\Q" + sep + "\\E", -1)


def clean_tag(tag: Column, trim: bool = False) -> Column:
    """The tag as counted: unchanged, or with leading and trailing U+0020
    spaces removed when ``trim`` (tabs, no-break spaces and case stay)."""
    return F.btrim(tag, F.lit(" ")) if trim else tag
