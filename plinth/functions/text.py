"""Keyed train/validation assignment for text rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def validation_flag(key: Column | str, seed: int = 0, validation_percent: int = 20) -> Column:
    """True when the row belongs to the validation split.

    The bucket is the first 8 hex digits of MD5('<seed>:<key>') read as an
    unsigned number, modulo 100; buckets at or above ``100 -
    validation_percent`` are validation rows.  It depends only on the key, so
    copies of a row land on the same side whatever the partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k).cast("binary"))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket >= F.lit(100 - validation_percent)
