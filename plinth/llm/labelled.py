"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the identifier's text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, y``: every label of 0 or 1 that names a document."""
    return labels.select("doc_id", F.col(label).cast("int").alias("y")).where(F.col("doc_id").isNotNull() & F.col("y").isin(0, 1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """Documents with label 0 or 1, at most ``rows_per_class`` labels of each.

    The labels with the smallest hash of their ``doc_id`` are taken, so the
    sample is the same for every run and every partitioning.  Null labels and
    labels without a document are left out.  Returns ``y`` and ``columns``.
    """
    ids = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("y"))
    ids = ids.where(F.col("_id").isNotNull())
    picked = [ids.where(F.col("y") == y).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class) for y in (0, 1)]
    sample = picked[0].unionByName(picked[1])
    # At most 2 * rows_per_class pairs of numbers are broadcast.
    return docs.select(F.col("doc_id").alias("_id"), *columns).join(F.broadcast(sample), "_id").select("y", *columns)
