"""Streaming jobs run over the input tables read as file streams.

Each call uses a fresh state folder under the shared work root, processes
everything available and stops; rerunning a job with the same folders
resumes from its checkpoint (see :mod:`plinth.streaming`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.classification import fit_multilabel
from plinth.operators.text import LABELS, fit_featurizer, with_split, with_text
from plinth.session import new_work_dir, read_table, stream_path
from plinth.streaming import artist_ingest, comment_scoring, price_moments, tag_counts


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def lastfm_tag_counts_stream(spark: SparkSession, tables_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running tag counts over the artists table read as a stream."""
    work = new_work_dir(spark, "tag-counts-stream")
    tag_counts.run_tag_counts(spark, stream_path(tables_dir, "artists"),
                              _schema(spark, tables_dir, "artists"), f"{work}/out",
                              f"{work}/checkpoint", max_files_per_trigger)
    return tag_counts.current_tag_counts(spark, f"{work}/out")


def price_moments_stream(spark: SparkSession, tables_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count, mean and variance of the price feed read as a stream."""
    work = new_work_dir(spark, "price-stream")
    price_moments.run_price_moments(spark, stream_path(tables_dir, "price_lines"),
                                    _schema(spark, tables_dir, "price_lines"), f"{work}/out",
                                    f"{work}/checkpoint", max_files_per_trigger)
    return price_moments.current_moments(spark, f"{work}/out")


def artist_lines_ingest_stream(spark: SparkSession, tables_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Load export lines into the artists table as they arrive; returns the
    table's rows (rejected lines also go to the quarantine folder)."""
    work = new_work_dir(spark, "artist-ingest")
    artist_ingest.run_ingest(spark, stream_path(tables_dir, "artist_lines"), f"{work}/table",
                             f"{work}/quarantine", f"{work}/checkpoint", max_files_per_trigger)
    return artist_ingest.register_table(spark, "artists_ingested", f"{work}/table")


def train_and_save_classifiers(spark: SparkSession, tables_dir: str, path: str,
                               num_features: int = 100) -> None:
    """Fit TF-IDF featurisation and the six label models on training rows and save them."""
    base = with_split(read_table(spark, tables_dir, "comments"))
    train = base.where(~F.col("is_validation"))
    featurizer = fit_featurizer(train, num_features)
    feats = featurizer.transform(with_text(train)).persist()
    try:
        models = fit_multilabel(feats, LABELS)
    finally:
        feats.unpersist()
    comment_scoring.save_classifiers(path, featurizer, models)


def comments_scoring_stream(spark: SparkSession, tables_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Score comments read as a stream with the saved label classifiers."""
    work = new_work_dir(spark, "comment-scoring")
    train_and_save_classifiers(spark, tables_dir, f"{work}/models")
    comment_scoring.run_scoring(spark, stream_path(tables_dir, "comments"), f"{work}/models",
                                f"{work}/out", f"{work}/checkpoint", max_files_per_trigger)
    return comment_scoring.scored_comments(spark, f"{work}/out")
