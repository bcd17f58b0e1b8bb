"""Text featurisation: tokens, hashed term frequencies, IDF.

Tokens follow Spark's default tokenizer: NULL text is taken as '', the text
is lower-cased and split at every single ASCII white space character;
leading and inner empty tokens are kept, trailing ones dropped ('' gives
[''], '   ' gives []).  Term buckets are Spark's ``HashingTF`` buckets
(32-bit MurmurHash3, seed 42, of the UTF-8 bytes, taken modulo F).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.text import validation_flag

LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
# Size up to which the per-bucket IDF table is broadcast to every task.
BROADCAST_BUCKETS = 1 << 21


def with_split(df: DataFrame, key: str = "comment_id", out: str = "is_validation") -> DataFrame:
    return df.withColumn(out, validation_flag(key))


def tokenize(df: DataFrame, text_col: str = "comment_text", out: str = "tokens") -> DataFrame:
    return Tokenizer(inputCol="_text", outputCol=out).transform(with_text(df, text_col)).drop("_text")


def featurizer(num_features: int, text_col: str = "_text", features_col: str = "features") -> Pipeline:
    """Tokenizer, hashed term frequencies and IDF, as one pipeline."""
    return Pipeline(stages=[
        Tokenizer(inputCol=text_col, outputCol="_tokens"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol=features_col),
    ])


def with_text(df: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """Add ``_text`` for the tokenizer: '' for NULL, and lower-cased here because
    the tokenizer's own lower-casing follows the JVM's locale."""
    return df.withColumn("_text", F.lower(F.coalesce(F.col(text_col), F.lit(""))))


def vector_entries(vec_col: str) -> F.Column:
    """``array<struct<bucket int, value double>>`` of a vector's non-zero
    entries, read from its sparse form so wide vectors are never densified."""
    v = F.unwrap_udt(vec_col)
    idx = F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1))
    pairs = F.arrays_zip(idx.alias("bucket"), v["values"].alias("value"))
    return F.filter(pairs, lambda p: p["value"] != 0.0)


def hashed_tf_long(df: DataFrame, num_features: int, keep: Sequence[str],
                   tokens_col: str = "tokens") -> DataFrame:
    """``keep..., bucket, tf``: one row per row and non-empty bucket."""
    tf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=num_features).transform(df)
    out = tf.select(*keep, F.inline(vector_entries("_tf")))
    return out.select(*keep, F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("tf"))


def idf_table(train_tf: DataFrame, num_rows: DataFrame | int, num_features: int) -> DataFrame:
    """``bucket, idf`` for every bucket 0..F-1: ln((N + 1) / (df_b + 1)).

    ``train_tf`` is the long TF of training rows (one row per row and
    bucket); ``num_rows`` is N.
    """
    spark = train_tf.sparkSession
    df_b = train_tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    n = F.lit(int(num_rows)) if isinstance(num_rows, int) else F.lit(num_rows.first()[0])
    return (buckets.join(df_b, "bucket", "left")
            .select("bucket", F.log((n + 1.0) / (F.coalesce(F.col("df"), F.lit(0)) + 1.0)).alias("idf")))


def join_idf(tf_long: DataFrame, idf: DataFrame, num_features: int) -> DataFrame:
    small = F.broadcast(idf) if num_features <= BROADCAST_BUCKETS else idf
    return tf_long.join(small, "bucket")


def vocabulary(tokens: DataFrame, min_count: int = 5, tokens_col: str = "tokens") -> DataFrame:
    """``word, n``: token occurrences (partial aggregation), kept if >= min_count."""
    return (tokens.select(F.explode(tokens_col).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def fit_featurizer(train: DataFrame, num_features: int) -> PipelineModel:
    return featurizer(num_features).fit(with_text(train))
