"""Comment toxicity jobs: keyed split, tokens, TF-IDF and Word2Vec features,
six independent label classifiers and their validation ROC AUC.

A comment is a validation row when MD5('0:' + comment_id) falls in the top
20 of 100 buckets; the split depends only on the key.  Rows repeated under
the same comment_id are copies: jobs that report per comment keep one copy,
jobs that train or count use every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.models.word_vectors import SkipGram, average_vectors
from plinth.operators import classification as C
from plinth.operators import text as X
from plinth.session import local_frame, read_table, staged
from plinth.sources.delimited import COMMENT_SCHEMA, read_quoted_csv

LABELS = X.LABELS
KEY = "comment_id"
SWEEP_SIZES = (100, 150, 200)
LARGE_SIZES = (1000, 5000)


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def _split(spark, tables_dir) -> DataFrame:
    return X.with_split(_comments(spark, tables_dir))


def _distinct(df: DataFrame) -> DataFrame:
    """One row per comment.  Rows sharing a comment_id are whole copies, so
    de-duplicating on every selected column is the same as on the key, and
    it keeps to a hash aggregate (no sort of the comment text)."""
    return df.distinct()


def comments_train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``comment_id, is_validation`` for every distinct comment."""
    return _distinct(_comments(spark, tables_dir).select(KEY)).select(KEY, X.validation_flag(KEY).alias(
        "is_validation"))


def comments_split_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positives per split and label, every row counted."""
    df = _split(spark, tables_dir).select(
        F.when(F.col("is_validation"), "validation").otherwise("train").alias("split"), *LABELS)
    long = C.labels_long(df, LABELS, keep=["split"])
    counts = long.groupBy("split", "label_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("bigint").alias("n_positive"))
    every = local_frame(spark, [(s, l) for s in ("train", "validation") for l in LABELS], "split string, label_name string")
    return every.join(counts, ["split", "label_name"], "left").na.fill(0, ["n_rows", "n_positive"])


def tokenize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``comment_id, tokens`` for every distinct comment."""
    df = _distinct(_comments(spark, tables_dir).select(KEY, "comment_text"))
    return X.tokenize(df).select(KEY, "tokens")


def _train_tokens(spark, tables_dir) -> DataFrame:
    return X.tokenize(_split(spark, tables_dir).where(~F.col("is_validation")))


def comment_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """``word, n`` over training rows, tokens seen at least ``min_count`` times."""
    return X.vocabulary(_train_tokens(spark, tables_dir), min_count)


def comments_hashed_tf(spark: SparkSession, tables_dir: str, num_features: int = 100) -> DataFrame:
    """``comment_id, bucket, tf`` for every distinct comment."""
    df = X.tokenize(_distinct(_comments(spark, tables_dir).select(KEY, "comment_text")))
    return X.hashed_tf_long(df, num_features, keep=[KEY])


def _idf(spark, tables_dir, num_features) -> DataFrame:
    train = _train_tokens(spark, tables_dir)
    tf = X.hashed_tf_long(train, num_features, keep=[])
    return X.idf_table(tf, train.count(), num_features)


def comments_idf_weights(spark: SparkSession, tables_dir: str, num_features: int = 100) -> DataFrame:
    """``bucket, idf`` for each of the buckets, learned from training rows."""
    return _idf(spark, tables_dir, num_features)


def comments_tfidf_features(spark: SparkSession, tables_dir: str, num_features: int = 100) -> DataFrame:
    """``comment_id, is_validation, bucket, value`` = tf * idf per distinct
    comment and non-empty bucket; idf from training rows only."""
    idf = _idf(spark, tables_dir, num_features)
    docs = X.tokenize(_distinct(_split(spark, tables_dir).select(KEY, "comment_text", "is_validation")))
    tf = X.hashed_tf_long(docs, num_features, keep=[KEY, "is_validation"])
    return X.join_idf(tf, idf, num_features).select(
        KEY, "is_validation", "bucket", (F.col("tf") * F.col("idf")).alias("value"))


def roc_auc_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of comment length (code points) as a score, per toxicity label."""
    df = _comments(spark, tables_dir).select(
        F.length(F.coalesce(F.col("comment_text"), F.lit(""))).alias("n_chars"), *LABELS)
    long = C.labels_long(df, LABELS, keep=["n_chars"])
    return C.roc_auc(long, "label", "n_chars", ["label_name"]).select("label_name", "n_positive", "auc")


def fit_tfidf(comments: DataFrame, num_features: int) -> PipelineModel:
    """Tokenizer, hashed TF and IDF fitted on the training rows only."""
    train = X.with_split(comments).where(~F.col("is_validation"))
    return X.fit_featurizer(train, num_features)


def apply_tfidf(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """``comment_id, is_validation, <labels>, features`` of every row."""
    base = comments if "is_validation" in comments.columns else X.with_split(comments)
    return model.transform(X.with_text(base)).select(KEY, "is_validation", *LABELS, "features")


def tfidf_features_of(comments: DataFrame, num_features: int) -> DataFrame:
    """Every comment row with ``is_validation`` and a TF-IDF ``features``
    vector whose IDF was learned from training rows only."""
    return apply_tfidf(fit_tfidf(comments, num_features), comments)


def tfidf_feature_sets(spark: SparkSession, tables_dir: str, num_features: int) -> DataFrame:
    return tfidf_features_of(_comments(spark, tables_dir), num_features)


def _fit_and_score(features: DataFrame, labels: Sequence[str]):
    features = features.persist()
    try:
        train = features.where(~F.col("is_validation"))
        models = C.fit_multilabel(train, labels)
        valid = features.where(F.col("is_validation"))
        scored = C.score_multilabel(valid, models, keep=[KEY]).persist()
        scored.count()
        return models, scored
    finally:
        features.unpersist()


def toxic_multilabel_fit(spark: SparkSession, tables_dir: str, num_features: int = 100) -> DataFrame:
    """``label_name, term, coefficient`` of the six label classifiers."""
    features = tfidf_feature_sets(spark, tables_dir, num_features).persist()
    try:
        models = C.fit_multilabel(features.where(~F.col("is_validation")), LABELS)
    finally:
        features.unpersist()
    return local_frame(spark, C.coefficient_rows(models),
                                 "label_name string, term string, coefficient double")


def toxic_multilabel_predictions(spark: SparkSession, tables_dir: str,
                                 num_features: int = 100) -> DataFrame:
    """``comment_id, label_name, label, score, prediction`` for every distinct
    validation comment and label."""
    base = _split(spark, tables_dir)
    model = fit_tfidf(base, num_features)
    train = apply_tfidf(model, base.where(~F.col("is_validation"))).persist()
    try:
        models = C.fit_multilabel(train, LABELS)
    finally:
        train.unpersist()
    valid = apply_tfidf(model, _distinct(base.where(F.col("is_validation"))))
    return C.score_multilabel(valid, models, keep=[KEY])


def toxic_label_thresholds(spark: SparkSession, tables_dir: str, num_features: int = 100) -> DataFrame:
    """A decision threshold for each label, chosen on the training rows, and
    what it catches on the validation rows.

    Columns: label_name, threshold, train_default and train_chosen (balanced
    accuracy on training rows at 0.5 and at the threshold), and of the
    validation rows n_positive, n_negative, true_positive, false_positive.
    """
    features = tfidf_feature_sets(spark, tables_dir, num_features).persist()
    try:
        models = C.fit_multilabel(features.where(~F.col("is_validation")), LABELS)
        scored = C.score_multilabel(features, models, keep=["is_validation"])
        # Six rows, one for each label.
        chosen = local_frame(spark, C.best_thresholds(scored.where(~F.col("is_validation"))).collect(),
                             "label_name string, threshold double, train_default double, train_chosen double")
        hit, y = F.col("score") > F.col("threshold"), F.col("label")
        found = (scored.where("is_validation").join(F.broadcast(chosen), "label_name").groupBy("label_name").agg(
            F.count_if(y == 1).alias("n_positive"), F.count_if(y == 0).alias("n_negative"),
            F.count_if(hit & (y == 1)).alias("true_positive"), F.count_if(hit & (y == 0)).alias("false_positive")))
        counts = local_frame(spark, found.collect(), "label_name string, n_positive bigint, n_negative bigint, "
                                                     "true_positive bigint, false_positive bigint")
    finally:
        features.unpersist()
    return chosen.join(counts, "label_name", "left").na.fill(0, counts.columns[1:])


_EVAL_SCHEMA = T.StructType([
    T.StructField("num_features", T.IntegerType()), T.StructField("label_name", T.StringType()),
    T.StructField("auc_hard", T.DoubleType()), T.StructField("auc_score", T.DoubleType())])


def _evaluate(features: DataFrame) -> list:
    _, scored = _fit_and_score(features, LABELS)
    try:
        rows = C.evaluate_scores(scored).collect()
    finally:
        scored.unpersist()
    by_label = {r["label_name"]: r for r in rows}
    # Without validation rows there is nothing to rank: the figures are NULL.
    return [(l, *((by_label[l]["auc_hard"], by_label[l]["auc_score"]) if l in by_label else (None, None))) for l in LABELS]


def sweep_comments(comments: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """``num_features, label_name, auc_hard, auc_score`` for each hash size."""
    spark = comments.sparkSession

    def one_size(size: int) -> list:
        return [(int(size), label, hard, soft)
                for label, hard, soft in _evaluate(tfidf_features_of(comments, size))]

    # One size after another: every classifier keeps its own copy of the
    # training features while it is fitted, and a size fits six at once.
    rows = [r for size in sizes for r in one_size(size)]
    return local_frame(spark, rows, _EVAL_SCHEMA)


def tfidf_sweep(spark: SparkSession, tables_dir: str, sizes: Sequence[int]) -> DataFrame:
    return sweep_comments(_comments(spark, tables_dir), sizes)


def toxic_tfidf_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole TF-IDF job at hash sizes 100, 150 and 200, on the comments table."""
    return tfidf_sweep(spark, tables_dir, SWEEP_SIZES)


def toxic_tfidf_sweep_csv(spark: SparkSession, csv_path: str,
                          sizes: Sequence[int] = SWEEP_SIZES) -> DataFrame:
    """Whole TF-IDF job on a comments export: quoted CSV with a header whose
    text fields may span lines.

    Such files cannot be split, so they are read once with the declared
    schema and written as Parquet to the shared work folder; every later
    pass (three feature sets, eighteen classifiers) reads the Parquet copy.
    """
    return sweep_comments(staged(read_quoted_csv(spark, csv_path, COMMENT_SCHEMA), "comments-parquet"), sizes)


def toxic_tfidf_large_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same evaluation at hash sizes 1000 and 5000."""
    return tfidf_sweep(spark, tables_dir, LARGE_SIZES)


WORD_VECTORS = SkipGram(size=40, window=10, min_count=5, seed=17)


def comment_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, vector``: size-40 embeddings trained on training comments.

    There is a row for every word seen five times; none if no word is.
    """
    return WORD_VECTORS.fit(_train_tokens(spark, tables_dir))


def comment_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``comment_id, is_validation, embedding``: average word vector (unknown
    tokens count in the divisor) of every distinct comment."""
    return embed_comments(spark, tables_dir, comment_word_vectors(spark, tables_dir))


def embed_comments(spark: SparkSession, tables_dir: str, vectors: DataFrame) -> DataFrame:
    docs = X.tokenize(_distinct(_split(spark, tables_dir).select(KEY, "comment_text", "is_validation")))
    return average_vectors(docs, vectors, [KEY, "is_validation"], WORD_VECTORS.size)


def toxic_word_vector_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label_name, auc_hard, auc_score`` of the six classifiers on averaged
    word-vector features."""
    vectors = comment_word_vectors(spark, tables_dir)
    averages = average_vectors(X.tokenize(_split(spark, tables_dir)), vectors, [KEY, "is_validation", *LABELS], WORD_VECTORS.size)
    # As a table, few rows are in few files, and each step of the optimiser starts few tasks.
    features = staged(averages, "comment-averages").withColumn("features", array_to_vector("embedding")).drop("embedding")
    return local_frame(spark, _evaluate(features), "label_name string, auc_hard double, auc_score double")


# Reference SQL (DuckDB dialect) for the reports that plain SQL can state.

_SPLIT = """
WITH s AS (
    SELECT *, CAST(('0x' || substr(md5('0:' || comment_id), 1, 8)) AS BIGINT) % 100 >= 80
              AS is_validation
    FROM comments
)
"""

TRAIN_VALIDATION_SPLIT_SQL = _SPLIT + "SELECT DISTINCT comment_id, is_validation FROM s"

SPLIT_LABEL_COUNTS_SQL = _SPLIT + """
, long AS (
    SELECT CASE WHEN is_validation THEN 'validation' ELSE 'train' END AS split,
           unnest(['toxic', 'severe_toxic', 'obscene', 'threat', 'insult', 'identity_hate'])
               AS label_name,
           unnest([toxic, severe_toxic, obscene, threat, insult, identity_hate]) AS label
    FROM s
)
SELECT split, label_name, count(*) AS n_rows, CAST(sum(label) AS BIGINT) AS n_positive
FROM long GROUP BY split, label_name"""

LENGTH_AUC_SQL = """
WITH long AS (
    SELECT length(coalesce(comment_text, '')) AS score,
           unnest(['toxic', 'severe_toxic', 'obscene', 'threat', 'insult', 'identity_hate'])
               AS label_name,
           unnest([toxic, severe_toxic, obscene, threat, insult, identity_hate]) AS label
    FROM comments
), ranked AS (
    SELECT label_name, label, avg(r) OVER (PARTITION BY label_name, score) AS rank_avg
    FROM (SELECT *, row_number() OVER (PARTITION BY label_name ORDER BY score) AS r FROM long)
), sums AS (
    SELECT label_name, sum(label) AS p, sum(1 - label) AS n,
           sum(CASE WHEN label = 1 THEN rank_avg ELSE 0 END) AS rank_sum
    FROM ranked GROUP BY label_name
)
SELECT label_name, CAST(p AS BIGINT) AS n_positive,
       CASE WHEN p > 0 AND n > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM sums"""

# Spark's default tokenizer in SQL: lower-case, drop trailing ASCII white
# space, split at each white space character; text of white space only has
# no tokens, while '' has the one token ''.
_WS = "[ \\t\\n\\x{0B}\\f\\r]"
_TOKENS = (f"CASE WHEN t <> '' AND regexp_full_match(t, '{_WS}+') THEN []::VARCHAR[] "
           f"ELSE string_split_regex(regexp_replace(t, '{_WS}+$', ''), '{_WS}') END")

TOKENIZE_SQL = f"""
SELECT DISTINCT comment_id, {_TOKENS} AS tokens
FROM (SELECT comment_id, lower(coalesce(comment_text, '')) AS t FROM comments)"""

VOCABULARY_SQL = _SPLIT + f"""
, tok AS (
    SELECT {_TOKENS} AS tokens
    FROM (SELECT lower(coalesce(comment_text, '')) AS t FROM s WHERE NOT is_validation)
)
SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM tok)
GROUP BY word HAVING count(*) >= 5"""

# Spark's term hash in SQL: 32-bit MurmurHash3 (x86 variant, seed 42) of a
# token's UTF-8 bytes, as a signed integer, taken modulo the bucket count and
# made non-negative.  Arithmetic is on unsigned 64-bit integers masked to 32
# bits.
_M32 = "4294967295"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_M32}"


def _mix_k(k: str) -> str:
    a = f"((({k}) * 3432918353) & {_M32})"
    return f"(({_rotl(a, 15)}) * 461845907) & {_M32}"


def _byte(i: str) -> str:
    return f"('0x' || substr(hx, 2 * ({i}) + 1, 2))::UBIGINT"


def _bucket_chain(docs: str, keys: str, num_features: int, prefix: str = "") -> str:
    """CTEs ending in ``<prefix>buckets(<keys>, bucket)``, one row per token
    of each row of ``docs`` (a query with the ``keys`` columns and
    ``tokens``); ``prefix`` keeps two chains in one query apart."""
    block = " | ".join(f"({_byte(f'4 * j + {b}')} << {8 * b})" for b in range(4))
    step = f"(({_rotl('xor(h, k)', 13)}) * 5 + 3864292196) & {_M32}"
    tail = (f"list_reduce(list_prepend(0::UBIGINT, list_transform(range(nb - nb % 4, nb), "
            f"lambda i: {_byte('i')} << (8 * (i - (nb - nb % 4))))), lambda a, b: a | b)")
    f, p = int(num_features), prefix
    return f"""
{p}docs AS ({docs}),
{p}occ AS (
    SELECT {keys}, hex(encode(tok)) AS hx, octet_length(encode(tok)) AS nb
    FROM (SELECT {keys}, unnest(tokens) AS tok FROM {p}docs)
), {p}body AS (
    SELECT {keys}, nb,
           list_reduce(list_prepend(42::UBIGINT, list_transform(range(0, nb // 4),
               lambda j: {_mix_k(block)})), lambda h, k: {step}) AS h,
           {_mix_k(tail)} AS kt
    FROM {p}occ
), {p}f1 AS (SELECT {keys}, xor(xor(h, kt), nb::UBIGINT) AS h FROM {p}body),
{p}f2 AS (SELECT {keys}, xor(h, h >> 16) AS h FROM {p}f1),
{p}f3 AS (SELECT {keys}, (h * 2246822507) & {_M32} AS h FROM {p}f2),
{p}f4 AS (SELECT {keys}, xor(h, h >> 13) AS h FROM {p}f3),
{p}f5 AS (SELECT {keys}, (h * 3266489909) & {_M32} AS h FROM {p}f4),
{p}f6 AS (SELECT {keys}, xor(h, h >> 16) AS h FROM {p}f5),
{p}buckets AS (
    SELECT {keys}, CAST(((CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END
                          % {f}) + {f}) % {f} AS INTEGER) AS bucket
    FROM {p}f6
)"""


_DISTINCT_DOCS = f"""
SELECT DISTINCT comment_id, is_validation, {_TOKENS} AS tokens
FROM (SELECT comment_id, is_validation, lower(coalesce(comment_text, '')) AS t FROM s)"""

_TRAIN_DOCS = f"""
SELECT row_number() OVER () AS rid, {_TOKENS} AS tokens
FROM (SELECT lower(coalesce(comment_text, '')) AS t FROM s WHERE NOT is_validation)"""


def _idf_ctes(num_features: int) -> str:
    f = int(num_features)
    return f"""{_bucket_chain(_TRAIN_DOCS, "rid", f)},
train_n AS (SELECT count(*) AS n FROM s WHERE NOT is_validation),
df AS (SELECT bucket, count(DISTINCT rid) AS df FROM buckets GROUP BY bucket),
idf AS (
    SELECT CAST(b.range AS INTEGER) AS bucket,
           ln((train_n.n + 1.0) / (coalesce(df.df, 0) + 1.0)) AS idf
    FROM range(0, {f}) AS b LEFT JOIN df ON df.bucket = b.range, train_n
)"""


HASHED_TF_SQL = _SPLIT + ", " + _bucket_chain(_DISTINCT_DOCS, "comment_id", 100) + """
SELECT comment_id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM buckets GROUP BY 1, 2"""

IDF_WEIGHTS_SQL = _SPLIT + ", " + _idf_ctes(100) + """
SELECT bucket, idf FROM idf"""


def _tfidf_sql(num_features: int) -> str:
    """TF-IDF of every distinct comment: IDF from the training rows' chain,
    term counts from a second chain over distinct comments."""
    tf_chain = _bucket_chain(_DISTINCT_DOCS, "comment_id, is_validation", num_features, "d_")
    return _SPLIT + ", " + _idf_ctes(num_features) + ", " + tf_chain + """
SELECT comment_id, is_validation, bucket, count(*) * idf.idf AS value
FROM d_buckets JOIN idf USING (bucket)
GROUP BY comment_id, is_validation, bucket, idf.idf"""


TFIDF_FEATURES_SQL = _tfidf_sql(100)
