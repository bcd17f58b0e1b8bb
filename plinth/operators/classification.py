"""Multi-label classification: one independent binary logistic regression per
label, long-form scores, and exact ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.ranking import running_totals, top_per_group


def fit_multilabel(train: DataFrame, labels: Sequence[str], features_col: str = "features",
                   max_iter: int = 100, reg_param: float = 0.0,
                   parallelism: int | None = None) -> dict[str, LogisticRegressionModel]:
    """One unpenalised logistic regression with intercept per label.

    Each label is its own yes/no model (not a choice among labels).  The fits
    are independent Spark jobs submitted from ``parallelism`` threads (one
    per label by default) so the cluster works on all labels at once; each
    optimiser step is a small job, so running them side by side keeps the
    executors busy.  ``train`` should be cached.
    """
    def fit(label: str) -> LogisticRegressionModel:
        lr = LogisticRegression(featuresCol=features_col, labelCol=f"_y_{label}", maxIter=max_iter,
                                regParam=reg_param, fitIntercept=True, family="binomial")
        return lr.fit(train.withColumn(f"_y_{label}", F.col(label).cast("double")))

    with ThreadPoolExecutor(max_workers=max(1, parallelism or len(labels))) as pool:
        models = list(pool.map(fit, labels))
    return dict(zip(labels, models))


def coefficient_rows(models: dict[str, LogisticRegressionModel]) -> list[tuple[str, str, float]]:
    """``(label_name, term, coefficient)``; term is 'intercept' or the bucket."""
    rows = []
    for label, m in models.items():
        rows.append((label, "intercept", float(m.intercept)))
        rows += [(label, str(i), float(c)) for i, c in enumerate(m.coefficients.toArray())]
    return rows


def score_multilabel(df: DataFrame, models: dict[str, LogisticRegressionModel],
                     keep: Sequence[str], features_col: str = "features") -> DataFrame:
    """Long form ``keep..., label_name, label, score, prediction``.

    score is the model's probability of 1; prediction is 1 when score > 0.5.
    All label models are applied in one pass over ``df``.
    """
    scored = df
    for label, m in models.items():
        m = m.copy()
        m.setFeaturesCol(features_col)
        m.setProbabilityCol(f"_p_{label}").setRawPredictionCol(f"_r_{label}").setPredictionCol(f"_c_{label}")
        scored = m.transform(scored)
    entries = []
    for label in models:
        score = vector_to_array(F.col(f"_p_{label}"))[1]
        entries.append(F.struct(
            F.lit(label).alias("label_name"), F.col(label).cast("int").alias("label"),
            score.alias("score"), (score > 0.5).cast("int").alias("prediction")))
    return scored.select(*keep, F.inline(F.array(*entries)))


def labels_long(df: DataFrame, labels: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., label_name, label``: one row per input row and label."""
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(l).alias("label_name"), F.col(l).cast("int").alias("label")) for l in labels])))


def roc_auc(df: DataFrame, label: str, score: Column | str, group: Sequence[str] = ()) -> DataFrame:
    """``group..., n_positive, n_negative, auc`` per group.

    auc is the probability that a random positive scores higher than a random
    negative, ties counting one half (the Mann-Whitney statistic), computed
    exactly: rows are first counted per distinct score, then the negatives
    below each score come from a skew-safe running total.  NULL when a group
    has no positives or no negatives.
    """
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label)
    counts = df.groupBy(*group, s.alias("_score")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("double").alias("_neg"))
    cum = running_totals(counts, group, [("_score", False, True)], {"_cneg": F.col("_neg")})
    area = F.sum(F.col("_pos") * (F.col("_cneg") - F.col("_neg") + 0.5 * F.col("_neg")))
    per = cum.groupBy(*group).agg(area.alias("_area"), F.sum("_pos").alias("_p"),
                                  F.sum("_neg").alias("_n"))
    return per.select(*group, F.col("_p").cast("bigint").alias("n_positive"),
                      F.col("_n").cast("bigint").alias("n_negative"),
                      F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_area") / (F.col("_p") * F.col("_n"))).alias("auc"))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """``label_name, auc_hard, auc_score`` from long-form scores.

    auc_hard uses the 0/1 predictions, which makes it (TPR + TNR) / 2;
    auc_score uses the probabilities.  Both areas come from one exact AUC
    pass over the scores stacked per (label, metric).
    """
    stacked = scored.select("label_name", "label", F.inline(F.array(
        F.struct(F.lit("hard").alias("metric"), F.col("prediction").cast("double").alias("value")),
        F.struct(F.lit("score").alias("metric"), F.col("score").cast("double").alias("value")))))
    auc = roc_auc(stacked, "label", "value", ["label_name", "metric"])
    return auc.groupBy("label_name").agg(
        F.max(F.when(F.col("metric") == "hard", F.col("auc"))).alias("auc_hard"),
        F.max(F.when(F.col("metric") == "score", F.col("auc"))).alias("auc_score"))


def best_thresholds(scored: DataFrame, default: float = 0.5) -> DataFrame:
    """``label_name, threshold, default_accuracy, chosen_accuracy`` from
    long-form scores ``label_name, label, score``.

    A threshold t predicts 1 when score > t.  The chosen one has the highest
    balanced accuracy, (TPR + TNR) / 2, among ``default`` and all scores; ties
    go to the lowest.  Accuracies are compared as whole numbers, so rounding
    decides no tie.  A label with one class only keeps ``default`` and has no
    accuracies.  Rows are counted per distinct score first, and the counts
    below each score come from a skew-safe running total.
    """
    score, y = F.col("score").cast("double"), F.col("label")
    counts = scored.groupBy("label_name", score.alias("t")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    labels = counts.groupBy("label_name").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    both = counts.unionByName(labels.select("label_name", F.lit(float(default)).alias("t"),
                                            F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("neg")))
    steps = both.groupBy("label_name", "t").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    upto = running_totals(steps, ["label_name"], [("t", False, True)],
                          {"missed": F.col("pos"), "true_neg": F.col("neg")})

    def whole(c: str) -> Column:
        return F.col(c).cast("decimal(18,0)")

    right = (whole("n_pos") - whole("missed")) * whole("n_neg") + whole("true_neg") * whole("n_pos")
    rated = (upto.join(labels, "label_name").where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
             .select("label_name", "t", right.alias("right"),
                     (((F.col("n_pos") - F.col("missed")) / F.col("n_pos") + F.col("true_neg") / F.col("n_neg")) / 2)
                     .alias("accuracy")))
    best = top_per_group(rated, ["label_name"], [("right", True, True), ("t", False, True)], 1)
    at_default = rated.where(F.col("t") == default).select("label_name", F.col("accuracy").alias("default_accuracy"))
    return (labels.select("label_name").join(best, "label_name", "left").join(at_default, "label_name", "left")
            .select("label_name", F.coalesce("t", F.lit(float(default))).alias("threshold"), "default_accuracy",
                    F.col("accuracy").alias("chosen_accuracy")))
