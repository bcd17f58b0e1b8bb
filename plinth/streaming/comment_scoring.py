"""Score arriving comments with saved toxicity classifiers.

The featurisation pipeline and one logistic model per label are saved once
and loaded once when the stream starts; each micro-batch is featurised and
scored by all label models in a single pass and appended through the file
sink, so a restart neither loses nor repeats a comment.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from plinth.operators.classification import score_multilabel
from plinth.operators.text import with_text
from plinth.sources.delimited import COMMENT_SCHEMA
from plinth.session import local_frame
from plinth.streaming.common import file_stream, run_to_end, start



def save_classifiers(path: str, featurizer: PipelineModel,
                     models: dict[str, LogisticRegressionModel]) -> None:
    featurizer.write().overwrite().save(f"{path}/featurizer")
    for label, m in models.items():
        m.write().overwrite().save(f"{path}/label={label}")
    spark = SparkSession.getActiveSession()
    local_frame(spark, [(json.dumps(list(models)),)], "labels string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/labels")


def load_classifiers(spark: SparkSession, path: str):
    labels = json.loads(spark.read.text(f"{path}/labels").first()[0])
    featurizer = PipelineModel.load(f"{path}/featurizer")
    models = {l: LogisticRegressionModel.load(f"{path}/label={l}") for l in labels}
    return featurizer, models


def score_comments(df: DataFrame, featurizer: PipelineModel,
                   models: dict[str, LogisticRegressionModel],
                   key: str = "comment_id") -> DataFrame:
    feats = featurizer.transform(with_text(df))
    return score_multilabel(feats, models, keep=[key]).select(key, "label_name", "score", "prediction")


def run_scoring(spark: SparkSession, source: str, model_path: str, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    featurizer, models = load_classifiers(spark, model_path)
    comments = file_stream(spark, source, COMMENT_SCHEMA, max_files_per_trigger)
    scored = score_comments(comments, featurizer, models)
    writer = scored.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    run_to_end(start(writer, checkpoint))


def scored_comments(spark: SparkSession, out_dir: str, labels: Sequence[str] | None = None) -> DataFrame:
    """One row per comment and label; copies of a comment score identically,
    so one of them is kept."""
    return (spark.read.schema("comment_id string, label_name string, score double, prediction int")
            .parquet(out_dir).dropDuplicates(["comment_id", "label_name"]))
