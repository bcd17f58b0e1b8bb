"""Running tag occurrence counts over an artist catalogue read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.tags import explode_tags
from plinth.streaming.common import BatchFolderSink, file_stream, latest_rows, run_to_end, start


def tag_count_updates(stream: DataFrame, tags_col: str = "tags_lastfm") -> DataFrame:
    """Streaming aggregate: per tag, the running count kept in the state store."""
    return (explode_tags(stream.select(tags_col), tags_col)
            .groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count")))


def run_tag_counts(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, tags_col: str = "tags_lastfm") -> None:
    """Process every file available under ``source`` and stop.  Running it
    again resumes from ``checkpoint`` and only counts new files."""
    updates = tag_count_updates(file_stream(spark, source, schema, max_files_per_trigger), tags_col)
    writer = updates.writeStream.outputMode("update").foreachBatch(BatchFolderSink(out_dir, ["tag"], ["tag_count"]))
    run_to_end(start(writer, checkpoint))


def current_tag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``tag, tag_count`` as of the last completed micro-batch."""
    return latest_rows(spark, out_dir, ["tag"], ["tag_count"], "tag string, tag_count bigint")
