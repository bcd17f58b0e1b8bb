"""Shared pieces of the streaming jobs.

Progress lives in each query's checkpoint folder.  Results are written so
that replaying a micro-batch after a failure cannot duplicate it:

* stateless jobs use the file sink, whose commit log makes appends
  exactly-once;
* stateful jobs emit their updated rows through :class:`BatchFolderSink`,
  which writes micro-batch ``N`` to its own folder ``batch_id=N`` in
  overwrite mode, so a replayed batch replaces its earlier attempt.  The
  current result is the latest row per key (:func:`latest_rows`).  From time
  to time a batch folder takes in all earlier ones, so reads stay short.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from plinth.session import local_frame


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Files under ``path`` (a folder or glob) as a stream with a fixed schema."""
    reader: DataStreamReader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def _latest(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    out = batches.groupBy(*keys).agg(latest) if keys else batches.agg(latest)
    return out.where(F.col("_v").isNotNull()).select(*keys, *[F.col("_v")[v].alias(v) for v in values])


class BatchFolderSink:
    """``foreachBatch`` target writing micro-batch N to ``<root>/batch_id=N``.

    Every ``fold_every``-th folder holds the latest row of every key, not only
    of those that changed.  It is made from the folders since the fold before,
    which are all complete by then, so a replay writes the same rows again.
    """

    def __init__(self, root: str, keys: Sequence[str], values: Sequence[str], fold_every: int = 50):
        self.root = root.rstrip("/")
        self.keys, self.values, self.fold_every = list(keys), list(values), fold_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.keys, *self.values)
        if batch_id and batch_id % self.fold_every == 0:
            earlier = (batch.sparkSession.read.parquet(self.root)
                       .where(F.col("batch_id").between(batch_id - self.fold_every, batch_id - 1)))
            rows = _latest(earlier.unionByName(rows.withColumn("batch_id", F.lit(batch_id))), self.keys, self.values)
        rows.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")


def start(stream_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def latest_rows(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str],
                schema: str, fold_every: int = 50) -> DataFrame:
    """The latest row of each key (of all rows when ``keys`` is empty), read
    from a :class:`BatchFolderSink` folder with the same ``fold_every``.

    Only folders since the last fold are read.  The newest folder may still
    be in the making, so it doesn't count as a fold yet.
    """
    try:
        data = spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return local_frame(spark, [], schema)
        raise
    newest = max((int(n) for f in data.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", f)), default=0)
    fold = max(newest - 1, 0) // fold_every * fold_every
    return _latest(data.where(F.col("batch_id") >= fold), keys, values)
