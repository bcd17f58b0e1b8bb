"""Session helpers: reading input tables and choosing shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table file, usable as a file-stream source.

    File stream sources watch a folder or a glob; a single-file path is not
    accepted, so the first letter is written as a one-letter character class.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staging tables and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, which is then set as
    the session's checkpoint folder too.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="plinth-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below :func:`work_root`."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str, *partitions: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Later steps start from the written files, so a lost executor repeats none
    of the work before them, and values that depend on the order in which
    tasks ran stay as they were written.  ``partitions`` are columns to lay
    the files out by.  The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.partitionBy(*partitions).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the work root."""
    work_root(spark)


def local_frame(spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str) -> DataFrame:
    """A small DataFrame of driver-side values (model terms, metrics).

    The rows travel as an inline table in the plan, so no Python worker is
    started to ship them; meant for model-sized results only.  Values never
    become SQL text, so a text such as ``${name}`` stays as it is.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct.fields)
    names = [f"c{i}" for i in range(len(columns))]
    table = spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=names))
    return table.select(*[F.col(n).cast(f.dataType).alias(f.name) for n, f in zip(names, struct.fields)])
