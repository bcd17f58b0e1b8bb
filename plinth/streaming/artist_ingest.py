"""Continuous load of raw artist export lines into the artists table.

Two stateless queries read the same line files: one appends the parsed rows
of every data line to the table folder, the other appends rejected lines
with their reason to a quarantine folder.  Both use the file sink, whose
commit log makes every line land exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plinth.sources.artist_export import (
    ARTIST_COLUMNS,
    ARTIST_SCHEMA,
    ddl,
    parse_artist_lines,
    reject_artist_lines,
)
from plinth.streaming.common import file_stream, run_to_end, start

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def run_ingest(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str,
               checkpoint_root: str, max_files_per_trigger: int | None = None) -> None:
    lines = file_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    rows = parse_artist_lines(lines).select(*ARTIST_COLUMNS)
    rejects = reject_artist_lines(lines)
    q1 = start(rows.writeStream.format("parquet").option("path", table_dir).outputMode("append"),
               f"{checkpoint_root}/rows")
    q2 = start(rejects.writeStream.format("parquet").option("path", quarantine_dir).outputMode("append"),
               f"{checkpoint_root}/rejects")
    run_to_end(q1)
    run_to_end(q2)


def register_table(spark: SparkSession, name: str, table_dir: str) -> DataFrame:
    """Make the sink folder the catalog table ``name``, which any session can read.

    Only the catalog entry is replaced, never data.  Reading goes through the
    sink's commit log, so files of an unfinished micro-batch are never
    visible, and rows of later batches appear once they are committed."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl(ARTIST_SCHEMA)}) USING parquet LOCATION '{table_dir}'")
    return spark.table(name)
