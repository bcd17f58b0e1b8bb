"""Raw comma-separated artist exports: parsing, validation and table loads.

The export arrives as text lines ``(line_id, file_name, line_no, line)``;
line 1 of every file is a header.  Data lines carry ten fields in the
artists column order.  Parsing runs entirely in the JVM (see
:mod:`plinth.functions.csv_fields`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.csv_fields import plain_fields, quoted_fields, strip_final_cr
from plinth.functions.numbers import parse_bool_text, parse_int32_text
from plinth.sources.delimited import numbered_lines

ARTIST_SCHEMA = T.StructType([
    T.StructField("mbid", T.StringType()),
    T.StructField("artist_mb", T.StringType()),
    T.StructField("artist_lastfm", T.StringType()),
    T.StructField("country_mb", T.StringType()),
    T.StructField("country_lastfm", T.StringType()),
    T.StructField("tags_mb", T.StringType()),
    T.StructField("tags_lastfm", T.StringType()),
    T.StructField("listeners_lastfm", T.IntegerType()),
    T.StructField("scrobbles_lastfm", T.IntegerType()),
    T.StructField("ambiguous_artist", T.BooleanType()),
])
ARTIST_COLUMNS = [f.name for f in ARTIST_SCHEMA.fields]
_INT_FIELDS = {"listeners_lastfm", "scrobbles_lastfm"}
_BOOL_FIELDS = {"ambiguous_artist"}

REJECT_SCHEMA = "line_id bigint, file_name string, line_no int, reason string, line string"
REJECT_STRUCT = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])


def _typed(name: str, text: Column) -> Column:
    if name in _INT_FIELDS:
        return parse_int32_text(text).alias(name)
    if name in _BOOL_FIELDS:
        return parse_bool_text(text).alias(name)
    return text.alias(name)


def data_lines(lines: DataFrame, strip_cr: bool = True) -> DataFrame:
    """Lines after each file's header line, blank lines dropped.

    With ``strip_cr`` a final carriage return is removed first (and a line
    that is then empty or only white space is blank); without it only truly
    empty lines are dropped and every character is kept.
    """
    body = lines.where(F.col("line_no") > 1)
    if strip_cr:
        body = body.withColumn("line", strip_final_cr(F.col("line")))
        return body.where(~F.col("line").rlike("^\\s*$"))
    return body.where(F.col("line") != "")


def _with_fields(body: DataFrame) -> DataFrame:
    return body.withColumn("_fields", quoted_fields(F.col("line")))


def parse_artist_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed artists rows, one per data line, quotes honoured.

    Missing fields are NULL and extra fields ignored; an unquoted empty
    field is NULL, other text is kept verbatim.  Counts that are not an
    optional sign and ASCII digits within 32-bit range, and booleans other
    than true/false in any case, become NULL.
    """
    parsed = _with_fields(data_lines(lines))
    cols = [_typed(n, F.get(F.col("_fields"), i)["value"]) for i, n in enumerate(ARTIST_COLUMNS)]
    return parsed.select(*keep, *cols)


def parse_artist_lines_unquoted(lines: DataFrame) -> DataFrame:
    """Typed artists rows read the way a plain comma-delimited table does.

    Every comma splits, quotes stay in values, nothing is removed (not even a
    final carriage return), and an empty string field stays ''.
    """
    body = data_lines(lines, strip_cr=False).withColumn("_fields", plain_fields(F.col("line")))
    return body.select(*[_typed(n, F.get(F.col("_fields"), i)) for i, n in enumerate(ARTIST_COLUMNS)])


def reject_reason(fields: Column) -> Column:
    """First failing check of a parsed line, or NULL when the line fits."""
    def value(i):
        return F.get(fields, i)["value"]

    def nonempty(c):
        return c.isNotNull() & (c != "")

    unclosed = F.exists(fields, lambda f: ~f["closed"])
    listeners, scrobbles, ambiguous = value(7), value(8), value(9)
    bad_int = ((nonempty(listeners) & parse_int32_text(listeners).isNull())
               | (nonempty(scrobbles) & parse_int32_text(scrobbles).isNull()))
    bad_bool = nonempty(ambiguous) & parse_bool_text(ambiguous).isNull()
    return (F.when((F.size(fields) != len(ARTIST_COLUMNS)) | unclosed, F.lit("field_count"))
            .when(bad_int, F.lit("bad_int"))
            .when(bad_bool, F.lit("bad_boolean")))


def checked_artist_lines(lines: DataFrame) -> DataFrame:
    """Every data line once: ``line_id, file_name, line_no``, the stored text
    as ``_raw``, ``reason`` (NULL when the line fits) and the ten typed
    artists columns, all from a single parse of the line."""
    body = lines.where(F.col("line_no") > 1).withColumn("_raw", F.col("line"))
    checked = _with_fields(data_lines(body)).withColumn("reason", reject_reason(F.col("_fields")))
    typed = [_typed(n, F.get(F.col("_fields"), i)["value"]) for i, n in enumerate(ARTIST_COLUMNS)]
    return checked.select("line_id", "file_name", "line_no", "_raw", "reason", *typed)


def rejects_of(checked: DataFrame) -> DataFrame:
    """The quarantine rows of :func:`checked_artist_lines` output."""
    return (checked.where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line_no", "reason", F.col("_raw").alias("line")))


def reject_artist_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, reason, line`` for every data line that
    does not fit the declared schema; ``line`` is the text as stored."""
    return rejects_of(checked_artist_lines(lines))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw export files under ``path`` as ``line_id, file_name, line_no, line``.

    ``line_no`` counts from 1 within each file, so line 1 is that file's
    header; ``file_name`` is the file's full path.  ``line_id`` is unique:
    the file's rank by name in the high 32 bits and the line number in the
    low ones.
    """
    line_id = F.shiftleft(F.col("file_no").cast("bigint"), 32) + F.col("line_no")
    return numbered_lines(spark, path).select(
        line_id.alias("line_id"), F.col("file").alias("file_name"), F.col("line_no").cast("int").alias("line_no"), "line")


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def replace_table_contents(spark: SparkSession, name: str, schema: T.StructType, rows: DataFrame,
                           table_root: str) -> str:
    """Make ``rows`` the whole contents of the typed Parquet table ``name``,
    atomically, creating the table with ``schema`` on first use.

    The rows are written to a new snapshot folder; only after the write has
    succeeded is the table created at it or pointed at it (a metadata-only
    change).  A failed or interrupted run therefore leaves the previous
    contents visible, and a rerun simply writes another snapshot, so the
    table never holds two copies.  Earlier snapshot folders are left for a
    retention job.
    """
    snapshot = f"{table_root.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(snapshot)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{snapshot}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING parquet LOCATION '{snapshot}'")
    return snapshot


def load_artists_table(spark: SparkSession, lines: DataFrame, table_root: str,
                       name: str = "artists", rejects_name: str | None = None) -> DataFrame:
    """Create (if needed) and fill the typed artists table from export lines.

    Every data line becomes a row (repeated lines stay repeated); the load
    replaces earlier contents.  With ``rejects_name`` the lines that fail
    validation are written to that quarantine table, in a second pass that
    keeps the few rejected lines only; nothing of the export is cached.
    """
    rows = parse_artist_lines(lines).select(*ARTIST_COLUMNS)
    replace_table_contents(spark, name, ARTIST_SCHEMA, rows, f"{table_root}/{name}")
    if rejects_name:
        replace_table_contents(spark, rejects_name, REJECT_STRUCT, reject_artist_lines(lines),
                               f"{table_root}/{rejects_name}")
    return spark.table(name)
