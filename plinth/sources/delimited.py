"""Delimited-text writers and readers that round-trip exactly.

* ``;``-separated numeric files with one header line, every column double;
* quoted, multi-line CSV with a header (line breaks, quotes, leading and
  trailing spaces and Unicode all survive; NULL stays distinct from '');
* one-value-per-line text files in a global order, read back with line
  numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader-side marker for an unquoted empty field.  The writer emits NULL as
# an empty unquoted field and '' as "", so telling the reader that NULL is
# spelled as this marker makes the unquoted empty field the only NULL.
_NULL_MARKER = "\u0000plinth:null\u0000"

# Declared schema of a comments export: key, free text and six 0/1 labels.
COMMENT_SCHEMA = ("comment_id string, comment_text string, toxic int, severe_toxic int, "
                  "obscene int, threat int, insult int, identity_hate int")


def write_numeric_csv(df: DataFrame, path: str, cols: Sequence[str], order_by: str | None = None,
                      sep: str = ";", max_records_per_file: int = 0) -> None:
    """Write ``cols`` as ``sep``-separated text with one header line per file.

    NULL is an empty field; doubles are written in a form that reads back
    to the same value.  With ``order_by`` the rows are globally sorted, and
    part files in name order hold them in that order.
    """
    out = df.orderBy(order_by) if order_by else df
    (out.select(*cols).write.mode("error")
     .option("sep", sep).option("header", True).option("nullValue", "")
     .option("maxRecordsPerFile", max_records_per_file)
     .csv(path))


def read_numeric_csv(spark: SparkSession, path: str, cols: Sequence[str], sep: str = ";") -> DataFrame:
    """Read files written by :func:`write_numeric_csv` with an all-double schema."""
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in cols])
    return spark.read.schema(schema).option("sep", sep).option("header", True).csv(path)


def read_regression_csv(spark: SparkSession, path: str, sep: str = ";") -> tuple[DataFrame, list[str]]:
    """Numeric text files whose first column is the label, whatever the one
    header line calls it, and the names given to the feature columns.

    Columns are ``label, x1, x2, ...`` and the line's place: ``file, block,
    seq``, by which the lines sort into their order in the files.
    """
    width = len(spark.read.option("sep", sep).option("header", True).csv(path).columns)
    features = [f"x{i}" for i in range(1, width)]
    lines = read_numeric_csv(spark, path, ["label", *features], sep)
    return lines.select("label", *features, *_line_place()), features


def write_quoted_csv(df: DataFrame, path: str, max_records_per_file: int = 0) -> None:
    """Comma-separated text with a header; fields holding a comma, quote or
    line break are quoted with inner quotes doubled; nothing is trimmed."""
    (df.write.mode("error")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", max_records_per_file)
     .csv(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read :func:`write_quoted_csv` output, line breaks inside quotes allowed."""
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .csv(path))


def write_value_lines(df: DataFrame, path: str, value: str, order_by: str | Sequence[str],
                      max_records_per_file: int = 0) -> None:
    """One value per line in ascending ``order_by``, no header, NULL as an
    empty line.  Doubles are written in a form that reads back exactly.
    The sort is a global range-partitioned sort, so part files in name
    order hold consecutive runs of the order."""
    text = F.coalesce(F.col(value).cast("string"), F.lit(""))
    (df.orderBy(order_by).select(text.alias("value"))
     .write.mode("error").option("maxRecordsPerFile", max_records_per_file).text(path))


def _line_place() -> list[Column]:
    """``file, block, seq``: a line's file, the start of the split that holds
    it and its order within the split (ids grow by one per line in a task)."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq")]


def _positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, seq, value``: every text line with its place.  Files are
    read as ordinary splittable text."""
    return spark.read.text(path).select(*_line_place(), "value")


def _number_lines(lines: DataFrame, per_file: bool) -> DataFrame:
    """Add ``line_no``, 1-based within each file or across all files in
    file-name order.  Lines are counted per split, a table with one row per
    split, whose running totals give each split's offset; no file is ever
    read by a single task."""
    per_split = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"),
                                                   F.min("seq").alias("first_seq"))
    w = Window.partitionBy("file") if per_file else Window.partitionBy()
    # One row per file split: the window runs over split metadata, not lines.
    before = w.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file", "block", "first_seq",
                               F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                               F.dense_rank().over(Window.orderBy("file")).alias("file_no"))
    line_no = F.col("offset") + (F.col("seq") - F.col("first_seq")) + 1
    return lines.join(offsets, ["file", "block"]).withColumn("line_no", line_no.cast("bigint"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, file_no, line_no, line``: every line of the text files under
    ``path``, numbered from 1 within its file, and the files from 1 by name.
    Lines end at LF, CR or CRLF."""
    numbered = _number_lines(_positioned_lines(spark, path), per_file=True)
    return numbered.select("file", "file_no", "line_no", F.col("value").alias("line"))


def read_value_lines(spark: SparkSession, path: str, value_type: str = "double") -> DataFrame:
    """``line_no, <value>`` of files written by :func:`write_value_lines`:
    lines numbered across part files in name order.  An empty line is NULL."""
    numbered = _number_lines(_positioned_lines(spark, path), per_file=False)
    val = F.when(F.col("value") != "", F.col("value").cast(value_type))
    return numbered.select("line_no", val.alias("prediction" if value_type == "double" else "value"))
