"""Jobs that load the raw artist export into the typed artists table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plinth.session import read_table, work_root
from plinth.sources.artist_export import (
    load_artists_table,
    parse_artist_lines_unquoted,
    read_export_files,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artist_lines")


def _tables_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/tables"


def artists_table_load(spark: SparkSession, tables_dir: str, name: str = "artists") -> DataFrame:
    """Create the typed artists table and fill it from the export lines,
    replacing earlier contents; returns the table's rows."""
    return load_artists_table(spark, _lines(spark, tables_dir), _tables_root(spark), name=name,
                              rejects_name=f"{name}_rejects")


def artists_load_from_files(spark: SparkSession, export_path: str,
                            name: str = "artists") -> DataFrame:
    """The same load straight from raw export files (one header line per
    file), as delivered; returns the table's rows."""
    return load_artists_table(spark, read_export_files(spark, export_path), _tables_root(spark),
                              name=name, rejects_name=f"{name}_rejects")


def artists_load_rerun(spark: SparkSession, tables_dir: str, name: str = "artists") -> DataFrame:
    """Run the load twice; the table still holds exactly one copy of the rows."""
    artists_table_load(spark, tables_dir, name)
    return artists_table_load(spark, tables_dir, name)


def artist_lines_rejects(spark: SparkSession, tables_dir: str, name: str = "artists") -> DataFrame:
    """Validate the export and return the quarantined lines with reasons."""
    artists_table_load(spark, tables_dir, name)
    return spark.table(f"{name}_rejects")


def artist_csv_parse_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export read as a plain comma-delimited table, quotes not honoured."""
    return parse_artist_lines_unquoted(_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the unquoted reading: split at every
# comma, quotes and carriage returns kept, counts and booleans strictly typed.
def _count(i: int) -> str:
    f = f"f[{i}]"
    return (f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({f} AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({f} AS INTEGER) END")


UNQUOTED_PARSE_SQL = f"""
WITH split AS (
    SELECT string_split(line, ',') AS f FROM artist_lines WHERE line_no > 1 AND line <> ''
)
SELECT f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb,
       f[5] AS country_lastfm, f[6] AS tags_mb, f[7] AS tags_lastfm,
       {_count(8)} AS listeners_lastfm, {_count(9)} AS scrobbles_lastfm,
       CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ambiguous_artist
FROM split"""


# Reference SQL (DuckDB dialect) for the quoted reading.  Each match of the
# field pattern starts at the comma before a field (one is put in front of
# the line); groups: 1 opening quote, 2 quoted text, 3 closing quote, 4 text
# after it, 5 an unquoted field.
_QUOTED_FIELDS = """
WITH body AS (
    SELECT line_id, file_name, line_no, line AS raw, regexp_replace(line, '\\r$', '') AS line
    FROM artist_lines WHERE line_no > 1
), data AS (
    SELECT * FROM body WHERE NOT regexp_full_match(line, '[ \\t\\n\\x{0B}\\f\\r]*')
), fields AS (
    SELECT *,
           regexp_extract_all(',' || line, ',(?:(")((?:[^"]|"")*)("?)([^,]*)|([^,]*))', 1) AS g1,
           regexp_extract_all(',' || line, ',(?:(")((?:[^"]|"")*)("?)([^,]*)|([^,]*))', 2) AS g2,
           regexp_extract_all(',' || line, ',(?:(")((?:[^"]|"")*)("?)([^,]*)|([^,]*))', 3) AS g3,
           regexp_extract_all(',' || line, ',(?:(")((?:[^"]|"")*)("?)([^,]*)|([^,]*))', 4) AS g4,
           regexp_extract_all(',' || line, ',(?:(")((?:[^"]|"")*)("?)([^,]*)|([^,]*))', 5) AS g5
    FROM data
), v AS (
    SELECT *, list_transform(range(1, len(g1) + 1), lambda i:
               CASE WHEN g1[i] = '"' THEN replace(g2[i], '""', '"') || g4[i]
                    WHEN g5[i] <> '' THEN g5[i] END) AS f,
           len(g1) AS n_fields,
           len(list_filter(g1, lambda q: q = '"')) <> len(list_filter(g3, lambda q: q = '"')) AS unclosed
    FROM fields
)
"""


def _int_ok(i: int) -> str:
    return (f"(regexp_full_match(f[{i}], '[+-]?[0-9]+') "
            f"AND TRY_CAST(f[{i}] AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647)")


QUOTED_LOAD_SQL = _QUOTED_FIELDS + f"""
SELECT f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb,
       f[5] AS country_lastfm, f[6] AS tags_mb, f[7] AS tags_lastfm,
       CASE WHEN {_int_ok(8)} THEN CAST(f[8] AS INTEGER) END AS listeners_lastfm,
       CASE WHEN {_int_ok(9)} THEN CAST(f[9] AS INTEGER) END AS scrobbles_lastfm,
       CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ambiguous_artist
FROM v"""

REJECTS_SQL = _QUOTED_FIELDS + f"""
, r AS (
    SELECT *, CASE
        WHEN n_fields <> 10 OR unclosed THEN 'field_count'
        WHEN (coalesce(f[8], '') <> '' AND NOT {_int_ok(8)})
          OR (coalesce(f[9], '') <> '' AND NOT {_int_ok(9)}) THEN 'bad_int'
        WHEN coalesce(f[10], '') <> '' AND lower(f[10]) NOT IN ('true', 'false') THEN 'bad_boolean'
    END AS reason
    FROM v
)
SELECT line_id, file_name, line_no, reason, raw AS line FROM r WHERE reason IS NOT NULL"""
