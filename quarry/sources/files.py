"""Delimited and plain-text file readers.

All readers are lazy and splittable where the format allows it. Header files
are read with every column as text (no schema inference pass over the data);
files without a header take a DDL schema, so no job runs before the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The CSV parser hands back this marker for an unquoted empty field, and a
# quoted empty field as empty text; Spark then turns the marker into null.
# A NUL character does not occur in delimited text, so nothing else maps to null.
NULL_MARKER = "\u0000"


def csv_header_scan(spark: SparkSession, path: str) -> DataFrame:
    """Comma files whose first line names the columns; every column is text.

    Unquoted empty fields read as null and quoted empty fields as empty text.
    """
    return spark.read.csv(path, header=True, inferSchema=False, escape='"',
                          nullValue=NULL_MARKER)


def csv_delimited_scan(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Header files with another separator, such as ``;``; all text."""
    return spark.read.csv(path, header=True, inferSchema=False, sep=sep, escape='"',
                          nullValue=NULL_MARKER)


def csv_headerless_scan(spark: SparkSession, path: str, multiline: bool = True,
                        line_end: str = "\n") -> DataFrame:
    """Files without a header: every line is data, columns are ``_c0, _c1, ...``.

    ``multiline`` lets a quoted field span line breaks; each file is then read
    by one task, so large inputs should arrive as many files. Records end with
    ``line_end``: a line feed, or ``"\\r\\n"`` for files written on Windows (with ``multiline``).
    Line breaks of either kind inside a quoted field stay as they are.
    """
    return spark.read.csv(path, header=False, inferSchema=False, multiLine=multiline,
                          lineSep=line_end, escape='"', nullValue=NULL_MARKER)


def text_line_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def typed_pair_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Header-less comma files read with a fixed DDL schema.

    Fields beyond the schema are ignored; a field that does not fit its type
    reads as null.
    """
    return spark.read.csv(path, schema=schema, header=False, escape='"', mode="PERMISSIVE",
                          nullValue=NULL_MARKER)


def glob_scan(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """All files matching a glob pattern, read as one table with a DDL schema."""
    return spark.read.csv(pattern, schema=schema, header=False, escape='"', mode="PERMISSIVE",
                          nullValue=NULL_MARKER)
