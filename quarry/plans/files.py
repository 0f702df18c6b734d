"""Jobs that read the tables as delivered files rather than Parquet.

Course views arrive as header-less ``views-NN.csv`` files; the course
catalogue as header-less chapter and title files; exam results and bank
contacts as header files (bank contacts separated by ``;``); messages as
header-less files whose quoted text may span lines. Each job reads without
schema inference, so nothing scans the data before the query runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import (
    csv_delimited_scan,
    csv_header_scan,
    csv_headerless_scan,
    glob_scan,
    typed_pair_scan,
)

VIEW_FILE_SCHEMA = "user_id bigint, chapter_id bigint, viewed_at string"
CHAPTER_FILE_SCHEMA = "chapter_id bigint, course_id bigint"
TITLE_FILE_SCHEMA = "course_id bigint, title string"


def view_files(spark: SparkSession, folder: str, pattern: str = "views-*.csv") -> DataFrame:
    """All view files in ``folder`` matching ``pattern``, as ``user_id, chapter_id``."""
    return glob_scan(spark, os.path.join(folder, pattern), VIEW_FILE_SCHEMA).select(
        "user_id", "chapter_id")


def chapter_files(spark: SparkSession, path: str) -> DataFrame:
    """Header-less chapter files: ``chapter_id, course_id``."""
    return typed_pair_scan(spark, path, CHAPTER_FILE_SCHEMA)


def title_files(spark: SparkSession, path: str) -> DataFrame:
    """Header-less title files: ``course_id, title``; quoted titles keep their commas."""
    return typed_pair_scan(spark, path, TITLE_FILE_SCHEMA)


def exam_files(spark: SparkSession, path: str) -> DataFrame:
    """Exam result files with a header; every column as text."""
    return csv_header_scan(spark, path)


def bank_contact_files(spark: SparkSession, path: str) -> DataFrame:
    """Bank contact files with a header and ``;`` between fields; all text."""
    return csv_delimited_scan(spark, path, ";")


def message_files(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Header-less message files: ``_c0`` label, ``_c1`` text."""
    return csv_headerless_scan(spark, path, multiline=True, line_end=line_end)
