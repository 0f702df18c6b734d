"""Parquet tables stored one per file or folder, ``<base>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    Nothing is selected here: callers project the columns they need, so the
    Parquet scan reads only those columns and receives their filters.
    """
    return spark.read.parquet(table_path(base_dir, name))
