"""Intermediate results kept in the shared folder, so lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import fresh_subdir, shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and read from the cluster's checkpoint folder from here on."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder; for large results, which
    this keeps compressed and readable column by column."""
    path = fresh_subdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
