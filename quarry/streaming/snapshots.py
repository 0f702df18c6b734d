"""Snapshot tables: one partition per micro-batch, the newest one current."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the snapshot of ``batch_id``; a replay replaces only it."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


_BATCH_DIR = re.compile(BATCH + r"=(\d+)")


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest snapshot id, optionally the newest below ``before``; None if none.

    Read from the file listing (the partition folders), so no job runs and
    no snapshot is opened.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return None
    ids = {int(m.group(1)) for f in files if (m := _BATCH_DIR.search(f))}
    if before is not None:
        ids = {i for i in ids if i < before}
    return max(ids) if ids else None


def read_snapshot(spark: SparkSession, path: str, batch_id: int,
                  schema: StructType | None = None) -> DataFrame:
    """One snapshot; with its ``schema`` given, one without rows (and so without files) too."""
    reader = spark.read.schema(StructType([*schema, StructField(BATCH, LongType())])) if schema else spark.read
    return reader.parquet(path).where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None,
                                on_disk: bool = False):
    """Start a streaming query whose state is split into ``state_partitions``.

    A query fixes its number of state partitions on its first start, from
    ``spark.sql.shuffle.partitions``, and keeps it in the checkpoint; the
    setting is applied only while the query starts and then restored. So is
    the choice to keep the state ``on_disk``, in RocksDB, not in memory.
    Restarts from a checkpoint keep what is recorded there.
    """
    wanted = {}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    if on_disk:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
