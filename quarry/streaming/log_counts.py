"""Per-level monthly log counts kept current while log files keep arriving.

The running counts are keyed by (level, month): a few dozen keys whatever
the volume, so each micro-batch emits the complete table and writes it as
that batch's snapshot. No watermark is needed: a late line still counts in
its own month, and the state never grows beyond the key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.dates import log_month, month_name
from quarry.streaming.snapshots import (
    latest_batch,
    read_snapshot,
    start_with_state_partitions,
    write_snapshot,
)

LOG_SCHEMA = "level string, datetime string"


def _write(counts_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        report = batch.select("level", month_name("month_num").alias("month"), "total")
        write_snapshot(report.coalesce(1), counts_path, batch_id)
    return write


def start_log_counts_stream(spark: SparkSession, logs_folder: str, counts_path: str,
                            checkpoint: str, file_format: str = "parquet",
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Start counting lines per (level, month) from ``logs_folder``; each
    micro-batch writes the whole current table (``level, month, total``) as a
    snapshot under ``counts_path``. The state is a few dozen keys, so a few
    ``state_partitions`` suffice."""
    reader = spark.readStream.schema(LOG_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = (reader.load(logs_folder)
              .select("level", log_month("datetime").alias("month_num"))
              .groupBy("level", "month_num").agg(F.count(F.lit(1)).alias("total")))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_write(counts_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state_partitions(spark, writer, state_partitions)


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Counts as of the newest snapshot: ``level, month, total``."""
    batch = latest_batch(spark, counts_path)
    if batch is None:
        return spark.createDataFrame([], "level string, month string, total bigint")
    return read_snapshot(spark, counts_path, batch)
