"""Hourly log lines per level, published as each hour closes, with corrections for lines that come too late.

An hour closes once the latest datetime seen lies a set delay past its end; it is then
published and never written again. Spark's own watermark drops later lines without a trace. Here each
micro-batch keeps the counts of open hours and the latest datetime beside its results instead, so such
lines end up in a table of corrections, and every line counts exactly once.

Tables below the output folder, one partition per micro-batch each:

- ``published``: ``level, hour_start, lines`` of the hours that closed,
- ``corrections``: the same for lines whose hour had closed before,
- ``unreadable``: ``level, datetime`` of lines without a readable datetime,
- ``open``: the counts of hours still open after the batch,
- ``progress``: ``latest``, the latest datetime seen; written last, so a stopped batch starts over.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from quarry.functions.dates import log_timestamp
from quarry.streaming.log_counts import LOG_SCHEMA
from quarry.streaming.snapshots import BATCH, latest_batch, read_snapshot, write_snapshot

COUNTS = StructType().add("level", "string").add("hour_start", "timestamp").add("lines", "long")
PROGRESS = StructType().add("latest", "timestamp")


def _sum(*counts: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, counts).groupBy("level", "hour_start").agg(F.sum("lines").alias("lines"))


def _write(folder: str, delay_hours: int):
    at = lambda name: os.path.join(folder, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("level", "datetime", log_timestamp("datetime").alias("at")).persist()
        try:
            before = latest_batch(spark, at("progress"), before=batch_id)
            latest, still_open = None, spark.createDataFrame([], COUNTS)
            if before is not None:
                latest = read_snapshot(spark, at("progress"), before, PROGRESS).select(F.unix_micros("latest")).first()[0]
                if latest is not None:
                    still_open = read_snapshot(spark, at("open"), before, COUNTS)
            newest = lines.agg(F.max(F.unix_micros("at"))).first()[0]
            now = max((t for t in (latest, newest) if t is not None), default=None)
            closed = lambda seen: F.lit(False) if seen is None else (
                F.unix_micros("hour_start") + (delay_hours + 1) * 3_600_000_000 <= F.lit(seen))

            counts = (lines.where("at IS NOT NULL").groupBy("level", F.date_trunc("hour", "at").alias("hour_start"))
                      .agg(F.count(F.lit(1)).alias("lines")).select(*COUNTS.names))
            current = _sum(still_open, counts.where(~closed(latest)))
            write_snapshot(lines.where("at IS NULL").select("level", "datetime"), at("unreadable"), batch_id)
            # Counts from here on: at most one row per level and hour.
            write_snapshot(counts.where(closed(latest)).coalesce(1), at("corrections"), batch_id)
            write_snapshot(current.where(closed(now)).coalesce(1), at("published"), batch_id)
            write_snapshot(current.where(~closed(now)).coalesce(1), at("open"), batch_id)
            write_snapshot(spark.range(1).select(F.timestamp_micros(F.lit(now).cast("bigint")).alias("latest")), at("progress"), batch_id)
        finally:
            lines.unpersist()
    return write


def start_log_rate_stream(spark: SparkSession, logs_folder: str, output: str, checkpoint: str, delay_hours: int = 48,
                          file_format: str = "parquet", max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start counting lines from the files that arrive in ``logs_folder``; an hour closes ``delay_hours`` after its end."""
    reader = spark.readStream.schema(LOG_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.load(logs_folder).writeStream.foreachBatch(_write(output, delay_hours))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rate_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """All finished batches of one table: ``published`` or ``corrections``."""
    last = latest_batch(spark, os.path.join(output, "progress"))
    try:
        rows = spark.read.schema(StructType([*COUNTS, StructField(BATCH, LongType())])).parquet(os.path.join(output, name))
        return rows.where(F.col(BATCH) <= F.lit(last)).drop(BATCH)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)


def current_rates(spark: SparkSession, output: str) -> DataFrame:
    """Lines per level and hour as of now: published hours, their corrections, and hours still open."""
    last = latest_batch(spark, os.path.join(output, "progress"))
    if last is None:
        return spark.createDataFrame([], COUNTS)
    return _sum(rate_table(spark, output, "published"), rate_table(spark, output, "corrections"),
                read_snapshot(spark, os.path.join(output, "open"), last, COUNTS))
