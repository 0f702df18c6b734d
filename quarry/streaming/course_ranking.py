"""The course ranking kept current while view files keep arriving.

Views of assigned chapters first pass a streaming de-duplication on
(user, chapter): rows are spread by that pair, so a heavy user's views land
on many tasks, and each pair goes on exactly once however often it is resent
or rewatched, and however late. Each
(user, course) pair then keeps, as state, the micro-batch in which each of its
chapters was first seen. Its chapters before and after a micro-batch give the
change of its tier score, which is all that leaves the state.
Both states are kept in RocksDB, on disk, so they may outgrow the executors' memory.
Per-course totals are folded into a snapshot per batch, so keeping the
ranking current costs a catalogue-sized write per batch, not a pass over
all views.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.scoring import ratio, tier_score
from quarry.operators.engagement import chapter_catalogue
from quarry.operators.joins import bounded_broadcast
from quarry.streaming.snapshots import (
    latest_batch,
    read_snapshot,
    start_with_state_partitions,
    write_snapshot,
)

VIEW_SCHEMA = "user_id bigint, chapter_id bigint, viewed_at timestamp"


def score_deltas(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Streaming per-course score changes from a stream of view rows."""
    catalogue = bounded_broadcast(chapter_catalogue(chapters), bound_by=chapters)
    # The time is that of the micro-batch, the same for all of its rows.
    first_views = (views.select("user_id", "chapter_id", F.current_timestamp().alias("at"))
                   .where(F.col("chapter_id").isNotNull())
                   .join(catalogue, "chapter_id")
                   .dropDuplicates(["user_id", "chapter_id"]))
    seen = first_views.groupBy("user_id", "course_id").agg(
        F.max("total").alias("total"), F.collect_list("at").alias("seen"))
    after = F.size("seen")
    before = F.size(F.filter("seen", lambda at: at != F.current_timestamp()))
    score = lambda viewed: tier_score(ratio(viewed, F.col("total")))
    return seen.select("course_id", (score(after) - score(before)).alias("delta"),
                       (before == 0).cast("bigint").alias("pairs"))


def _ranking(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    return (scores.where(F.col("pairs") > 0).join(lookup, "course_id")
            .select("course_id", "title", F.col("score").cast("bigint").alias("score")))


def _fold_batch(output: str, titles: DataFrame):
    scores_path, ranking_path = os.path.join(output, "scores"), os.path.join(output, "ranking")
    lookup = bounded_broadcast(titles.select("course_id", "title"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = batch.groupBy("course_id").agg(F.sum("delta").alias("d"),
                                                F.sum("pairs").alias("p"))
        prev_id = latest_batch(spark, scores_path, before=batch_id)
        if prev_id is None:
            merged = deltas.select("course_id", F.col("d").alias("score"),
                                   F.col("p").alias("pairs"))
        else:
            prev = read_snapshot(spark, scores_path, prev_id)
            merged = prev.join(deltas, "course_id", "full").select(
                "course_id",
                (F.coalesce("score", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("score"),
                (F.coalesce("pairs", F.lit(0)) + F.coalesce("p", F.lit(0))).alias("pairs"))
        write_snapshot(merged.coalesce(1), scores_path, batch_id)
        current = read_snapshot(spark, scores_path, batch_id, merged.schema)
        write_snapshot(_ranking(current, lookup).coalesce(1), ranking_path, batch_id)
    return fold


def start_course_ranking_stream(spark: SparkSession, views_folder: str, chapters: DataFrame,
                                titles: DataFrame, output: str, checkpoint: str,
                                file_format: str = "parquet",
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Start ranking views from files arriving in ``views_folder``.

    Each micro-batch writes, under ``output``, a snapshot of the per-course
    scores (``scores``, the running totals) and of the ranking itself
    (``ranking``: ``course_id, title, score``); progress and state go to
    ``checkpoint``. With ``available_now`` the query processes the files
    present and stops; otherwise it keeps running. Restarting with the
    same checkpoint resumes where it stopped. ``state_partitions`` sets how
    many partitions the state is split into on the first start (size it to
    the state: distinct (user, chapter) pairs).
    """
    reader = spark.readStream.schema(VIEW_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deltas = score_deltas(reader.load(views_folder), chapters)
    writer = (deltas.writeStream.outputMode("update").foreachBatch(_fold_batch(output, titles))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state_partitions(spark, writer, state_partitions, on_disk=True)


def current_ranking(spark: SparkSession, output: str) -> DataFrame:
    """The newest ranking snapshot: ``course_id, title, score``, score
    descending then course id; courses with a counted view and a title."""
    ranking_path = os.path.join(output, "ranking")
    batch = latest_batch(spark, ranking_path)
    if batch is None:
        return spark.createDataFrame([], "course_id bigint, title string, score bigint")
    return (read_snapshot(spark, ranking_path, batch)
            .orderBy(F.col("score").desc(), F.col("course_id").asc()))
