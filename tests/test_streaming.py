"""Streaming jobs: results after each part of a stream equal the batch jobs
over everything delivered so far, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from quarry.operators import engagement, logs
from quarry.session import fresh_subdir
from quarry.streaming import course_ranking, log_counts
from tests.conftest import normalize_rows

VIEWS = "user_id bigint, chapter_id bigint, viewed_at timestamp"


def _ts(day):
    return dt.datetime(2016, 1, 1) + dt.timedelta(days=day)


def _catalogue(spark):
    chapters = spark.createDataFrame(
        [(c, 1) for c in range(1, 5)] + [(c, 2) for c in range(10, 12)]
        + [(20, 3), (30, None)], "chapter_id bigint, course_id bigint")
    titles = spark.createDataFrame([(1, "One"), (2, None), (3, "Three")],
                                   "course_id bigint, title string")
    return chapters, titles


# Three deliveries of view rows: the second resends rows of the first, a late
# row (days before its neighbours), an unknown chapter and a null chapter.
DELIVERIES = [
    [(1, 1, _ts(5)), (1, 2, _ts(6)), (2, 10, _ts(6)), (3, 20, _ts(7))],
    [(1, 1, _ts(5)), (1, 2, _ts(9)), (1, 3, _ts(1)), (2, 99, _ts(9)), (2, None, _ts(9)),
     (4, 1, _ts(10))],
    [(1, 4, _ts(12)), (2, 11, _ts(12)), (2, 10, _ts(13)), (4, 30, _ts(13))],
]


def _deliver(spark, rows, inbox, i):
    (spark.createDataFrame(rows, VIEWS).coalesce(1).write.mode("overwrite")
     .parquet(os.path.join(inbox, f"batch-{i}")))


def test_course_ranking_stream_matches_batch_after_each_restart(spark):
    chapters, titles = _catalogue(spark)
    work = fresh_subdir(spark, "stream-test")
    inbox, output, ckpt = (os.path.join(work, p) for p in ("inbox", "output", "ckpt"))
    seen = []
    for i, rows in enumerate(DELIVERIES):
        _deliver(spark, rows, inbox, i)
        seen += rows
        q = course_ranking.start_course_ranking_stream(
            spark, inbox + "/*", chapters, titles, output, ckpt)
        q.awaitTermination()
        got = [tuple(r) for r in course_ranking.current_ranking(spark, output).collect()]
        views = spark.createDataFrame(seen, VIEWS)
        want = [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]
        assert got == want, i


def test_course_ranking_stream_restart_without_new_files_changes_nothing(spark):
    chapters, titles = _catalogue(spark)
    work = fresh_subdir(spark, "stream-test")
    inbox, output, ckpt = (os.path.join(work, p) for p in ("inbox", "output", "ckpt"))
    _deliver(spark, DELIVERIES[0] + DELIVERIES[1], inbox, 0)
    for _ in range(2):
        q = course_ranking.start_course_ranking_stream(spark, inbox + "/*", chapters, titles,
                                                       output, ckpt)
        q.awaitTermination()
    got = [tuple(r) for r in course_ranking.current_ranking(spark, output).collect()]
    views = spark.createDataFrame(DELIVERIES[0] + DELIVERIES[1], VIEWS)
    assert got == [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]


def test_course_ranking_stream_calls_no_function_per_learner(spark):
    """A Python call for every learner and course took most of the time of a large stream."""
    chapters, _ = _catalogue(spark)
    inbox = fresh_subdir(spark, "stream-test")
    _deliver(spark, DELIVERIES[0], inbox, 0)
    views = spark.readStream.schema(VIEWS).parquet(inbox + "/*")
    plan = course_ranking.score_deltas(views, chapters)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_course_ranking_stream_survives_a_first_delivery_without_counted_views(spark):
    chapters, titles = _catalogue(spark)
    work = fresh_subdir(spark, "stream-test")
    inbox, output, ckpt = (os.path.join(work, p) for p in ("inbox", "output", "ckpt"))
    for i, rows in enumerate([[(2, 99, _ts(9)), (2, None, _ts(9))], DELIVERIES[0]]):
        _deliver(spark, rows, inbox, i)
        q = course_ranking.start_course_ranking_stream(spark, inbox + "/*", chapters, titles, output, ckpt)
        q.awaitTermination()
    got = [tuple(r) for r in course_ranking.current_ranking(spark, output).collect()]
    views = spark.createDataFrame(DELIVERIES[0], VIEWS)
    assert got == [tuple(r) for r in engagement.course_ranking(views, chapters, titles).collect()]


def test_log_counts_stream_matches_batch(spark):
    parts = [
        [("WARN", "2016-3-7 4:05:09"), ("INFO", "2016-3-8 4:05:09"), ("INFO", None)],
        [("WARN", "2015-3-1 0:00:00"), ("WARN", "bad"), ("warn", "2016-12-1 1:00:00"),
         ("INFO", "2016-3-8 4:05:09")],
    ]
    work = fresh_subdir(spark, "stream-test")
    inbox, counts, ckpt = (os.path.join(work, p) for p in ("inbox", "counts", "ckpt"))
    seen = []
    for i, rows in enumerate(parts):
        (spark.createDataFrame(rows, "level string, datetime string").coalesce(1)
         .write.parquet(os.path.join(inbox, f"part-{i}")))
        seen += rows
        log_counts.start_log_counts_stream(spark, inbox + "/*", counts, ckpt).awaitTermination()
        got = normalize_rows([tuple(r) for r in log_counts.current_counts(spark, counts).collect()])
        batch = logs.monthly_counts(spark.createDataFrame(seen, "level string, datetime string"))
        assert got == normalize_rows([tuple(r) for r in batch.collect()]), i
