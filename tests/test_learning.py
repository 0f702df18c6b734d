"""Recommendations, transitions, sessions, finish times and the warehouse: hand-worked rows and comparisons with SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarry.operators import joins, recommendations, view_warehouse, viewing_paths
from quarry.operators.stats import exact_median
from quarry.plans import learning
from tests.conftest import assert_same_rows, scale_dir

VIEWS = "user_id bigint, chapter_id bigint, viewed_at timestamp"
CHAPTERS = "chapter_id bigint, course_id bigint"
START = datetime(2016, 3, 1)


def at(hours):
    return None if hours is None else START + timedelta(hours=hours)


def views(spark, rows):
    return spark.createDataFrame([(u, c, at(h)) for u, c, h in rows], VIEWS).repartition(4)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (learning.course_recommendations, learning.COURSE_RECOMMENDATIONS_SQL),
    (learning.course_chapter_transitions, learning.COURSE_CHAPTER_TRANSITIONS_SQL),
    (learning.course_finish_times, learning.COURSE_FINISH_TIMES_SQL),
    (learning.learner_study_sessions, learning.LEARNER_STUDY_SESSIONS_SQL),
    (learning.course_views_warehouse, learning.COURSE_VIEWS_WAREHOUSE_SQL),
])
def test_same_rows_as_sql(spark, duck_views, job, sql, scale):
    base = scale_dir(scale)
    assert_same_rows(job(spark, base), duck_views(base).execute(sql).fetchall())


def test_recommendations_by_hand(spark):
    # Courses 1, 2 and 3 have one chapter each: 10, 20, 30. Course 4 is viewed by nobody else.
    chapters = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 4), (50, None)], CHAPTERS)
    log = [(1, 10, None), (1, 20, 0), (2, 10, 0), (2, 10, 5), (2, 20, 1), (3, 10, 0), (3, 30, 0), (4, 40, 0), (5, 50, 0), (5, 99, 0)]
    # Links: 1-2 two of three, 1-3 one of three, 2-3 none of three.
    assert rows_of(recommendations.recommend_courses(views(spark, log), chapters)) == [
        (1, 1, 3, 1 / 3), (2, 1, 3, 1 / 3), (3, 1, 2, 2 / 3)]
    assert rows_of(recommendations.recommend_courses(views(spark, log + [(6, 10, 0)]), chapters, top=1)) == [
        (1, 1, 3, 1 / 4), (2, 1, 3, 1 / 4), (3, 1, 2, 2 / 4), (6, 1, 2, 2 / 4)]


def test_transitions_cross_slices(spark):
    month = 24 * viewing_paths.SLICE_DAYS
    chapters = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (20, 2)], CHAPTERS)
    log = [(1, 10, 0), (1, 10, 0), (1, 20, 1), (1, 11, 2), (1, 11, 5 * month), (1, 12, 5 * month), (1, 10, 9 * month),
           (2, 11, 1), (2, 10, 0), (2, 11, None), (3, 10, 0)]
    assert rows_of(viewing_paths.chapter_transitions(views(spark, log), chapters)) == [
        (1, 10, 11, 2), (1, 11, 11, 1), (1, 11, 12, 1), (1, 12, 10, 1)]


def test_sessions_cross_slices(spark):
    # User 1 views every 12 hours for 60 days, then once more a second too late.
    steady = [(1, k % 5, 12 * k) for k in range(121)]
    log = steady + steady[:3] + [(1, None, 12 * 121 + 1 / 3600), (2, 7, None), (3, None, 1)]
    assert rows_of(viewing_paths.study_sessions(views(spark, log))) == sorted([
        (1, at(0), at(1440), 121, 5), (1, at(12 * 121 + 1 / 3600), at(12 * 121 + 1 / 3600), 1, 0), (3, at(1), at(1), 1, 0)], key=str)


def test_finish_times_by_hand(spark):
    # Course 1 has ten chapters, so nine (exactly 0.9) are not enough; course 2 has one.
    chapters = spark.createDataFrame([(k, 1) for k in range(10)] + [(20, 2), (30, 3)], CHAPTERS)
    log = ([(1, k, 24 * k) for k in range(10)] + [(1, 0, 999)] + [(2, k, k) for k in range(9)] + [(3, k, 12 * k) for k in range(10)]
           + [(1, 20, 4), (2, 20, None)])
    assert rows_of(viewing_paths.finish_times(views(spark, log), chapters)) == [(1, 3, 2, (9 + 4.5) / 2), (2, 1, 1, 0.0)]


def test_exact_median_of_many_equal_and_spread_values(spark):
    values = {"even": [5, 1, 9, 3], "odd": [-7, -7, 100], "equal": [4] * 50, "split": [0, 10_000], None: [1], "none": [None]}
    table = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v bigint")
    for bucket in (1, 7, 10 ** 9):
        assert rows_of(exact_median(table, "k", "v", bucket)) == [
            ("equal", 4.0), ("even", 4.0), ("odd", -7.0), ("split", 5000.0), (None, 1.0)]


def test_repeated_loads_leave_the_same_tables(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    chapters = spark.createDataFrame([(10, 1), (11, None)], CHAPTERS)
    log = views(spark, [(1, 10, 0), (1, 10, 0), (1, 10, None), (1, 11, None), (2, 99, 3), (2, None, None)])
    assert view_warehouse.current_views(spark, folder).collect() == []
    trusted = [(1, 10, at(0), 1, 2, None)]
    rejected = [(1, 10, None, 1, 1, "no time"), (1, 11, None, None, 1, "no course"),
                (2, 99, at(3), None, 1, "unknown chapter"), (2, None, None, None, 1, "no chapter")]
    for _ in range(2):
        view_warehouse.load_views(log, chapters, folder)
        assert rows_of(view_warehouse.current_views(spark, folder, view_warehouse.TRUSTED)) == trusted
        assert rows_of(view_warehouse.current_views(spark, folder, view_warehouse.REJECTED)) == sorted(rejected, key=str)
    assert [(r.log_rows, r.trusted, r.rejected) for r in view_warehouse.finished_loads(spark, folder).collect()] == [(6, 1, 4)] * 2
    view_warehouse.load_views(log.where(F.lit(False)), chapters, folder)
    assert view_warehouse.current_views(spark, folder).collect() == []


def test_an_unfinished_load_is_not_seen(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "warehouse")
    chapters = spark.createDataFrame([(10, 1)], CHAPTERS)
    view_warehouse.load_views(views(spark, [(1, 10, 0)]), chapters, folder)
    monkeypatch.setattr(view_warehouse, "_tables", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        view_warehouse.load_views(views(spark, [(2, 10, 0)]), chapters, folder)
    monkeypatch.undo()
    assert [r.user_id for r in view_warehouse.current_views(spark, folder).collect()] == [1]


@pytest.mark.parametrize("job", [view_warehouse.check_views, viewing_paths.chapter_transitions])
def test_a_longer_log_gives_more_tasks_not_larger_ones(spark, monkeypatch, job):
    monkeypatch.setattr(joins.in_bounded_tasks, "__defaults__", (1000,))
    log = spark.range(20_000).selectExpr("id % 100 AS user_id", "id % 7 AS chapter_id", "timestamp_seconds(id) AS viewed_at")
    chapters = spark.createDataFrame([(k, k % 2) for k in range(7)], CHAPTERS)
    assert ", 20), REPARTITION_BY_NUM" in job(log, chapters)._jdf.queryExecution().toString()


def test_a_longer_log_gives_more_session_tasks(spark, monkeypatch):
    monkeypatch.setattr(viewing_paths, "SORTED_ROWS", 1000)
    log = spark.range(20_000).selectExpr("id % 100 AS user_id", "id % 7 AS chapter_id", "timestamp_seconds(id) AS viewed_at")
    plan = viewing_paths.study_sessions(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 20), REPARTITION_BY_NUM") >= 2


def test_finish_times_go_through_the_log_once(spark):
    """Made-up rows, some repeated and some without a user, chapter or time; a repeated catalogue row makes its course larger."""
    chapters = spark.createDataFrame([(10, 1), (10, 1), (20, 2), (20, 3), (30, None)], CHAPTERS)
    log = [(1, 10, 0), (1, 10, 0), (1, 20, 5), (1, 20, 2), (2, 20, 1), (None, 20, 1), (2, None, 1), (2, 20, None), (3, 30, 1)]
    found = viewing_paths.finish_times(views(spark, log), chapters)
    assert rows_of(found) == [(1, 1, 0, None), (2, 2, 2, 0.0), (3, 2, 2, 0.0)]
    assert "user_id" not in found._jdf.queryExecution().toString()
