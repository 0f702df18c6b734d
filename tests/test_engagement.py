"""Course-engagement jobs: hand-worked cases and comparisons with SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import engagement as ops
from quarry.plans import engagement as plans
from tests.conftest import assert_same_rows, scale_dir

VIEWS = "user_id bigint, chapter_id bigint, viewed_at timestamp"
CHAPTERS = "chapter_id bigint, course_id bigint"
TITLES = "course_id bigint, title string"


def small_tables(spark):
    """Two learners; viewed courses of 4, 1 and 12 chapters. All rows are made up."""
    views = spark.createDataFrame(
        [(41, 501, None), (41, 502, None), (41, 503, None), (41, 610, None),
         (52, 501, None), (52, 501, None), (52, 700, None),
         (52, 5000, None),   # unknown chapter
         (52, None, None)],  # null chapter
        VIEWS)
    chapters = spark.createDataFrame(
        [(501, 21), (502, 21), (503, 21), (504, 21), (610, 22)] + [(c, 23) for c in range(700, 712)]
        + [(820, 24), (930, 25), (931, None)],  # 24: unviewed, 25: untitled+unviewed, 931 unassigned
        CHAPTERS)
    titles = spark.createDataFrame(
        [(21, "Baking bread"), (22, "Knots"), (23, None), (24, "Chess"), (29, "No chapters")], TITLES)
    return views, chapters, titles


def test_completion_small(spark):
    views, chapters, _ = small_tables(spark)
    got = sorted(tuple(r) for r in ops.course_completion(views, chapters).collect())
    assert got == sorted([
        (41, 21, 3, 4, 0.75), (52, 21, 1, 4, 0.25), (41, 22, 1, 1, 1.0), (52, 23, 1, 12, 1 / 12)])


def test_ranking_small_in_order(spark):
    views, chapters, titles = small_tables(spark)
    got = [tuple(r) for r in ops.course_ranking(views, chapters, titles).collect()]
    assert got == [(22, "Knots", 10), (21, "Baking bread", 4), (23, None, 0)]


def test_ranking_ignores_repeated_rows(spark):
    views, chapters, titles = small_tables(spark)
    doubled = views.unionAll(views).unionAll(views.where(F.col("user_id") == 52))
    a = ops.course_ranking(views, chapters, titles).collect()
    b = ops.course_ranking(doubled, chapters, titles).collect()
    assert a == b


@pytest.mark.parametrize("viewed,total,score", [
    (9, 10, 4),     # exactly 0.9 is not above 0.9
    (10, 10, 10),
    (1, 2, 2),      # exactly 0.5
    (1, 4, 0),      # exactly 0.25
    (2, 7, 2),
])
def test_tier_boundaries(spark, viewed, total, score):
    chapters = spark.createDataFrame([(c, 1) for c in range(total)], CHAPTERS)
    views = spark.createDataFrame([(1, c, None) for c in range(viewed)], VIEWS)
    titles = spark.createDataFrame([(1, "t")], TITLES)
    assert ops.course_ranking(views, chapters, titles).collect()[0]["score"] == score


def test_chapter_counts_and_sums_small(spark):
    _, chapters, _ = small_tables(spark)
    counts = dict(tuple(r) for r in ops.chapter_counts(chapters).collect())
    sums = dict(tuple(r) for r in ops.chapter_id_sums(chapters).collect())
    assert counts == {21: 4, 22: 1, 23: 12, 24: 1, 25: 1}
    assert sums[21] == 2010 and sums[22] == 610 and sums[23] == 8466


def test_learner_counts_keep_idle_learners(spark):
    views = spark.createDataFrame([(1, 10, None), (1, None, None), (2, 3, None), (7, 1, None)],
                                  VIEWS)
    learners = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "user_id bigint, name string")
    got = sorted(tuple(r) for r in ops.learner_view_counts(views, learners).collect())
    assert got == [(1, "a", 2), (2, "b", 1), (3, "c", 0)]


def test_empty_views_give_empty_ranking(spark):
    _, chapters, titles = small_tables(spark)
    views = spark.createDataFrame([], VIEWS)
    assert ops.course_ranking(views, chapters, titles).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (plans.course_ranking, plans.COURSE_RANKING_SQL, True),
    (plans.course_top_ten, plans.COURSE_TOP_TEN_SQL, True),
    (plans.course_completion, plans.COURSE_COMPLETION_SQL, False),
    (plans.course_chapter_counts, plans.COURSE_CHAPTER_COUNTS_SQL, False),
    (plans.course_chapter_id_sums, plans.COURSE_CHAPTER_ID_SUMS_SQL, False),
    (plans.course_views_dedup, plans.COURSE_VIEWS_DEDUP_SQL, False),
    (plans.course_view_courses, plans.COURSE_VIEW_COURSES_SQL, False),
    (plans.learner_view_counts, plans.LEARNER_VIEW_COUNTS_SQL, False),
    (plans.course_engagement_by_country, plans.COURSE_ENGAGEMENT_BY_COUNTRY_SQL, False),
    (plans.course_chapters_viewed, plans.COURSE_CHAPTERS_VIEWED_SQL, False),
    (plans.course_weekly_new_viewers, plans.COURSE_WEEKLY_NEW_VIEWERS_SQL, False),
    (plans.course_dropoff_chapters, plans.COURSE_DROPOFF_CHAPTERS_SQL, False),
    (plans.learner_cohort_activity, plans.LEARNER_COHORT_ACTIVITY_SQL, False),
    (plans.course_rewatch_chapters, plans.COURSE_REWATCH_CHAPTERS_SQL, False),
])
def test_matches_sql(spark, duck_views, scale, job, sql, ordered):
    base = scale_dir(scale)
    assert_same_rows(job(spark, base), duck_views(base).execute(sql).fetchall(), ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_viewers_within_five_percent(spark, duck_views, scale):
    base = scale_dir(scale)
    exact = dict(duck_views(base).execute(plans.COURSE_DISTINCT_VIEWERS_EXACT_SQL).fetchall())
    got = dict(tuple(r) for r in plans.course_distinct_viewers_approx(spark, base).collect())
    assert set(got) == set(exact)
    for course, n in exact.items():
        assert abs(got[course] - n) <= max(0.05 * n, 0), (course, got[course], n)
        assert got[course] >= 1


def test_country_scores_add_up_to_ranking(spark):
    base = scale_dir("sf0.01")
    by_country = plans.course_engagement_by_country(spark, base)
    totals = {r.course_id: r.s for r in by_country.groupBy("course_id").agg(
        F.sum("score").alias("s")).collect()}
    ranking = {r.course_id: r.score for r in ops.course_scores(
        plans.course_completion(spark, base)).collect()}
    assert totals == ranking


def test_chapter_lists_match_completion_counts(spark):
    views, chapters, _ = small_tables(spark)
    lists = {(r.user_id, r.course_id): r.chapters
             for r in ops.chapters_viewed(views, chapters).collect()}
    assert lists == {(41, 21): [501, 502, 503], (52, 21): [501], (41, 22): [610], (52, 23): [700]}


def test_weekly_new_viewers_ignore_session_time_zone(spark):
    import datetime as dt
    views = spark.createDataFrame(
        [(1, 501, dt.datetime(2016, 1, 4, 0, 30)),    # Monday 00:30 UTC
         (1, 502, dt.datetime(2016, 1, 20)),          # later view, same course
         (2, 501, dt.datetime(2016, 1, 3, 23, 30)),   # Sunday 23:30 UTC
         (3, 610, None)],
        VIEWS)
    chapters = spark.createDataFrame([(501, 1), (502, 1), (610, 2)], CHAPTERS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(tuple(r) for r in ops.weekly_new_viewers(views, chapters).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    plain = sorted(tuple(r) for r in ops.weekly_new_viewers(views, chapters).collect())
    assert plain == shifted == [(1, dt.date(2015, 12, 28), 1), (1, dt.date(2016, 1, 4), 1)]


def test_dropoff_small(spark):
    views, chapters, _ = small_tables(spark)
    # A view without a user counts for nobody, so chapter 504 stays unviewed.
    views = views.unionByName(spark.createDataFrame([(None, 504, None)], VIEWS))
    got = sorted(tuple(r) for r in ops.dropoff_chapters(views, chapters).collect())
    want = [(21, 1, 501, 2, 2, 1.0), (21, 2, 502, 1, 2, 0.5), (21, 3, 503, 1, 2, 0.5), (21, 4, 504, 0, 2, 0.0),
            (22, 1, 610, 1, 1, 1.0), (23, 1, 700, 1, 1, 1.0)]
    want += [(23, c - 699, c, 0, 1, 0.0) for c in range(701, 712)]
    assert got == sorted(want)


def test_dropoff_learners_match_completion_rows(spark):
    base = scale_dir("odd")
    drop = plans.course_dropoff_chapters(spark, base)
    learners = {r.course_id: r.learners for r in drop.select("course_id", "learners").distinct().collect()}
    completion = plans.course_completion(spark, base).where(F.col("user_id").isNotNull())
    counted = {r.course_id: r["count"] for r in completion.groupBy("course_id").count().collect()}
    assert learners == counted
    assert drop.where((F.col("share") < 0) | (F.col("share") > 1)).count() == 0


def test_cohort_activity_small(spark):
    import datetime as dt
    # Made-up learners and views around a month boundary.
    learners = spark.createDataFrame(
        [(1, "A", "de", dt.datetime(2016, 1, 31, 23, 30)),
         (2, "B", "fr", dt.datetime(2016, 2, 1)),
         (3, "C", None, dt.datetime(2016, 1, 5)),    # never viewed
         (4, "D", "us", None)],                      # no sign-up time
        "user_id bigint, name string, country string, signed_up_at timestamp")
    views = spark.createDataFrame(
        [(1, 501, dt.datetime(2016, 1, 31, 23, 50)), (1, 502, dt.datetime(2016, 2, 1, 0, 10)),
         (1, 503, dt.datetime(2016, 2, 15)), (1, 501, dt.datetime(2015, 12, 20)),
         (1, 501, None), (2, 610, dt.datetime(2016, 3, 1)),
         (9, 501, dt.datetime(2016, 1, 10)),           # no learner row
         (4, 501, dt.datetime(2016, 1, 10))],
        VIEWS)
    jan, feb = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
    want = [(jan, -1, 1, 2, 0.5), (jan, 0, 1, 2, 0.5), (jan, 1, 1, 2, 0.5), (feb, 1, 1, 1, 1.0)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(tuple(r) for r in ops.cohort_activity(views, learners).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in ops.cohort_activity(views, learners).collect()) == want
    assert shifted == want


def test_rewatch_small(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 2)
    views = spark.createDataFrame(
        [(1, 501, t1), (1, 501, t1),            # a resend: one view
         (1, 501, t2), (1, 501, None), (1, 501, None),
         (2, 501, t1), (2, 502, t2),
         (None, 502, t1),                      # no user
         (3, 931, t1), (3, 5000, t1)],        # unassigned and unknown chapters
        VIEWS)
    chapters = spark.createDataFrame([(501, 1), (502, 1), (503, 1), (931, None)], CHAPTERS)
    got = sorted(tuple(r) for r in ops.rewatch_chapters(views, chapters).collect())
    assert got == [(1, 501, 2, 4, 2), (1, 502, 1, 1, 0)]
