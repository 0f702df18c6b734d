"""Course-engagement jobs over ``course_views``, ``course_chapters``,
``course_titles`` and ``learners``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import engagement as ops
from quarry.sources import read_table


def _views(spark, base_dir):
    return read_table(spark, base_dir, "course_views")


def _chapters(spark, base_dir):
    return read_table(spark, base_dir, "course_chapters")


def _titles(spark, base_dir):
    return read_table(spark, base_dir, "course_titles")


def course_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses ranked by the summed engagement scores of their viewers."""
    return ops.course_ranking(_views(spark, base_dir), _chapters(spark, base_dir),
                              _titles(spark, base_dir))


def course_top_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best courses of the ranking (a top-k, planned without a full sort)."""
    return course_ranking(spark, base_dir).limit(10)


def course_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each course's chapters that each learner has viewed."""
    return ops.course_completion(_views(spark, base_dir), _chapters(spark, base_dir))


def course_chapter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of chapters in each course."""
    return ops.chapter_counts(_chapters(spark, base_dir))


def course_chapter_id_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the distinct chapter ids of each course."""
    return ops.chapter_id_sums(_chapters(spark, base_dir))


def course_views_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The view log without whole-row duplicates."""
    return _views(spark, base_dir).select("user_id", "chapter_id", "viewed_at").distinct()


def course_view_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every view of an assigned chapter with its course."""
    return ops.views_with_course(_views(spark, base_dir), _chapters(spark, base_dir))


def learner_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per learner, zero for learners who never viewed."""
    return ops.learner_view_counts(_views(spark, base_dir),
                                   read_table(spark, base_dir, "learners"))


def course_distinct_viewers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct learners per course."""
    return ops.distinct_viewers_approx(_views(spark, base_dir), _chapters(spark, base_dir))


def course_engagement_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course engagement split by learner country."""
    return ops.engagement_by_country(_views(spark, base_dir), _chapters(spark, base_dir),
                                     read_table(spark, base_dir, "learners"))


def course_chapters_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chapters each learner has viewed in each course."""
    return ops.chapters_viewed(_views(spark, base_dir), _chapters(spark, base_dir))


def course_weekly_new_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners whose first timed view of a course falls in each week."""
    return ops.weekly_new_viewers(_views(spark, base_dir), _chapters(spark, base_dir))


def course_dropoff_chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course and chapter position, the share of its learners who viewed it."""
    return ops.dropoff_chapters(_views(spark, base_dir), _chapters(spark, base_dir))


def learner_cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active learners of each sign-up month cohort in each month since sign-up."""
    return ops.cohort_activity(_views(spark, base_dir), read_table(spark, base_dir, "learners"))


def course_rewatch_chapters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners, views and rewatches of each assigned chapter."""
    return ops.rewatch_chapters(_views(spark, base_dir), _chapters(spark, base_dir))


COUNTED_VIEWS_SQL = """
WITH chap AS (
  SELECT c.chapter_id, c.course_id, s.total
  FROM course_chapters c
  JOIN (SELECT course_id, COUNT(*) AS total FROM course_chapters
        WHERE course_id IS NOT NULL GROUP BY course_id) s USING (course_id)
),
pairs AS (
  SELECT DISTINCT v.user_id, v.chapter_id FROM course_views v WHERE v.chapter_id IS NOT NULL
)
SELECT p.user_id, chap.course_id, CAST(COUNT(*) AS BIGINT) AS viewed,
       CAST(chap.total AS BIGINT) AS total,
       CAST(COUNT(*) AS DOUBLE) / CAST(chap.total AS DOUBLE) AS ratio
FROM pairs p JOIN chap ON p.chapter_id = chap.chapter_id
GROUP BY p.user_id, chap.course_id, chap.total
"""

COURSE_COMPLETION_SQL = COUNTED_VIEWS_SQL

COURSE_RANKING_SQL = f"""
WITH completion AS ({COUNTED_VIEWS_SQL}),
scores AS (
  SELECT course_id,
         CAST(SUM(CASE WHEN ratio > 0.9 THEN 10 WHEN ratio > 0.5 THEN 4
                       WHEN ratio > 0.25 THEN 2 ELSE 0 END) AS BIGINT) AS score
  FROM completion GROUP BY course_id
)
SELECT s.course_id, t.title, s.score
FROM scores s JOIN course_titles t ON s.course_id = t.course_id
ORDER BY s.score DESC, s.course_id ASC
"""

COURSE_TOP_TEN_SQL = COURSE_RANKING_SQL + "LIMIT 10\n"

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, CAST(COUNT(*) AS BIGINT) AS chapters
FROM course_chapters WHERE course_id IS NOT NULL GROUP BY course_id
"""

COURSE_CHAPTER_ID_SUMS_SQL = """
SELECT course_id, CAST(SUM(DISTINCT chapter_id) AS BIGINT) AS chapter_id_sum
FROM course_chapters WHERE course_id IS NOT NULL GROUP BY course_id
"""

COURSE_VIEWS_DEDUP_SQL = """
SELECT DISTINCT user_id, chapter_id, viewed_at FROM course_views
"""

COURSE_VIEW_COURSES_SQL = """
SELECT v.user_id, v.chapter_id, v.viewed_at, c.course_id
FROM course_views v JOIN course_chapters c ON v.chapter_id = c.chapter_id
WHERE c.course_id IS NOT NULL
"""

LEARNER_VIEW_COUNTS_SQL = """
SELECT l.user_id, l.name, CAST(COALESCE(v.views, 0) AS BIGINT) AS views
FROM learners l
LEFT JOIN (SELECT user_id, COUNT(*) AS views FROM course_views GROUP BY user_id) v
  ON l.user_id = v.user_id
"""

# Exact distinct viewers per course; the approximate job must lie within 5% of it.
COURSE_DISTINCT_VIEWERS_EXACT_SQL = """
SELECT c.course_id, CAST(COUNT(DISTINCT v.user_id) AS BIGINT) AS viewers
FROM course_views v JOIN course_chapters c ON v.chapter_id = c.chapter_id
WHERE c.course_id IS NOT NULL
GROUP BY c.course_id
"""

COURSE_ENGAGEMENT_BY_COUNTRY_SQL = f"""
WITH completion AS ({COUNTED_VIEWS_SQL})
SELECT c.course_id, upper(trim(l.country)) AS country, CAST(COUNT(*) AS BIGINT) AS learners,
       CAST(SUM(CASE WHEN c.ratio > 0.9 THEN 10 WHEN c.ratio > 0.5 THEN 4
                     WHEN c.ratio > 0.25 THEN 2 ELSE 0 END) AS BIGINT) AS score
FROM completion c LEFT JOIN learners l ON c.user_id = l.user_id
GROUP BY c.course_id, upper(trim(l.country))
"""

COURSE_CHAPTERS_VIEWED_SQL = """
SELECT v.user_id, c.course_id, list(DISTINCT v.chapter_id ORDER BY v.chapter_id) AS chapters
FROM course_views v JOIN course_chapters c ON v.chapter_id = c.chapter_id
WHERE c.course_id IS NOT NULL
GROUP BY v.user_id, c.course_id
"""

COURSE_WEEKLY_NEW_VIEWERS_SQL = """
SELECT course_id, CAST(date_trunc('week', first_view) AS DATE) AS week,
       CAST(COUNT(*) AS BIGINT) AS new_viewers
FROM (SELECT v.user_id, c.course_id, MIN(v.viewed_at) AS first_view
      FROM course_views v JOIN course_chapters c ON v.chapter_id = c.chapter_id
      WHERE c.course_id IS NOT NULL AND v.viewed_at IS NOT NULL
      GROUP BY v.user_id, c.course_id)
GROUP BY 1, 2
"""

COURSE_DROPOFF_CHAPTERS_SQL = """
WITH pos AS (
  SELECT chapter_id, course_id,
         CAST(ROW_NUMBER() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position
  FROM course_chapters WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL
),
seen AS (
  SELECT DISTINCT v.user_id, p.course_id, p.chapter_id
  FROM course_views v JOIN pos p ON v.chapter_id = p.chapter_id
  WHERE v.user_id IS NOT NULL
),
learners AS (SELECT course_id, COUNT(DISTINCT user_id) AS learners FROM seen GROUP BY course_id),
viewers AS (SELECT chapter_id, COUNT(*) AS viewers FROM seen GROUP BY chapter_id)
SELECT p.course_id, p.position, p.chapter_id, CAST(COALESCE(v.viewers, 0) AS BIGINT) AS viewers,
       CAST(l.learners AS BIGINT) AS learners,
       CAST(COALESCE(v.viewers, 0) AS DOUBLE) / CAST(l.learners AS DOUBLE) AS share
FROM pos p JOIN learners l ON p.course_id = l.course_id
LEFT JOIN viewers v ON p.chapter_id = v.chapter_id
"""

LEARNER_COHORT_ACTIVITY_SQL = """
WITH cohorts AS (
  SELECT user_id, CAST(date_trunc('month', MIN(signed_up_at)) AS DATE) AS cohort_month
  FROM learners WHERE user_id IS NOT NULL AND signed_up_at IS NOT NULL GROUP BY user_id
),
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', viewed_at) AS DATE) AS month
  FROM course_views WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
),
counts AS (
  SELECT c.cohort_month,
         CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month))
              AS INTEGER) AS months_since,
         CAST(COUNT(*) AS BIGINT) AS active_learners
  FROM active a JOIN cohorts c ON a.user_id = c.user_id
  GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS cohort_learners FROM cohorts GROUP BY 1)
SELECT n.cohort_month, n.months_since, n.active_learners, s.cohort_learners,
       CAST(n.active_learners AS DOUBLE) / CAST(s.cohort_learners AS DOUBLE) AS share
FROM counts n JOIN sizes s ON n.cohort_month = s.cohort_month
"""

COURSE_REWATCH_CHAPTERS_SQL = """
WITH events AS (
  SELECT DISTINCT user_id, chapter_id, viewed_at FROM course_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
),
per_chapter AS (
  SELECT chapter_id, COUNT(DISTINCT user_id) AS learners, COUNT(*) AS views
  FROM events GROUP BY chapter_id
)
SELECT c.course_id, p.chapter_id, CAST(p.learners AS BIGINT) AS learners,
       CAST(p.views AS BIGINT) AS views, CAST(p.views - p.learners AS BIGINT) AS rewatches
FROM per_chapter p JOIN course_chapters c ON p.chapter_id = c.chapter_id
WHERE c.course_id IS NOT NULL
"""
