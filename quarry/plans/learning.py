"""Jobs on what learners do next: recommendations, steps between chapters, study sessions, finish times,
and the view warehouse. They read ``course_views`` and ``course_chapters``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import recommendations, view_warehouse, viewing_paths
from quarry.session import fresh_subdir
from quarry.sources import read_table


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "course_views"), read_table(spark, base_dir, "course_chapters")


def course_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five courses for each learner, by the viewers they share with those already viewed."""
    return recommendations.recommend_courses(*_tables(spark, base_dir))


def course_chapter_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners who went from one chapter of a course directly to another."""
    return viewing_paths.chapter_transitions(*_tables(spark, base_dir))


def course_finish_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learners and finishers of each course, and the median days to finish."""
    return viewing_paths.finish_times(*_tables(spark, base_dir))


def learner_study_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each learner's study sessions, with at most 12 hours between views."""
    return viewing_paths.study_sessions(_tables(spark, base_dir)[0])


def course_views_warehouse(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the view log into the warehouse folder and return both of its tables.

    Without a folder the load goes to a new one below the session's shared folder.
    """
    warehouse = warehouse or fresh_subdir(spark, "view-warehouse")
    view_warehouse.load_views(*_tables(spark, base_dir), warehouse)
    return view_warehouse.current_views(spark, warehouse)


COURSE_RECOMMENDATIONS_SQL = """
WITH seen AS (
  SELECT DISTINCT v.user_id, c.course_id FROM course_views v JOIN course_chapters c USING (chapter_id) WHERE c.course_id IS NOT NULL
), viewers AS (
  SELECT course_id, COUNT(*) AS n FROM seen GROUP BY course_id
), links AS (
  SELECT a.course_id AS viewed, b.course_id, CAST(COUNT(*) AS DOUBLE) / (ANY_VALUE(x.n) + ANY_VALUE(y.n) - COUNT(*)) AS link
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.course_id <> b.course_id
  JOIN viewers x ON x.course_id = a.course_id JOIN viewers y ON y.course_id = b.course_id
  GROUP BY a.course_id, b.course_id
), scores AS (
  SELECT s.user_id, l.course_id, MAX(l.link) AS score
  FROM seen s JOIN links l ON l.viewed = s.course_id ANTI JOIN seen o ON o.user_id = s.user_id AND o.course_id = l.course_id
  GROUP BY s.user_id, l.course_id
)
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, course_id) AS INTEGER) AS rank, course_id, score
FROM scores QUALIFY rank <= 5
"""

TIMED_VIEWS_SQL = """
WITH timed AS (
  SELECT DISTINCT v.user_id, c.course_id, v.chapter_id, v.viewed_at
  FROM course_views v JOIN course_chapters c USING (chapter_id) WHERE c.course_id IS NOT NULL AND v.viewed_at IS NOT NULL
)"""

COURSE_CHAPTER_TRANSITIONS_SQL = TIMED_VIEWS_SQL + """, steps AS (
  SELECT user_id, course_id, chapter_id AS from_chapter_id,
         LEAD(chapter_id) OVER (PARTITION BY user_id, course_id ORDER BY viewed_at, chapter_id) AS to_chapter_id
  FROM timed
)
SELECT course_id, from_chapter_id, to_chapter_id, COUNT(DISTINCT user_id) AS learners
FROM steps WHERE to_chapter_id IS NOT NULL GROUP BY ALL
"""

COURSE_FINISH_TIMES_SQL = TIMED_VIEWS_SQL + """, sizes AS (
  SELECT course_id, COUNT(*) AS total FROM course_chapters WHERE course_id IS NOT NULL GROUP BY course_id
), firsts AS (
  SELECT user_id, course_id, chapter_id, MIN(viewed_at) AS viewed_at FROM timed GROUP BY ALL
), progress AS (
  SELECT *, COUNT(*) OVER (PARTITION BY user_id, course_id ORDER BY viewed_at) AS viewed, MIN(viewed_at) OVER (PARTITION BY user_id, course_id) AS began
  FROM firsts
), learners AS (
  SELECT user_id, course_id, MIN(began) AS began, MIN(CASE WHEN viewed / total > 0.9 THEN viewed_at END) AS finished
  FROM progress JOIN sizes USING (course_id) GROUP BY ALL
)
SELECT course_id, COUNT(*) AS learners, COUNT(finished) AS finishers,
       MEDIAN((EPOCH_US(finished) - EPOCH_US(began)) / 86400000000.0) AS median_days
FROM learners GROUP BY course_id
"""

LEARNER_STUDY_SESSIONS_SQL = """
WITH timed AS (
  SELECT DISTINCT user_id, chapter_id, viewed_at FROM course_views WHERE viewed_at IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN viewed_at <= LAG(viewed_at) OVER w + INTERVAL 12 HOUR THEN 0 ELSE 1 END AS start
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at, chapter_id)
), numbered AS (
  SELECT *, SUM(start) OVER (PARTITION BY user_id ORDER BY viewed_at, chapter_id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, MIN(viewed_at) AS started_at, MAX(viewed_at) AS ended_at, COUNT(*) AS views, COUNT(DISTINCT chapter_id) AS chapters
FROM numbered GROUP BY user_id, session
"""

COURSE_VIEWS_WAREHOUSE_SQL = """
SELECT v.user_id, v.chapter_id, v.viewed_at, ANY_VALUE(c.course_id) AS course_id, COUNT(*) AS copies,
       CASE WHEN v.chapter_id IS NULL THEN 'no chapter' WHEN ANY_VALUE(c.chapter_id) IS NULL THEN 'unknown chapter'
            WHEN ANY_VALUE(c.course_id) IS NULL THEN 'no course' WHEN v.viewed_at IS NULL THEN 'no time' END AS problem
FROM course_views v LEFT JOIN course_chapters c ON c.chapter_id = v.chapter_id
GROUP BY v.user_id, v.chapter_id, v.viewed_at
"""
