"""Exam-result jobs over ``exam_results``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import exams as ops
from quarry.sources import read_table

DEFAULT_SUBJECT = "Modern Art"
DEFAULT_YEAR = 2007
SCORES_SUBJECT = "French"


def _exams(spark, base_dir):
    return read_table(spark, base_dir, "exam_results")


def exam_subject_filter(spark: SparkSession, base_dir: str,
                        subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """All exams in one subject, matched exactly."""
    return ops.subject_filter(_exams(spark, base_dir), subject)


def exam_subject_since_year(spark: SparkSession, base_dir: str,
                            subject: str = DEFAULT_SUBJECT,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Exams in one subject from a given year onward."""
    return ops.subject_since_year(_exams(spark, base_dir), subject, year)


def exam_subject_in_year(spark: SparkSession, base_dir: str,
                         subject: str = DEFAULT_SUBJECT,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Exams in one subject in one year."""
    return ops.subject_in_year(_exams(spark, base_dir), subject, year)


def exam_subject_scores_sorted(spark: SparkSession, base_dir: str,
                               subject: str = SCORES_SUBJECT) -> DataFrame:
    """Scores and years of one subject, highest score first."""
    return ops.subject_scores_sorted(_exams(spark, base_dir), subject)


def exam_subject_top_twenty(spark: SparkSession, base_dir: str,
                            subject: str = SCORES_SUBJECT) -> DataFrame:
    """The twenty best scores of one subject with their years."""
    return ops.subject_top_scores(_exams(spark, base_dir), subject, 20)


def exam_score_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median score of each subject."""
    return ops.score_median_approx(_exams(spark, base_dir))


def exam_subject_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sittings, numeric scores, mean and best score per subject and year."""
    return ops.subject_year_summary(_exams(spark, base_dir))


def exam_center_subject_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exam centres ranked by mean score within each subject and year."""
    return ops.center_subject_ranking(_exams(spark, base_dir))


def exam_grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sittings, share and score band of each grade per subject and year."""
    return ops.grade_distribution(_exams(spark, base_dir))


def exam_student_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's mean score per subject in their first and last scored year."""
    return ops.student_progress(_exams(spark, base_dir))


def exam_score_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sittings, students and mean scores by subject, year and centre, with every subtotal."""
    return ops.score_subtotals(_exams(spark, base_dir))



_ALL = "student_id, exam_center_id, subject, year, quarter, score, grade"

EXAM_SUBJECT_FILTER_SQL = f"SELECT {_ALL} FROM exam_results WHERE subject = 'Modern Art'"

EXAM_SUBJECT_SINCE_YEAR_SQL = (
    f"SELECT {_ALL} FROM exam_results WHERE subject = 'Modern Art' AND year >= 2007")

EXAM_SUBJECT_IN_YEAR_SQL = (
    f"SELECT {_ALL} FROM exam_results WHERE subject = 'Modern Art' AND year = 2007")

EXAM_SUBJECT_SCORES_SORTED_SQL = """
SELECT TRY_CAST(trim(score) AS INTEGER) AS score, year
FROM exam_results WHERE subject = 'French'
ORDER BY score DESC NULLS LAST, year ASC
"""

EXAM_SUBJECT_TOP_TWENTY_SQL = EXAM_SUBJECT_SCORES_SORTED_SQL + "LIMIT 20\n"

# Numeric scores per subject, sorted; used to check the rank of an approximate median.
EXAM_SUBJECT_SCORE_LISTS_SQL = """
SELECT subject, list(s ORDER BY s) AS scores
FROM (SELECT subject, TRY_CAST(trim(score) AS INTEGER) AS s FROM exam_results)
WHERE s IS NOT NULL GROUP BY subject
"""

EXAM_SUBJECT_YEAR_SUMMARY_SQL = """
SELECT subject, year, CAST(COUNT(*) AS BIGINT) AS sittings, CAST(COUNT(s) AS BIGINT) AS scored,
       AVG(s) AS mean_score, MAX(s) AS best_score
FROM (SELECT subject, year, TRY_CAST(trim(score) AS INTEGER) AS s FROM exam_results)
GROUP BY subject, year
"""

EXAM_CENTER_SUBJECT_RANKING_SQL = """
SELECT subject, year, exam_center_id, sittings, scored, mean_score,
       CAST(ROW_NUMBER() OVER (PARTITION BY subject, year
                               ORDER BY mean_score DESC NULLS LAST,
                                        exam_center_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT subject, year, exam_center_id, CAST(COUNT(*) AS BIGINT) AS sittings,
             CAST(COUNT(s) AS BIGINT) AS scored, AVG(s) AS mean_score
      FROM (SELECT subject, year, exam_center_id, TRY_CAST(trim(score) AS INTEGER) AS s
            FROM exam_results)
      GROUP BY subject, year, exam_center_id)
"""

EXAM_GRADE_DISTRIBUTION_SQL = """
SELECT subject, year, grade, sittings,
       CAST(sittings AS DOUBLE) / CAST(SUM(sittings) OVER (PARTITION BY subject, year) AS DOUBLE) AS share,
       lowest_score, highest_score
FROM (SELECT subject, year, grade, CAST(COUNT(*) AS BIGINT) AS sittings,
             MIN(s) AS lowest_score, MAX(s) AS highest_score
      FROM (SELECT subject, year, grade, TRY_CAST(trim(score) AS INTEGER) AS s FROM exam_results)
      GROUP BY subject, year, grade)
"""

EXAM_STUDENT_PROGRESS_SQL = """
WITH yearly AS (
  SELECT student_id, subject, year, AVG(s) AS mean
  FROM (SELECT student_id, subject, year, TRY_CAST(trim(score) AS INTEGER) AS s FROM exam_results)
  WHERE s IS NOT NULL
  GROUP BY student_id, subject, year
),
ends AS (
  SELECT student_id, subject, MIN(year) AS first_year, arg_min(mean, year) AS first_mean,
         MAX(year) AS last_year, arg_max(mean, year) AS last_mean
  FROM yearly GROUP BY student_id, subject
)
SELECT student_id, subject, first_year, first_mean, last_year, last_mean,
       last_mean - first_mean AS change
FROM ends
"""

EXAM_SCORE_SUBTOTALS_SQL = """
SELECT COALESCE(NULLIF(CONCAT_WS(', ', CASE WHEN GROUPING(subject) = 0 THEN 'subject' END, CASE WHEN GROUPING(year) = 0 THEN 'year' END,
                                 CASE WHEN GROUPING(exam_center_id) = 0 THEN 'exam_center_id' END), ''), 'total') AS grouped_by,
       subject, year, exam_center_id, COUNT(*) AS sittings, COUNT(DISTINCT student_id) AS students,
       AVG(TRY_CAST(trim(score) AS INTEGER)) AS mean_score
FROM exam_results GROUP BY CUBE (subject, year, exam_center_id)
"""
