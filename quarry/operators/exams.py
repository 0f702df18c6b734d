"""Exam-result filters, score sorts and per-subject medians.

Subjects match exactly: case and blanks matter, null never matches. The
score column is text; it is read as an integer after removing outer blanks,
and markers such as ``ABS`` or ``n/a`` become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_int

EXAM_COLUMNS = ["student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade"]


def subject_filter(exams: DataFrame, subject: str) -> DataFrame:
    """All exams in one subject, columns as stored."""
    return exams.select(*EXAM_COLUMNS).where(F.col("subject") == F.lit(subject))


def subject_since_year(exams: DataFrame, subject: str, year: int) -> DataFrame:
    """Exams in one subject from ``year`` onward.

    Written as SQL over the table with bound parameters, the form analysts
    use for ad-hoc filters; Catalyst plans it exactly as the DataFrame filter
    and pushes both predicates to the scan.
    """
    return exams.sparkSession.sql(
        "SELECT student_id, exam_center_id, subject, year, quarter, score, grade FROM {t} "
        "WHERE subject = :subject AND year >= :year",
        args={"subject": subject, "year": year}, t=exams)


def subject_in_year(exams: DataFrame, subject: str, year: int) -> DataFrame:
    """Exams in one subject in one year."""
    return subject_filter(exams, subject).where(F.col("year") == F.lit(year))


def subject_scores_sorted(exams: DataFrame, subject: str) -> DataFrame:
    """``score, year`` of one subject's exams, highest numeric score first,
    unreadable scores last, then year ascending.

    Scores and years take about a thousand value pairs, so a popular pair can
    hold a large share of the rows; the student, centre and quarter are added
    as hidden tie-breakers so the range partitioner can spread such a pair
    over many sort tasks. Rows equal in score and year are interchangeable.
    """
    return (exams.where(F.col("subject") == F.lit(subject))
            .select(parse_int("score").alias("score"), "year", "student_id",
                    "exam_center_id", "quarter")
            .orderBy(F.col("score").desc_nulls_last(), F.col("year").asc(),
                     "student_id", "exam_center_id", "quarter")
            .select("score", "year"))


def subject_top_scores(exams: DataFrame, subject: str, n: int = 20) -> DataFrame:
    """The ``n`` best scores of one subject with their years (a top-k)."""
    return subject_scores_sorted(exams, subject).limit(n)


def score_median_approx(exams: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median numeric score per subject: ``subject, median_score``.

    A Greenwald-Khanna summary per subject is built map-side and merged, so
    the rank error stays below ``n / accuracy`` without sorting any subject.
    """
    return (exams.select("subject", parse_int("score").alias("score"))
            .where(F.col("score").isNotNull())
            .groupBy("subject")
            .agg(F.percentile_approx("score", 0.5, accuracy).cast("int").alias("median_score")))


def subject_year_summary(exams: DataFrame) -> DataFrame:
    """Per subject (as stored) and year: ``subject, year, sittings, scored,
    mean_score, best_score``; ``scored`` counts numeric scores, which alone
    enter the mean and the best."""
    score = parse_int("score")
    return (exams.select("subject", "year", score.alias("s"))
            .groupBy("subject", "year")
            .agg(F.count(F.lit(1)).alias("sittings"),
                 F.count("s").alias("scored"),
                 F.avg("s").alias("mean_score"),
                 F.max("s").alias("best_score")))


def center_subject_ranking(exams: DataFrame) -> DataFrame:
    """Exam centres ranked within each subject (as stored) and year:
    ``subject, year, exam_center_id, sittings, scored, mean_score, rank``.

    ``rank`` is 1 for the best mean numeric score; centres with no numeric
    score come last, and equal means go by centre id. The centre totals are
    built with map-side partial aggregates, so the window only ever sees
    one row per centre, however many sittings a popular subject has.
    """
    totals = (exams.select("subject", "year", "exam_center_id", parse_int("score").alias("s"))
              .groupBy("subject", "year", "exam_center_id")
              .agg(F.count(F.lit(1)).alias("sittings"),
                   F.count("s").alias("scored"),
                   F.avg("s").alias("mean_score")))
    order = Window.partitionBy("subject", "year").orderBy(
        F.col("mean_score").desc_nulls_last(), F.col("exam_center_id").asc_nulls_last())
    return totals.select("subject", "year", "exam_center_id", "sittings", "scored",
                         "mean_score", F.row_number().over(order).alias("rank"))


def grade_distribution(exams: DataFrame) -> DataFrame:
    """How grades spread within each subject (as stored) and year:
    ``subject, year, grade, sittings, share, lowest_score, highest_score``.

    ``share`` is the grade's part of the subject's sittings that year; the
    lowest and highest numeric scores show the band each grade covers
    (null when none of its scores is numeric). A null grade is a group of
    its own. Counts are partial aggregates per task; the share is a window
    over the few grade rows of one subject and year.
    """
    bands = (exams.select("subject", "year", "grade", parse_int("score").alias("s"))
             .groupBy("subject", "year", "grade")
             .agg(F.count(F.lit(1)).alias("sittings"),
                  F.min("s").alias("lowest_score"),
                  F.max("s").alias("highest_score")))
    total = F.sum("sittings").over(Window.partitionBy("subject", "year"))
    return bands.select("subject", "year", "grade", "sittings",
                        F.try_divide(F.col("sittings").cast("double"), total.cast("double"))
                        .alias("share"),
                        "lowest_score", "highest_score")


def student_progress(exams: DataFrame) -> DataFrame:
    """How each student's scores move in each subject (as stored):
    ``student_id, subject, first_year, first_mean, last_year, last_mean,
    change``.

    Only sittings with a numeric score count: the first and last years are
    those with one, the means are over that year's numeric scores, and
    ``change`` is the last mean minus the first (0.0 for a single year).
    Pairs without any numeric score are absent. Year means are partial
    aggregates per task; the second aggregate sees one row per year.
    """
    yearly = (exams.select("student_id", "subject", "year", parse_int("score").alias("s"))
              .where(F.col("s").isNotNull())
              .groupBy("student_id", "subject", "year").agg(F.avg("s").alias("mean")))
    ends = (yearly.groupBy("student_id", "subject")
            .agg(F.min("year").alias("first_year"), F.min_by("mean", "year").alias("first_mean"),
                 F.max("year").alias("last_year"), F.max_by("mean", "year").alias("last_mean")))
    return ends.select("student_id", "subject", "first_year", "first_mean", "last_year",
                       "last_mean", (F.col("last_mean") - F.col("first_mean")).alias("change"))


SUBTOTAL_COLUMNS = ["subject", "year", "exam_center_id"]


def score_subtotals(exams: DataFrame) -> DataFrame:
    """Sittings, students and mean score for every combination of subject, year and centre, with all
    subtotals and the grand total: ``grouped_by, subject, year, exam_center_id, sittings, students, mean_score``.

    ``grouped_by`` names the columns that a row is grouped by, so a subtotal differs from a group
    whose key is null. Exact copies are sittings too; unreadable scores count in no mean.

    Sittings are first summed per student and group, so the eight groupings read one row
    for each of those instead of every sitting.
    """
    students = (exams.select(*SUBTOTAL_COLUMNS, "student_id", parse_int("score").alias("score"))
                .groupBy(*SUBTOTAL_COLUMNS, "student_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scored")))
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, c) for c in SUBTOTAL_COLUMNS]))
    return (students.cube(*SUBTOTAL_COLUMNS)
            .agg(names.alias("names"), F.sum("n").alias("sittings"), F.count_distinct("student_id").alias("students"),
                 F.try_divide(F.sum("total").cast("double"), F.sum("scored")).alias("mean_score"))
            .select(F.when(F.size("names") == 0, "total").otherwise(F.array_join("names", ", ")).alias("grouped_by"),
                    *SUBTOTAL_COLUMNS, "sittings", "students", "mean_score"))
