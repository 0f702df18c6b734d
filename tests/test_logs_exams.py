"""Log roll-ups and exam queries: small cases and comparisons with SQL."""

from __future__ import annotations

import math

import pytest

from quarry.operators import logs as log_ops
from quarry.plans import exams as exam_plans
from quarry.plans import logs as log_plans
from tests.conftest import assert_same_rows, scale_dir

LOGS = "level string, datetime string"


def test_month_parsing_rules(spark):
    rows = [("WARN", "2016-3-7 4:05:09"), ("WARN", "2016-03-07 14:05:09"),
            ("WARN", "2016-2-30 1:00:00"),   # not a real date
            ("WARN", "2016-13-45 99:99:99"), ("WARN", "17/03/2016 10:00"),
            ("WARN", "2016-3-7 4:5:09"),     # one-digit minute
            ("WARN", ""), ("WARN", "-"), ("WARN", None), ("warn", "2016-12-31 23:59:59")]
    logs = spark.createDataFrame(rows, LOGS)
    got = sorted(((r.level, r.month, r.total) for r in log_ops.monthly_counts(logs).collect()),
                 key=str)
    assert got == sorted([("WARN", "Mar", 2), ("WARN", None, 7), ("warn", "Dec", 1)], key=str)


def test_small_fixture_counts(spark):
    logs = spark.createDataFrame(
        [("ERROR", "2017-10-2 8:15:40"), ("DEBUG", "2017-11-20 23:01:07"),
         ("ERROR", "2017-11-3 6:30:00"), ("ERROR", "2017-10-30 10:10:10")], LOGS)
    got = sorted(tuple(r) for r in log_ops.month_number_counts(logs).collect())
    assert got == [("DEBUG", "11", 1), ("ERROR", "10", 2), ("ERROR", "11", 1)]
    assert log_ops.grand_total(log_ops.monthly_counts(logs)).collect()[0]["total"] == 4
    assert log_ops.level_count(logs).collect()[0]["levels"] == 2


def test_level_lines_keep_blanks_and_split_at_first_colon(spark):
    lines = spark.createDataFrame(
        [("WARN:2016-3-7 4:05:09",), (" DEBUG:",), ("WARN:x",), ("Info:1:2",)], "value string")
    counts = log_ops.level_line_counts(lines)
    got = sorted(tuple(r) for r in counts.collect())
    assert got == [(" DEBUG", 1), ("Info", 1), ("WARN", 2)]
    assert log_ops.level_total(counts).first()["levels"] == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", [
    (log_plans.log_monthly_counts, log_plans.LOG_MONTHLY_COUNTS_SQL, False),
    (log_plans.log_monthly_grand_total, log_plans.LOG_MONTHLY_GRAND_TOTAL_SQL, False),
    (log_plans.log_month_number_counts, log_plans.LOG_MONTH_NUMBER_COUNTS_SQL, False),
    (log_plans.log_calendar_report, log_plans.LOG_CALENDAR_REPORT_SQL, True),
    (log_plans.log_month_level_sorted, log_plans.LOG_MONTH_LEVEL_SORTED_SQL, True),
    (log_plans.log_datetime_counts_by_month, log_plans.LOG_DATETIME_COUNTS_BY_MONTH_SQL, True),
    (log_plans.log_level_count, log_plans.LOG_LEVEL_COUNT_SQL, False),
    (log_plans.log_level_daily_counts, log_plans.LOG_LEVEL_DAILY_COUNTS_SQL, False),
    (log_plans.log_level_hourly_profile, log_plans.LOG_LEVEL_HOURLY_PROFILE_SQL, False),
    (log_plans.log_level_gaps, log_plans.LOG_LEVEL_GAPS_SQL, False),
    (exam_plans.exam_subject_year_summary, exam_plans.EXAM_SUBJECT_YEAR_SUMMARY_SQL, False),
    (exam_plans.exam_center_subject_ranking, exam_plans.EXAM_CENTER_SUBJECT_RANKING_SQL, False),
    (exam_plans.exam_grade_distribution, exam_plans.EXAM_GRADE_DISTRIBUTION_SQL, False),
    (exam_plans.exam_student_progress, exam_plans.EXAM_STUDENT_PROGRESS_SQL, False),
    (exam_plans.exam_subject_filter, exam_plans.EXAM_SUBJECT_FILTER_SQL, False),
    (exam_plans.exam_subject_since_year, exam_plans.EXAM_SUBJECT_SINCE_YEAR_SQL, False),
    (exam_plans.exam_subject_in_year, exam_plans.EXAM_SUBJECT_IN_YEAR_SQL, False),
    (exam_plans.exam_subject_scores_sorted, exam_plans.EXAM_SUBJECT_SCORES_SORTED_SQL, True),
    (exam_plans.exam_subject_top_twenty, exam_plans.EXAM_SUBJECT_TOP_TWENTY_SQL, True),
])
def test_matches_sql(spark, duck_views, scale, job, sql, ordered):
    base = scale_dir(scale)
    assert_same_rows(job(spark, base), duck_views(base).execute(sql).fetchall(), ordered=ordered)


def test_scores_sort_numerically(spark):
    exams = spark.createDataFrame(
        [(1, 1, "French", 2007, 1, "9", "F"), (1, 1, "French", 2006, 1, "100", "A"),
         (1, 1, "French", 2008, 1, " 99", "A"), (1, 1, "French", 2005, 1, "ABS", "F"),
         (1, 1, "French", 2005, 1, None, "F"), (1, 1, " French", 2005, 1, "50", "F")],
        "student_id bigint, exam_center_id bigint, subject string, year int, quarter int, "
        "score string, grade string")
    from quarry.operators.exams import subject_scores_sorted
    got = [tuple(r) for r in subject_scores_sorted(exams, "French").collect()]
    assert got == [(100, 2006), (99, 2008), (9, 2007), (None, 2005), (None, 2005)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_rank_within_one_percent(spark, duck_views, scale):
    base = scale_dir(scale)
    lists = dict(duck_views(base).execute(exam_plans.EXAM_SUBJECT_SCORE_LISTS_SQL).fetchall())
    got = dict(tuple(r) for r in exam_plans.exam_score_median_approx(spark, base).collect())
    assert set(got) == set(lists)
    for subject, scores in lists.items():
        n = len(scores)
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, s in enumerate(scores) if s == got[subject]]
        assert ranks and min(abs(r - target) for r in ranks) <= slack, subject


def _python_month(text):
    import datetime as dt
    import re
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})", text or "")
    if not m:
        return None
    try:
        dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return int(m.group(2))


def _pad(n, width):
    return str(n).zfill(width)


def test_month_parsing_equals_calendar_rules(spark):
    import random
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        y = rng.choice([1999, 2015, 2016, 2020, 2100, 123])
        mo, d = rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = (f"{_pad(y, 4) if y >= 1000 else y}-{_pad(mo, rng.choice([1, 2]))}-"
                f"{_pad(d, rng.choice([1, 2]))} {_pad(h, rng.choice([1, 2]))}:"
                f"{_pad(mi, rng.choice([1, 2]))}:{_pad(s, 2)}")
        if rng.random() < 0.1:
            text = rng.choice([" ", "x", "T"]) + text if rng.random() < 0.5 else text + " "
        texts.append(text)
    texts += ["2016-2-29 0:00:00", "2015-2-29 0:00:00", "2016-12-31 23:59:59", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "datetime string")
    from quarry.functions.dates import log_month
    got = [r.m for r in df.select(log_month("datetime").alias("m")).collect()]
    assert got == [_python_month(t) for t in texts]
    assert any(g is not None for g in got) and any(g is None for g in got)


def test_center_ranking_orders_means_then_centres(spark):
    rows = [(1, 1, "French", 2007, 1, "80", "B"), (2, 1, "French", 2007, 2, "60", "C"),
            (3, 2, "French", 2007, 1, "70", "B"), (4, 2, "French", 2007, 1, "ABS", "F"),
            (5, 3, "French", 2007, 3, " 90", "A"), (6, 4, "French", 2007, 1, None, "F"),
            (7, None, "French", 2007, 1, "50", "D"), (8, 1, " French", 2007, 1, "10", "F")]
    exams = spark.createDataFrame(
        rows, "student_id bigint, exam_center_id bigint, subject string, year int, quarter int, "
              "score string, grade string")
    from quarry.operators.exams import center_subject_ranking
    got = sorted((tuple(r) for r in center_subject_ranking(exams).collect()),
                 key=lambda r: (r[0], r[6]))
    assert got == sorted([
        ("French", 2007, 3, 1, 1, 90.0, 1), ("French", 2007, 1, 2, 2, 70.0, 2),
        ("French", 2007, 2, 2, 1, 70.0, 3), ("French", 2007, None, 1, 1, 50.0, 4),
        ("French", 2007, 4, 1, 0, None, 5), (" French", 2007, 1, 1, 1, 10.0, 1)],
        key=lambda r: (r[0], r[6]))


def test_grade_distribution_small(spark):
    rows = [(1, 1, "Math", 2010, 1, "95", "A"), (2, 1, "Math", 2010, 1, "88", "A"),
            (3, 2, "Math", 2010, 2, "ABS", "F"), (4, 2, "Math", 2010, 2, "40", "F"),
            (5, 2, "Math", 2010, 3, "55", None), (6, 3, "Math", 2011, 1, "n/a", "B")]
    exams = spark.createDataFrame(
        rows, "student_id bigint, exam_center_id bigint, subject string, year int, quarter int, "
              "score string, grade string")
    from quarry.operators.exams import grade_distribution
    got = sorted((tuple(r) for r in grade_distribution(exams).collect()),
                 key=lambda r: (r[1], r[2] or ""))
    assert got == [("Math", 2010, None, 1, 0.2, 55, 55), ("Math", 2010, "A", 2, 0.4, 88, 95),
                   ("Math", 2010, "F", 2, 0.4, 40, 40), ("Math", 2011, "B", 1, 1.0, None, None)]


def test_level_gaps_small(spark):
    import datetime as dt
    lines = [("WARN", "2016-1-1 0:00:00"), ("WARN", "2016-1-2 3:00:00"), ("WARN", "2016-1-5 4:00:00"),
             ("WARN", "2016-1-9 23:59:59"), ("WARN", "2016-2-30 1:00:00"),   # not a real date
             ("ERROR", "2016-2-1 1:00:00"), ("ERROR", "2016-2-4 1:00:00"),
             ("ERROR", "2016-2-7 1:00:00"),                                   # two gaps of 2 days
             ("INFO", "2016-3-7 4:05:09"), ("INFO", "2016-3-7 5:05:09"),
             ("FATAL", "2015-12-31 1:00:00"), ("FATAL", "2016-1-2 1:00:00"),
             ("DEBUG", "x"), ("DEBUG", None), (None, "2016-1-1 1:00:00")]
    logs = spark.createDataFrame(lines, LOGS)
    got = sorted((tuple(r) for r in log_ops.level_gaps(logs).collect()), key=lambda r: r[0] or "")
    d = dt.date
    assert got == [
        (None, d(2016, 1, 1), d(2016, 1, 1), 1, 0, None),
        ("ERROR", d(2016, 2, 1), d(2016, 2, 7), 3, 2, d(2016, 2, 2)),
        ("FATAL", d(2015, 12, 31), d(2016, 1, 2), 2, 1, d(2016, 1, 1)),
        ("INFO", d(2016, 3, 7), d(2016, 3, 7), 1, 0, None),
        ("WARN", d(2016, 1, 1), d(2016, 1, 9), 4, 3, d(2016, 1, 6))]


def test_student_progress_small(spark):
    rows = [(1, 1, "Math", 2010, 1, "50", "D"), (1, 1, "Math", 2010, 2, "70", "B"),
            (1, 1, "Math", 2012, 1, "80", "A"), (1, 1, "Math", 2013, 1, "ABS", "F"),
            (1, 1, "Math", 2009, 1, None, "F"),          # no numeric score: not a scored year
            (2, 1, "Math", 2011, 1, " 65", "C"),
            (3, 2, "Math", 2011, 1, "n/a", "F"),         # never scored
            (1, 1, " Math", 2014, 1, "90", "A")]
    exams = spark.createDataFrame(
        rows, "student_id bigint, exam_center_id bigint, subject string, year int, quarter int, "
              "score string, grade string")
    from quarry.operators.exams import student_progress
    got = sorted(tuple(r) for r in student_progress(exams).collect())
    assert got == [(1, " Math", 2014, 90.0, 2014, 90.0, 0.0),
                   (1, "Math", 2010, 60.0, 2012, 80.0, 20.0),
                   (2, "Math", 2011, 65.0, 2011, 65.0, 0.0)]
