"""Log roll-up jobs over ``app_logs`` (``level``, ``datetime`` text)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import logs as ops
from quarry.session import shared_dir
from quarry.sources import read_table, text_line_scan

log = logging.getLogger(__name__)


def _logs(spark, base_dir):
    return read_table(spark, base_dir, "app_logs").select("level", "datetime")


def log_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per level and month of year (English three-letter name), years merged."""
    return ops.monthly_counts(_logs(spark, base_dir))


def log_monthly_grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the monthly counts, queried from the monthly result."""
    return ops.grand_total(ops.monthly_counts(_logs(spark, base_dir)))


def log_month_number_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per level and two-digit month number."""
    return ops.month_number_counts(_logs(spark, base_dir))


def log_calendar_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts per level in calendar order."""
    return ops.calendar_report(_logs(spark, base_dir))


def log_month_level_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by month number and level, ordered by month then level."""
    return ops.month_level_sorted(_logs(spark, base_dir))


def log_datetime_counts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per level and exact datetime text, ordered by month."""
    return ops.datetime_counts_by_month(_logs(spark, base_dir))


def log_level_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct log levels present."""
    return ops.level_count(_logs(spark, base_dir))


def log_level_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per level and calendar day, years kept apart."""
    return ops.daily_counts(_logs(spark, base_dir))


def log_level_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per level and hour of day over all days."""
    return ops.hourly_profile(_logs(spark, base_dir))


def log_level_line_counts_from_text(spark: SparkSession, lines_path: str) -> DataFrame:
    """Lines per level of plain-text ``level:datetime`` log files at ``lines_path``; logs the number of levels."""
    shared_dir(spark)
    counts = ops.level_line_counts(text_line_scan(spark, lines_path)).checkpoint()
    log.info("%d log levels", ops.level_total(counts).first()["levels"])
    return counts


def log_level_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest run of days without a line of each level."""
    return ops.level_gaps(_logs(spark, base_dir))


# Month number of a datetime text, or NULL when it is not a real
# year-month-day hour:minute:second value.
_MONTH_SQL = r"""
CASE WHEN regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}')
      AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
     THEN CAST(regexp_extract(datetime, '^\d{4}-(\d{1,2})-', 1) AS INTEGER) END
"""

_MONTH_NAMES_SQL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

LOG_MONTHLY_COUNTS_SQL = f"""
SELECT level, {_MONTH_NAMES_SQL}[m] AS month, CAST(COUNT(*) AS BIGINT) AS total
FROM (SELECT level, {_MONTH_SQL} AS m FROM app_logs)
GROUP BY level, m
"""

LOG_MONTHLY_GRAND_TOTAL_SQL = f"""
SELECT CAST(SUM(total) AS BIGINT) AS total FROM ({LOG_MONTHLY_COUNTS_SQL})
"""

LOG_MONTH_NUMBER_COUNTS_SQL = f"""
SELECT level, lpad(CAST(m AS VARCHAR), 2, '0') AS month, CAST(COUNT(*) AS BIGINT) AS total
FROM (SELECT level, {_MONTH_SQL} AS m FROM app_logs)
GROUP BY level, m
"""

LOG_CALENDAR_REPORT_SQL = f"""
SELECT level, {_MONTH_NAMES_SQL}[m] AS month, m AS month_num, CAST(COUNT(*) AS BIGINT) AS total
FROM (SELECT level, {_MONTH_SQL} AS m FROM app_logs)
GROUP BY level, m
ORDER BY month_num ASC NULLS LAST, level COLLATE "C" ASC
"""

LOG_MONTH_LEVEL_SORTED_SQL = f"""
SELECT level, m AS month, CAST(COUNT(*) AS BIGINT) AS total
FROM (SELECT level, {_MONTH_SQL} AS m FROM app_logs)
GROUP BY level, m
ORDER BY month ASC NULLS LAST, level COLLATE "C" ASC
"""

LOG_DATETIME_COUNTS_BY_MONTH_SQL = f"""
SELECT level, datetime, CAST(COUNT(*) AS BIGINT) AS total
FROM app_logs
GROUP BY level, datetime
ORDER BY {_MONTH_SQL} ASC NULLS LAST, datetime COLLATE "C" ASC NULLS LAST, level COLLATE "C" ASC
"""

LOG_LEVEL_COUNT_SQL = """
SELECT CAST(COUNT(DISTINCT level) AS BIGINT) AS levels FROM app_logs
"""

# Lines per level; the plain-text job must give the same counts.
LOG_LEVEL_LINE_COUNTS_SQL = """
SELECT level, CAST(COUNT(*) AS BIGINT) AS lines FROM app_logs GROUP BY level
"""

LOG_LEVEL_DAILY_COUNTS_SQL = r"""
SELECT level,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}')
             AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day,
       CAST(COUNT(*) AS BIGINT) AS total
FROM app_logs GROUP BY 1, 2
"""

LOG_LEVEL_HOURLY_PROFILE_SQL = r"""
SELECT level,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}')
             AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN CAST(regexp_extract(datetime, ' (\d{1,2}):', 1) AS INTEGER) END AS hour,
       CAST(COUNT(*) AS BIGINT) AS total
FROM app_logs GROUP BY 1, 2
"""

LOG_LEVEL_GAPS_SQL = r"""
WITH d AS (
  SELECT DISTINCT level, CAST(try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM app_logs
  WHERE regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}')
    AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
s AS (
  SELECT level, day,
         CAST(datediff('day', lag(day) OVER (PARTITION BY level ORDER BY day), day) - 1 AS INTEGER) AS gap
  FROM d
),
g AS (SELECT level, MAX(gap) AS longest FROM s GROUP BY level)
SELECT s.level, MIN(s.day) AS first_day, MAX(s.day) AS last_day,
       CAST(COUNT(*) AS BIGINT) AS active_days, CAST(COALESCE(g.longest, 0) AS INTEGER) AS longest_gap_days,
       MIN(CASE WHEN s.gap > 0 AND s.gap = g.longest THEN s.day - s.gap END) AS gap_start
FROM s JOIN g ON s.level IS NOT DISTINCT FROM g.level
GROUP BY s.level, g.longest
"""

# Lines per level and clock hour (UTC) of readable datetimes.
LOG_LEVEL_RATES_SQL = r"""
SELECT level, date_trunc('hour', try_strptime(datetime, '%Y-%m-%d %H:%M:%S')) AS hour_start, CAST(COUNT(*) AS BIGINT) AS lines
FROM app_logs
WHERE regexp_full_match(datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}') AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""
