"""Log roll-ups by level and month of year.

Input rows are ``level, datetime`` with the datetime as text. Levels are
kept exactly as written (``warn`` and ``WARN`` are different levels). Lines
whose datetime does not parse, or is null, fall under a null month. Years are
merged: every March lands in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.dates import (
    log_day,
    log_hour,
    log_month,
    month_name,
    month_two_digits,
)


def monthly_number_counts(logs: DataFrame) -> DataFrame:
    """Lines per level and month number: ``level, month_num, total``.

    The datetime is parsed once per line; the grouping keys are a level and
    one of thirteen months, so partial counts are combined map-side and the
    shuffle carries a handful of rows per task.
    """
    return (logs.select("level", log_month("datetime").alias("month_num"))
            .groupBy("level", "month_num")
            .agg(F.count(F.lit(1)).alias("total")))


def monthly_counts(logs: DataFrame) -> DataFrame:
    """Lines per level and month name: ``level, month, total``."""
    return monthly_number_counts(logs).select(
        "level", month_name("month_num").alias("month"), "total")


def month_number_counts(logs: DataFrame) -> DataFrame:
    """Lines per level and two-digit month: ``level, month, total``."""
    return monthly_number_counts(logs).select(
        "level", month_two_digits("month_num").alias("month"), "total")


def calendar_report(logs: DataFrame) -> DataFrame:
    """Monthly counts in calendar order: ``level, month, month_num, total``,
    ordered by month number (unparseable last), then level."""
    return (monthly_number_counts(logs)
            .select("level", month_name("month_num").alias("month"), "month_num", "total")
            .orderBy(F.col("month_num").asc_nulls_last(), F.col("level").asc()))


def month_level_sorted(logs: DataFrame) -> DataFrame:
    """Counts by month number and level: ``level, month, total``, ordered by
    month (unparseable last), then level."""
    return (monthly_number_counts(logs)
            .select("level", F.col("month_num").alias("month"), "total")
            .orderBy(F.col("month").asc_nulls_last(), F.col("level").asc()))


def datetime_counts_by_month(logs: DataFrame) -> DataFrame:
    """Lines per (level, datetime text): ``level, datetime, total``, ordered by
    the month the datetime falls in (unparseable last), then datetime text,
    then level. The month is computed after counting, once per pair."""
    counts = logs.groupBy("level", "datetime").agg(F.count(F.lit(1)).alias("total"))
    # The month is a column before the sort: a sort key that is an expression
    # would be re-evaluated (regex and date parse) on every comparison.
    return (counts.withColumn("_month", log_month("datetime"))
            .orderBy(F.col("_month").asc_nulls_last(),
                     F.col("datetime").asc_nulls_last(), F.col("level").asc())
            .select("level", "datetime", "total"))


def grand_total(monthly: DataFrame) -> DataFrame:
    """Sum of an earlier monthly-count result, queried by SQL over it: ``total``."""
    spark = monthly.sparkSession
    return spark.sql("SELECT CAST(COALESCE(SUM(total), 0) AS BIGINT) AS total FROM {m}",
                     m=monthly)


def level_count(logs: DataFrame) -> DataFrame:
    """Number of distinct levels as written: ``levels``."""
    return logs.agg(F.count_distinct("level").cast("bigint").alias("levels"))


def parse_level_lines(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Raw ``level:datetime`` text lines as ``level, datetime``.

    The level is the text before the first separator, blanks and case kept;
    the datetime is the rest of the line (null when empty).
    """
    value = F.col("value")
    pos = F.instr(value, sep)
    level = F.when(pos > 0, F.expr("substring(value, 1, instr(value, '" + sep + "') - 1)")) \
        .otherwise(value)
    rest = F.when(pos > 0, F.expr("substring(value, instr(value, '" + sep + "') + 1)"))
    return lines.select(level.alias("level"),
                        F.when(rest != "", rest).alias("datetime"))


def level_line_counts(lines: DataFrame, sep: str = ":") -> DataFrame:
    """Lines per level of raw ``level:datetime`` text: ``level, lines``."""
    return (parse_level_lines(lines, sep)
            .groupBy("level").agg(F.count(F.lit(1)).alias("lines")))


def level_total(level_counts: DataFrame) -> DataFrame:
    """Number of levels in a per-level count table: ``levels``."""
    return level_counts.agg(F.count(F.lit(1)).alias("levels"))


def daily_counts(logs: DataFrame) -> DataFrame:
    """Lines per level and calendar day, years kept apart: ``level, day, total``;
    unparseable or null datetimes under a null day."""
    return (logs.select("level", log_day("datetime").alias("day"))
            .groupBy("level", "day").agg(F.count(F.lit(1)).alias("total")))


def hourly_profile(logs: DataFrame) -> DataFrame:
    """Lines per level and hour of day over all days: ``level, hour, total``;
    unparseable or null datetimes under a null hour."""
    return (logs.select("level", log_hour("datetime").alias("hour"))
            .groupBy("level", "hour").agg(F.count(F.lit(1)).alias("total")))


def level_gaps(logs: DataFrame) -> DataFrame:
    """Silent periods of each level: ``level, first_day, last_day,
    active_days, longest_gap_days, gap_start``.

    Between the first and the last calendar day with a parseable line of a
    level, ``longest_gap_days`` is the longest run of days without one (0
    when every day has a line) and ``gap_start`` its first day (the earliest
    such run on ties, null when there is none). Unparseable and null
    datetimes are left out; levels with none parseable are absent.

    The log is reduced to distinct (level, day) rows with map-side partial
    dedup, so the window per level sees at most one row per calendar day,
    however many lines a busy level writes.
    """
    days = (logs.select("level", log_day("datetime").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    prev = F.lag("day").over(Window.partitionBy("level").orderBy("day"))
    steps = days.select("level", "day", (F.datediff(F.col("day"), prev) - 1).alias("gap"))
    silent = F.col("gap") > 0
    # Largest gap first, then the earliest day ending one.
    order = F.when(silent, F.struct((-F.col("gap")).alias("g"), F.col("day").alias("d")))
    return (steps.groupBy("level")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("active_days"),
                 F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"),
                 F.min_by(F.date_sub(F.col("day"), F.col("gap")), order).alias("gap_start")))
