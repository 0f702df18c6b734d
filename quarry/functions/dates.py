"""Dates: parsing the ``year-month-day hour:minute:second`` text of log lines, and UTC calendar days of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month, day and hour, two-digit minute and second.
LOG_DATETIME_REGEX = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"
LOG_DATETIME_PATTERN = "yyyy-M-d H:mm:ss"

# English three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_month(c: str | Column) -> Column:
    """Month number 1-12 written in a log datetime, or null.

    The text must have the exact shape and name a real date and time; the
    month is read from the text itself, so no time-zone shift can move it.
    """
    col = _col(c)
    shaped = col.rlike(LOG_DATETIME_REGEX)
    real = F.try_to_timestamp(col, F.lit(LOG_DATETIME_PATTERN)).isNotNull()
    month = F.regexp_extract(col, LOG_DATETIME_REGEX, 2).cast("int")
    return F.when(shaped & real, month).otherwise(F.lit(None).cast("int"))


def month_name(month_num: str | Column) -> Column:
    """English three-letter name of a month number, null for null."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    m = _col(month_num)
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(F.element_at(names, m))


def month_two_digits(month_num: str | Column) -> Column:
    """Month number written as ``01`` ... ``12``, null for null."""
    return F.lpad(_col(month_num).cast("string"), 2, "0")


def log_day(c: str | Column) -> Column:
    """Calendar day written in a log datetime, or null when it does not parse."""
    col = _col(c)
    valid = col.rlike(LOG_DATETIME_REGEX) & F.try_to_timestamp(
        col, F.lit(LOG_DATETIME_PATTERN)).isNotNull()
    parts = [F.regexp_extract(col, LOG_DATETIME_REGEX, i).cast("int") for i in (1, 2, 3)]
    return F.when(valid, F.make_date(*parts))


def log_hour(c: str | Column) -> Column:
    """Hour of day 0-23 written in a log datetime, or null when it does not parse."""
    col = _col(c)
    valid = col.rlike(LOG_DATETIME_REGEX) & F.try_to_timestamp(
        col, F.lit(LOG_DATETIME_PATTERN)).isNotNull()
    return F.when(valid, F.regexp_extract(col, LOG_DATETIME_REGEX, 4).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone:
    plain arithmetic on its epoch microseconds."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def log_timestamp(c: str | Column) -> Column:
    """The moment written in a log datetime, taken as UTC whatever the session time zone; null when it does not parse."""
    col = _col(c)
    valid = col.rlike(LOG_DATETIME_REGEX) & F.try_to_timestamp(
        col, F.lit(LOG_DATETIME_PATTERN)).isNotNull()
    parts = [F.regexp_extract(col, LOG_DATETIME_REGEX, i).cast("int") for i in range(1, 7)]
    return F.when(valid, F.make_timestamp(*parts, F.lit("UTC")))
