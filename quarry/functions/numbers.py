"""Turning text columns into numbers and category codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DECIMAL = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: str | Column) -> Column:
    """Text with outer blanks removed, read as a double; null unless it is a decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Text with outer blanks removed, read as an integer; null when it is not one."""
    return F.trim(_col(c)).try_cast("int")


def impute_sentinel(c: str | Column, sentinel: str, fill: float) -> Column:
    """A sentinel text (such as ``?``) becomes a constant; other text is parsed."""
    col = _col(c)
    return F.when(col == F.lit(sentinel), F.lit(float(fill))).otherwise(parse_double(col))


def binary_recode(c: str | Column, match: str, hit: float, miss: float) -> Column:
    """``hit`` when the text equals ``match`` exactly, ``miss`` otherwise, null for null."""
    col = _col(c)
    return (F.when(col.isNull(), F.lit(None).cast("double"))
            .when(col == F.lit(match), F.lit(float(hit)))
            .otherwise(F.lit(float(miss))))


def indicator(c: str | Column, value: str) -> Column:
    """1.0 when the text equals ``value`` exactly, else 0.0 (null included)."""
    return F.when(_col(c) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0))
