"""Column expressions over words and lines of a text, evaluated in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The runs of characters without white space (space, 0x09 to 0x0D); none for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WHITE_RUN))


def hashes(values: Column) -> Column:
    """A 64-bit hash of every element."""
    return F.transform(values, lambda w: F.xxhash64(w))


def runs(values: Column, size: int) -> Column:
    """Every ``size`` neighbouring elements as a struct w0, w1, ...; none for shorter arrays."""
    moved = F.arrays_zip(*[F.slice(values, k + 1, F.greatest(F.size(values), F.lit(1))).alias(f"w{k}") for k in range(size)])
    return F.slice(moved, F.lit(1), F.greatest(F.size(values) - (size - 1), F.lit(0)))


def windows(values: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` neighbouring elements; none for shorter arrays."""
    return F.transform(runs(values, size), lambda run: F.xxhash64(run))


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read instead of repeating it.

    Spark may fold an expression, or a filter on it, into the place that uses it.
    Under a per-element function it would then be evaluated, uncompiled, for every
    element. It never folds expressions that are not deterministic, so ``value``
    is put behind a row number test that always holds.
    """
    return rows.withColumn(name, F.when(F.monotonically_increasing_id() >= 0, value))
