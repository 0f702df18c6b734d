"""Joins against lookup tables whose size is checked before broadcasting, and tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest lookup table, in rows and in bytes, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Expressions for one row's size: a fixed width for numbers, dates and
    flags, the byte length of text and binary, the JSON length of nested values."""
    fixed, variable = 0, []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, StringType):
            variable.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(t, BinaryType):
            variable.append(F.coalesce(F.length(F.col(f.name)), F.lit(0)))
        elif isinstance(t, (ArrayType, MapType, StructType)):
            variable.append(F.coalesce(F.length(F.to_json(F.col(f.name))), F.lit(0)))
        else:
            fixed += 8
    return fixed, variable


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes``
    bytes of data.

    Counts and sums in every task; one row per task is shuffled.
    """
    fixed, variable = _row_bytes(df)
    width = F.lit(fixed).cast("long")
    for v in variable:
        width = width + v.cast("long")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes")).first()
    return row["n"] <= max_rows and (row["bytes"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      bound_by: DataFrame | None = None,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows and bytes are under the bounds.

    ``bound_by`` is a table known to be at least as large as ``df`` (the
    base table a lookup was derived from by filters, projections, joins to
    small unique-keyed tables and aggregation); measuring it is cheaper
    than running the derivation. Beyond the bound the table is returned unmarked and the
    planner falls back to a shuffled join (sort-merge, or a runtime
    broadcast if adaptive execution finds it small after all).
    """
    probe = df if bound_by is None else bound_by
    return F.broadcast(df) if fits_broadcast(probe, max_rows, max_bytes) else df


def in_bounded_tasks(df: DataFrame, keys: list[str], rows: int, per_task: int = 1_000_000) -> DataFrame:
    """Spread ``df`` by ``keys`` over so many tasks that each gets about ``per_task`` of its ``rows`` rows.

    What a task sorts or groups then takes the same memory however large the table is.
    """
    return df.repartition(max(-(-rows // per_task), df.sparkSession.sparkContext.defaultParallelism), *keys)
