"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_rank(rows: DataFrame, group: str, spread: Column, order: list[Column], parts: int) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... within each value of ``group``, without gaps.

    A group is numbered in ``parts`` parts, chosen by the hash ``spread``, so no
    task sorts a whole group. Each part starts where the ones before it end; the
    part sizes are at most groups times ``parts`` rows. Rows that agree in
    ``spread`` and ``order`` get neighbouring numbers in either order.
    """
    rows = rows.withColumn("_part", F.pmod(spread, F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col(group).alias("_g"), F.col("_part").alias("_p"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (rows.withColumn("rank", inside)
            .join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn("rank", (F.col("rank") + F.col("_start")).cast("long"))
            .drop("_part", "_g", "_p", "_start"))
