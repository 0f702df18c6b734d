"""Column statistics and correlation reports, each computed in one pass.

Reports over many columns unpivot the table to (feature, value) pairs and
aggregate by feature, so the table is scanned once and each task sends one
partial row per feature to the final aggregate, however many rows it read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both sides are non-null.

    Null when fewer than two such rows or when either side is constant
    (a zero deviation), instead of failing on the division.
    """
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    return F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns, in order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _melt(df: DataFrame, features: Sequence[str],
          ids: dict[str, Column] | None = None) -> DataFrame:
    """Long form ``*ids, feature, x``: one row per input row and feature."""
    ids = ids or {}
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return (df.select(*[c.alias(n) for n, c in ids.items()], *cols)
            .unpivot(list(ids), list(features), "feature", "x"))


def correlation_report(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Correlation of ``target`` with each feature: ``feature, corr``.

    The table is unpivoted to (feature, value) pairs and aggregated by
    feature: each task combines its rows into one partial row per feature,
    and the aggregate stays small however many features there are.
    """
    long = _melt(df, features, {"_y": F.col(target).cast("double")})
    return long.groupBy("feature").agg(pearson(F.col("_y"), F.col("x")).alias("corr"))


def feature_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of each feature: ``feature, mean,
    stddev``; the deviation is null with fewer than two values."""
    return (_melt(df, features).groupBy("feature")
            .agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")))


def standardize(df: DataFrame, features: Sequence[str], key: str,
                negate: bool = True) -> DataFrame:
    """Standardise features by their mean and sample standard deviation.

    With ``negate`` (the default) the value is ``(mean - x) / stddev``, the
    reversed sign this encoding has always used; distances between points
    are the same either way. A zero or null deviation gives 0.0; a null
    value stays null. The statistics are one aggregate row, fetched once
    and applied as literals, so the table is not joined to anything.
    """
    stats = df.agg(*[F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(features)],
                   *[F.stddev_samp(F.col(c)).alias(f"s{i}") for i, c in enumerate(features)]
                   ).first()
    cols = [F.col(key)]
    for i, c in enumerate(features):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c)
        if sd is None or sd == 0.0 or mean is None:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            diff = (F.lit(mean) - x) if negate else (x - F.lit(mean))
            z = diff / F.lit(sd)
        cols.append(z.cast("double").alias(c))
    return df.select(*cols)


def exact_median(rows: DataFrame, key: str, value: str, bucket: int, times: str | None = None) -> DataFrame:
    """The exact median of a whole-numbered column per key: ``key, median`` (a double).

    Equal values are counted together in every task. The counts of buckets, ``bucket`` wide, show
    where the middle lies; only values of that bucket are then put in order. So no task holds all values of
    a key. The middle of an even number of values is the mean of two. Nulls play no part. A row stands for as
    many equal values as its column ``times`` says, or for one.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("bigint").alias("_value"))
              .agg(F.sum(times or F.lit(1)).alias("_n")).withColumn("_bucket", F.floor(F.col("_value") / F.lit(bucket))))
    before = lambda n, window: F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(n)
    buckets = counts.groupBy(key, "_bucket").agg(F.sum("_n").alias("_size"))
    ranked = buckets.select(key, "_bucket", "_size", before("_size", Window.partitionBy(key).orderBy("_bucket")).alias("_start"),
                            F.sum("_size").over(Window.partitionBy(key)).alias("_all"))
    # Ranks from 0: the two middle ones are the same for an odd number.
    low, high = F.expr("(_all - 1) div 2"), F.expr("_all div 2")
    holds = lambda start, size: ((start <= low) & (low < start + size)) | ((start <= high) & (high < start + size))
    middle = ranked.where(holds(F.col("_start"), F.col("_size"))).select(F.col(key).alias("_key"), F.col("_bucket").alias("_b"), "_start", "_all")
    inside = Window.partitionBy(key, "_bucket").orderBy("_value")
    found = (counts.join(middle, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b")))
             .withColumn("_start", F.col("_start") + before("_n", inside)).where(holds(F.col("_start"), F.col("_n"))))
    # One or two values are left per key.
    return found.groupBy(key).agg(((F.min("_value") + F.max("_value")) / 2).alias("median"))
