"""Model evaluation as aggregates over prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Long-form confusion matrix: ``label, prediction, n``; empty cells have no row."""
    return predictions.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def accuracy(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows predicted correctly, and that share as a whole percent
    rounded half up: ``accuracy, percent``."""
    acc = F.avg((F.col(label) == F.col(prediction)).cast("double"))
    return (predictions.agg(acc.alias("accuracy"))
            .select("accuracy", F.round(F.col("accuracy") * 100).cast("bigint").alias("percent")))


def r2_score(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """Coefficient of determination, 1 - SSE / SST: ``r2``.

    Null when there are no rows or all labels are equal. SST is taken as the
    population variance times the count, which Spark computes stably in one
    pass together with SSE.
    """
    y, p = F.col(label), F.col(prediction)
    sse = F.sum((y - p) * (y - p))
    sst = F.var_pop(y) * F.count(y)
    return predictions.agg((F.lit(1.0) - F.try_divide(sse, sst)).alias("r2"))
