"""Category indexing by falling frequency, for labels and features."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_frequency_index(df: DataFrame, column: str, output: str) -> StringIndexerModel:
    """Fit an index over the non-null values of ``column``: the most frequent
    value gets 0.0, ties go by value ascending.

    Only the distinct values and their counts reach the driver, so the cost
    is bounded by the number of categories, not by the table.
    """
    indexer = StringIndexer(inputCol=column, outputCol=output,
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(df.where(F.col(column).isNotNull()))


def index_counts(df: DataFrame, column: str, output: str,
                 model: StringIndexerModel | None = None) -> DataFrame:
    """Rows per distinct non-null value with its index: ``column, output, n``."""
    model = model or fit_frequency_index(df, column, output)
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    return model.transform(counts).select(column, output, "n")
