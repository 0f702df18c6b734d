"""Flower-species jobs over ``flowers``: cleansing, class counts, a
correlation report and a classification tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.cleansing import cleanse_flowers
from quarry.operators.indexing import fit_frequency_index, index_counts
from quarry.operators.stats import correlation_report
from quarry.plans.sqlgen import correlation_report_sql
from quarry.sources import read_table

MEASUREMENTS = ["SEPAL_LENGTH", "SEPAL_WIDTH", "PETAL_LENGTH", "PETAL_WIDTH"]


def _cleansed(spark, base_dir):
    return cleanse_flowers(read_table(spark, base_dir, "flowers"))


def flower_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flower measurements as numbers under fixed names."""
    return _cleansed(spark, base_dir)


def flower_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per species with its label index: ``species, species_index, n``."""
    flowers = read_table(spark, base_dir, "flowers").select("species")
    return index_counts(flowers, "species", "species_index")


def flower_species_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of the indexed species with each measurement."""
    df = _cleansed(spark, base_dir)
    index = fit_frequency_index(df, "SPECIES", "species_index")
    return correlation_report(index.transform(df), "species_index", MEASUREMENTS)


@dataclass
class FlowerTreeReport:
    distribution: DataFrame
    correlations: DataFrame
    predictions: DataFrame
    confusion: DataFrame
    accuracy: DataFrame


def flower_tree_report(spark: SparkSession, base_dir: str) -> FlowerTreeReport:
    """The whole species workflow: class counts with label indexes, the
    species correlation report, a Gini tree on a 70/30 keyed split,
    decoded test predictions, their confusion matrix and accuracy."""
    df = _cleansed(spark, base_dir)
    index = fit_frequency_index(df, "SPECIES", "species_index")
    distribution = index_counts(df.select(F.col("SPECIES").alias("species")), "species",
                                "species_index")
    correlations = correlation_report(index.transform(df), "species_index", MEASUREMENTS)
    result = models.decision_tree(df, "FLOWER_ID", "SPECIES", index, MEASUREMENTS,
                                  "predicted_species", seed=42, train_percent=70)
    predictions = result.predictions.select(
        "FLOWER_ID", F.col("SPECIES").alias("species"), "predicted_species")
    confusion = result.confusion.withColumnRenamed("SPECIES", "species")
    return FlowerTreeReport(distribution, correlations, predictions, confusion, result.accuracy)


def flower_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision-tree species predictions of the test flowers."""
    return flower_tree_report(spark, base_dir).predictions


def flower_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """True against predicted species counts on the test flowers."""
    return flower_tree_report(spark, base_dir).confusion


def flower_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of test flowers whose species was predicted correctly."""
    return flower_tree_report(spark, base_dir).accuracy


FLOWER_CLEANSE_SQL = """
SELECT flower_id AS FLOWER_ID,
       TRY_CAST(trim(sepal_length) AS DOUBLE) AS SEPAL_LENGTH,
       TRY_CAST(trim(sepal_width) AS DOUBLE) AS SEPAL_WIDTH,
       TRY_CAST(trim(petal_length) AS DOUBLE) AS PETAL_LENGTH,
       TRY_CAST(trim(petal_width) AS DOUBLE) AS PETAL_WIDTH,
       species AS SPECIES
FROM flowers
"""

FLOWER_CLASS_DISTRIBUTION_SQL = """
SELECT species,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, species COLLATE "C" ASC) - 1 AS DOUBLE)
         AS species_index,
       n
FROM (SELECT species, CAST(COUNT(*) AS BIGINT) AS n FROM flowers
      WHERE species IS NOT NULL GROUP BY species)
"""

FLOWER_SPECIES_CORRELATIONS_SQL = correlation_report_sql(
    f"(SELECT c.*, d.species_index FROM ({FLOWER_CLEANSE_SQL}) c "
    f"JOIN ({FLOWER_CLASS_DISTRIBUTION_SQL}) d ON c.SPECIES = d.species)",
    "species_index", MEASUREMENTS)
