"""Car-segment jobs over ``car_specs``: cleansing, feature statistics,
standardisation and k-means segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import models
from quarry.operators.cleansing import cleanse_cars
from quarry.operators.stats import feature_stats, standardize
from quarry.sources import read_table

CAR_FEATURES = ["DOORS", "BODY", "HP", "RPM", "MPG"]


def _cleansed(spark, base_dir):
    return cleanse_cars(read_table(spark, base_dir, "car_specs"))


def car_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five numbers per car for clustering."""
    return _cleansed(spark, base_dir)


def car_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each car feature."""
    return feature_stats(_cleansed(spark, base_dir), CAR_FEATURES)


def car_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car features standardised as (mean - x) / stddev."""
    return standardize(_cleansed(spark, base_dir), CAR_FEATURES, "CAR_ID", negate=True)


@dataclass
class CarSegmentsReport:
    stats: DataFrame              # feature, mean, stddev
    standardized: DataFrame       # CAR_ID and the five standardised features
    segments: DataFrame           # CAR_ID, cluster
    sizes: DataFrame              # cluster, n


def car_segments_report(spark: SparkSession, base_dir: str) -> CarSegmentsReport:
    """The segmentation workflow: cleanse, report feature statistics,
    standardise, assemble, fit k-means (k=4, seed 1, 20 iterations) and
    report the cluster sizes."""
    df = _cleansed(spark, base_dir)
    stats = feature_stats(df, CAR_FEATURES)
    standardized = standardize(df, CAR_FEATURES, "CAR_ID", negate=True)
    segments = models.kmeans_segments(standardized, "CAR_ID", CAR_FEATURES, k=4, seed=1,
                                      max_iter=20)
    return CarSegmentsReport(stats, standardized, segments, models.cluster_sizes(segments))


def car_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means segments of the standardised cars: ``CAR_ID, cluster``."""
    return car_segments_report(spark, base_dir).segments


def car_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of cars in each segment."""
    return car_segments_report(spark, base_dir).sizes


CAR_CLEANSE_SQL = """
SELECT car_id AS CAR_ID,
       CASE WHEN doors IS NULL THEN NULL WHEN doors = 'two' THEN 1.0 ELSE 2.0 END AS DOORS,
       CASE WHEN body IS NULL THEN NULL WHEN body = 'sedan' THEN 1.0 ELSE 2.0 END AS BODY,
       TRY_CAST(trim(hp) AS DOUBLE) AS HP,
       TRY_CAST(trim(rpm) AS DOUBLE) AS RPM,
       TRY_CAST(trim(mpg_city) AS DOUBLE) AS MPG
FROM car_specs
"""

CAR_FEATURE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev "
    f"FROM ({CAR_CLEANSE_SQL})" for c in CAR_FEATURES)

CAR_STANDARDIZE_SQL = f"""
WITH c AS ({CAR_CLEANSE_SQL}),
s AS (SELECT {", ".join(f"AVG({c}) AS m_{c}, STDDEV_SAMP({c}) AS s_{c}" for c in CAR_FEATURES)}
      FROM c)
SELECT c.CAR_ID,
  {", ".join(
      f"CASE WHEN c.{c} IS NULL THEN NULL WHEN s.s_{c} IS NULL OR s.s_{c} = 0 THEN 0.0 "
      f"ELSE (s.m_{c} - c.{c}) / s.s_{c} END AS {c}" for c in CAR_FEATURES)}
FROM c, s
"""
