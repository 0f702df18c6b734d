"""Fuel-economy jobs over ``fuel_economy``: cleansing, a correlation report
and a least-squares model of MPG."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.hashing import split_bucket
from quarry.operators import models
from quarry.operators.cleansing import cleanse_fuel_economy
from quarry.operators.evaluation import r2_score
from quarry.operators.model_choice import MeasureChoice, choose_measures
from quarry.operators.schema import select_non_string_columns
from quarry.operators.stats import correlation_report, numeric_columns
from quarry.plans.sqlgen import correlation_report_sql, ols3_sql, split_bucket_sql
from quarry.sources import read_table

REGRESSION_FEATURES = ["DISPLACEMENT", "WEIGHT", "ACCELERATION"]
REGRESSION_LABEL = "MPG"
TRAIN_PERCENT = 90
ALL_MEASURES = ["CYLINDERS", "DISPLACEMENT", "HP", "WEIGHT", "ACCELERATION", "MODELYEAR"]
FOLDS = 5

log = logging.getLogger(__name__)


def _cleansed(spark, base_dir):
    return cleanse_fuel_economy(read_table(spark, base_dir, "fuel_economy"))


def fuel_economy_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric vehicle measures with unknown horsepower filled."""
    return _cleansed(spark, base_dir)


def fuel_economy_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleansed vehicle table without its text columns."""
    return select_non_string_columns(_cleansed(spark, base_dir))


def fuel_economy_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of MPG with every numeric measure, MPG itself included."""
    df = _cleansed(spark, base_dir)
    return correlation_report(df, REGRESSION_LABEL, numeric_columns(df, exclude=["VEHICLE_ID"]))


@dataclass
class FuelEconomyReport:
    correlations: DataFrame       # feature, corr (MPG against every measure)
    predictions: DataFrame        # VEHICLE_ID, label, prediction (test rows)
    coefficients: DataFrame       # term, coefficient
    r2: DataFrame                 # r2 on the test rows


def fuel_economy_report(spark: SparkSession, base_dir: str) -> FuelEconomyReport:
    """The regression workflow: cleanse with the horsepower fill, report the
    correlations of MPG, fit MPG on displacement, weight and acceleration
    over 90% of vehicles (keyed split), and report the coefficients and the
    R-squared of the held-out vehicles."""
    df = _cleansed(spark, base_dir)
    correlations = correlation_report(df, REGRESSION_LABEL,
                                      numeric_columns(df, exclude=["VEHICLE_ID"]))
    fit = models.linear_regression(df, "VEHICLE_ID", REGRESSION_LABEL, REGRESSION_FEATURES,
                                   seed=42, train_percent=TRAIN_PERCENT)
    return FuelEconomyReport(correlations, fit.predictions, fit.coefficients,
                             r2_score(fit.predictions, "label", "prediction"))


def fuel_economy_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted MPG of the held-out vehicles: ``VEHICLE_ID, label, prediction``."""
    return fuel_economy_report(spark, base_dir).predictions


def fuel_economy_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted weights and intercept: ``term, coefficient``."""
    return fuel_economy_report(spark, base_dir).coefficients


def fuel_economy_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    """R-squared of the regression on held-out vehicles."""
    return fuel_economy_report(spark, base_dir).r2


def fuel_economy_measures(spark: SparkSession, base_dir: str) -> MeasureChoice:
    """Errors of MPG regressions on every combination of measures, the best one and its coefficients."""
    return choose_measures(_cleansed(spark, base_dir), REGRESSION_LABEL, ALL_MEASURES, split_bucket("VEHICLE_ID") % FOLDS)


def fuel_economy_model_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated error of every combination of measures: ``measures, rmse``; logs the best model."""
    choice = fuel_economy_measures(spark, base_dir)
    terms = {r["term"]: r["coefficient"] for r in choice.coefficients.collect()}
    log.info("lowest error with %s: %s", ", ".join(choice.best), terms)
    return choice.errors


FUEL_ECONOMY_CLEANSE_SQL = """
SELECT vehicle_id AS VEHICLE_ID,
       TRY_CAST(trim(mpg) AS DOUBLE) AS MPG,
       TRY_CAST(trim(cylinders) AS DOUBLE) AS CYLINDERS,
       TRY_CAST(trim(displacement) AS DOUBLE) AS DISPLACEMENT,
       CASE WHEN horsepower = '?' THEN 80.0 ELSE TRY_CAST(trim(horsepower) AS DOUBLE) END AS HP,
       TRY_CAST(trim(weight) AS DOUBLE) AS WEIGHT,
       TRY_CAST(trim(acceleration) AS DOUBLE) AS ACCELERATION,
       TRY_CAST(trim(model_year) AS DOUBLE) AS MODELYEAR,
       name AS NAME
FROM fuel_economy
"""

FUEL_ECONOMY_NUMERIC_COLUMNS_SQL = f"""
SELECT VEHICLE_ID, MPG, CYLINDERS, DISPLACEMENT, HP, WEIGHT, ACCELERATION, MODELYEAR
FROM ({FUEL_ECONOMY_CLEANSE_SQL})
"""

FUEL_ECONOMY_CORRELATIONS_SQL = correlation_report_sql(
    f"({FUEL_ECONOMY_CLEANSE_SQL})", "MPG",
    ["MPG", "CYLINDERS", "DISPLACEMENT", "HP", "WEIGHT", "ACCELERATION", "MODELYEAR"])

_REG_ROWS = f"""
(SELECT *, {split_bucket_sql('VEHICLE_ID')} < {TRAIN_PERCENT} AS is_train
 FROM ({FUEL_ECONOMY_CLEANSE_SQL})
 WHERE MPG IS NOT NULL AND DISPLACEMENT IS NOT NULL AND WEIGHT IS NOT NULL
   AND ACCELERATION IS NOT NULL)
"""

_REG_FIT = ols3_sql(f"(SELECT * FROM {_REG_ROWS} WHERE is_train)", "MPG", REGRESSION_FEATURES)

FUEL_ECONOMY_REGRESSION_SQL = f"""
WITH fit AS ({_REG_FIT})
SELECT r.VEHICLE_ID, r.MPG AS label,
       fit.b0 + fit.b1 * r.DISPLACEMENT + fit.b2 * r.WEIGHT + fit.b3 * r.ACCELERATION
         AS prediction
FROM {_REG_ROWS} r, fit
WHERE NOT r.is_train
"""

FUEL_ECONOMY_COEFFICIENTS_SQL = f"""
WITH fit AS ({_REG_FIT})
SELECT 'DISPLACEMENT' AS term, b1 AS coefficient FROM fit
UNION ALL SELECT 'WEIGHT', b2 FROM fit
UNION ALL SELECT 'ACCELERATION', b3 FROM fit
UNION ALL SELECT 'intercept', b0 FROM fit
"""

FUEL_ECONOMY_R2_SQL = f"""
SELECT 1 - SUM((label - prediction) * (label - prediction))
         / NULLIF(SUM((label - m) * (label - m)), 0) AS r2
FROM (SELECT *, AVG(label) OVER () AS m FROM ({FUEL_ECONOMY_REGRESSION_SQL}))
"""
