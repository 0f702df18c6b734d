"""Cleansing recipes, schema filter and statistics: unit cases and SQL comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from quarry.operators.cleansing import cleanse_bank_full, cleanse_cars, cleanse_fuel_economy
from quarry.operators.schema import is_not_string, select_non_string_columns
from quarry.operators.stats import correlation_report, feature_stats, standardize
from quarry.plans import bank, cars, flowers, vehicles
from tests.conftest import assert_same_rows, scale_dir

FUEL = ("vehicle_id bigint, mpg string, cylinders string, displacement string, "
        "horsepower string, weight string, acceleration string, model_year string, name string")


def test_vehicle_row_clean(spark):
    raw = spark.createDataFrame(
        [(1, "24.5", "4", "121", "95", "2410", "15.5", "76", "Brook wagon")], FUEL)
    row = cleanse_fuel_economy(raw).collect()[0]
    assert tuple(row) == (1, 24.5, 4.0, 121.0, 95.0, 2410.0, 15.5, 76.0, "Brook wagon")


def test_vehicle_row_unknown_horsepower_is_filled(spark):
    raw = spark.createDataFrame(
        [(1, "24.5", "4", "121", "?", "2410", "15.5", "76", "Brook wagon"),
         (2, " 31 ", "4", "98", " ?", "x", "", "79", None)], FUEL)
    rows = {r.VEHICLE_ID: r for r in cleanse_fuel_economy(raw, fill=85.0).collect()}
    assert rows[1].HP == 85.0
    assert rows[2].MPG == 31.0 and rows[2].HP is None and rows[2].WEIGHT is None
    assert rows[2].ACCELERATION is None and rows[2].NAME is None


def test_type_filter():
    assert is_not_string(StructField("LENGTH", DoubleType()))
    assert not is_not_string(StructField("LENGTH", StringType()))


def test_select_non_string_keeps_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0, "b", 3)], "x long, s string, y double, t string, z int")
    assert select_non_string_columns(df).columns == ["x", "y", "z"]


def test_car_recodes(spark):
    raw = spark.createDataFrame(
        [(1, "two", "sedan", "100", "5000", "30"), (2, "?", "Sedan", "x", "5000", "30"),
         (3, None, None, "1", "2", "3")],
        "car_id bigint, doors string, body string, hp string, rpm string, mpg_city string")
    got = {r.CAR_ID: tuple(r)[1:] for r in cleanse_cars(raw).collect()}
    assert got == {1: (1.0, 1.0, 100.0, 5000.0, 30.0), 2: (2.0, 2.0, None, 5000.0, 30.0),
                   3: (None, None, 1.0, 2.0, 3.0)}


def test_bank_indicators_group_zero_for_unlisted(spark):
    cols = ["contact_id", "age", "job", "marital", "education", "has_default", "balance",
            "housing", "loan", "contact", "day", "month", "duration", "campaign", "pdays",
            "previous", "previous_outcome", "outcome"]
    raw = spark.createDataFrame(
        [(1, "30", "student", "single", "unknown", "no", "-5", "no", "yes", "cellular", "1",
          "may", "10", "2", "-1", "0", "success", "yes"),
         (2, "40", "admin.", "married", "tertiary", "yes", None, "no", "no", "cellular", "1",
          "may", "10", "2", "5", "1", "failure", "no")],
        ", ".join(f"{c} {'bigint' if c == 'contact_id' else 'string'}" for c in cols))
    rows = {r.CONTACT_ID: r for r in cleanse_bank_full(raw).collect()}
    a, b = rows[1], rows[2]
    assert (a.OUTCOME, a.AGE, a.BALANCE, a.LOAN, a.PDAYS) == (1.0, 30.0, -5.0, 1.0, -1.0)
    assert a.SINGLE == 1.0 and a.PRIMARY == a.SECONDARY == a.TERTIARY == 0.0
    assert a.POUTCOME_FAILURE == a.POUTCOME_OTHER == a.POUTCOME_UNKNOWN == 0.0
    assert all(a[c] == 0.0 for c in a.asDict() if c.startswith("JOB_"))
    assert b.JOB_ADMIN == 1.0 and b.BALANCE is None and b.DEFAULT == 1.0 and b.TERTIARY == 1.0


def test_correlation_handles_constant_and_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0, None), (2.0, 4.0, 5.0, 1.0), (3.0, 6.5, 5.0, None), (None, 1.0, 5.0, 2.0)],
        "y double, x double, c double, n double")
    got = {r.feature: r.corr for r in correlation_report(df, "y", ["x", "c", "n", "y"]).collect()}
    assert got["c"] is None and got["n"] is None
    assert got["y"] == pytest.approx(1.0)
    assert got["x"] == pytest.approx(float(np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.0, 6.5])[0, 1]))


def test_stats_and_reversed_standardisation(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 3.0, 7.0), (3, None, 7.0)],
                               "id long, a double, k double")
    stats = {r.feature: (r.mean, r.stddev) for r in feature_stats(df, ["a", "k"]).collect()}
    assert stats["a"][0] == 2.0 and stats["a"][1] == pytest.approx(2 ** 0.5)
    assert stats["k"] == (7.0, 0.0)
    z = {r.id: (r.a, r.k) for r in standardize(df, ["a", "k"], "id").collect()}
    assert z[1][0] == pytest.approx(1 / 2 ** 0.5) and z[2][0] == pytest.approx(-1 / 2 ** 0.5)
    assert z[3] == (None, 0.0) and z[1][1] == 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (vehicles.fuel_economy_cleanse, vehicles.FUEL_ECONOMY_CLEANSE_SQL),
    (vehicles.fuel_economy_numeric_columns, vehicles.FUEL_ECONOMY_NUMERIC_COLUMNS_SQL),
    (vehicles.fuel_economy_correlations, vehicles.FUEL_ECONOMY_CORRELATIONS_SQL),
    (vehicles.fuel_economy_regression, vehicles.FUEL_ECONOMY_REGRESSION_SQL),
    (vehicles.fuel_economy_coefficients, vehicles.FUEL_ECONOMY_COEFFICIENTS_SQL),
    (vehicles.fuel_economy_r2, vehicles.FUEL_ECONOMY_R2_SQL),
    (flowers.flower_cleanse, flowers.FLOWER_CLEANSE_SQL),
    (flowers.flower_class_distribution, flowers.FLOWER_CLASS_DISTRIBUTION_SQL),
    (flowers.flower_species_correlations, flowers.FLOWER_SPECIES_CORRELATIONS_SQL),
    (cars.car_cleanse, cars.CAR_CLEANSE_SQL),
    (cars.car_feature_stats, cars.CAR_FEATURE_STATS_SQL),
    (cars.car_standardize, cars.CAR_STANDARDIZE_SQL),
    (bank.bank_cleanse_full, bank.BANK_CLEANSE_FULL_SQL),
    (bank.bank_cleanse_compact, bank.BANK_CLEANSE_COMPACT_SQL),
    (bank.bank_outcome_correlations, bank.BANK_OUTCOME_CORRELATIONS_SQL),
    (bank.bank_job_index, bank.BANK_JOB_INDEX_SQL),
])
def test_matches_sql(spark, duck_views, scale, job, sql):
    base = scale_dir(scale)
    assert_same_rows(job(spark, base), duck_views(base).execute(sql).fetchall(), digits=6)


def test_numeric_rule_is_by_type(spark):
    df = vehicles.fuel_economy_numeric_columns(spark, scale_dir("sf0.001"))
    assert df.columns == ["VEHICLE_ID", "MPG", "CYLINDERS", "DISPLACEMENT", "HP", "WEIGHT",
                          "ACCELERATION", "MODELYEAR"]
    assert all(t != "string" for _, t in df.dtypes)


def test_keyed_split_ignores_partitioning(spark):
    from quarry.functions.hashing import split_bucket
    base = scale_dir("sf0.01")
    df = spark.read.parquet(f"{base}/sms_messages.parquet").select("message_id")
    a = df.select("message_id", split_bucket("message_id").alias("b"))
    b = df.repartition(13).select("message_id", split_bucket("message_id").alias("b"))
    assert sorted(a.collect()) == sorted(b.collect())
    shares = a.agg(F.avg((F.col("b") < 70).cast("double"))).first()[0]
    assert 0.6 < shares < 0.8
