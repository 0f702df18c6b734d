"""Cleansing recipes: each turns a raw all-text table into typed columns in a
single projection, so it fuses into the scan's generated code.

Numbers are read from text with outer blanks removed; unreadable text becomes
null instead of failing the job. Recodes compare exactly (case and blanks
count) and keep null as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import binary_recode, impute_sentinel, indicator, parse_double

# Horsepower written as "?" is filled with this constant, not a mean.
DEFAULT_HORSEPOWER_FILL = 80.0


def cleanse_fuel_economy(raw: DataFrame, fill: float = DEFAULT_HORSEPOWER_FILL) -> DataFrame:
    """Vehicles: ``VEHICLE_ID, MPG, CYLINDERS, DISPLACEMENT, HP, WEIGHT,
    ACCELERATION, MODELYEAR`` as doubles and ``NAME`` as stored; horsepower
    ``?`` becomes ``fill``."""
    return raw.select(
        F.col("vehicle_id").alias("VEHICLE_ID"),
        parse_double("mpg").alias("MPG"),
        parse_double("cylinders").alias("CYLINDERS"),
        parse_double("displacement").alias("DISPLACEMENT"),
        impute_sentinel("horsepower", "?", fill).alias("HP"),
        parse_double("weight").alias("WEIGHT"),
        parse_double("acceleration").alias("ACCELERATION"),
        parse_double("model_year").alias("MODELYEAR"),
        F.col("name").alias("NAME"),
    )


def cleanse_flowers(raw: DataFrame) -> DataFrame:
    """Flowers: ``FLOWER_ID``, four measurements as doubles, ``SPECIES`` as stored."""
    return raw.select(
        F.col("flower_id").alias("FLOWER_ID"),
        parse_double("sepal_length").alias("SEPAL_LENGTH"),
        parse_double("sepal_width").alias("SEPAL_WIDTH"),
        parse_double("petal_length").alias("PETAL_LENGTH"),
        parse_double("petal_width").alias("PETAL_WIDTH"),
        F.col("species").alias("SPECIES"),
    )


def cleanse_cars(raw: DataFrame) -> DataFrame:
    """Cars: ``CAR_ID, DOORS, BODY, HP, RPM, MPG``.

    Doors ``two`` is 1.0 and anything else 2.0; body ``sedan`` is 1.0 and
    anything else 2.0; ``MPG`` is the city figure.
    """
    return raw.select(
        F.col("car_id").alias("CAR_ID"),
        binary_recode("doors", "two", 1.0, 2.0).alias("DOORS"),
        binary_recode("body", "sedan", 1.0, 2.0).alias("BODY"),
        parse_double("hp").alias("HP"),
        parse_double("rpm").alias("RPM"),
        parse_double("mpg_city").alias("MPG"),
    )


def cleanse_messages(raw: DataFrame) -> DataFrame:
    """Messages: ``message_id``, ``label`` 1.0 for exactly ``spam`` else 0.0
    (null kept), ``message`` text as stored."""
    return raw.select(
        "message_id",
        binary_recode("label", "spam", 1.0, 0.0).alias("label"),
        F.col("text").alias("message"),
    )


# Indicator columns of the bank encoding: output name, source column, value matched.
BANK_INDICATORS = [
    ("SINGLE", "marital", "single"),
    ("MARRIED", "marital", "married"),
    ("DIVORCED", "marital", "divorced"),
    ("PRIMARY", "education", "primary"),
    ("SECONDARY", "education", "secondary"),
    ("TERTIARY", "education", "tertiary"),
    ("POUTCOME_FAILURE", "previous_outcome", "failure"),
    ("POUTCOME_OTHER", "previous_outcome", "other"),
    ("POUTCOME_UNKNOWN", "previous_outcome", "unknown"),
    ("JOB_UNEMPLOYED", "job", "unemployed"),
    ("JOB_SERVICES", "job", "services"),
    ("JOB_MANAGEMENT", "job", "management"),
    ("JOB_BLUE_COLLAR", "job", "blue-collar"),
    ("JOB_SELF_EMPLOYED", "job", "self-employed"),
    ("JOB_TECHNICIAN", "job", "technician"),
    ("JOB_ENTREPRENEUR", "job", "entrepreneur"),
    ("JOB_ADMIN", "job", "admin."),
    ("JOB_HOUSEMAID", "job", "housemaid"),
    ("JOB_RETIRED", "job", "retired"),
]

# The 27 encoded bank columns in output order.
BANK_FULL_COLUMNS = ["OUTCOME", "AGE", "DEFAULT", "BALANCE", "LOAN", "CAMPAIGN", "PDAYS",
                     "PREVIOUS"] + [name for name, _, _ in BANK_INDICATORS]

# The 22 model features: the first 22 encoded columns after OUTCOME.
BANK_FEATURES = BANK_FULL_COLUMNS[1:23]

# Columns of the compact encoding, after the id.
BANK_COMPACT_COLUMNS = ["OUTCOME", "AGE", "SINGLE", "MARRIED", "DIVORCED", "PRIMARY",
                        "SECONDARY", "TERTIARY", "DEFAULT", "BALANCE", "LOAN"]


def cleanse_bank_full(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bank contacts as ``CONTACT_ID`` and 27 doubles under their true names.

    Outcome, default and loan are 1.0 for ``yes``, else 0.0, null kept;
    age, balance, campaign, pdays and previous are parsed; each indicator
    is 1.0 when its column equals the listed value exactly, else 0.0, so an
    unlisted value gives zeros across its group. Raw columns named in
    ``keep`` are carried along after the encoded ones.
    """
    cols = [
        F.col("contact_id").alias("CONTACT_ID"),
        binary_recode("outcome", "yes", 1.0, 0.0).alias("OUTCOME"),
        parse_double("age").alias("AGE"),
        binary_recode("has_default", "yes", 1.0, 0.0).alias("DEFAULT"),
        parse_double("balance").alias("BALANCE"),
        binary_recode("loan", "yes", 1.0, 0.0).alias("LOAN"),
        parse_double("campaign").alias("CAMPAIGN"),
        parse_double("pdays").alias("PDAYS"),
        parse_double("previous").alias("PREVIOUS"),
    ]
    cols += [indicator(src, value).alias(name) for name, src, value in BANK_INDICATORS]
    return raw.select(*cols, *keep)


def cleanse_bank_compact(raw: DataFrame) -> DataFrame:
    """Bank contacts as ``CONTACT_ID`` plus outcome and ten numbers on age,
    marital status, education, default, balance and loan."""
    return cleanse_bank_full(raw).select("CONTACT_ID", *BANK_COMPACT_COLUMNS)
