"""Bank-marketing jobs over ``bank_contacts``: encodings, a correlation
report, a job index, principal components and random forests."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import is_train
from quarry.operators import models
from quarry.operators.call_list import share_by_tenth, subscription_chances
from quarry.operators.cleansing import (
    BANK_FEATURES,
    BANK_FULL_COLUMNS,
    BANK_INDICATORS,
    cleanse_bank_compact,
    cleanse_bank_full,
)
from quarry.operators.indexing import fit_frequency_index, index_counts
from quarry.operators.stats import correlation_report
from quarry.plans.sqlgen import correlation_report_sql
from quarry.sources import read_table

# How an indexed outcome label reads back.
OUTCOME_TEXT = {"1.0": "yes", "0.0": "no"}

log = logging.getLogger(__name__)


def _raw(spark, base_dir):
    return read_table(spark, base_dir, "bank_contacts")


def bank_cleanse_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contact as 27 numbers under their true names."""
    return cleanse_bank_full(_raw(spark, base_dir))


def bank_cleanse_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contact as outcome plus ten numbers."""
    return cleanse_bank_compact(_raw(spark, base_dir))


def bank_outcome_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of the outcome with every other encoded column."""
    return correlation_report(cleanse_bank_full(_raw(spark, base_dir)), "OUTCOME",
                              BANK_FULL_COLUMNS[1:])


def bank_job_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job with its frequency index: ``job, job_index, n``."""
    return index_counts(_raw(spark, base_dir).select("job"), "job", "job_index")


def _model_rows(spark, base_dir):
    full = cleanse_bank_full(_raw(spark, base_dir))
    return models.non_null_rows(full, BANK_FEATURES)


def bank_pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 22 features projected on their top three principal components."""
    rows = _model_rows(spark, base_dir).select("CONTACT_ID", *BANK_FEATURES)
    return models.pca_projection(rows, BANK_FEATURES, k=3).select(
        "CONTACT_ID", "pc1", "pc2", "pc3")


@dataclass
class ForestReport:
    correlations: DataFrame
    predictions: DataFrame
    confusion: DataFrame
    accuracy: DataFrame


def bank_forest_report(spark: SparkSession, base_dir: str, pca_scope: str) -> ForestReport:
    """The forest workflow: outcome correlations, a label index over all
    rows, principal components (fitted on all rows or training rows only),
    a 20-tree forest on a 70/30 keyed split, decoded test predictions,
    their confusion matrix and accuracy."""
    raw = _raw(spark, base_dir).withColumn("outcome_text", F.col("outcome"))
    full = cleanse_bank_full(raw, keep=("outcome_text",))
    correlations = correlation_report(full, "OUTCOME", BANK_FULL_COLUMNS[1:])
    rows = models.non_null_rows(full, BANK_FEATURES)
    label_index = fit_frequency_index(rows, "OUTCOME", "label")
    result = models.forest_on_components(
        rows, "CONTACT_ID", label_index, BANK_FEATURES, OUTCOME_TEXT, "outcome_text",
        "predicted_outcome", pca_scope=pca_scope, k=3, seed=42, train_percent=70)
    return ForestReport(correlations,
                        result.predictions.withColumnRenamed("outcome_text", "outcome"),
                        result.confusion.withColumnRenamed("outcome_text", "outcome"),
                        result.accuracy)


def bank_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest predictions with components fitted on all rows before the split."""
    return bank_forest_report(spark, base_dir, "all").predictions


def bank_forest_train_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest predictions with components fitted on training rows only."""
    return bank_forest_report(spark, base_dir, "train").predictions


def _num(c):
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _yes(c):
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 'yes' THEN 1.0 ELSE 0.0 END"


def bank_call_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance to subscribe of every held-out contact; logs the share of subscribers in each tenth of the list."""
    scored = subscription_chances(_raw(spark, base_dir), is_train("contact_id"))
    for row in share_by_tenth(scored).collect():
        log.info("tenth %d: %d of %d contacts subscribed (%.3f)", row["tenth"], row["subscribers"], row["contacts"], row["share"])
    return scored


BANK_CLEANSE_FULL_SQL = f"""
SELECT contact_id AS CONTACT_ID, {_yes('outcome')} AS OUTCOME, {_num('age')} AS AGE,
       {_yes('has_default')} AS "DEFAULT", {_num('balance')} AS BALANCE, {_yes('loan')} AS LOAN,
       {_num('campaign')} AS CAMPAIGN, {_num('pdays')} AS PDAYS, {_num('previous')} AS PREVIOUS,
       {", ".join(f"CASE WHEN {src} = '{v}' THEN 1.0 ELSE 0.0 END AS \"{name}\""
                  for name, src, v in BANK_INDICATORS)}
FROM bank_contacts
"""

BANK_CLEANSE_COMPACT_SQL = f"""
SELECT CONTACT_ID, OUTCOME, AGE, SINGLE, MARRIED, DIVORCED, "PRIMARY", SECONDARY, TERTIARY,
       "DEFAULT", BALANCE, LOAN
FROM ({BANK_CLEANSE_FULL_SQL})
"""

BANK_OUTCOME_CORRELATIONS_SQL = correlation_report_sql(
    f"({BANK_CLEANSE_FULL_SQL})", "OUTCOME", BANK_FULL_COLUMNS[1:])

BANK_JOB_INDEX_SQL = """
SELECT job, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, job COLLATE "C" ASC) - 1 AS DOUBLE)
         AS job_index, n
FROM (SELECT job, CAST(COUNT(*) AS BIGINT) AS n FROM bank_contacts
      WHERE job IS NOT NULL GROUP BY job)
"""
