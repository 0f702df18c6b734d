"""A call list for the bank: every contact's chance to subscribe, from what is known before the call."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_double
from quarry.operators.models import _fit

# The duration of a call is known only once it is over, so it is no input.
CATEGORIES = ["job", "marital", "education", "has_default", "housing", "loan", "contact", "month", "previous_outcome"]
NUMBERS = ["age", "balance", "day", "campaign", "pdays", "previous"]
UNKNOWN = "(none)"


def _inputs(contacts: DataFrame) -> DataFrame:
    """Categories without nulls; numbers on a log scale, 0 with a mark of their own where unreadable."""
    def log_scale(name: str) -> Column:
        value = parse_double(name)
        return F.coalesce(F.signum(value) * F.log1p(F.least(F.abs(value), F.lit(1e300))), F.lit(0.0))

    return contacts.select(
        F.col("contact_id").alias("CONTACT_ID"), "outcome",
        *[F.coalesce(F.trim(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORIES], *[log_scale(c).alias(c) for c in NUMBERS],
        *[parse_double(c).isNull().cast("double").alias(f"no_{c}") for c in NUMBERS])


def subscription_chances(contacts: DataFrame, train: Column) -> DataFrame:
    """``CONTACT_ID, outcome, probability`` of every contact outside ``train``.

    A logistic regression learns from the ``train`` rows alone. Its intercept is not penalised, so its mean
    probability there equals the share of subscribers, and the probabilities can be read as such. Values
    that training never saw, and null or unreadable ones, have a category of their own, so each row is scored.
    """
    rows = contacts.withColumn("_train", F.coalesce(train, F.lit(False)))
    learn = _inputs(rows.where("_train AND outcome IS NOT NULL")).withColumn("label", (F.col("outcome") == "yes").cast("double"))
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    steps = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, *NUMBERS, *[f"no_{c}" for c in NUMBERS]], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=100)])
    scored = _fit(steps, learn).transform(_inputs(rows.where("NOT _train")))
    return scored.select("CONTACT_ID", "outcome", vector_to_array("probability")[1].alias("probability"))


def share_by_tenth(scored: DataFrame) -> DataFrame:
    """How well the list is ordered: ``tenth, contacts, subscribers, share``; tenth 1 has the highest probabilities.

    The borders come from a quantile summary, so no task sorts the list, and equal probabilities stay in one tenth.
    """
    borders = scored.approxQuantile("probability", [k / 10 for k in range(9, 0, -1)], 0.0005)
    tenth = sum(((F.col("probability") <= b).cast("int") for b in borders), F.lit(1))
    return (scored.groupBy(tenth.alias("tenth"))
            .agg(F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("outcome") == "yes").alias("subscribers"))
            .withColumn("share", F.col("subscribers") / F.col("contacts")).orderBy("tenth"))
