"""Engagement ratios and their tiered scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score tiers for the share of a course watched: (exclusive lower bound, score).
ENGAGEMENT_TIERS = [(0.9, 10), (0.5, 4), (0.25, 2)]


def ratio(num: Column, den: Column) -> Column:
    """Floating-point division; null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def tier_score(share: Column, tiers=ENGAGEMENT_TIERS, default: int = 0) -> Column:
    """Score of a share by strict lower bounds, checked from the highest tier down."""
    expr = None
    for bound, score in tiers:
        cond = share > F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(default)).cast("bigint")
