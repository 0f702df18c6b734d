"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import checkpointed


def _smallest(links: DataFrame) -> DataFrame:
    """``a``, ``b`` and the smallest of ``a`` and everything linked with it as ``low``."""
    low = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every linked id.

    ``links`` has the long columns ``a`` and ``b``. Links are moved towards the
    smallest neighbour until every id hangs on its component's smallest one: first
    the larger neighbours of each id, then the smaller ones. The number of rounds grows
    with the logarithm of the longest chain, and each round ends in a checkpoint. Ids
    without links are absent.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low")).where("a <> b")
        links = checkpointed(small.distinct())
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
