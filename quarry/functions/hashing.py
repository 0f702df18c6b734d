"""Stable hashes for train/test assignment by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hashed word buckets, 2^18.
DEFAULT_NUM_BUCKETS = 262144


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_bucket(key: str | Column, seed: int = 42) -> Column:
    """A number 0-99 fixed by the key alone.

    The first eight hex digits of ``md5("<seed>:<key>")`` read as an integer,
    modulo 100. It depends on neither row order nor partitioning, so a split
    made from it is the same on every run and every cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return (F.conv(hex8, 16, 10).cast("bigint") % F.lit(100)).cast("int")


def is_train(key: str | Column, seed: int = 42, train_percent: int = 70) -> Column:
    """True for keys whose split bucket is below ``train_percent``."""
    return split_bucket(key, seed) < F.lit(train_percent)
