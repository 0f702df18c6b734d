"""Padded training batches from length buckets with the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.ranks import spread_rank

EXACT_LENGTHS = 512


def length_step(length: Column) -> Column:
    """The histogram step of a length: itself up to 511, then one of 256 steps per doubling."""
    drop = F.greatest(F.length(F.bin(length)) - 9, F.lit(0))
    return F.call_function("shiftright", length, drop) + drop * F.lit(EXACT_LENGTHS)


def best_boundaries(longest: np.ndarray, rows: np.ndarray, total: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths that minimise padding, by dynamic programming.

    The histogram steps come in ascending length with the longest length, the
    number of rows and the summed length of each. ``cost[j]`` is the least
    padding of the first ``j`` steps with the buckets allowed so far.
    """
    n = len(longest)
    rows, total = np.append(0, np.cumsum(rows)).astype(float), np.append(0, np.cumsum(total)).astype(float)
    cost, cuts = np.append(0.0, np.full(n, np.inf)), []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            padding = cost[:j] + longest[j - 1] * (rows[j] - rows[:j]) - (total[j] - total[:j])
            cut[j] = int(np.argmin(padding))
            new[j] = padding[cut[j]]
        cost = new
        cuts.append(cut)
    out, at = [], n
    for cut in reversed(cuts):
        out.append(int(longest[at - 1]))
        at = cut[at]
    return out[::-1]


def pack_by_length(items: DataFrame, order: list[Column], buckets: int = 16, token_budget: int = 262_144) -> DataFrame:
    """Put every row of ``items`` into a padded batch by its ``n_tokens``.

    A histogram of all lengths, at most a few thousand steps whatever the input,
    goes to the driver, which chooses ``buckets`` bucket lengths. A batch takes rows
    of one bucket until their padded length reaches ``token_budget``; a row longer
    than the budget has a batch of its own. Adds ``bucket_length`` (the padded
    length), ``batch`` (numbered from 0 in each bucket) and ``slot`` (the place in
    the batch). Every row is packed, empty and repeated ones too; a null length
    counts as 0.
    """
    items = items.withColumn("n_tokens", F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long"))
    steps = (items.groupBy(length_step(F.col("n_tokens")).alias("step"))
             .agg(F.max("n_tokens"), F.count(F.lit(1)), F.sum("n_tokens")).orderBy("step").collect())
    table = np.array([list(s)[1:] for s in steps], np.int64).reshape(-1, 3)
    bounds = best_boundaries(*table.T, buckets) if steps else [0]
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b).cast("long")) for b in bounds])
    parts = items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranked = spread_rank(items.withColumn("bucket_length", bucket), "bucket_length", F.xxhash64(*order), order, int(parts))
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("bucket_length"), F.lit(1)))).cast("long")
    return (ranked.withColumn("batch", F.floor(F.col("rank") / room).cast("long"))
            .withColumn("slot", F.pmod(F.col("rank"), room)).drop("rank"))


def pack_documents(docs: DataFrame, max_length: int = 65_536, buckets: int = 16, token_budget: int = 262_144) -> DataFrame:
    """Cut texts into pieces of at most ``max_length`` characters and pack them.

    ``n_tokens`` is a piece's UTF-8 length, its token count under a byte-level
    model; with the defaults every piece fits the budget. The pieces of a document,
    in order of ``piece``, join to its whole text. A null text is one empty piece.
    Returns ``doc_id``, ``piece``, ``text``, ``n_tokens`` and the batch columns.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.greatest(F.ceil(F.length(text) / F.lit(max_length)) - 1, F.lit(0)).cast("int")
    pieces = (docs.select("doc_id", text.alias("text"), F.explode(F.sequence(F.lit(0), last)).alias("piece"))
              .withColumn("text", F.when((F.col("piece") == 0) & (F.length("text") <= max_length), F.col("text"))
                          .otherwise(F.substring("text", F.col("piece") * max_length + 1, F.lit(max_length))))
              .withColumn("n_tokens", F.octet_length("text")))
    return pack_by_length(pieces, [F.col("doc_id"), F.col("piece")], buckets, token_budget)
