"""Shards of nearly equal size from sampled range boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    size = 1 << len(bounds).bit_length()
    table = F.from_json(F.lit(str(bounds + [2**63 - 1] * (size - len(bounds)))), "array<bigint>")
    steps = F.array(*[F.lit(size >> k) for k in range(1, size.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(table, at + step - 1) <= key, step).otherwise(0))


def size_balanced_shards(docs: DataFrame, shards: int = 16, samples_per_range: int = 64) -> DataFrame:
    """Deal documents to ``shards`` shards with nearly equal bytes.

    A document weighs its UTF-8 bytes plus 1 (a null text weighs 1). The key is a
    hash of the text, so equal texts are neighbours in key order and share a shard,
    unless together they exceed a hundredth of a shard.

    1. A sample of keys, drawn in proportion to size, gives boundaries of ranges
       with nearly equal bytes; there are as many ranges as shuffle partitions.
    2. Bytes and rows of every range are counted. In a range above twice its share, a text
       with very many copies is subdivided by document id; other texts stay as they are.
    3. Running totals over the ranges and inside each give every row its place in
       the whole order, and so its shard and slot.

    Returns ``doc_id``, ``size``, ``text_crc32`` (unsigned, of the UTF-8 text; 0 for
    null), ``shard`` and ``slot`` (from 0 in each shard, without gaps), one row per
    input row; repeated and null ids are kept.
    """
    ranges = max(4 * shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    chance = (F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    draws = F.floor(F.col("size") * F.lit(ranges * samples_per_range / max(total, 1)) + chance).cast("int")
    drawn = (rows.select("key", draws.alias("draws")).where("draws > 0")
             .groupBy("key").agg(F.sum("draws").alias("draws")).orderBy("key").collect())
    share, seen, bounds = sum(r.draws for r in drawn) / ranges, 0, []
    for r in drawn:
        if seen >= share * (len(bounds) + 1):
            bounds.append(r.key)
        seen += r.draws

    rows = rows.withColumn("range", _range_of(F.col("key"), bounds))
    full = [r["range"] for r in rows.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * total / ranges).collect()]
    large = (rows.where(F.col("range").isin(full)).groupBy("key").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > max(total / ranges, total / shards / 100)).collect())
    part = [F.when(F.col("key") == r["key"], F.pmod(F.xxhash64("doc_id"), F.lit(int(r.bytes * ranges / total) + 1)) + 1) for r in large]
    rows = rows.withColumn("part", F.coalesce(*part, F.lit(0)).cast("int"))

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(rows.groupBy("range", "part").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n"))
                         .select("range", "part", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("bytes_before"),
                                 F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part")
    order = inside.orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("range", "part", "key")
    placed = (rows.withColumn("_to", F.sum("size").over(order)).withColumn("_row", F.count(F.lit(1)).over(order))
              .withColumn("_first", F.min(F.col("_to") - F.col("size")).over(same))
              .withColumn("_group", F.sum("size").over(same))
              .join(starts, ["range", "part"]))
    whole = F.col("_group") <= total / shards / 100
    at = F.col("bytes_before") + F.when(whole, F.col("_first")).otherwise(F.col("_to") - F.col("size"))
    placed = placed.select("doc_id", "size", "text_crc32",
                           F.least(F.floor(at * F.lit(shards) / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"),
                           (F.col("rows_before") + F.col("_row")).alias("_place"))
    firsts = F.broadcast(placed.groupBy("shard").agg(F.min("_place").alias("_start")))
    return placed.join(firsts, "shard").select("doc_id", "size", "text_crc32", "shard",
                                               (F.col("_place") - F.col("_start")).cast("long").alias("slot"))
