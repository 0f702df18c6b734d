"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.set_join import PLACE, SetJoin, ranked_shingles, rare_heads, rarity_levels
from quarry.llm.stored import checkpointed, stored_table
from quarry.operators.joins import bounded_broadcast


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "text"))


def _same_row(docs: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Join on the id and text that tell documents apart; ``others`` is (``doc_id``, ``text_hash``, ...)."""
    return docs.alias("d").join(others.alias("o"), F.col("d.doc_id").eqNullSafe(F.col("o.doc_id"))
                                & (F.xxhash64("d.text") == F.col("o.text_hash")), how)


def dedup_lines(docs: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """Remove every line whose word shingles are similar to those of an earlier line.

    Earlier means a smaller ``doc_id``, then a smaller line number; null ids come
    first. Similar means a Jaccard similarity of at least ``least`` between the sets
    of ``size``-word shingles. A line with fewer words has one shingle, all of them in
    order, so it goes if an earlier line has the same words; lines without words stay. A line
    also goes if the earlier line is itself removed.

    Different texts under one id are different documents, in the order of a hash of the text;
    repeated rows count as one place and end alike. Texts and lines may have any length. Returns
    ``docs`` with the shortened ``text``, plus ``n_lines`` and ``n_removed``; null texts stay null. An
    empty table gives no rows.
    """
    levels = rarity_levels(docs)

    def items_of(places: DataFrame) -> DataFrame:
        near = _same_row(docs.select("doc_id", "text"), bounded_broadcast(places.select("doc_id", "text_hash").distinct()), "left_semi")
        at = _lines(near).alias("l").join(bounded_broadcast(places).alias("p"), F.col("l.doc_id").eqNullSafe(F.col("p.doc_id"))
                                          & (F.col("l.text_hash") == F.col("p.text_hash")) & (F.col("l.at") == F.col("p.at")))
        return ranked_shingles(at.select("id", "l.text"), levels, size)

    heads = stored_table(rare_heads(ranked_shingles(_lines(docs), levels, size), least), "lines")
    join = SetJoin(heads, least, items_of)
    # Sets are numbered by their first places, so ``id`` is the later line of a pair.
    found = checkpointed(join.links_to_first().select("id").distinct().withColumn("similar", F.lit(True)))
    # Lines found already need no further match, but stay as partners of the rest.
    group = join.sets.select("id").join(bounded_broadcast(found), "id", "left").select("id", F.when(F.col("similar").isNull(), F.col("id")).alias("group"))
    found = found.union(join.other_links(group).select("id", F.lit(True))).distinct()
    sets = (join.sets.join(bounded_broadcast(found), "id", "left").where("similar or units > 1").select("set", "first", "similar"))
    gone = (heads.select("set", *PLACE).join(bounded_broadcast(sets), "set")
            .where(F.col("similar") | (F.struct(*PLACE) != F.col("first"))).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("gone")))
    gone = stored_table(gone, "removed-lines")
    names = [F.col(f"d.{c}") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    lines = F.split("d.text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("o.gone", i)), "\n")
    left = F.when(F.col("o.gone").isNull(), F.col("d.text")).otherwise(kept)
    whole = _same_row(docs, bounded_broadcast(gone), "left").select(
        *names, left.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("o.gone"), F.lit(0)).alias("n_removed"))
    return whole.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
