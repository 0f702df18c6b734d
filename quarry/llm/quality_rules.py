"""Quality rules for documents, with lines repeated across a host taken out first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import WHITE, WHITE_RUN, hashes, lower_ascii, windows, with_computed, words
from quarry.llm.stored import checkpointed, stored_table
from quarry.operators.joins import bounded_broadcast

SYMBOLS = "#*$%&|<>"


def _repeated_words(triples: Column, ordered: Column) -> Column:
    """Words inside three-word windows found twice or more. ``ordered`` holds the
    windows as (hash, position), sorted, so equal windows are neighbours."""
    again = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]))
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(places, start, lambda acc, i: F.struct(
        i.alias("last"), (acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n")), lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(triples)) == F.size(triples), F.lit(0).cast("long")).otherwise(covered)


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of each whole text (0 for null)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    counted = docs.select(
        "*", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, WHITE_RUN, "")).cast("long").alias("word_chars"))
    counted = with_computed(counted, "_words", words(F.col("text"))).withColumn("n_words", F.size("_words").cast("long"))
    counted = with_computed(counted, "_hashes", hashes(F.col("_words"))).drop("_words")
    counted = with_computed(counted, "_triples", windows(F.col("_hashes"), 3)).drop("_hashes")
    counted = with_computed(counted, "_ordered", F.when(F.size(F.array_distinct("_triples")) < F.size("_triples"), F.sort_array(
        F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    return (counted.withColumn("n_repeat_words", _repeated_words(F.col("_triples"), F.col("_ordered")))
            .drop("_triples", "_ordered"))


def depleted_texts(docs: DataFrame, common_share: float, least: int, min_left: float, min_words: int) -> DataFrame:
    """``_host`` and ``_text`` (a hash) of texts that lose too much with their host's common lines.

    Lines are compared in lower case without outer white space. A line is common if
    more than ``common_share`` of its host's documents hold it, and more than ``least``
    of them; exact copies count as documents of their own, repeated rows do not. A text is
    depleted if less than ``min_left`` of its characters, or fewer than ``min_words`` words,
    lie in other lines.
    """
    copies = checkpointed(docs.groupBy("_host", "_text").agg(F.countDistinct(F.struct("doc_id")).alias("copies")))
    limits = copies.groupBy("_host").agg(F.greatest(F.lit(least), common_share * F.sum("copies")).alias("limit"))
    copied = bounded_broadcast(copies.where("copies > 1"))
    line = lower_ascii(F.btrim("line", F.lit(WHITE)))
    lines = (docs.select("_host", "_text", F.explode(F.split("text", "\n")).alias("line"))
             .select("_host", "_text", F.xxhash64(line).alias("line"), F.length(line).alias("chars"),
                     F.size(F.split(line, WHITE_RUN)).alias("words")).where("chars > 0")
             .groupBy("_host", "_text", "line").agg(F.sum("chars").alias("chars"), F.sum("words").alias("words")))
    lines = stored_table(lines, "host-lines")
    common = (lines.join(copied, ["_host", "_text"], "left")
              .groupBy("_host", "line").agg(F.sum(F.coalesce("copies", F.lit(1))).alias("n")).where(F.col("n") > least)
              .join(bounded_broadcast(limits), "_host").where(F.col("n") > F.col("limit")).select("_host", "line", F.lit(True).alias("common")))
    left = lambda size: F.sum(F.when(F.col("common"), 0).otherwise(F.col(size)))
    return (lines.join(common, ["_host", "line"], "left").groupBy("_host", "_text")
            .agg(left("chars").alias("left"), F.sum("chars").alias("chars"), left("words").alias("words"))
            .where((F.col("left") < min_left * F.col("chars")) | (F.col("words") < min_words)).select("_host", "_text", F.lit(True).alias("_depleted")))


def quality_verdicts(docs: DataFrame, host: str = "source", common_share: float = 0.01, least: int = 5,
                     min_left: float = 0.3, min_words: int = 50) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    ``base_failed``: fewer than ``min_words`` words, or more than half of the words in repeated
    three-word windows. ``kept``: not failed, and not depleted by the removal of lines
    common on its host (see ``depleted_texts``). Null hosts form one host; null texts
    have no words and fail; repeated rows each get the same verdict.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
                       F.xxhash64("text", F.length("text")).alias("_text"))
    measured = text_measures(docs).drop("text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(depleted_texts(docs, common_share, least, min_left, min_words), ["_host", "_text"], "left")
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("_depleted").isNull()).alias("kept")))
