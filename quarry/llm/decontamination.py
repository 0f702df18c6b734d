"""Documents that hold benchmark questions, reworded with other numbers or names too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import hashes, lower_ascii, windows, with_computed, words
from quarry.llm.stored import checkpointed
from quarry.operators.joins import bounded_broadcast

UNITS = ("mm|cm|m|km|in|ft|yd|miles?|mg|g|kg|lbs?|oz|ml|l|litres?|liters?|gallons?|s|sec|seconds?|min|minutes?|"
         "h|hours?|days?|weeks?|months?|years?|meters?|metres?|degrees?|percent|dollars?|euros?|pounds?|cents?|%|°c|°f|°|\\$|€|£")
WINDOW = 5
NAME = r"\p{Lu}[\p{L}'’-]*"
ANYWHERE, INSIDE = r"(?<![\p{L}\p{N}'’-])", r"(?<=[\p{L}\p{N}] )"
BRACKETS = "()[]{}\"“”„«»"


def spaced(text: Column) -> Column:
    """The text with spaces for brackets and quotes, and one between a number and its unit."""
    text = F.translate(text, BRACKETS, " " * len(BRACKETS))
    return F.regexp_replace(text, rf"(?i)(?<=\p{{Nd}})(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", " ")


def template(text: Column, names: str = ANYWHERE) -> Column:
    """The text in lower case with numbers, units after numbers, and names (capitalised
    words, with ``INSIDE`` only those inside a sentence) replaced by ``<num>``, ``<unit>``
    and ``<name>``. Closing punctuation goes; the number of words stays the same."""
    text = F.regexp_replace(text, r"(?<=\S)[.,;:!?]+(?=[\x20\x09-\x0D]|$)", "\x01")
    text = F.regexp_replace(text, names + NAME, "<name>")
    text = F.regexp_replace(text, r"(?<![^\x20\x09-\x0D])[-+$€£]?\p{Nd}[\p{Nd}.,:/]*(?![^\x20\x09-\x0D\x01])", "<num>")
    text = F.regexp_replace(text, rf"(?i)(?<=<num>[\x20\x09-\x0D])(?:{UNITS})(?![^\x20\x09-\x0D\x01])", "<unit>")
    return lower_ascii(F.regexp_replace(text, "\x01", ""))


def template_words(texts: DataFrame, names: str = ANYWHERE) -> DataFrame:
    """Replace ``text`` by ``raw``, its words, and ``plain``, the words of its template."""
    texts = with_computed(texts, "text", spaced(F.coalesce(F.col("text"), F.lit(""))))
    texts = with_computed(texts, "template", template(F.col("text"), names))
    return with_computed(with_computed(texts, "raw", words(F.col("text"))), "plain", words(F.col("template"))).drop("text", "template")


def template_windows(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``at`` and ``window``: place and hash of every run of five template words."""
    hashed = with_computed(texts.select(*keys, F.col("plain").alias("_words")), "_hashes", hashes(F.col("_words")))
    runs = with_computed(hashed, "_windows", windows(F.col("_hashes"), WINDOW))
    return runs.select(*keys, F.posexplode("_windows").alias("at", "window"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``share`` and ``reworded`` for each leaked item.

    Windows of five template words are joined by hash. Slots must be consistent: in one
    alignment of an item with a document, equal values of the item must stand against
    equal values of the document, else the alignment is dropped. A document leaks an
    item if the remaining alignments hold at least ``min_share`` of the item's different
    windows. ``reworded`` is true if some slot has another value in the document.
    An item's first words of sentences match as names and also as they are, so that they
    are found in the middle of a sentence too.
    Windows with fewer than three plain words, and items without any other window, match nothing.
    """
    part = lambda name, at: F.slice(name, F.col(at) + 1, F.lit(WINDOW))
    benchmark = benchmark.select("item_id", "text").where("item_id is not null").dropDuplicates().withColumn("item_text", F.xxhash64("text"))
    place = ["item_id", "item_text", "item_at"]
    found_as = lambda names: (
        template_windows(template_words(benchmark, names), ["item_id", "item_text", "raw", "plain"])
        .select("item_id", "item_text", F.col("at").alias("item_at"), "window", part("raw", "at").alias("item_raw"),
                part("plain", "at").alias("item_plain")))
    items = checkpointed(found_as(ANYWHERE).where(F.size(F.filter("item_plain", lambda w: ~w.rlike("^<(num|unit|name)>$"))) >= 3))
    sizes = items.groupBy("item_id").agg(F.countDistinct("window").alias("n_windows"))
    # ``part`` is the same for both forms of a window, which count as one.
    parts = items.select(*place, F.col("window").alias("part"))
    items = checkpointed(items.union(found_as(INSIDE)).distinct().join(parts, place).drop("item_text"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    key = ["doc_id", "text_hash"]
    hits = checkpointed(template_windows(template_words(docs), key)
                        .join(bounded_broadcast(items.select("window", "item_id", "item_at", "part")), "window").distinct())
    likely = (hits.groupBy(*key, "item_id").agg(F.countDistinct("part").alias("n"))
              .join(F.broadcast(sizes), "item_id").where(F.col("n") >= min_share * F.col("n_windows"))
              .select(*key, "item_id"))
    likely = checkpointed(likely)
    equal = lambda a, b, names: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in names]
    texts = (docs.alias("d").join(bounded_broadcast(likely.select(*key).distinct()).alias("k"), equal("d", "k", key), "left_semi")
             .dropDuplicates(key))
    found = (hits.alias("h").join(likely.alias("k"), equal("h", "k", [*key, "item_id"]), "left_semi")
             .join(items, ["window", "item_id", "item_at", "part"]).alias("h")
             .join(template_words(texts).alias("t"), equal("h", "t", key))
             .select("h.*", (F.col("at") - F.col("item_at")).alias("shift"), part("raw", "at").alias("raw"), part("plain", "at").alias("plain"))
             .where(F.col("plain") == F.col("item_plain")))
    found = checkpointed(found)
    here = ["doc_id", "text_hash", "item_id", "shift"]
    slots = F.filter(F.arrays_zip("item_plain", "item_raw", "raw"), lambda s: s["item_plain"].rlike("^<(num|unit|name)>$"))
    bare = lambda c: F.regexp_replace(c, "[.,;:!?]+$", "")
    values = (found.select(*here, F.explode(slots).alias("s"))
              .groupBy(*here, bare(F.col("s.item_raw")).alias("value"))
              .agg(F.min(bare(F.col("s.raw"))).alias("low"), F.max(bare(F.col("s.raw"))).alias("high"))
              .groupBy(*here).agg(F.max(F.col("low") != F.col("high")).alias("clash"),
                                  F.max((F.col("low") != F.col("value")) | (F.col("high") != F.col("value"))).alias("changed")))
    aligned = found.select(*here, "part").distinct()
    return (aligned.alias("a").join(values.alias("v"), equal("a", "v", here), "left").where("clash is null or not clash")
            .groupBy("a.doc_id", "a.text_hash", "a.item_id")
            .agg(F.countDistinct("part").alias("n"), F.max(F.coalesce("changed", F.lit(False))).alias("reworded"))
            .join(F.broadcast(sizes), "item_id").withColumn("share", F.col("n") / F.col("n_windows"))
            .where(F.col("share") >= min_share).select("doc_id", "text_hash", "item_id", "share", "reworded"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``docs`` with ``contaminated`` and the leaked ``item_ids``, one row per input row.

    Null and short texts are clean; repeated rows are marked alike; an empty benchmark
    marks nothing. Other columns stay, except earlier ones of these two names.
    """
    leaks = checkpointed(benchmark_matches(docs, benchmark, min_share).groupBy("doc_id", "text_hash")
                         .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    key = F.xxhash64("d.text") == F.col("l.text_hash")
    return (docs.alias("d").join(bounded_broadcast(leaks.alias("l")), F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & key, "left")
            .select(*[F.col(f"d.{c}") for c in docs.columns if c not in ("item_ids", "contaminated")], F.col("l.item_ids").alias("item_ids"), F.col("l.item_ids").isNotNull().alias("contaminated")))
