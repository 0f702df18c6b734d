"""One job per operator over the ``documents`` table of a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    class_ngrams, decontamination, line_dedup, merkle, ngram_join, packing,
    quality_model, quality_rules, repeated_spans, sharding, toxicity, whitening,
)
from quarry.llm.columns import lower_ascii
from quarry.llm import token_counts as tokens
from quarry.sources.tables import read_table


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the 50k byte-level vocabulary, and
    whether it exceeds 1,024 tokens. The vocabulary's folder defaults to the
    environment variable TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.token_counts(read_table(spark, base_dir, "documents"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """A padded training batch for every piece of every document."""
    return packing.pack_documents(read_table(spark, base_dir, "documents")).drop("text")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with the slot of each document."""
    shards = sharding.size_balanced_shards(read_table(spark, base_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules.quality_verdicts(read_table(spark, base_dir, "documents"))


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, and which."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (decontamination.mark_contaminated(docs, read_table(spark, base_dir, "benchmark"))
            .select("doc_id", "item_ids", "contaminated"))


def document_unique_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def document_ngram_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.ngram_groups(read_table(spark, base_dir, "documents"))


def document_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones."""
    cut = repeated_spans.remove_repeated_spans(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it reaches 0.7."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    return toxicity.score_toxicity(docs, labels).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_class_ngram_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = class_ngrams.score_texts(docs, docs.where(~held))
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])


def document_manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document in a hash tree, tried on a copy in which a third of the texts lost its capitals."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return merkle.prove_rows(read_table(spark, base_dir, "documents"),
                             F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text")))


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, and whether it reaches 0.5."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    return quality_model.score_quality(docs, labels).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
