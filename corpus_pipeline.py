"""From raw documents to packed training batches.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import mark_contaminated
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.ngram_join import ngram_groups
from quarry.llm.packing import pack_documents
from quarry.llm.stored import checkpointed, stored_table
from quarry.llm.toxicity import score_toxicity
from quarry.operators.joins import bounded_broadcast
from quarry.sources.tables import read_table


def _rows_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (``left_semi``) or without (``left_anti``) an id in ``ids``."""
    ids = bounded_broadcast(checkpointed(ids.select("doc_id").distinct()))
    return docs.alias("d").join(ids.alias("i"), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, learned from the ``labels`` table."""
    scores = score_toxicity(docs, read_table(spark, base_dir, "labels"))
    return _rows_by_id(docs, scores.where("score >= 0.7"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; ``n_chars`` follows.

    A document that loses all its text this way is a copy and goes; empty ones stay."""
    shorter = dedup_lines(docs).where("n_removed = 0 or text is null or text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near copies, five-word shingles at 0.8; of rows
    that share an id one stays. Rows with a null id all stay."""
    groups = checkpointed(ngram_groups(docs, size=5, least=0.8))
    kept = _rows_by_id(docs, groups.where("component_id < doc_id"), "left_anti")
    repeated = checkpointed(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"))
    return _rows_by_id(kept, repeated, "left_anti").union(_rows_by_id(kept, repeated, "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    marked = mark_contaminated(docs, read_table(spark, base_dir, "benchmark"))
    return marked.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents with their places in padded batches."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
