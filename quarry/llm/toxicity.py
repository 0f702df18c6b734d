"""Toxicity scores from boosted trees over dense text features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import checkpointed
from quarry.llm.textbatch import LOWER, slices, span_hashes, word_spans
from quarry.operators.joins import bounded_broadcast

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                 "tú ti tus usted ustedes vosotros")
STEM = 5
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
SHOUTS = np.isin(np.arange(256), [33, 63])


def _terms(data: np.ndarray, offsets: np.ndarray):
    """Text index, start, end, word hash and stem hash of every lower-cased word, closing marks cut off."""
    low = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    for _ in range(3):
        ends = ends - ((ends - starts > 1) & ~LETTERS[low[ends - 1]])
    return text, starts, ends, span_hashes(low, starts, ends), span_hashes(low, starts, np.minimum(ends, starts + STEM)) ^ np.uint64(1)


def features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """One row per text: densities of lexicon words and stems, their number, closeness to
    a second-person word, second-person density, capitals, ! and ?, disguised words, length."""
    n = len(offsets) - 1
    text, starts, ends, word, stem = _terms(data, offsets)
    you = np.frombuffer(SECOND_PERSON.encode(), np.uint8)
    addresses = np.isin(word, span_hashes(you, *word_spans(you, np.array([0, len(you)]))[:2]))
    insult, root = np.isin(word, lexicon), np.isin(stem, lexicon)
    count = lambda flags: np.bincount(text[flags], minlength=n)[:n].astype(float)
    words, size = np.maximum(np.bincount(text, minlength=n), 1), np.maximum(np.diff(offsets), 1)
    near = np.zeros(n)
    places = np.flatnonzero(addresses)
    hits = np.flatnonzero(insult | root)
    if len(places) and len(hits):
        after = np.searchsorted(places, hits)
        for side in (np.minimum(after, len(places) - 1), np.maximum(after - 1, 0)):
            same = text[places[side]] == text[hits]
            np.maximum.at(near, text[hits[same]], 1 / (1 + np.abs(places[side] - hits)[same]))
    plain = np.append(0, np.cumsum(LETTERS[data]))
    odd = (LETTERS[data[starts]] & LETTERS[data[ends - 1]] & (plain[ends] - plain[starts] < ends - starts)) if len(starts) else np.zeros(0, bool)
    share = lambda kind: np.diff(np.append(0, np.cumsum(kind[data]))[offsets]) / size
    return np.column_stack([count(insult) / words, count(root) / words, np.log1p(count(insult)), np.log1p(count(root)), near,
                            count(addresses) / words, share(CAPITALS), share(SHOUTS), count(odd) / words, np.log1p(size)])


def learn_lexicons(labelled: DataFrame, least_documents: int = 3, least_odds: float = 15.0) -> list[np.ndarray]:
    """Hashes of words and stems typical of toxic texts: learned on half 1, on half 0, and on both.

    The size is bounded by the vocabulary of the labelled sample.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                text, _, _, word, stem = _terms(data, offsets)
                group = (rows.column("half").to_numpy() * 2 + rows.column("toxic").to_numpy()).astype(np.int64)
                found = pd.DataFrame({"term": np.append(word, stem).view(np.int64), "text": np.append(text, text)}).drop_duplicates()
                found = found.assign(grp=group[found["text"]]).groupby(["term", "grp"]).size().reset_index(name="n")
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    counted = labelled.select("text", "half", "toxic").mapInArrow(count, "term long, grp long, n long")
    by = [F.sum(F.when(F.col("grp") == g, F.col("n")).otherwise(0)).alias(f"g{g}") for g in range(4)]
    terms = counted.groupBy("term").agg(*by).where(F.col("g1") + F.col("g3") >= min(2, least_documents)).toPandas()
    totals = {(r["half"], r["toxic"]): r["count"] for r in labelled.groupBy("half", "toxic").count().collect()}
    out = []
    for halves in ((1,), (0,), (0, 1)):
        bad, good = sum(terms[f"g{2 * h + 1}"] for h in halves), sum(terms[f"g{2 * h}"] for h in halves)
        n_bad, n_good = (sum(totals.get((h, t), 0) for h in halves) for t in (1, 0))
        odds = (bad + 0.5) / (n_bad + 1) / ((good + 0.5) / (n_good + 1))
        out.append(np.sort(terms["term"][(bad >= least_documents) & (odds >= least_odds)].to_numpy().view(np.uint64)))
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 60_000) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1) of every row of ``docs``.

    Labels count only for documents outside the held-out third (CRC-32 of the id as
    text, modulo 3, is 1). If there are more, about ``max_labelled`` of them, chosen by a hash
    of the id, are used. The lexicon behind the features of one half of the sample
    comes from the other half. Trees are fitted on three quarters of the sample, and an
    isotonic curve on the rest turns their output into a probability. Null and empty texts
    are scored too. Without labels of both kinds every score is the share of toxic labels.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = (labels.where(~held & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    total = labels.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    labels = labels.where(draw < int((1 << 20) * min(1.0, max_labelled / max(total, 1))))
    known = checkpointed(docs.select("doc_id", "text").join(bounded_broadcast(labels), "doc_id")
                         .select("doc_id", "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half")))
    kinds = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        share = float(kinds.get(1, 0) > 0)
        return docs.select("doc_id", held.alias("held_out"), F.lit(share).alias("score"))
    lexicons = docs.sparkSession.sparkContext.broadcast(learn_lexicons(known))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                half = rows.column("half").to_numpy()
                found = {h: features(data, offsets, lexicons.value[h]) for h in np.unique(half).tolist()}
                values = np.zeros((len(rows), 10))
                for h, part in found.items():
                    values[half == h] = part[half == h]
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, 10, dtype=np.int32), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("toxic"), lists], ["doc_id", "toxic", "values"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = lambda rows: (rows.select("doc_id", "text", "toxic", "half").mapInArrow(measure, f"doc_id {kind}, toxic int, values array<double>")
                             .select("doc_id", "toxic", array_to_vector("values").alias("features")))
    sample = checkpointed(measured(known).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(sample.where("part > 0"))
    chance = vector_to_array("probability")[1]
    tried = trees.transform(sample.where("part = 0")).select(F.col("toxic").cast("double").alias("label"), chance.alias("features"))
    if tried.isEmpty():
        tried = trees.transform(sample).select(F.col("toxic").cast("double").alias("label"), chance.alias("features"))
    curve = IsotonicRegression(predictionCol="calibrated").fit(tried)
    every = measured(docs.select("doc_id", "text", F.lit(0).alias("toxic"), F.lit(2).alias("half")))
    raw = trees.transform(every).select("doc_id", chance.alias("features"))
    # A thousandth of the trees' own output keeps the order inside flat parts of the curve.
    score = F.col("calibrated") * 0.999 + F.col("features") * 0.001
    return curve.transform(raw).select("doc_id", held.alias("held_out"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))
