"""Groups of documents with nearly the same word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.set_join import SetJoin
from quarry.llm.stored import stored_table
from quarry.llm.textbatch import LOWER, mix, slices, span_hashes, window_hashes, word_spans
from quarry.operators.joins import bounded_broadcast

BUCKETS = 1 << 18
BLOCKS = 64


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``size`` lower-cased words; a shorter text has
    its whole word sequence as one run."""
    low = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    words = span_hashes(low, starts, ends)
    runs = window_hashes(words, size)
    inside = text[:len(runs)] == text[size - 1:] if len(runs) else np.zeros(0, bool)
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(text)))
    short = [(text[a], mix(words[a:a + n] + np.arange(n, dtype=np.uint64)).sum()) for a, n in zip(first, count) if n < size]
    more = np.array([h for _, h in short], np.uint64)
    return np.append(text[:len(runs)][inside], [t for t, _ in short]).astype(np.int64), np.append(runs[inside], mix(more))


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each hash bucket are: 0 for rare ones, then one level per doubling.

    Most shingles occur once or twice, so all buckets hold about the same number of them. What
    a bucket holds beyond chance is due to a shingle that many documents share. Tasks send their counts as
    packed blocks of buckets, which are added up block by block.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch):
                total += np.bincount((shingles(data, offsets, size)[1] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        blocks = [block.tobytes() for block in np.split(total, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    added = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    found = np.zeros((BLOCKS, BUCKETS // BLOCKS))
    for row in added.collect():
        found[row["block"]] = np.frombuffer(row["counts"], np.int64)
    usual = np.median(found)
    return np.ceil(np.log2(np.maximum(found.ravel() - usual - 3 * np.sqrt(usual), 0) + 1)).astype(np.uint8)


def shingle_sets(docs: DataFrame, levels: np.ndarray, size: int, least: float) -> DataFrame:
    """``doc_id``, ``text_hash``, the set's hash ``set``, its size ``n`` and its
    rarest shingles ``head``: as many as can hold the first one shared with a similar set.
    In the signature ``bits``, as long as the set is
    large, each shingle flips one bit."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                text, item = shingles(data, offsets, size)
                rank = levels[item % np.uint64(BUCKETS)].astype(np.uint64) << np.uint64(57) | item >> np.uint64(7)
                order = np.lexsort((rank, text))
                text, rank = text[order], rank[order]
                new = np.append(True, (text[1:] != text[:-1]) | (rank[1:] != rank[:-1]))[:len(text)]
                text, rank = text[new], rank[new]
                n = np.bincount(text, minlength=len(rows))
                first = np.cumsum(n) - n
                sums = np.append(np.uint64(0), np.cumsum(mix(rank)))
                name = mix(sums[first + n] - sums[first] + n.astype(np.uint64))
                take = np.where(n > 0, n - np.ceil(n * least - 1e-9).astype(np.int64) + 1, 0)
                head = rank[np.arange(len(text)) - first[text] < take[text]]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(take)).astype(np.int32), pa.array(head.view(np.int64)))
                bit = mix(rank)
                width = 1 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64)
                start = np.append(0, np.cumsum(width))
                bits = np.zeros(start[-1], np.uint64)
                np.bitwise_xor.at(bits, start[text] + ((bit >> np.uint64(6)).astype(np.int64) & width[text] - 1), np.uint64(1) << (bit & np.uint64(63)))
                signatures = pa.ListArray.from_arrays(start.astype(np.int32), pa.array(bits.view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array(name.view(np.int64)), pa.array(n.astype(np.int32)),
                                                  lists, signatures], ["doc_id", "text_hash", "set", "n", "head", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sets, f"doc_id {kind}, text_hash long, set long, n int, head array<long>, bits array<long>")


def similar_texts(pairs: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs (``id``, ``other``) whose texts ``items`` and ``others`` share enough
    shingles; each shingle of one text is looked up in the other by binary search."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "items"):
                sides = []
                for _, data, offsets in ((rows, data, offsets), next(slices(rows, "others", 1 << 62))):
                    text, item = shingles(data, offsets, size)
                    order = np.argsort(text, kind="stable")
                    sides.append(np.split(item[order], np.cumsum(np.bincount(text, minlength=len(rows)))[:-1]))
                keep = []
                for a, b in zip(*sides):
                    a, b = np.unique(a), np.unique(b)
                    shared = int((np.append(b, 0)[np.searchsorted(b, a)] == a).sum())
                    keep.append(100 * shared >= round(100 * least) * (len(a) + len(b) - shared))
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("other")], ["id", "other"]).filter(pa.array(keep, pa.bool_()))
    return pairs.select("id", "other", "items", "others").mapInArrow(probe, "id long, other long")


def ngram_groups(docs: DataFrame, size: int = 4, least: float = 0.85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``least``; ``component_id`` is the smallest id reachable by
    links. To be similar, a set of n shingles must share T of them. Its T - 1 longest
    inverted lists are skipped; the short lists are merged by a shuffle on the shingle, and
    only their hits are probed for the rest. Equal sets are handled as one, near copies meet
    the first document of each list, and only documents that this leaves in different groups
    are compared with each other.

    A text with fewer words has one shingle; texts without words link with nothing.
    Ids that repeat are one node of the links; rows with a null id stay alone.
    """
    levels = shingle_levels(docs, size)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sizes = stored_table(shingle_sets(docs, levels, size, least), "document-sets")
    heads = sizes.where("doc_id is not null and n > 0").withColumn("at", F.lit(0))

    def texts_of(places: DataFrame) -> DataFrame:
        return docs.join(bounded_broadcast(places), ["doc_id", "text_hash"]).select("id", F.col("text").alias("items"))

    join = SetJoin(heads, least, texts_of, lambda pairs, least: similar_texts(pairs, size, least))
    first = join.sets.select("id", F.col("first.doc_id").alias("first"))

    def ids(links: DataFrame) -> DataFrame:
        return links.join(first, "id").join(first.toDF("other", "b"), "other").select(F.col("first").alias("a"), "b")

    copied = join.sets.where("units > 1").select("set", F.col("first.doc_id").alias("b"))
    copies = heads.select("set", F.col("doc_id").alias("a")).join(bounded_broadcast(copied), "set").select("a", "b")
    near = copies.union(ids(join.links_to_first()))
    grouped = connected_components(near)
    group = (join.sets.select("id", F.col("first.doc_id").alias("doc_id")).join(grouped.toDF("doc_id", "component"), "doc_id", "left")
             .select("id", F.coalesce("component", "doc_id").alias("group")))
    grouped = connected_components(grouped.select(F.col("id").alias("a"), F.col("component").alias("b")).union(ids(join.other_links(group))))
    return (sizes.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(grouped, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
