"""Removal of long byte strings that an earlier document already holds.

Sorting every suffix of a corpus moves many times its size. Here suffixes are compared
only at sampled places, chosen by content: within every string of ``length`` bytes
the place with the smallest hash of 26 bytes is its anchor. Equal strings have equal
anchors, so a string can repeat only where its anchor does. The strings that share one
anchor in a text form one segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored_table
from quarry.llm.textbatch import mix, run_hashes, slices, span_hashes
from quarry.operators.joins import bounded_broadcast

GRAM = 26
BLOCKS = 2048
SLICE_BYTES = 1 << 18  # small enough for a processor's cache


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text index, first string start, number of strings and anchor hash."""
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    grams = run_hashes(data, GRAM)
    low = (grams >> np.uint64(30) << np.uint64(30)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n], low[width - reach:width - reach + n])
    new = np.append(True, low[1:] != low[:-1])
    new[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, side="right") - 1
    count = np.minimum(np.append(first[1:], n), offsets[text + 1] - length + 1) - first
    text, first, count = text[count > 0], first[count > 0], count[count > 0]
    anchor = (low[first] & np.uint64((1 << 30) - 1)).astype(np.int64)
    return text, first, count, grams[anchor].view(np.int64)


def _filter_bits(docs: DataFrame) -> int:
    """Bits of the filters sent to every task: about six for each anchor, at most 128 MB."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(1 << (size // 2).bit_length(), 1 << 20), 1 << 30)


def _collected(blocks: DataFrame, n_bits: int):
    """A broadcast bit array of ``n_bits`` put together from its equally long blocks (``block``, ``bits``)."""
    bits = np.zeros(n_bits // 8, np.uint8)
    for row in blocks.collect():
        at = row["block"] * len(row["bits"])
        bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return blocks.sparkSession.sparkContext.broadcast(bits)


def _in_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & (8 * len(bits) - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _places(places: DataFrame, n_bits: int):
    """A filter of the hashes in the column ``place``."""
    bit, width = F.col("place").bitwiseAND(n_bits - 1), F.lit(1 << 15)
    return _collected(places.groupBy(F.floor(bit / width).alias("block")).agg(F.bitmap_construct_agg(F.pmod(bit, width)).alias("bits")), n_bits)


def _place(doc_ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(mix(doc_ids.astype(np.uint64)) + at.astype(np.uint64)).view(np.int64)


def _repeated(docs: DataFrame, hashes_of: Callable, n_bits: int):
    """A filter of the hashes that several documents hold.

    ``hashes_of`` gives text indexes and hashes for a run of texts. The filter has a fixed number of
    blocks, cut into parts of 65,536 bits, so a hash travels as two bytes: its place within a part. A block
    keeps the places that are named more than once.
    """
    size = n_bits // BLOCKS
    parts = max(size >> 16, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for rows, data, offsets in slices(batch, size=SLICE_BYTES):
                text, hashes = hashes_of(rows, data, offsets)
                found.append(np.unique((hashes & (n_bits - 1)) | (text << 32)) & (n_bits - 1))
            bit = np.sort(np.concatenate(found))
            ends = np.searchsorted(bit, np.arange(BLOCKS * parts + 1) * (size // parts))
            sizes, packed = np.diff(ends).astype(np.uint32).tobytes(), (bit % (size // parts)).astype(np.uint16).tobytes()
            ends = ends[::parts]
            blocks = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks), pa.array([sizes[4 * parts * k:4 * parts * (k + 1)] for k in blocks], pa.binary()),
                 pa.array([packed[2 * ends[k]:2 * ends[k + 1]] for k in blocks], pa.binary())], ["block", "sizes", "hashes"])

    def unite(group: pa.Table) -> pa.Table:
        seen = np.zeros(size, np.int64)
        for sizes, hashes in zip(group.column("sizes"), group.column("hashes")):
            part = np.repeat(np.arange(parts) * (size // parts), np.frombuffer(sizes.as_buffer(), np.uint32))
            np.add.at(seen, part + np.frombuffer(hashes.as_buffer(), np.uint16), 1)
        bits = np.packbits(seen > 1, bitorder="little").tobytes()
        return pa.table({"block": group.column("block").combine_chunks()[:1], "bits": pa.array([bits], pa.binary())})

    packed = docs.mapInArrow(pack, "block long, sizes binary, hashes binary")
    return _collected(packed.groupBy("block").applyInArrow(unite, "block long, bits binary"), n_bits)


def _segments(docs: DataFrame, length: int, anchors) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, size=SLICE_BYTES):
                found = segments(data, offsets, length)
                keep = _in_bits(anchors.value, found[3])
                text, first, count, anchor = (x[keep] for x in found)
                segment = span_hashes(data, first, first + count + length - 1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows.column("doc_id").to_numpy()[text], first - offsets[text], count, anchor, segment)],
                    ["doc_id", "at", "n", "anchor", "segment"])
    return docs.mapInArrow(find, "doc_id long, at long, n long, anchor long, segment long")


def _strings_at(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, length: int, wanted) -> tuple[np.ndarray, ...]:
    """Text index, start and hash of every single string in the segments at the places ``wanted``."""
    text, first, count, _ = segments(data, offsets, length)
    keep = _in_bits(wanted.value, _place(rows.column("doc_id").to_numpy()[text], first - offsets[text]))
    text, first, count = text[keep], first[keep], count[keep]
    at = np.repeat(first - np.append(0, np.cumsum(count)[:-1])[:len(count)], count) + np.arange(count.sum())
    text = np.repeat(text, count)
    return text, at, span_hashes(data, at, at + length).view(np.int64)


def _strings(docs: DataFrame, length: int, wanted, repeated) -> DataFrame:
    """The single strings at the places ``wanted`` whose hash is in ``repeated``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, size=SLICE_BYTES):
                text, at, string = _strings_at(rows, data, offsets, length, wanted)
                keep = _in_bits(repeated.value, string)
                text, at = text[keep], at[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.column("doc_id").to_numpy()[text]), pa.array(at - offsets[text]), pa.array(string[keep])],
                    ["doc_id", "at", "string"])
    return docs.mapInArrow(find, "doc_id long, at long, string long")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping and touching ``ranges`` of each row."""
    for batch in batches:
        lists = batch.column("ranges")
        row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
        at, to = (lists.flatten().field(k).to_numpy() for k in (0, 1))
        order = np.lexsort((at, row))
        row, at, to = row[order], at[order], to[order]
        reach = np.maximum.accumulate((row << 32) + to)
        first = np.flatnonzero(np.append(True, (row[1:] << 32) + at[1:] > reach[:-1]))
        ends = reach[np.append(first[1:], len(row)) - 1] & ((1 << 32) - 1)
        ranges = pa.StructArray.from_arrays([pa.array(at[first]), pa.array(ends)], ["at", "to"])
        starts = np.searchsorted(row[first], np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts), ranges)], ["doc_id", "ranges"])


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``at`` and ``to`` of byte ranges covered by strings of earlier documents."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    n_bits = _filter_bits(docs)

    def anchors(rows, data, offsets):
        text, _, _, anchor = segments(data, offsets, length)
        return text, anchor

    found = _segments(docs, length, _repeated(docs, anchors, n_bits))
    # Equal segments have equal anchors, so one shuffle by anchor serves both comparisons. Where one
    # anchor has several segments, strings inside them can still be equal. Later copies
    # of a segment go as a whole, so only its first document is searched.
    group, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "segment")
    judged = (found.repartition("anchor")
              .select("doc_id", "at", "n", (F.col("doc_id") > F.min("doc_id").over(same)).alias("later"),
                      (F.min("segment").over(group) != F.max("segment").over(group)).alias("mixed"))
              .where("later or mixed").select("doc_id", "at", "n", "later"))
    judged = stored_table(judged, "segments")
    whole = judged.where("later").select("doc_id", "at", (F.col("at") + F.col("n") + length - 1).alias("to"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = (batch.column(k).to_numpy() for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(_place(ids, at))], ["place"])

    wanted = _places(judged.where("not later").select("doc_id", "at").mapInArrow(place, "place long"), n_bits)

    def strings(rows, data, offsets):
        text, _, string = _strings_at(rows, data, offsets, length, wanted)
        return text, string

    single = _strings(docs, length, wanted, _repeated(docs, strings, n_bits))
    single = single.withColumn("first", F.min("doc_id").over(Window.partitionBy("string"))).where("doc_id > first")
    return whole.union(single.select("doc_id", "at", (F.col("at") + length).alias("to")))


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a
    document with a smaller id.

    Strings are judged on the input and never cross documents. Returns ``doc_id``,
    ``left`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs), one row per input row. Null texts are empty; rows that share an id do not
    count as repeats of each other; rows with a null id keep all bytes.
    """
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("at", "to")).alias("ranges"))
    ranges = stored_table(ranges.mapInArrow(_merged, ranges.schema), "ranges")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = bounded_broadcast(ranges.select("doc_id"))
    none = F.lit(0).cast("long")
    clean = (docs.join(ids, "doc_id", "left_anti")
             .select("doc_id", F.encode("text", "UTF-8").alias("left"), F.octet_length("text").cast("long").alias("n_bytes"),
                     none.alias("n_removed"), none.alias("n_spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                lists = rows.column("ranges")
                bounds = lists.flatten()
                text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, bounds.field("at").to_numpy() + offsets[text], 1)
                np.add.at(edge, bounds.field("to").to_numpy() + offsets[text], -1)
                gone = np.cumsum(edge)[:-1] > 0
                left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
                spans = [int(gone[a]) + int((gone[a + 1:b] & ~gone[a:b - 1]).sum()) for a, b in zip(offsets, offsets[1:])]
                size = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(left, pa.binary()), pa.array(size), pa.array(size - [len(x) for x in left]),
                     pa.array(spans, pa.int64())], ["doc_id", "left", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    changed = docs.join(bounded_broadcast(ranges), "doc_id").select("doc_id", "text", "ranges")
    return clean.union(changed.mapInArrow(cut, f"doc_id {kind}, left binary, n_bytes long, n_removed long, n_spans long"))
