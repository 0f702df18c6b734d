"""Class-based word bigrams, with classes found by exchange clustering.

The probability of a word is that of its class after the class before it, times that
of the word within its class. Words move between classes while that raises the likelihood
of the training texts. Their neighbours are counted once and stay in a table; each round
only the classes of up to a million frequent words travel. All rarer words get their classes
last, joined by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import checkpointed, stored_table
from quarry.llm.textbatch import LOWER, mix, slices, span_hashes, word_spans
from quarry.operators.joins import bounded_broadcast

CLASSES = 64
END = np.uint64(0xE5D)  # stands for the end of a text, which is a token of its own
END_CLASS = CLASSES
ALL_CLASSES = END_CLASS + 1
PART = 1 << 19  # tokens whose neighbours are kept together
UNSEEN = ALL_CLASSES  # stands for words without a class, which may belong to any
COUNT_BITS = 40  # a neighbour and its count share one integer, the count in the lower bits
RUN = 1 << 18  # neighbours that are looked at together


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every lower-cased word and of the end after each text."""
    low = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    n = len(offsets) - 1
    at = np.arange(len(text)) + text
    last = np.cumsum(np.bincount(text, minlength=n)) + np.arange(n)
    owner, word = np.empty(len(text) + n, np.int64), np.empty(len(text) + n, np.uint64)
    owner[at], word[at] = text, span_hashes(low, starts, ends)
    owner[last], word[last] = np.arange(n), END
    return owner, word


def word_finder(keys: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the position of each word in the sorted ``keys`` and whether it is there.

    Hashes are spread evenly, so the leading bits of a word tell nearly where it stands.
    """
    shift, last = np.uint64(64 - len(keys).bit_length()), len(keys) - 1
    first = np.searchsorted(keys, np.arange(1 << len(keys).bit_length(), dtype=np.uint64) << shift).astype(np.int32)

    def find(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(first[(words >> shift).astype(np.int64)], last)
        behind = np.flatnonzero(keys[at] < words)
        while len(behind := behind[at[behind] < last]):
            at[behind] += 1
            behind = behind[keys[at[behind]] < words[behind]]
        return at, keys[at] == words
    return find


def word_counts(texts: DataFrame) -> DataFrame:
    """How often (``n``) each ``word``, as a hash, stands in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch):
                words, n = np.unique(tokens(data, offsets)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])
    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def among_frequent(counts: DataFrame, most: int) -> Column:
    """Whether a word is one of the most frequent, about ``most`` at most, or the end.
    Words of nearly the same count are taken together or not at all."""
    grade = F.floor(8 * F.log2("n"))
    taken, least = 0, 2**31 - 1
    for row in sorted(counts.groupBy(grade.alias("grade")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        taken += row["words"]
        if taken > most:
            break
        least = row["grade"]
    return (grade >= least) | (F.col("word") == int(END))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, about ``most`` at most, sorted by hash, and their counts."""
    found = counts.where(among_frequent(counts, most)).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def neighbour_table(texts: DataFrame, words: np.ndarray, n: np.ndarray) -> DataFrame:
    """The neighbours of each of ``words`` and how often they stand beside it.

    ``word`` is a position in ``words``. ``near`` packs an integer for each of its neighbours: that
    word's position, doubled, plus one if it follows, and below it the count. The neighbours of
    very frequent words are spread over several rows.
    """
    parts = int(n.sum()) // PART + 1
    shared = texts.sparkSession.sparkContext.broadcast((words, n // PART + 1))

    def pack(runs: list[np.ndarray]) -> pa.RecordBatch:
        at = np.concatenate(runs)
        a, b = at[:-1], at[1:]
        both = (a >= 0) & (b >= 0)
        a, b = a[both], b[both]
        keys, count = np.unique(np.concatenate([b << 32 | a << 1, a << 32 | b << 1 | 1]), return_counts=True)
        word, near = keys >> 32, keys & 0xFFFFFFFF
        part = (mix((word << 32 | (near >> 1) % shared.value[1][word]).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        cut = lambda x: pa.array([piece.tobytes() for piece in np.split(x[order], first[1:])][:len(found)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(found), cut(word.astype(np.int32)), cut(near << COUNT_BITS | count)], ["part", "word", "near"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, size, look_up = [], 0, word_finder(shared.value[0])
        for batch in batches:
            for _, data, offsets in slices(batch):
                at, found = look_up(np.append(END, tokens(data, offsets)[1]))
                runs.append(np.append(np.where(found, at, -1), -1))
                size += len(at)
                if size >= PART:
                    yield pack(runs)
                    runs, size = [], 0
        if runs:
            yield pack(runs)

    def merge(rows: pa.Table) -> pa.Table:
        word, near = (_flat(rows[name].combine_chunks(), kind)[0] for name, kind in (("word", np.int32), ("near", np.int64)))
        keys = word.astype(np.int64) << 32 | near >> COUNT_BITS
        order = np.argsort(keys)
        keys, near = keys[order], near[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, count = keys[first], np.add.reduceat(near & (1 << COUNT_BITS) - 1, first)
        near = (keys & 0xFFFFFFFF) << COUNT_BITS | count
        found, first = np.unique(keys >> 32, return_index=True)
        edges = (np.append(first, len(keys)) * near.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(edges), pa.py_buffer(near)])
        return pa.table([pa.array(found.astype(np.int32)), packed], ["word", "near"])

    return (texts.select("text").mapInArrow(find, "part long, word binary, near binary")
            .groupBy("part").applyInArrow(merge, "word int, near binary"))


def _flat(packed: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in all rows of a binary column, and where each row's begin."""
    packed = packed.cast(pa.large_binary())
    edges = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(packed.buffers()[2], kind, edges[-1])[edges[0]:], edges - edges[0]


def neighbours(rows: pa.RecordBatch, most: int = RUN) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Unpack the rows of a neighbour table in runs of about ``most`` neighbours (one row at least),
    so that memory does not grow with how many the words have. Yields the words of each run,
    then for each neighbour the index of its word in the run, itself and its count."""
    words = rows.column("word").to_numpy()
    packed, edges = _flat(rows.column("near"), np.int64) if len(rows) else (None, None)
    at = 0
    while at < len(words):
        end = max(int(np.searchsorted(edges, edges[at] + most, side="right")) - 1, at + 1)
        near = packed[edges[at]:edges[end]]
        yield words[at:end], np.repeat(np.arange(end - at), np.diff(edges[at:end + 1])), near >> COUNT_BITS, near & (1 << COUNT_BITS) - 1
        at = end


def _matrix(cells: DataFrame) -> np.ndarray:
    """Counts ``n`` of class pairs, ``class_a`` before ``class_b``, as a matrix."""
    out = np.zeros((ALL_CLASSES, ALL_CLASSES))
    for row in cells.groupBy("class_a", "class_b").agg(F.sum("n").alias("n")).collect():
        out[row["class_a"], row["class_b"]] = row["n"]
    return out


def class_pairs(table: DataFrame, group: np.ndarray) -> np.ndarray:
    """How often each class follows each other class, if word ``i`` has the class ``group[i]``."""
    shared = table.sparkSession.sparkContext.broadcast(group)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALL_CLASSES**2)
        for batch in batches:
            for words, row, near, n in neighbours(batch):
                own, first = shared.value[words], near & 1 == 0
                total += np.bincount(shared.value[near[first] >> 1] * ALL_CLASSES + own[row[first]], n[first], len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells // ALL_CLASSES), pa.array(cells % ALL_CLASSES), pa.array(total[cells])], ["class_a", "class_b", "n"])

    return _matrix(table.mapInArrow(count, "class_a long, class_b long, n double"))


def likelihood(counts: np.ndarray) -> float:
    """The part of the log10 likelihood of the counted texts that depends on the classes."""
    weigh = lambda x: float((x * np.log10(np.maximum(x, 1))).sum())
    return weigh(counts) - weigh(counts.sum(0)) - weigh(counts.sum(1))


def _gains(counts: np.ndarray, near: np.ndarray) -> np.ndarray:
    """What words add to the log likelihood in each class. ``near`` has a row for each word:
    how often each class stands before it, then how often each follows."""
    joint, own = np.log(counts + 0.01), np.log(counts.sum(0) + 1)
    before, after = near[:, :ALL_CLASSES], near[:, ALL_CLASSES:]
    return (before @ joint + after @ joint.T - near.sum(1)[:, None] * own)[:, :CLASSES]


def _best_classes(table: DataFrame, group: np.ndarray, counts: np.ndarray, split: np.ndarray, turn: int) -> np.ndarray:
    """``group`` after every second word moved to the class with the largest gain."""
    shared = table.sparkSession.sparkContext.broadcast((group, split))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, split = shared.value
        for batch in batches:
            words = batch.column("word").to_numpy()
            judged = (words % 2 == turn % 2) & (group[words] != END_CLASS)
            for words, row, near, n in neighbours(batch.filter(pa.array(judged))):
                place = row * 2 * ALL_CLASSES + (near & 1) * ALL_CLASSES + group[near >> 1]
                gain = _gains(counts, np.bincount(place, n, len(words) * 2 * ALL_CLASSES).reshape(-1, 2 * ALL_CLASSES))
                # The gains of a word spread over several rows are added up first.
                whole, some = ~split[words], split[words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(words[whole], np.repeat(words[some], CLASSES))),
                     pa.array(np.append(gain[whole].argmax(1), np.tile(np.arange(CLASSES), some.sum())).astype(np.int32)),
                     pa.array(np.append(np.zeros(whole.sum()), gain[some].ravel()))], ["word", "class", "gain"])

    best = (table.mapInArrow(judge, "word int, class int, gain double").groupBy("word", "class").agg(F.sum("gain").alias("gain"))
            .groupBy("word").agg(F.max_by("class", "gain").alias("class")).toArrow())
    group = group.copy()
    group[best["word"].to_numpy()] = best["class"].to_numpy()
    return group


def exchange(table: DataFrame, n: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, list[float]]:
    """Classes of the words of a neighbour table, and the likelihood after each round.

    Every round one half of the words, by turns, is judged in parallel against the
    classes of the round before. Moves that do not raise the likelihood are undone.
    """
    group, counts = start, class_pairs(table, start)
    reached = [likelihood(counts)]
    for turn in range(rounds):
        moved = _best_classes(table, group, counts, n >= PART, turn)
        after = class_pairs(table, moved)
        if likelihood(after) > reached[-1]:
            group, counts = moved, after
        reached.append(likelihood(counts))
    return group, reached


def _rare_pairs(texts: DataFrame, words: np.ndarray, group: np.ndarray) -> DataFrame:
    """Neighbours of which one or both are not in ``words``: these as hashes ``a`` and ``b``,
    the others as ``class_a`` and ``class_b``."""
    shared = texts.sparkSession.sparkContext.broadcast((words, group))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = word_finder(shared.value[0])
        for batch in batches:
            for _, data, offsets in slices(batch):
                word = np.append(END, tokens(data, offsets)[1])
                at, found = look_up(word)
                pair = np.flatnonzero(~(found[:-1] & found[1:]))
                sides = [(word[k].view(np.int64), shared.value[1][at[k]].astype(np.int32), found[k]) for k in (pair, pair + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(w, mask=f) for w, _, f in sides] + [pa.array(c, mask=~f) for _, c, f in sides],
                                                 ["a", "b", "class_a", "class_b"])
    return texts.select("text").mapInArrow(find, "a long, b long, class_a int, class_b int")


def word_classes(texts: DataFrame, rounds: int, in_memory: int = 1_000_000) -> tuple[DataFrame, np.ndarray]:
    """``word``, its count ``n`` and its ``class`` for every word of ``texts``, and how often
    each class follows each other class.

    The most frequent words, up to ``in_memory``, start in classes by their rank and
    are exchanged between them. Each rarer word then joins the class that gains most by it.
    """
    counted = checkpointed(word_counts(texts))
    words, n = frequent_words(counted, min(in_memory, (1 << 62 - COUNT_BITS) - 1))
    if not len(words):
        return counted.withColumn("class", F.lit(0)), np.zeros((ALL_CLASSES, ALL_CLASSES))
    start = np.empty(len(words), np.int32)
    start[np.lexsort((words, -n))] = np.arange(len(words)) % CLASSES
    start[words == END] = END_CLASS
    table = stored_table(neighbour_table(texts, words, n), "neighbours")
    group, _ = exchange(table, n, start, rounds)
    counts = class_pairs(table, group)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            place = pc.list_parent_indices(near).to_numpy() * 2 * ALL_CLASSES + near.flatten().field("place").to_numpy()
            table = np.bincount(place, near.flatten().field("n").to_numpy(), len(batch) * 2 * ALL_CLASSES).reshape(-1, 2 * ALL_CLASSES)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(_gains(counts, table).argmax(1).astype(np.int32))], ["word", "class"])

    pairs = stored_table(_rare_pairs(texts, words, group), "rare-pairs")
    near = (pairs.where("a is null or b is null")
            .select(F.coalesce("a", "b").alias("word"), F.coalesce("class_a", F.col("class_b") + ALL_CLASSES).alias("place"))
            .groupBy("word", "place").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("word").agg(F.collect_list(F.struct("place", "n")).alias("near")))
    rare = near.mapInArrow(choose, "word long, class int")
    shared = texts.sparkSession.sparkContext.broadcast((words, group))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = word_finder(shared.value[0])
        for batch in batches:
            at, found = look_up(batch.column("word").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value[1][at].astype(np.int32), mask=~found)], ["word", "n", "known"])

    # A rare word with rare neighbours only has no class to follow and gets one by its hash.
    classes = checkpointed(counted.mapInArrow(known, "word long, n long, known int").join(rare, "word", "left").select(
        "word", "n", F.coalesce("known", "class", F.pmod("word", F.lit(CLASSES)).cast("int")).alias("class")))
    for side in "ab":
        placed = bounded_broadcast(classes.select(F.col("word").alias(side), F.col("class").alias("found")))
        pairs = pairs.join(placed, side, "left").withColumn(f"class_{side}", F.coalesce(f"class_{side}", "found")).drop("found")
    return classes, counts + _matrix(pairs.withColumn("n", F.lit(1)))


def class_model(follow: np.ndarray, classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each class after each other, and the log10 weight by which
    counts within a class are divided, from how often classes ``follow`` each other. The last row and column are for unseen words: each
    class keeps room for one, so an unseen word has a share in every class."""
    size, different = np.zeros(ALL_CLASSES), np.zeros(ALL_CLASSES)
    for row in classes.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        size[row["class"]], different[row["class"]] = row["n"], row["v"]
    share = (size + 1) / (size + 1).sum()
    follow = (follow + 0.5 * share) / (follow.sum(1, keepdims=True) + 0.5)
    within = size + 0.5 * (different + 1)
    within[END_CLASS] = size[END_CLASS] + 0.5
    room = np.where(np.arange(ALL_CLASSES) == END_CLASS, 0, 0.5 / within)
    follow = np.vstack([follow, (share * room) @ follow / (share * room).sum()])
    return np.log10(np.column_stack([follow, follow @ room])), np.log10(np.append(within, 0.5))


def score_texts(docs: DataFrame, training: DataFrame, looked_up: int = 1_000_000, rounds: int = 12) -> DataFrame:
    """Log10 probability of every text under a class bigram model of ``training``.

    Tokens are the lower-cased words and one end per text; a null text has only the end.
    Counts and classes of the most frequent words, up to ``looked_up``, are shipped to every
    task. Those of all rarer words are joined by a shuffle, so none is left out.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single-word model) and ``score``, one row per different document row
    and copy. An empty training table gives every word the same probability.
    """
    spark = docs.sparkSession
    classes, follow = word_classes(training, rounds)
    total, kinds = classes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = among_frequent(classes, looked_up)
    known = classes.where(often).toArrow().to_pandas()
    if not total:
        known = pd.DataFrame({"word": [int(END)], "n": [0], "class": [END_CLASS]})
    known = known.assign(word=known["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    model = spark.sparkContext.broadcast((known["word"].to_numpy(), known["n"].to_numpy(np.int64), known["class"].to_numpy(np.int64),
                                          *class_model(follow, classes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, group, follow, within = model.value
        look_up = word_finder(words)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                text, word = tokens(data, offsets)
                at, found = look_up(word)
                own = np.where(found, group[at], -1)
                before, after = np.append(END_CLASS, own[:-1]), np.append(own[1:], -1)
                total = lambda x: np.bincount(text, x, len(rows))
                rare = np.append(0, np.cumsum(np.bincount(text[~found], minlength=len(rows)))).astype(np.int32)
                rest = pa.StructArray.from_arrays([pa.array(x[~found]) for x in (word.view(np.int64), before, after)], ["word", "before", "after"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), pa.array(total(None)), pa.array(total(found & (n[at] > 0)).astype(np.int64)),
                     pa.array(total(np.where(found, np.log10(n[at] + 0.5), 0))),
                     pa.array(total(np.where(found, np.where(before >= 0, follow[before, own], 0) - within[own], 0))),
                     pa.ListArray.from_arrays(rare, rest)],
                    ["doc_id", "text_hash", "n_tokens", "found", "words", "classes", "rare"])

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *_, follow, within = model.value
        for batch in batches:
            text = pc.list_parent_indices(batch.column("rare")).to_numpy()
            before, after, own, n = (batch.column("rare").flatten().field(k).to_numpy() for k in ("before", "after", "class", "n"))
            before = np.where(before >= 0, before, np.append(END_CLASS, own[:-1]))
            gain = follow[before, own] - within[own] + np.where(after >= 0, follow[own, after], 0)
            total = lambda x: np.bincount(text, x, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash"), pa.array(total(n > 0).astype(np.int64)), pa.array(total(np.log10(n + 0.5))), pa.array(total(gain))],
                ["text_hash", "more_found", "more_words", "more_classes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored_table(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        score, f"doc_id {kind}, text_hash long, n_tokens long, found long, words double, classes double, "
               "rare array<struct<word: long, before: long, after: long>>"), "scores")
    # Equal texts have equal rare words, so these are looked up once per text.
    texts = scored.where(F.size("rare") > 0).groupBy("text_hash").agg(F.first("rare").alias("rare"))
    looked = F.struct("at", "before", "after", F.coalesce("class", F.lit(UNSEEN)).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    rare = (texts.select("text_hash", F.posexplode("rare").alias("at", "r")).select("text_hash", "at", "r.*")
            .join(classes.where(~often), "word", "left")
            .groupBy("text_hash").agg(F.sort_array(F.collect_list(looked)).alias("rare"))
            .mapInArrow(score_rare, "text_hash long, more_found long, more_words double, more_classes double"))
    both = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    base = float(np.log10(total + 0.5 * (kinds + 1)))
    return (scored.join(rare, "text_hash", "left")
            .select("doc_id", "n_tokens", both("found").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                    (both("words") - F.col("n_tokens") * F.lit(base)).alias("base_score"), (both("words") + both("classes")).alias("score")))
