"""Quality scores from an additive model: one curve per text feature, and grids for pairs of them.

The curves and grids are lookup tables, so a score is a sum of table entries, and a reader
can see what each feature adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored_table
from quarry.llm.textbatch import LOWER, slices, span_hashes, word_spans
from quarry.operators.joins import bounded_broadcast

FEATURES = ("words", "word_length", "long_words", "short_words", "distinct_words", "top_word", "symbols", "capitals",
            "shouts", "digits", "stops", "odd_words", "line_length", "repeated_lines")
BINS = 64
GRID = 16
_of = lambda chars: np.isin(np.arange(256), list(chars.encode()))
SYMBOLS, SHOUTS, DIGITS, STOPS = _of("#*$%&|<>"), _of("!?"), _of("0123456789"), _of(".,;:")
CAPITALS = _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS | _of("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
CONTINUED = (np.arange(256) >= 128) & (np.arange(256) < 192)


def _repeats(text: np.ndarray, item: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of different items of each text, and how often its most frequent one occurs."""
    order = np.lexsort((item, text))
    text, item = text[order], item[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))) if len(text) else np.zeros(0, int)
    top = np.zeros(n)
    np.maximum.at(top, text[first], np.diff(np.append(first, len(text))))
    return np.bincount(text[first], minlength=n), top


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the values of ``FEATURES``; shares are of its words, characters or lines."""
    n = len(offsets) - 1
    low = LOWER[data]
    starts, ends, text = word_spans(data, offsets)
    words = np.bincount(text, minlength=n)
    some = np.maximum(words, 1)
    tally = lambda kind: np.append(0, np.cumsum(kind[data]))
    share = lambda kind: np.diff(tally(kind)[offsets]) / np.maximum(np.diff(offsets), 1)
    wide, letters = tally(~CONTINUED), tally(LETTERS)
    length = wide[ends] - wide[starts]
    count = lambda flags: np.bincount(text[flags], minlength=n) / some
    distinct, top = _repeats(text, span_hashes(low, starts, ends), n)
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    inked = tally(LETTERS | DIGITS | SYMBOLS)
    filled = inked[line_ends] > inked[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = np.maximum(np.bincount(line_text, minlength=n), 1)
    kinds, _ = _repeats(line_text, span_hashes(low, line_starts, line_ends), n)
    return np.column_stack([
        np.log1p(words), np.bincount(text, length, n) / some, count(length > 12), count(length <= 3), distinct / some, top / some,
        share(SYMBOLS), share(CAPITALS), share(SHOUTS), share(DIGITS), share(STOPS),
        count(2 * (letters[ends] - letters[starts]) <= ends - starts), np.log1p(words / lines), 1 - np.minimum(kinds / lines, 1)])


def _gain(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull * pull / (weight + 1.0)


def _curve_step(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best tree of depth two over one feature's bins, as the value that it gives each bin."""
    pulls, weights = (np.append(0.0, np.cumsum(x)) for x in (pull, weight))
    part = np.triu(_gain(pulls[None] - pulls[:, None], np.maximum(weights[None] - weights[:, None], 0.0)))
    left, right = part[0][:, None] + part, part + part[:, -1]
    left[np.tril_indices(len(part), -1)] = right[np.tril_indices(len(part), -1)] = -1.0
    middle = int(np.argmax(left.max(0) + right.max(1)))
    cuts = np.unique([0, int(left[:, middle].argmax()), middle, int(right[middle].argmax()), len(pull)])
    return np.repeat(np.diff(pulls[cuts]) / (np.diff(weights[cuts]) + 1.0), np.diff(cuts))


def _grid_step(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree over two features' grid that cuts one and then each side by the other: gain and values."""
    best = (-1.0, np.zeros((GRID, GRID)))
    for turned in (False, True):
        p, w = (pull.T, weight.T) if turned else (pull, weight)
        p, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (p, w))
        above = _gain(p, w) + _gain(p[:, -1:] - p, w[:, -1:] - w)
        below = _gain(p[-1] - p, w[-1] - w) + _gain(p[-1, -1] - p[:, -1:] - p[-1] + p, w[-1, -1] - w[:, -1:] - w[-1] + w)
        cut = int(np.argmax(above.max(1) + below.max(1)))
        gain = float(above[cut].max() + below[cut].max())
        if gain > best[0]:
            value = np.zeros((GRID, GRID))
            for rows, side in ((slice(0, cut), above[cut]), (slice(cut, GRID), below[cut])):
                column = int(side.argmax())
                for columns in (slice(0, column), slice(column, GRID)):
                    box = (rows, columns) if not turned else (columns, rows)
                    value[box] = pull[box].sum() / (weight[box].sum() + 1.0)
            best = gain, value
    return best


def fit_tables(bins: np.ndarray, good: np.ndarray, tried: np.ndarray, pairs: int = 6, rounds: int = 300, rate: float = 0.1,
               patience: int = 20) -> dict[tuple[int, int], np.ndarray]:
    """Lookup tables by feature (j, j) and pair (i, j), and the base value under (-1, -1).

    Each round adds a small tree to every table in turn, fitted to what the others leave open.
    Curves come first, then grids for the ``pairs`` with the most left to explain. Each part
    ends where the rows marked in ``tried``, which teach nothing, stop getting better.
    """
    learn = ~tried
    share = np.clip(good[learn].mean(), 1e-3, 1 - 1e-3)
    tables = {(-1, -1): np.array([np.log(share / (1 - share))])}
    total = np.full(len(good), tables[-1, -1][0])
    coarse = bins // (BINS // GRID)
    cells = {(j, j): bins[:, j] for j in range(bins.shape[1])}
    grids = {(i, j): coarse[:, i] * GRID + coarse[:, j] for i, j in combinations(range(bins.shape[1]), 2)}

    def open_part(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total[learn]))
        return (np.bincount(cell[learn], good[learn] - chance, size), np.bincount(cell[learn], chance * (1 - chance), size))

    def grid_step(cell: np.ndarray) -> tuple[float, np.ndarray]:
        return _grid_step(*(x.reshape(GRID, GRID) for x in open_part(cell, GRID * GRID)))

    for phase in ("curves", "grids"):
        if phase == "grids":
            ranked = sorted(grids, key=lambda pair: -grid_step(grids[pair])[0])
            cells = {pair: grids[pair] for pair in ranked[:pairs]}
        tables |= {key: np.zeros(BINS if phase == "curves" else GRID * GRID) for key in cells}
        loss = lambda: np.logaddexp(0, np.where(good[tried] > 0, -total[tried], total[tried])).mean() if tried.any() else 0.0
        best, kept, since = loss(), {key: tables[key].copy() for key in cells}, 0
        for _ in range(rounds):
            for key, cell in cells.items():
                step = rate * (_curve_step(*open_part(cell, BINS)) if phase == "curves" else grid_step(cell)[1].ravel())
                tables[key] += step
                total += step[cell]
            since += 1
            if (now := loss()) < best - 1e-6 or not tried.any():
                best, kept, since = now, {key: tables[key].copy() for key in cells}, 0
            if since >= patience:
                break
        for key, cell in cells.items():
            total += (kept[key] - tables[key])[cell]
        tables |= kept
    return tables


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, v, side="right") for e, v in zip(edges, values.T)])


def add_up(bins: np.ndarray, tables: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """The chance of good quality for each row of bins."""
    total = np.zeros(len(bins))
    coarse = bins // (BINS // GRID)
    for (i, j), table in tables.items():
        total += table[0] if i < 0 else table[bins[:, i]] if i == j else table[coarse[:, i] * GRID + coarse[:, j]]
    return 1 / (1 + np.exp(-total))


def _measured(rows: DataFrame, keep: str, finish, result: str) -> DataFrame:
    """Map each text to ``finish`` of its features; the column ``keep`` stays."""
    kind = rows.schema[keep].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(keep), finish(features(data, offsets))], [keep, "found"])

    return rows.select(keep, "text").mapInArrow(measure, f"{keep} {kind}, found {result}")


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 60_000, models: int = 4):
    """Bin edges of every feature and the lookup tables learned from labelled documents.

    Only about ``max_labelled`` labels, chosen by a hash of the id, are used. ``models`` tasks each fit
    their own tables and judge them on another part of the sample; the result is their mean.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    labels = labels.where(draw < int((1 << 20) * min(1.0, max_labelled / max(labels.count(), 1))))
    known = docs.select("doc_id", "text").join(bounded_broadcast(labels), "doc_id")
    known = known.select(F.struct("quality", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(models)).alias("part")).alias("row"), "text")
    known = stored_table(_measured(known, "row", _lists, "array<double>").select("row.*", "found"), "features")
    columns = [F.col("found")[k].alias(name) for k, name in enumerate(FEATURES)]
    steps = [k / BINS for k in range(1, BINS)]
    edges = [np.unique(e) for e in known.select(columns).approxQuantile(list(FEATURES), steps, 0.002)]

    def fit(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "quality"], kind="stable")
        tables = fit_tables(_binned(np.stack(rows["found"]), edges), rows["quality"].to_numpy(float), (rows["part"] == key[0]).to_numpy())
        return pd.DataFrame([(i, j, t.tolist()) for (i, j), t in tables.items()], columns=["i", "j", "cells"])

    fitted = (known.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(models - 1)))).groupBy("model")
              .applyInPandas(fit, "i int, j int, cells array<double>"))
    tables: dict[tuple[int, int], np.ndarray] = {}
    for row in fitted.collect():
        tables[row.i, row.j] = tables.get((row.i, row.j), 0.0) + np.array(row.cells) / models
    return edges, tables


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 60_000) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Labels count only for documents outside the held-out third (CRC-32 of the id as text, modulo
    3, is 1); of several labels for one document the lowest counts. Null and empty texts have the
    features of a text without words. Texts of any length are read whole. Repeated rows get equal
    scores, null ids are scored, and other columns play no part. Without any label every score is
    0.5. An empty table gives no rows.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    edges, tables = learn_quality(docs, labels.where(~held), max_labelled)
    if not tables:
        return docs.select("doc_id", held.alias("held_out"), F.lit(0.5).alias("score"))
    scored = _measured(docs, "doc_id", lambda values: pa.array(add_up(_binned(values, edges), tables)), "double")
    return scored.select("doc_id", held.alias("held_out"), F.col("found").alias("score"))
