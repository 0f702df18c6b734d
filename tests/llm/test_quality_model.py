"""The additive quality model: features and trees against plain searches, and held-out accuracy."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import quality_model
from quarry.llm.textbatch import slices

# Texts made up for these tests: clean, noisy, repeated, odd and very long ones.
TEXTS = ["Some plain words, in two short lines.\nThe second LINE ends here!", "no no no no NO", "a$$ b%% c&& 12 3,4", None, "", " \n\t ",
         "same line\nsame line\n\n---\nother é line", "| x | y |", "word " * 600_000, "é" * 50]


def _plain_features(text):
    """The features of one text, computed from its decoded words and lines."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    size, some = max(len(text.encode()), 1), max(len(words), 1)
    counts = Counter(w.lower() for w in words)
    letters = lambda w: sum(len(c.encode()) for c in w if c.isalpha())
    lines = [line for line in text.split("\n") if re.search(r"[\w#*$%&|<>]", line)]
    share = lambda chars: sum(text.count(c) for c in chars) / size
    return [np.log1p(len(words)), sum(map(len, words)) / some, sum(len(w) > 12 for w in words) / some, sum(len(w) <= 3 for w in words) / some,
            len(counts) / some, max(counts.values(), default=0) / some, share("#*$%&|<>"), sum("A" <= c <= "Z" for c in text) / size,
            share("!?"), share("0123456789"), share(".,;:"), sum(2 * letters(w) <= len(w.encode()) for w in words) / some,
            np.log1p(len(words) / max(len(lines), 1)), 1 - min(len(set(map(str.lower, lines))) / max(len(lines), 1), 1)]


def test_features_equal_those_of_single_texts():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(TEXTS)})
    got = np.vstack([quality_model.features(data, offsets) for _, data, offsets in slices(batch)])
    assert np.allclose(got, [_plain_features(t) for t in TEXTS])


def _gain(pull, weight):
    return pull.sum() ** 2 / (weight.sum() + 1)


def test_curve_step_is_the_best_tree():
    draw = np.random.default_rng(1)
    for _ in range(20):
        pull, weight = draw.normal(size=9), draw.random(9)
        best = max(sum(_gain(pull[s:e], weight[s:e]) for s, e in zip((0, *cuts), (*cuts, 9)))
                   for cuts in product(range(10), repeat=3) if list(cuts) == sorted(cuts))
        step = quality_model._curve_step(pull, weight)
        edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), 9]
        assert np.isclose(sum(_gain(pull[s:e], weight[s:e]) for s, e in zip(edges, edges[1:])), best)


def test_grid_step_is_the_best_tree(monkeypatch):
    monkeypatch.setattr(quality_model, "GRID", 5)
    draw = np.random.default_rng(2)
    for _ in range(20):
        pull, weight = draw.normal(size=(5, 5)), draw.random((5, 5))
        best = max(sum(_gain(*(x[box] for x in pair)) for box in (np.s_[:a, :b], np.s_[:a, b:], np.s_[a:, :c], np.s_[a:, c:]))
                   for pair in ((pull, weight), (pull.T, weight.T)) for a, b, c in product(range(6), repeat=3))
        gain, value = quality_model._grid_step(pull, weight)
        assert np.isclose(gain, best)
        boxes = [value == v for v in np.unique(value)]
        assert np.isclose(sum(_gain(pull[b], weight[b]) for b in boxes), best)


def test_pairs_learn_what_no_single_feature_shows():
    bins = np.random.default_rng(3).integers(0, quality_model.BINS, (4000, 3))
    good = ((bins[:, 0] < 32) == (bins[:, 2] < 32)).astype(float)
    tables = quality_model.fit_tables(bins, good, np.arange(4000) % 4 == 0, pairs=1)
    assert (0, 2) in tables and ((quality_model.add_up(bins, tables) > 0.5) == good).mean() > 0.99


@pytest.fixture(scope="module")
def tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("documents", "labels")]


def test_held_out_labels(tables):
    docs, labels = tables
    rows = quality_model.score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.97
    assert min(r.score for r in rows) >= 0 and max(r.score for r in rows) <= 1


def test_odd_rows(spark):
    rows = [(k // 2, t, "x", "y") for k, t in enumerate(TEXTS * 4)] + [(None, "words", "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, found string")
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(20)] + [(1, 0, 0), (None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    got = quality_model.score_quality(docs, labels).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_model.score_quality(docs, labels.where("quality > 5")).collect()} == {0.5}
    assert quality_model.score_quality(docs.limit(0), labels).collect() == []
