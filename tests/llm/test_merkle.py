"""Hash-tree proofs against a tree built node by node, on small rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    entry = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return _h(*map(entry, (row[0], row[3], row[2], row[4], text)))


def _climb(nodes):
    """The root over ``nodes`` and, for each of them, its siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            proofs[i].append((nodes[run:place], nodes[place + 1:run + 8]))
            at[i] = place // 8
        nodes = [_h(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _expected(rows, claim):
    trees = {}
    for row in sorted(rows, key=lambda r: ((r[2] or "").encode(), r[2] is not None, r[0] is not None, r[0] or 0, _leaf(r, r[1]))):
        trees.setdefault(row[2], []).append(row)
    built = [_climb([_leaf(r, r[1]) for r in tree]) for tree in trees.values()]
    root, above = _climb([subroot for subroot, _ in built])
    for tree, (subroot, proofs), over in zip(trees.values(), built, above):
        for row, proof in zip(tree, proofs):
            folded = _leaf(row, claim(row))
            for left, right in proof + over:
                folded = _h(*left, folded, *right)
            siblings = [h for left, right in proof + over for h in left + right]
            yield row[0], _leaf(row, row[1]), subroot, root, _h(*siblings), folded, folded == root


@pytest.mark.parametrize("small_level", [4096, 3])
@pytest.mark.parametrize("sizes", [
    {"en": 600, "de": 65, None: 9, "": 8, "é": 1, "fr": 2}, {"en": 1}, {"en": 64}, {None: 7, "en": 7}, {f"l{i}": 1 for i in range(20)}])
def test_proofs_equal_a_tree_built_node_by_node(spark, monkeypatch, sizes, small_level):
    monkeypatch.setattr(merkle, "SMALL_LEVEL", small_level)
    texts = ["Some Text", None, "", "lower", "Ünicode É", "LONG " * 1000]
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 % 10007, texts[i % 6], lang, None if i % 5 == 0 else "src", i % 3, "x", 0))
            i += 1
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle.prove_rows(docs, F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    claim = lambda r: r[1].lower() if r[1] is not None and r[0] % 3 == 0 else r[1]
    assert sorted(map(tuple, got.collect())) == sorted(_expected(rows, claim))


def test_repeated_rows_and_null_ids_have_their_own_proofs(spark):
    rows = [(None, "a", "en", "s", 1, "x", 0)] * 3 + [(4, "b", "en", "s", 1, "x", 0)] * 9 + [(4, "c", "en", "s", 1, "x", 0)]
    got = merkle.prove_rows(spark.createDataFrame(rows, SCHEMA), F.col("text")).collect()
    assert len(got) == 13 and all(r.verified for r in got)
    assert sorted(map(str, got)) == sorted(map(str, [type(got[0])(**dict(zip(got[0].__fields__, e))) for e in _expected(rows, lambda r: r[1])]))


def test_empty_table_has_no_proofs(spark):
    assert merkle.prove_rows(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []
