"""The corpus operators against brute-force versions on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import class_ngrams, decontamination, line_dedup, ngram_join, packing, quality_rules
from quarry.llm import repeated_spans, set_join, sharding, token_counts, toxicity
from quarry.session import shared_dir

SCHEMA = "doc_id long, text string, source string, n_tokens string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts():
    """Invented prose with copies, near copies, shared lines, odd characters and empty texts."""
    draw = Random(3)
    vocabulary = ["".join(draw.choices("abdeimnorstuéß", k=draw.randint(2, 8))) for _ in range(400)]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n)).capitalize() + "."
    texts = ["\n".join(line(draw.randint(1, 40)) for _ in range(draw.randint(1, 6))) for _ in range(30)]
    near = texts[0].replace(texts[0].split()[-1], "changed")
    return [*texts, texts[0], near, texts[1] + "\n" + texts[2], texts[3] * 3, None, "", " \n\t", "one two", "one two", "x" * 300, "it's 12  \n <|endoftext|>é'"]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "other") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def _shingles(words, size, short):
    found = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
    return found or ({tuple(words)} if words and short else set())


def _similar(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def test_token_counts_equal_the_library(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, file).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_lines_like_earlier_ones_go(docs, texts):
    seen, want = [], {}
    for i, text in enumerate(texts):
        left = []
        for line in text.split("\n") if text is not None else []:
            items = _shingles(_words(line), 5, True)
            if not any(_similar(items, s, 80) for s in seen):
                left.append(line)
            seen.append(items)
        want[i] = None if text is None else "\n".join(left)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()} == want


def test_lines_of_odd_rows(spark):
    """Made-up rows: different texts under one id, repeated rows, null ids, and columns with clashing names."""
    rows = [(1, "one two\nthree four five six seven"), (1, "only here\none two"), (2, "one  two\nlast"), (2, "one  two\nlast"),
            (None, "alone\nlast"), (None, None), (3, ""), (4, "word " * 500_000)]
    docs = spark.createDataFrame([(i, t, "x", k, "y") for k, (i, t) in enumerate(rows)], "doc_id long, text string, _id string, n_lines int, o string")
    got = line_dedup.dedup_lines(docs)
    assert got.columns == ["doc_id", "text", "_id", "o", "n_lines", "n_removed"]
    left = sorted((str(r.doc_id), str(r.text)[:50], r.n_removed) for r in got.collect())
    one = min(rows[:2], key=lambda r: spark.createDataFrame([(r[1],)], "t string").select(F.xxhash64("t")).first()[0])[1]
    first, second = ("one two\nthree four five six seven", "only here") if one == rows[0][1] else ("three four five six seven", "only here\none two")
    assert left == sorted([("1", first, int(one != rows[0][1])), ("1", second, int(one == rows[0][1])), ("2", "", 2), ("2", "", 2),
                           ("None", "alone\nlast", 0), ("None", "None", 0), ("3", "", 0), ("4", ("word " * 10), 0)])
    assert line_dedup.dedup_lines(docs.limit(0)).collect() == []


def test_near_copies_are_compared_once(spark, monkeypatch):
    """Sixty made-up versions of one line, each with two words changed: every pair shares many shingles."""
    base, draw = [f"w{k}" for k in range(100)], Random(5)
    lines = []
    for k in range(60):
        a, b = sorted(draw.sample(range(5, 95), 2))
        lines.append(" ".join([*base[:a], f"x{k}", *base[a + 1:b], f"y{k}", *base[b + 1:]]))
    asked = []
    check = set_join.SetJoin.verified
    monkeypatch.setattr(set_join.SetJoin, "verified", lambda self, pairs: asked.append((self, pairs.count())) or check(self, pairs))
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    items = [_shingles(line.split(), 5, True) for line in lines]
    assert {r.doc_id for r in got.where("n_removed = 1").collect()} == {k for k in range(60) if any(_similar(items[k], s, 80) for s in items[:k])}
    met = asked[0][0].met
    assert met.count() == met.select("id", "leader").distinct().count() < 60 * 21
    assert asked[0][1] < 60 and asked[1][1] < 60 * 59 / 2


def test_shared_shingles_take_one_shuffle(spark, docs, monkeypatch, capsys):
    """Also if they are too many to be sent to every task."""
    plans = {}
    store = set_join.stored_table
    monkeypatch.setattr(set_join, "bounded_broadcast", lambda df: df)
    monkeypatch.setattr(set_join, "stored_table", lambda df, label: (df.explain(), plans.setdefault(label, capsys.readouterr().out), store(df, label))[2])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        line_dedup.dedup_lines(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans["shared-shingles"].count("hashpartitioning(item") == 1


def test_similar_sets_meet_and_sets_of_other_sizes_do_not(spark):
    """Made-up sets of numbers with their rarest in front: versions of one set that lack or add a few, and sets that share one number."""
    draw, least = Random(8), 0.8
    base = list(range(1000, 1040))
    sets = [sorted([x for x in base if draw.random() > 0.08] + draw.sample(range(1, 2000), draw.randint(0, 5))) for _ in range(80)]
    sets = [sorted(set(s)) for s in sets] + [[0, *range(10_000 * k, 10_000 * k + 10 * 2 ** k)] for k in range(1, 7)]
    head = lambda s: s[:len(s) - math.ceil(len(s) * least - 1e-9) + 1]
    heads = spark.createDataFrame([(k, 0, 0, k, len(s), head(s), [0]) for k, s in enumerate(sets)],
                                  "doc_id long, text_hash long, at int, set long, n int, head array<long>, bits array<long>")
    join = set_join.SetJoin(heads, least, lambda places: None)
    leaders = {}
    for r in join.met.join(join.sets.select("id", "set"), "id").collect():
        leaders.setdefault(r.set, set()).add(r.leader)
    similar = [(a, b) for a, b in combinations(range(len(sets)), 2) if _similar(set(sets[a]), set(sets[b]), 80)]
    assert len(similar) > 50 and all(leaders[a] & leaders[b] for a, b in similar)
    assert not leaders.keys() & set(range(80, 86))


def test_ngram_groups_equal_all_pairs(docs, texts):
    sets = [_shingles(_words((t or "").lower()), 4, True) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if _similar(sets[a], sets[b], 85):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_spans_equal_a_search_of_every_string(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), runs)
    got = {r.doc_id: (bytes(r.left), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert got == want


def test_span_search_stores_less_than_the_texts(spark):
    """Texts made up of one phrase between random letters share short strings, but none of 50 bytes."""
    draw = Random(5)
    texts = ["".join("a phrase that all of them hold" + "".join(draw.choices("abcdefghij", k=45)) for _ in range(40)) for _ in range(200)]
    stored = lambda: sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(shared_dir(spark).removeprefix("file:")) for f in files)
    before = stored()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.n_removed, r.n_spans) for r in repeated_spans.remove_repeated_spans(docs).collect()} == {(0, 0)}
    assert stored() - before < sum(map(len, texts))


def test_quality_measures(docs, texts):
    for r in quality_rules.quality_verdicts(docs).collect():
        words = _words(texts[r.doc_id])
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.base_failed, r.kept) == (
            len(words), sum(map(len, words)), len(again), failed, not failed)


def test_documents_of_common_lines_are_depleted(spark):
    body = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{body}\nnumber {i}", "a", "") for i in range(6)] + [(9, body, "b", "")]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.kept for r in got} == {i: False for i in range(6)} | {9: True}


def test_too_few_words_left_is_depleted(spark):
    """Made-up pages of 65 or 75 words, 20 of them in a line that all pages share."""
    menu = " ".join(f"menu{i}" for i in range(20))
    rows = [(i, f"{menu}\n{' '.join(f'own{i}x{k}' for k in range(45 if i < 4 else 55))}", "a", "") for i in range(8)]
    got = quality_rules.quality_verdicts(spark.createDataFrame([*rows, (9, rows[0][1], "b", "")], SCHEMA)).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in got} == {i: (False, i >= 4) for i in range(8)} | {9: (False, True)}


def test_common_lines_are_a_share_of_the_host(spark):
    body = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(f"{host}{i}", f"{body('menu' if i % 5 == 0 else f'own{i}x')}\n{i if i % 10 else 0}", host)
            for host, size in (("small", 40), ("large", 1000)) for i in range(size)]
    rows += [(f"large-few{i}", f"{body('few')}\n{i}", "large") for i in range(8)]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id string, text string, source string"))
    dropped = {r.doc_id for r in got.where("not kept").collect()}
    assert dropped == {f"{host}{i}" for host, size in (("small", 40), ("large", 1000)) for i in range(0, size, 5)}


def test_benchmark_items_are_found_with_other_numbers(spark):
    item = "Sam had 12 apples and gave 5 of them to a friend, so how many of the 12 are left now?"
    rows = [(1, "Some text first. " + item), (2, item.replace("12", "40").replace("5", "8")), (3, "Sam had no apples at all"),
            (4, item.replace("the 12", "the 77")), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    got = decontamination.mark_contaminated(docs, benchmark)
    assert {(r.doc_id, r.contaminated) for r in got.collect()} == {(1, True), (2, True), (3, False), (4, False), (5, False)}
    assert decontamination.mark_contaminated(docs, benchmark.limit(0)).where("contaminated").isEmpty()


def test_benchmark_items_are_found_with_other_names_and_shares(spark):
    apples = "Tom has 3 red apples. Tom buys 5 more apples at the shop. How many apples does Tom have now?"
    prices = "A shop cuts all its prices by 20% in May and by another 10% in June (2 cuts). How much lower are they than before?"
    rows = [(1, apples.replace("Tom", "Anna")), (2, prices.replace("20%", "30%").replace("10%", "15%").replace("(2", "(3")),
            (3, "We ask: " + apples.replace("How", "so how").replace(". Tom", ",\nTom")), (4, apples.replace("Tom buys", "Anna buys")),
            (5, apples.lower().replace("tom", "Tom"))]
    got = decontamination.mark_contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame([(7, apples), (8, prices)], "item_id long, text string"))
    assert {r.doc_id: r.item_ids for r in got.collect()} == {1: [7], 2: [8], 3: None, 4: None, 5: [7]}


def test_packed_pieces_join_to_the_texts(docs, texts):
    rows = packing.pack_documents(docs, max_length=100, buckets=3, token_budget=1000).collect()
    whole = {i: "".join(r.text for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)) for i in range(len(texts))}
    assert whole == {i: t or "" for i, t in enumerate(texts)}
    assert len({(r.bucket_length, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.n_tokens <= r.bucket_length and (r.slot + 1) * r.bucket_length <= 1000 for r in rows)


def test_bucket_boundaries_have_the_least_padding():
    lengths, rows = np.array([1, 2, 5, 6, 9, 20]), np.array([4, 1, 3, 2, 2, 1])
    padding = lambda cuts: sum(n * (min(c for c in cuts if c >= x) - x) for x, n in zip(lengths, rows))
    best = min(padding((*cuts, 20)) for cuts in combinations(lengths[:-1].tolist(), 2))
    assert padding(packing.best_boundaries(lengths, rows, lengths * rows, 3)) == best


def test_shards_are_gapless_and_even(spark):
    rows = [(i % 900, "same text" if i % 3 == 0 else f"text {i} " * (i % 7)) for i in range(3000)] + [(None, None)]
    got = sharding.size_balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert len(got) == 3001 and max(sizes) - min(sizes) < 0.05 * sum(sizes)
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(4))


def test_only_the_most_copied_text_is_spread_over_shards(spark):
    rows = [(i, "one text with very many copies") for i in range(3000)] + [(3000 + i, f"text {i // 2} with one copy") for i in range(6000)]
    got = sharding.size_balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards = {r.doc_id: r.shard for r in got}
    assert all(shards[i] == shards[i + 1] for i in range(3000, 9000, 2))
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r["size"]
    assert len(sizes) == 16 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_class_model_counts_and_base_score(docs, texts):
    training = [i for i in range(len(texts)) if i % 4]
    tokens = [[*_words((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for t in texts]
    seen = Counter(w for i in training for w in tokens[i])
    total = sum(seen.values())
    scores = {}
    for looked_up in (1_000_000, 50):
        got = class_ngrams.score_texts(docs, docs.where("doc_id % 4 <> 0"), looked_up=looked_up, rounds=2).collect()
        assert len(got) == len(texts)
        scores[looked_up] = [r.score for r in sorted(got, key=lambda r: r.doc_id)]
        for r in got:
            own = tokens[r.doc_id]
            base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
            assert r.base_score == pytest.approx(base) and r.score < 0
    assert scores[50] == pytest.approx(scores[1_000_000])
    empty = class_ngrams.score_texts(docs, docs.limit(0), rounds=2).collect()
    assert all(r.n_known == 0 and np.isfinite(r.score) for r in empty)


def test_only_words_beyond_the_bound_are_joined(spark, monkeypatch):
    """Made-up texts of one common word and 600 that occur once, with room for 1,000."""
    tables = {}
    store = class_ngrams.stored_table
    monkeypatch.setattr(class_ngrams, "stored_table", lambda df, label: tables.setdefault(label, store(df, label)))
    docs = spark.createDataFrame([(i, f"word{i} " + "common " * 9) for i in range(600)], "doc_id long, text string")
    for looked_up, joined in ((1000, 0), (100, 600)):
        tables.clear()
        class_ngrams.score_texts(docs, docs, looked_up=looked_up, rounds=1)
        assert tables["scores"].agg(F.sum(F.size("rare"))).first()[0] == joined


def test_words_are_found_among_sorted_ones():
    draw = np.random.default_rng(4)
    for size in (1, 2, 1000):
        keys = np.unique(np.append(draw.integers(0, 2**64, size - 1, np.uint64), class_ngrams.END))
        asked = np.concatenate([keys, keys + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
        at, found = class_ngrams.word_finder(keys)(asked)
        assert found.tolist() == np.isin(asked, keys).tolist() and (keys[at[found]] == asked[found]).all()


@pytest.mark.parametrize("again, in_memory", [(0, 1_000_000), (1500, 3100)])
def test_words_seen_once_get_the_class_of_their_neighbours(spark, again, in_memory):
    """With the smaller memory, words seen once are placed after the exchange of the others."""
    rows = [(f"{side}{i} {side}",) for side in ("left", "right") for i in [*range(3000), *range(again)]]
    classes, follow = class_ngrams.word_classes(spark.createDataFrame(rows, "text string"), rounds=6, in_memory=in_memory)
    found = {r["word"]: r["class"] for r in classes.collect()}
    assert len(found) == 6003 and follow.sum() == 3 * len(rows)
    data = np.frombuffer(" ".join(r[0] for r in rows).encode(), np.uint8)
    words = class_ngrams.tokens(data, np.array([0, len(data)]))[1].view(np.int64)[:-1].tolist()
    sides = [{found[w] for w in words[k:k + len(rows):2]} for k in (0, len(rows))]
    assert all(1 <= len(s) <= 2 for s in sides) and not sides[0] & sides[1]


def test_exchange_raises_the_likelihood_and_held_out_scores(spark):
    """Made-up sentences in which nouns follow articles and verbs follow nouns."""
    draw = Random(9)
    kinds = [[f"{kind}{i}" for i in range(150)] for kind in ("the", "dog", "runs", "fast")]
    rows = [(i, " ".join(draw.choice(kinds[k % 4]) for k in range(40))) for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words, n = class_ngrams.frequent_words(class_ngrams.word_counts(docs), 10_000)
    start = np.where(words == class_ngrams.END, class_ngrams.END_CLASS, np.arange(len(words)) % class_ngrams.CLASSES)
    table = class_ngrams.neighbour_table(docs, words, n).cache()
    group, reached = class_ngrams.exchange(table, n, start, 8)
    assert len(words) == 601 and reached == sorted(reached) and reached[-1] > reached[0]
    assert class_ngrams.likelihood(class_ngrams.class_pairs(table, group)) == pytest.approx(reached[-1])
    held = [class_ngrams.score_texts(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 <> 0"), rounds=r).agg(F.sum("score")).first()[0]
            for r in (0, 8)]
    assert held[1] > held[0] + 1000


def test_neighbours_are_unpacked_in_bounded_runs():
    near = np.arange(700, dtype=np.int64) << class_ngrams.COUNT_BITS | 3
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(50, dtype=np.int32)), pa.array([near[k:].tobytes() for k in range(50)])], ["word", "near"])
    runs = list(class_ngrams.neighbours(rows, most=2000))
    assert max(len(near) for _, _, near, _ in runs) <= 2000 and np.concatenate([w for w, *_ in runs]).tolist() == list(range(50))
    got = [(words[at], k, n) for words, row, near, n in runs for at, k, n in zip(row, near, n)]
    assert got == [(w, k, 3) for w in range(50) for k in range(w, 700)]


def test_toxicity_ranks_held_out_texts(spark):
    draw = Random(5)
    plain = lambda: " ".join(draw.choices([f"w{i}" for i in range(300)], k=40))
    # Invented insults stand for real ones.
    rows = [(i, plain() + (f" you {draw.choice(['blorg', 'snarf'])}! you {draw.choice(['blorg', 'snarf'])}" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.held_out and r.doc_id < 600]
    assert sum((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held) >= 0.95 * len(held)
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score <> 0").isEmpty()
