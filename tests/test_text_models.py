"""Words, hashed counts, TF-IDF and the model workflows.

Hashed buckets are checked against a pure-Python MurmurHash3; models against
invariants (one prediction per test row, accuracy above the majority class,
points nearest their own centre, eigenvectors from NumPy).
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_double
from quarry.operators import text as text_ops
from quarry.plans import bank, cars, flowers, messages
from tests.conftest import assert_same_rows, scale_dir


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Pure-Python MurmurHash3 x86 32-bit (standard tail handling), as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593

    def mix(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        h ^= mix(int.from_bytes(data[4 * i:4 * i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def java_words(text: str) -> list[str]:
    """Lower-case and split at Java whitespace, dropping trailing empty words."""
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Made-up messages for the test, with odd spacing, an empty and a blank text.
MESSAGES = [
    (1, "ham", "Hello  World\tagain "),
    (2, "spam", " WIN £100 now!!"),
    (3, "ham", ""),
    (4, "ham", "   "),
    (5, "spam", "Café ÉTÉ 😀 the the"),
    (6, None, "line one\nline two\r\nend"),
]


@pytest.fixture()
def small_messages(spark):
    return spark.createDataFrame(MESSAGES, "message_id bigint, label string, text string")


def test_tokens_follow_whitespace_rules(spark, small_messages):
    got = {r.message_id: r.words for r in text_ops.tokenize(small_messages).collect()}
    for mid, _, text in MESSAGES:
        assert got[mid] == java_words(text), mid
    assert got[3] == [""] and got[4] == []


def test_python_hash_matches_known_values():
    # Published MurmurHash3 x86_32 check values (seed 0) and HashingTF buckets (seed 42).
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) & 0xFFFFFFFF == 0x248BFA47
    assert murmur3_32(b"a") % 262144 == 107107
    assert murmur3_32(b"abcde") % 262144 == 142320


def test_term_counts_match_python_hash(spark, small_messages):
    got = {(r.message_id, r.bucket): r["count"]
           for r in text_ops.term_counts(small_messages).collect()}
    want = Counter()
    for mid, _, text in MESSAGES:
        for w in java_words(text):
            want[(mid, murmur3_32(w.encode("utf-8")) % 262144)] += 1.0
    assert got == dict(want)


def test_tfidf_formula(spark, small_messages):
    counts = {(r.message_id, r.bucket): r["count"]
              for r in text_ops.term_counts(small_messages).collect()}
    d = len(MESSAGES)
    df_b = Counter(b for (_, b) in counts)
    got = {(r.message_id, r.bucket): r.weight for r in text_ops.tfidf(small_messages).collect()}
    assert set(got) == set(counts)
    for k, c in counts.items():
        assert got[k] == pytest.approx(c * math.log((d + 1) / (df_b[k[1]] + 1)))


def test_stop_words_exact_match(spark, small_messages):
    stop = spark.createDataFrame([("the",), ("the",), (" it",), ("Now",)], "word string")
    flags = {r.word: r.is_stop for r in text_ops.stopword_flags(small_messages, stop).collect()}
    assert flags["the"] is True and flags["now!!"] is False and "" not in flags
    counts = {r.word: r.occurrences
              for r in text_ops.content_word_counts(small_messages, stop).collect()}
    assert "the" not in counts and counts["line"] == 2 and counts["café"] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (messages.sms_cleanse, messages.SMS_CLEANSE_SQL),
    (messages.sms_tokens, messages.SMS_TOKENS_SQL),
    (messages.sms_train_test_split, messages.SMS_TRAIN_TEST_SPLIT_SQL),
    (messages.sms_stopword_flags, messages.SMS_STOPWORD_FLAGS_SQL),
    (messages.sms_content_word_counts, messages.SMS_CONTENT_WORD_COUNTS_SQL),
    (messages.sms_spam_words, messages.SMS_SPAM_WORDS_SQL),
])
def test_messages_match_sql(spark, duck_views, scale, job, sql):
    base = scale_dir(scale)
    assert_same_rows(job(spark, base), duck_views(base).execute(sql).fetchall())


def test_spam_shares_match_brute_force(spark):
    # Made-up messages: a repeated row, a word repeated inside one text, an
    # unlabelled text, upper-case labels and words, and a stop word.
    rows = [(1, "spam", "win cash now now"), (1, "spam", "win cash now now"),
            (2, "ham", "call me now"), (3, "SPAM", "WIN a prize"),
            (4, None, "win win win"), (5, "spam", "cash\tprize  "),
            (6, "ham", ""), (7, "ham", "the win")]
    df = spark.createDataFrame(rows, "message_id bigint, label string, text string")
    stop = spark.createDataFrame([("the",), ("a",), (None,)], "word string")
    got = {r.word: (r.messages, r.spam_messages, r.spam_share)
           for r in text_ops.word_spam_shares(
               df, stop, F.when(F.col("label").isNotNull(), F.col("label") == "spam")).collect()}
    seen = {}
    for mid, label, text in set(rows):
        if label is None:
            continue
        for w in set(java_words(text)) - {"", "the", "a"}:
            seen.setdefault(w, []).append(label == "spam")
    want = {w: (len(f), sum(f), sum(f) / len(f)) for w, f in seen.items()}
    assert got == want
    assert got["call"] == (1, 0, 0.0)
    assert got["win"] == (3, 1, 1 / 3) and got["now"] == (2, 1, 0.5)


def test_term_counts_sum_to_word_counts(spark):
    base = scale_dir("sf0.01")
    tokens = messages.sms_tokens(spark, base).select("message_id", F.size("words").alias("n"))
    counts = (messages.sms_term_counts(spark, base).groupBy("message_id")
              .agg(F.sum("count").alias("s")))
    bad = tokens.join(counts, "message_id", "left").where(
        F.coalesce(F.col("s"), F.lit(0.0)) != F.col("n").cast("double"))
    assert bad.count() == 0


def _test_share(spark, base, table, key, label_expr):
    from quarry.functions.hashing import is_train
    df = spark.read.parquet(f"{base}/{table}.parquet")
    test = df.where(~is_train(key, 42, 70)).select(label_expr.alias("y"))
    counts = [r["count"] for r in test.groupBy("y").count().collect()]
    return max(counts) / sum(counts), sum(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flower_tree_beats_majority(spark, scale):
    base = scale_dir(scale)
    report = flowers.flower_tree_report(spark, base)
    preds = report.predictions
    assert preds.columns == ["FLOWER_ID", "species", "predicted_species"]
    assert preds.count() == preds.select("FLOWER_ID").distinct().count()
    acc = report.accuracy.first()
    majority = preds.groupBy("species").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc.accuracy > majority
    assert acc.percent == round(acc.accuracy * 100 + 1e-12)
    conf = report.confusion.agg(F.sum("n")).first()[0]
    assert conf == preds.count()
    names = {r.species for r in report.distribution.collect()}
    assert {r.predicted_species for r in preds.collect()} <= names


@pytest.mark.parametrize("scope", ["all", "train"])
def test_bank_forest_not_below_majority(spark, scope):
    """The 22 encoded features carry little of the outcome (call duration and a
    previous success are not among them), and no region of their top three
    components has a yes-rate above one half, so the forest may only match the
    majority class; it must never do worse."""
    base = scale_dir("sf0.01")
    report = bank.bank_forest_report(spark, base, scope)
    preds = report.predictions
    assert preds.columns == ["CONTACT_ID", "outcome", "predicted_outcome"]
    acc = report.accuracy.first().accuracy
    majority = preds.groupBy("outcome").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc >= majority
    assert {r.predicted_outcome for r in preds.collect()} <= {"yes", "no"}


def test_spam_filter_beats_majority(spark):
    base = scale_dir("sf0.01")
    report = messages.sms_spam_report(spark, base)
    preds = report.predictions
    acc = report.accuracy.first().accuracy
    majority = preds.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc > majority
    assert preds.count() == preds.select("message_id").distinct().count()


def test_pca_matches_numpy_up_to_sign(spark):
    base = scale_dir("sf0.01")
    full = bank.bank_cleanse_full(spark, base).toPandas()
    feats = bank.BANK_FEATURES
    full = full.dropna(subset=feats)
    x = full[feats].to_numpy(dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    want = x @ top
    got = bank.bank_pca_projection(spark, base).toPandas().set_index("CONTACT_ID")
    got = got.loc[full["CONTACT_ID"].to_numpy()][["pc1", "pc2", "pc3"]].to_numpy()
    for j in range(3):
        sign = 1.0 if np.dot(got[:, j], want[:, j]) >= 0 else -1.0
        assert np.allclose(sign * got[:, j], want[:, j], rtol=1e-6, atol=1e-6 * np.abs(want).max())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_car_segments_law(spark, scale):
    base = scale_dir(scale)
    seg = cars.car_segments(spark, base)
    pts = cars.car_standardize(spark, base).join(seg, "CAR_ID").toPandas()
    feats = cars.CAR_FEATURES
    assert pts["cluster"].between(0, 3).all()
    centres = pts.groupby("cluster")[feats].mean()
    x = pts[feats].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.to_numpy()[d.argmin(axis=1)]
    assert (nearest == pts["cluster"].to_numpy()).mean() >= 0.99
    sizes = cars.car_cluster_sizes(spark, base).collect()
    assert len(sizes) <= 4 and sum(r.n for r in sizes) == seg.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_native_words_equal_ml_tokenizer(spark, scale):
    from pyspark.ml.feature import Tokenizer
    df = spark.read.parquet(f"{scale_dir(scale)}/sms_messages.parquet").select("message_id", "text")
    extra = spark.createDataFrame([(m, t) for m, _, t in MESSAGES], "message_id bigint, text string")
    both = df.unionByName(extra)
    ml = Tokenizer(inputCol="text", outputCol="ml").transform(both)
    native = text_ops.tokenize(ml, "text", "native")
    assert native.where(F.col("ml") != F.col("native")).count() == 0


def test_accuracy_and_r2_equal_mllib_evaluators(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    from quarry.operators.evaluation import accuracy, r2_score
    from quarry.plans import vehicles
    base = scale_dir("sf0.01")
    preds = messages.sms_spam_classifier(spark, base)
    ours = accuracy(preds, "label", "prediction").first().accuracy
    theirs = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                               metricName="accuracy").evaluate(preds)
    assert ours == pytest.approx(theirs, abs=1e-12)
    reg = vehicles.fuel_economy_regression(spark, base)
    ours = r2_score(reg, "label", "prediction").first().r2
    theirs = RegressionEvaluator(labelCol="label", predictionCol="prediction",
                                 metricName="r2").evaluate(reg)
    assert ours == pytest.approx(theirs, rel=1e-9)


def test_r2_null_when_labels_constant_or_absent(spark):
    from quarry.operators.evaluation import r2_score
    same = spark.createDataFrame([(1.0, 1.5), (1.0, 0.5)], "label double, prediction double")
    none = spark.createDataFrame([], "label double, prediction double")
    assert r2_score(same, "label", "prediction").first().r2 is None
    assert r2_score(none, "label", "prediction").first().r2 is None


def test_words_on_generated_texts(spark):
    import random
    rng = random.Random(11)
    # Made-up texts: words, every kind of whitespace, and characters that look
    # like whitespace to Python but not to Java's \s.
    pieces = ["a", "Word", "ÉTÉ", "ß", "😀", "x,y", "\"q\"", " ", "\t", "\n", "\r", "\x0b",
              "\x0c", "\x1c", " ", "  "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "message_id bigint, text string")
    got = {r.message_id: r.words for r in text_ops.tokenize(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_words(t), repr(t)


def test_tfidf_keeps_zero_weight_for_words_in_every_message(spark):
    df = spark.createDataFrame([(1, "the cat"), (2, "the dog"), (3, "The")],
                               "message_id bigint, text string")
    the = murmur3_32(b"the") % 262144
    rows = {(r.message_id, r.bucket): r.weight for r in text_ops.tfidf(df).collect()}
    assert all(rows[(m, the)] == 0.0 for m in (1, 2, 3))
    assert len(rows) == 5


def test_words_end_only_at_ascii_white_space(spark):
    text = "a b \u2028"
    got = spark.createDataFrame([(text,)], "text string").select(text_ops.words_of("text")).first()[0]
    assert got == ["a", "b", "\u2028"]


def test_only_decimal_text_is_a_number(spark):
    rows = [("12d",), ("5f",), ("0x1p3",), ("NaN",), ("Infinity",), (" 12.5 ",), ("-.5e1",)]
    got = spark.createDataFrame(rows, "t string").select(parse_double("t")).collect()
    assert [r[0] for r in got] == [None] * 5 + [12.5, -5.0]
