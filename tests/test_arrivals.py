"""Log rates and spam scores over arriving files: late and too-late lines, restarts, and a saved filter."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from quarry.functions.hashing import is_train
from quarry.plans.messages import save_spam_filter
from quarry.session import fresh_subdir
from quarry.streaming import log_rates, spam_scoring
from tests.conftest import scale_dir


def _folders(spark, *names):
    work = fresh_subdir(spark, "arrivals-test")
    return [os.path.join(work, n) for n in names]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _hour(day, hour):
    return dt.datetime(2016, 3, day, hour)


def _counts(df):
    return {(r.level, r.hour_start): r.lines for r in df.collect()}


def test_late_and_too_late_lines(spark):
    inbox, output, checkpoint = _folders(spark, "inbox", "output", "checkpoint")
    assert log_rates.current_rates(spark, output).collect() == []
    deliveries = [
        [("INFO", "2016-3-1 4:05:09"), ("INFO", "2016-3-1 4:59:59"), ("WARN", "2016-3-1 5:00:00"), ("INFO", "-"), ("INFO", None)],
        # Late, but its hour closes only two days after 5:00.
        [("INFO", "2016-3-3 4:59:59"), ("INFO", "2016-3-1 4:00:00")],
        [("WARN", "2016-3-3 5:00:00")],
        # Too late for the hour from 4:00; the one from 5:00 is still open.
        [("INFO", "2016-3-1 4:30:00"), ("WARN", "2016-3-1 5:30:00"), ("INFO", "2016-2-30 1:00:00")],
    ]
    seen = Counter()
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, "level string, datetime string").coalesce(1).write.parquet(os.path.join(inbox, f"d{k}"))
        _run(log_rates.start_log_rate_stream(spark, os.path.join(inbox, "*"), output, checkpoint))
        for level, text in rows:
            if text and text != "-" and "2-30" not in text:
                day, clock = text.split(" ")
                seen[level, _hour(int(day.split("-")[2]), int(clock.split(":")[0]))] += 1
        assert _counts(log_rates.current_rates(spark, output)) == seen
    assert _counts(log_rates.rate_table(spark, output, "published")) == {("INFO", _hour(1, 4)): 3}
    assert _counts(log_rates.rate_table(spark, output, "corrections")) == {("INFO", _hour(1, 4)): 1}
    unreadable = spark.read.parquet(os.path.join(output, "unreadable")).select("level", "datetime").collect()
    assert sorted(map(tuple, unreadable), key=str) == [("INFO", "-"), ("INFO", "2016-2-30 1:00:00"), ("INFO", None)]


def test_a_repeated_batch_counts_once(spark):
    output, = _folders(spark, "output")
    write = log_rates._write(output, 48)
    batch = lambda *rows: spark.createDataFrame(rows, "level string, datetime string")
    write(batch(("INFO", "2016-3-1 4:00:00")), 0)
    for _ in range(2):
        write(batch(("INFO", "2016-3-9 4:00:00"), ("INFO", "2016-3-1 4:10:00")), 1)
    assert _counts(log_rates.current_rates(spark, output)) == {("INFO", _hour(1, 4)): 2, ("INFO", _hour(9, 4)): 1}


def test_saved_filter_scores_like_its_formula(spark):
    base = scale_dir("sf0.001")
    inbox, saved, scores, checkpoint = _folders(spark, "inbox", "filter", "scores", "checkpoint")
    save_spam_filter(spark, base, saved)
    messages = spark.read.parquet(f"{base}/sms_messages.parquet").withColumn("train", is_train("message_id", 42, 70))
    arriving = messages.where("NOT train").select("message_id", "text")
    for k in range(2):
        arriving.where(F.col("message_id") % 2 == k).write.parquet(os.path.join(inbox, f"d{k}"))
        _run(spam_scoring.start_spam_scoring(spark, os.path.join(inbox, "*"), saved, scores, checkpoint))
    got = {r.message_id: (r.spam_log_odds, r.prediction) for r in spam_scoring.message_scores(spark, scores).collect()}

    size, index = 1 << 18, HashingTF(numFeatures=1 << 18).indexOf
    words = lambda text: Counter(map(index, _words(text)))
    rows = messages.collect()
    train = [(words(r.text), r.label == "spam") for r in rows if r.train and r.label is not None]
    docs = Counter(b for counts, _ in train for b in counts)
    weight = lambda b: math.log((len(train) + 1) / (docs[b] + 1))
    sums, n = (defaultdict(float), defaultdict(float)), Counter(spam for _, spam in train)
    for counts, spam in train:
        for b, times in counts.items():
            sums[spam][b] += times * weight(b)
    total = [sum(s.values()) for s in sums]
    chance = lambda b, c: (sums[c][b] + 1) / (total[c] + size)
    want = {r.message_id: math.log((n[True] + 1) / (n[False] + 1)) + sum(
        t * weight(b) * math.log(chance(b, 1) / chance(b, 0)) for b, t in words(r.text).items()) for r in rows if not r.train}
    assert {k: v for k, (v, _) in got.items()} == pytest.approx(want, abs=1e-8)
    assert all(p == float(odds > 0) for odds, p in got.values())


def _words(text):
    """Lower-case words split at single white-space characters, trailing empty ones dropped."""
    parts = [""]
    for c in text.lower():
        if c in " \t\n\x0b\f\r":
            parts.append("")
        else:
            parts[-1] += c
    while len(parts) > 1 and not parts[-1]:
        parts.pop()
    return [] if text and parts == [""] else parts
