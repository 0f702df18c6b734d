"""Measure choice, the call list and exam subtotals: plain recomputation, hand-worked rows and promised quality."""

from __future__ import annotations

import hashlib
import logging
from itertools import combinations

import numpy as np
import pytest

from quarry.functions.hashing import split_bucket
from quarry.operators import call_list, exams as exam_ops
from quarry.operators.model_choice import choose_measures
from quarry.plans import bank, exams, vehicles
from tests.conftest import assert_same_rows, scale_dir


def _bucket(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def test_errors_equal_a_fit_per_fold(spark):
    base = scale_dir("sf0.001")
    rows = vehicles.fuel_economy_cleanse(spark, base).dropna(subset=["MPG", *vehicles.ALL_MEASURES]).toPandas()
    fold = rows["VEHICLE_ID"].map(_bucket).to_numpy() % 5
    y, ones = rows["MPG"].to_numpy(), np.ones((len(rows), 1))
    want = {}
    for size in range(1, 7):
        for names in combinations(vehicles.ALL_MEASURES, size):
            x = np.hstack([ones, rows[list(names)].to_numpy()])
            off = np.empty(len(y))
            for f in range(5):
                weights = np.linalg.lstsq(x[fold != f], y[fold != f], rcond=None)[0]
                off[fold == f] = y[fold == f] - x[fold == f] @ weights
            want[", ".join(names)] = np.sqrt((off ** 2).mean())
    choice = vehicles.fuel_economy_measures(spark, base)
    got = {r.measures: r.rmse for r in choice.errors.collect()}
    assert len(got) == 63 and got == pytest.approx(want, rel=1e-9)
    assert ", ".join(choice.best) == min(want, key=want.get)
    x = np.hstack([rows[choice.best].to_numpy(), ones])
    assert [r.coefficient for r in choice.coefficients.collect()] == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0].tolist(), rel=1e-7)


def test_choice_on_an_exact_line_with_a_constant_and_a_copied_measure(spark):
    rows = [(k, 3.0 * k + 1, float(k), 7.0, float(k), None if k == 4 else 1.0 * (k % 3)) for k in range(40)]
    table = spark.createDataFrame(rows, "id bigint, y double, a double, b double, c double, d double")
    choice = choose_measures(table, "y", ["a", "b", "c", "d"], split_bucket("id") % 5)
    errors = {r.measures: r.rmse for r in choice.errors.collect()}
    assert len(errors) == 15 and all((e < 1e-6) == ("a" in m or "c" in m) for m, e in errors.items())
    with pytest.raises(ValueError):
        choose_measures(table.where("id = 1"), "y", ["a"], split_bucket("id") % 5)


def test_best_model_is_logged(spark, caplog):
    with caplog.at_level(logging.INFO, logger="quarry"):
        assert vehicles.fuel_economy_model_choice(spark, scale_dir("sf0.001")).count() == 63
    assert "WEIGHT" in caplog.text and "intercept" in caplog.text


def test_call_list_ranks_and_is_calibrated(spark, caplog):
    base = scale_dir("sf0.1")
    with caplog.at_level(logging.INFO, logger="quarry"):
        rows = bank.bank_call_list(spark, base).collect()
    assert sum("tenth" in r.getMessage() for r in caplog.records) == 10
    contacts = spark.read.parquet(f"{base}/bank_contacts.parquet").select("contact_id", "outcome").collect()
    assert sorted((r.CONTACT_ID, r.outcome) for r in rows) == sorted(tuple(r) for r in contacts if _bucket(r[0]) % 100 >= 70)
    rows.sort(key=lambda r: -r.probability)
    yes = np.array([r.outcome == "yes" for r in rows])
    assert yes[:len(yes) // 10].mean() >= 1.5 * yes.mean()
    assert abs(np.mean([r.probability for r in rows]) - yes.mean()) < 0.03


def test_odd_contacts_are_scored_without_their_duration(spark):
    table = spark.read.parquet(f"{scale_dir('odd')}/bank_contacts.parquet")
    last = table.limit(1).selectExpr("contact_id + 10000000 AS contact_id", *[
        "string(null) AS " + c if c not in ("duration", "outcome", "age") else {"age": "'1e999' AS age"}.get(c, c) for c in table.columns[1:]])
    train = split_bucket("contact_id") < 70
    table = table.union(last).cache()
    score = lambda t: {r.CONTACT_ID: r.probability for r in call_list.subscription_chances(t, train).collect()}
    got = score(table)
    assert len(got) == table.where(~train).count() and all(0 <= p <= 1 for p in got.values())
    assert score(table.selectExpr("* EXCEPT (duration)", "'5' AS duration")) == pytest.approx(got)


def test_tenths_by_hand(spark):
    scored = spark.createDataFrame([(k, "yes" if k >= 90 or k % 10 == 0 else "no", k / 100) for k in range(100)],
                                   "CONTACT_ID bigint, outcome string, probability double")
    got = [tuple(r)[:3] for r in call_list.share_by_tenth(scored).collect()]
    assert sum(r[1] for r in got) == 100 and [r[0] for r in got] == list(range(1, 11)) and got[0][2] >= 9 and all(r[2] <= 2 for r in got[1:])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exam_subtotals(spark, duck_views, scale):
    base = scale_dir(scale)
    assert_same_rows(exams.exam_score_subtotals(spark, base), duck_views(base).execute(exams.EXAM_SCORE_SUBTOTALS_SQL).fetchall())


def test_subtotals_differ_from_null_keys(spark):
    rows = [(1, 7, "Art", 2010, 1, "50", "A"), (1, 7, "Art", 2010, 1, "50", "A"), (2, 7, None, 2010, 1, "ABS", "F")]
    table = spark.createDataFrame(rows, "student_id long, exam_center_id long, subject string, year int, quarter int, score string, grade string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in exam_ops.score_subtotals(table).collect()}
    assert len(got) == 12
    assert got["total", None, None, None] == (3, 2, 50.0)
    assert got["subject", None, None, None] == (1, 1, None)
    assert got["subject", "Art", None, None] == (2, 1, 50.0)
    assert got["subject, year, exam_center_id", None, 2010, 7] == (1, 1, None)
