"""File readers, size-checked broadcasts and the shared folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.operators.joins import bounded_broadcast, fits_broadcast
from quarry.plans import files
from quarry.session import shared_dir
from quarry.sources import csv_header_scan, text_line_scan


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_header_files_keep_text_null_and_empty_apart(spark, folder):
    _write(folder, "exams-00.csv",
           'student_id,subject,score\n1,Modern Art,85\n2," French",\n3,"Maths, pure",""\n')
    _write(folder, "exams-01.csv", "student_id,subject,score\n4,Music, 71\n")
    rows = sorted(tuple(r) for r in csv_header_scan(spark, folder).collect())
    assert rows == [("1", "Modern Art", "85"), ("2", " French", None),
                    ("3", "Maths, pure", ""), ("4", "Music", " 71")]


def test_semicolon_bank_files(spark, folder):
    _write(folder, "bank.csv", 'age;job;balance\n"30";"admin.";"-5"\n"41";;"7"\n')
    rows = sorted(tuple(r) for r in files.bank_contact_files(spark, folder).collect())
    assert rows == [("30", "admin.", "-5"), ("41", None, "7")]


def test_headerless_messages_span_lines(spark, folder):
    # Made-up message texts with a quote, a comma, a tab and a line break.
    _write(folder, "m.csv", 'ham,"say ""hi"", ok"\nspam,"line one\nline two\tend"\n,"x"\n')
    rows = sorted((tuple(r) for r in files.message_files(spark, folder).collect()), key=str)
    assert rows == sorted([("ham", 'say "hi", ok'), ("spam", "line one\nline two\tend"),
                           (None, "x")], key=str)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_messages_with_either_line_end(spark, folder, line_end):
    # Made-up messages; the quoted one holds line breaks of both kinds.
    lines = ["ham,plain", 'spam,"one\r\ntwo\nthree"', 'ham,"quoted"', "ham,last", ""]
    with open(os.path.join(folder, "m.csv"), "w", newline="") as f:
        f.write(line_end.join(lines))
    rows = [tuple(r) for r in files.message_files(spark, folder, line_end).collect()]
    assert rows == [("ham", "plain"), ("spam", "one\r\ntwo\nthree"), ("ham", "quoted"), ("ham", "last")]


def test_view_files_by_pattern_with_typed_fields(spark, folder):
    _write(folder, "views-00.csv", "1,10,2016-01-01 00:00:00\n2,,2016-01-02 00:00:00\n")
    _write(folder, "views-01.csv", "3,30,x\n")
    _write(folder, "summary.csv", "9,99,x\n")
    rows = sorted(tuple(r) for r in files.view_files(spark, folder).collect())
    assert rows == [(1, 10), (2, None), (3, 30)]


def test_title_files_keep_commas_and_blanks(spark, folder):
    _write(folder, "t.csv", '1,"Data, Revisited "\n2,\n3,""\n')
    rows = sorted(tuple(r) for r in files.title_files(spark, folder).collect())
    assert rows == [(1, "Data, Revisited "), (2, None), (3, "")]


def test_text_lines(spark, folder):
    _write(folder, "log.txt", "WARN:2016-3-7 4:05:09\n DEBUG:\n")
    assert sorted(r.value for r in text_line_scan(spark, folder).collect()) == [
        " DEBUG:", "WARN:2016-3-7 4:05:09"]


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 10) and not fits_broadcast(small, 9)
    big = spark.range(1000).withColumnRenamed("id", "k")
    probe = spark.range(5).withColumnRenamed("id", "k")
    hinted = probe.join(bounded_broadcast(big, 100), "k")
    plan = hinted._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    hinted_small = big.join(bounded_broadcast(probe, 100), "k")
    assert "broadcast" in hinted_small._jdf.queryExecution().optimizedPlan().toString().lower()


def test_bound_by_counts_the_base_table(spark):
    base = spark.range(1000)
    derived = base.where("id < 3")
    assert "broadcast" not in derived.join(
        bounded_broadcast(derived, 100, bound_by=base), "id"
    )._jdf.queryExecution().optimizedPlan().toString().lower()


def test_shared_dir_comes_from_the_session(spark):
    path = shared_dir(spark)
    assert path and path == shared_dir(spark)


def test_broadcast_bound_counts_bytes(spark):
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k long, text string")
    assert fits_broadcast(wide, 100, max_bytes=100_000)
    assert not fits_broadcast(wide, 100, max_bytes=10_000)
    probe = spark.range(5).withColumnRenamed("id", "k")
    joined = probe.join(bounded_broadcast(wide, 100, max_bytes=10_000), "k")
    assert "broadcast" not in joined._jdf.queryExecution().optimizedPlan().toString().lower()
