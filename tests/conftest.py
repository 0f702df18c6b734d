"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from quarry.session import build_session, shared_dir

TABLES = [
    "course_views", "course_chapters", "course_titles", "learners", "app_logs",
    "exam_results", "fuel_economy", "car_specs", "flowers", "bank_contacts",
    "sms_messages", "stop_words",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "quarry-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # The shared folder comes from spark.checkpoint.dir when the installation
    # sets it; otherwise a fresh local folder is made for this run.
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_views():
    """Open a DuckDB connection with the tables of one scale as views."""
    cache = {}

    def open_scale(base_dir: str):
        if base_dir not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                path = os.path.join(base_dir, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[base_dir] = con
        return cache[base_dir]

    yield open_scale
    for con in cache.values():
        con.close()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows, digits=9, ordered=False):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return out


def assert_same_rows(spark_df, duck_rows, digits=9, ordered=False):
    got = normalize_rows([tuple(r) for r in spark_df.collect()], digits, ordered)
    exp = normalize_rows(duck_rows, digits, ordered)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    assert got == exp
