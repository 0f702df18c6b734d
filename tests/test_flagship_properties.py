"""The course ranking against a brute-force Python version on random rows,
and the shape of its physical plan."""

from __future__ import annotations

import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import engagement as ops
from tests.conftest import scale_dir

CHAPTER_COURSE = {c: (c % 4 if c % 7 else None) for c in range(1, 30)}
TITLES = {0: "zero", 1: None, 2: "two, too"}


def brute_force_ranking(views):
    sizes = defaultdict(int)
    for ch, course in CHAPTER_COURSE.items():
        if course is not None:
            sizes[course] += 1
    seen = defaultdict(set)
    for user, chapter in views:
        if chapter is not None and CHAPTER_COURSE.get(chapter) is not None:
            seen[(user, CHAPTER_COURSE[chapter])].add(chapter)
    scores = defaultdict(int)
    for (user, course), chs in seen.items():
        r = len(chs) / sizes[course]
        scores[course] += 10 if r > 0.9 else 4 if r > 0.5 else 2 if r > 0.25 else 0
    rows = [(c, TITLES[c], s) for c, s in scores.items() if c in TITLES]
    return sorted(rows, key=lambda r: (-r[2], r[0]))


view_rows = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 777]),
              st.one_of(st.none(), st.integers(min_value=0, max_value=40))),
    max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=view_rows)
def test_ranking_equals_brute_force(spark, rows):
    views = spark.createDataFrame([(u, c, None) for u, c in rows],
                                  "user_id bigint, chapter_id bigint, viewed_at timestamp")
    chapters = spark.createDataFrame(list(CHAPTER_COURSE.items()),
                                     "chapter_id bigint, course_id bigint")
    titles = spark.createDataFrame(list(TITLES.items()), "course_id bigint, title string")
    got = [tuple(r) for r in ops.course_ranking(views, chapters, titles).collect()]
    assert got == brute_force_ranking(rows)


def test_views_are_joined_by_broadcast_and_spread_by_chapter(spark):
    base = scale_dir("sf0.01")
    views = spark.read.parquet(f"{base}/course_views.parquet")
    chapters = spark.read.parquet(f"{base}/course_chapters.parquet")
    titles = spark.read.parquet(f"{base}/course_titles.parquet")
    plan = ops.course_ranking(views, chapters, titles)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    first_view_shuffle = [k for k in keys if "user_id" in k][-1]
    assert "chapter_id" in first_view_shuffle
    scan = re.search(r"FileScan parquet \S*\[([^\]]*)\][^\n]*course_views", plan)
    assert scan and "viewed_at" not in scan.group(1)
