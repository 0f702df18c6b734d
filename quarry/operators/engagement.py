"""Course engagement: how much of each course every learner has watched, and
the course ranking built from it.

A view counts once per (user, chapter): rewatches and resent rows never add
to it, and the view time plays no part. A course's size is its number of
chapters. The per-(user, course) share watched is scored in tiers and the
scores are summed per course.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.scoring import ratio, tier_score
from quarry.operators.joins import bounded_broadcast


def assigned_chapters(chapters: DataFrame) -> DataFrame:
    """Chapters that belong to a course: ``chapter_id, course_id``."""
    return (chapters.select("chapter_id", "course_id")
            .where(F.col("chapter_id").isNotNull() & F.col("course_id").isNotNull()))


def chapter_counts(chapters: DataFrame) -> DataFrame:
    """Chapters per course: ``course_id, chapters``."""
    return (chapters.where(F.col("course_id").isNotNull())
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters")))


def chapter_id_sums(chapters: DataFrame) -> DataFrame:
    """Sum of the distinct chapter ids of each course: ``course_id, chapter_id_sum``.

    A membership checksum: it changes when a chapter moves between courses.
    """
    return (chapters.where(F.col("course_id").isNotNull())
            .groupBy("course_id")
            .agg(F.sum_distinct("chapter_id").cast("bigint").alias("chapter_id_sum")))


def chapter_catalogue(chapters: DataFrame) -> DataFrame:
    """Each assigned chapter with its course and the course's size:
    ``chapter_id, course_id, total``. One row per chapter, so its size is
    that of the catalogue, not of the view log.
    """
    assigned = assigned_chapters(chapters)
    sizes = chapter_counts(chapters).withColumnRenamed("chapters", "total")
    return assigned.join(sizes, "course_id").select("chapter_id", "course_id", "total")


def views_with_course(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Every view of an assigned chapter with that chapter's course.

    The chapter table is broadcast when small enough, so the view log is
    never shuffled for this join.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    return (views.select("user_id", "chapter_id", "viewed_at")
            .join(lookup, "chapter_id")
            .select("user_id", "chapter_id", "viewed_at", "course_id"))


def course_completion(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Share of each course's chapters each user has viewed.

    Returns ``user_id, course_id, viewed, total, ratio``. The catalogue is
    broadcast to the view scan; the distinct count of chapters per
    (user, course) shuffles by (user, course, chapter) after a map-side dedup,
    then partial counts by (user, course). So even a user who holds a large
    share of all views sends at most one row per chapter per task.
    """
    catalogue = bounded_broadcast(chapter_catalogue(chapters), bound_by=chapters)
    counted = (views.select("user_id", "chapter_id")
               .where(F.col("chapter_id").isNotNull())
               .join(catalogue, "chapter_id")
               .groupBy("user_id", "course_id", "total")
               .agg(F.count_distinct("chapter_id").alias("viewed")))
    return counted.select(
        "user_id", "course_id", "viewed", "total",
        ratio(F.col("viewed"), F.col("total")).alias("ratio"))


def course_scores(completion: DataFrame) -> DataFrame:
    """Summed tier scores per course: ``course_id, score``."""
    return (completion
            .select("course_id", tier_score(F.col("ratio")).alias("score"))
            .groupBy("course_id").agg(F.sum("score").cast("bigint").alias("score")))


def course_ranking(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Courses by summed engagement score, best first.

    Returns ``course_id, title, score`` ordered by score descending, then
    course id. Courses without a counted view or without a title row are
    absent; a score of 0 stays.
    """
    scores = course_scores(course_completion(views, chapters))
    lookup = bounded_broadcast(titles.select("course_id", "title"))
    return (scores.join(lookup, "course_id")
            .select("course_id", "title", "score")
            .orderBy(F.col("score").desc(), F.col("course_id").asc()))


def distinct_viewers_approx(views: DataFrame, chapters: DataFrame,
                            lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct viewers per course: ``course_id, viewers``.

    One HLL sketch per course is built map-side and merged after the
    shuffle, so a course with billions of views costs at most ``2^lg_config_k``
    bytes of state per task and the view log is never shuffled. Small sets
    are kept as exact coupon lists inside the sketch; at ``lg_config_k=16``
    the relative standard error of large counts is about 0.4%.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    return (views.select("user_id", "chapter_id")
            .join(lookup, "chapter_id")
            .groupBy("course_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .cast("bigint").alias("viewers")))


def learner_view_counts(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Views per learner, 0 for learners who never viewed: ``user_id, name, views``.

    Views are counted per user before the join (map-side partial counts), so
    a heavy user sends one partial count per task.
    """
    counts = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    return (learners.select("user_id", "name")
            .join(counts, "user_id", "left")
            .select("user_id", "name",
                    F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views")))


def engagement_by_country(views: DataFrame, chapters: DataFrame, learners: DataFrame) -> DataFrame:
    """Engagement per course and learner country: ``course_id, country,
    learners, score``.

    ``learners`` counts users with a counted view of the course; ``score``
    sums their tier scores, so the per-country scores of a course add up to
    its ranking score. Country codes are upper-cased and trimmed; users with
    no learner row or no country fall under a null country.
    """
    completion = course_completion(views, chapters).select(
        "user_id", "course_id", tier_score(F.col("ratio")).alias("tier"))
    countries = learners.select(
        "user_id", F.upper(F.trim(F.col("country"))).alias("country"))
    return (completion.join(countries, "user_id", "left")
            .groupBy("course_id", "country")
            .agg(F.count(F.lit(1)).alias("learners"),
                 F.sum("tier").cast("bigint").alias("score")))


def chapters_viewed(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The distinct chapters each user has viewed in each course, ascending:
    ``user_id, course_id, chapters``.

    A list per (user, course) is bounded by the course's size, however many
    views the user sent; sets are merged map-side, so no task holds more
    than one course's chapters per pair.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    return (views.select("user_id", "chapter_id")
            .where(F.col("chapter_id").isNotNull())
            .join(lookup, "chapter_id")
            .groupBy("user_id", "course_id")
            .agg(F.sort_array(F.collect_set("chapter_id")).alias("chapters")))


def weekly_new_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Learners reached per course and week: ``course_id, week, new_viewers``.

    A learner counts once per course, in the week (Monday start, UTC) of
    their earliest timed view of one of its chapters. The
    earliest view per (user, course) is found with partial minimums, so a
    heavy user sends one value per course per task.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    first = (views.select("user_id", "chapter_id", "viewed_at")
             .where(F.col("viewed_at").isNotNull())
             .join(lookup, "chapter_id")
             .groupBy("user_id", "course_id").agg(F.min("viewed_at").alias("first_view")))
    # The Monday on or before the UTC day of the first view.
    week = F.next_day(F.date_sub(utc_date("first_view"), 7), "Mon")
    return (first.select("course_id", week.alias("week"))
            .groupBy("course_id", "week").agg(F.count(F.lit(1)).alias("new_viewers")))


def chapter_positions(chapters: DataFrame) -> DataFrame:
    """Each assigned chapter's place in its course, 1 for the lowest chapter
    id: ``chapter_id, course_id, position``. A window per course over the
    catalogue, whose partitions hold at most one course's chapters."""
    order = Window.partitionBy("course_id").orderBy("chapter_id")
    return assigned_chapters(chapters).select(
        "chapter_id", "course_id", F.row_number().over(order).alias("position"))


def dropoff_chapters(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """How far learners get through each course: ``course_id, position,
    chapter_id, viewers, learners, share``.

    ``learners`` counts the users who viewed any chapter of the course,
    ``viewers`` those who viewed this chapter (0 when nobody did), and
    ``share`` is their ratio. Views without a user count for nobody;
    courses no one viewed are absent.

    The view log is read once: each (user, course) gathers its set of
    chapters, merged map-side, so a heavy user sends at most one course's
    chapters per task. Each set is then exploded, its first element also
    marking the user as one learner of the course, and one small aggregate
    per chapter gives both counts.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    sets = (views.select("user_id", "chapter_id")
            .where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .join(lookup, "chapter_id")
            .groupBy("user_id", "course_id")
            .agg(F.collect_set("chapter_id").alias("seen")))
    counted = (sets.select("course_id", F.posexplode("seen").alias("i", "chapter_id"))
               .groupBy("course_id", "chapter_id")
               .agg(F.count(F.lit(1)).alias("viewers"),
                    F.count_if(F.col("i") == 0).alias("firsts")))
    # At most one row per assigned chapter from here on; the per-course sum
    # of first marks is a window over one course's chapters.
    per_chapter = (chapter_positions(chapters)
                   .join(counted, ["course_id", "chapter_id"], "left")
                   .select("course_id", "position", "chapter_id",
                           F.coalesce(F.col("viewers"), F.lit(0)).alias("viewers"),
                           F.sum("firsts").over(Window.partitionBy("course_id"))
                           .cast("bigint").alias("learners")))
    return (per_chapter.where(F.col("learners") > 0)
            .select("course_id", "position", "chapter_id", "viewers", "learners",
                    ratio(F.col("viewers"), F.col("learners")).alias("share")))


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_activity(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Monthly activity of sign-up cohorts: ``cohort_month, months_since,
    active_learners, cohort_learners, share``.

    A learner's cohort is the UTC month of their sign-up (the earliest, should
    a user id repeat); a learner is active in a month when they viewed any
    chapter then. ``months_since`` counts calendar months from the cohort
    month, negative for views recorded before the sign-up.
    ``cohort_learners`` counts every learner of the cohort, active or not.
    Views without a time or without a learner row are left out.

    The view log is reduced to distinct (user, month) rows with map-side
    partial dedup before it meets the learners, so even a user with a third
    of all views adds only one row per active month to the join.
    """
    active = (views.where(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull())
              .select("user_id", F.trunc(utc_date("viewed_at"), "month").alias("month"))
              .distinct())
    cohorts = (learners.where(F.col("user_id").isNotNull() & F.col("signed_up_at").isNotNull())
               .groupBy("user_id").agg(F.min("signed_up_at").alias("signed_up_at"))
               .select("user_id", F.trunc(utc_date("signed_up_at"), "month").alias("cohort_month")))
    sizes = (cohorts.groupBy("cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_learners")))
    counts = (active.join(cohorts, "user_id")
              .select("cohort_month",
                      (_month_index(F.col("month")) - _month_index(F.col("cohort_month")))
                      .alias("months_since"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_learners")))
    # One row per cohort month: a few hundred at most, whatever the data size.
    return (counts.join(F.broadcast(sizes), "cohort_month")
            .select("cohort_month", "months_since", "active_learners", "cohort_learners",
                    ratio(F.col("active_learners"), F.col("cohort_learners")).alias("share")))


def rewatch_chapters(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Chapters learners come back to: ``course_id, chapter_id, learners,
    views, rewatches``.

    A view is one (user, chapter, time) event: resent rows are the same view,
    and views without a time count as one per user and chapter. ``learners``
    counts the users who viewed the chapter, ``views`` their views and
    ``rewatches`` the views beyond each learner's first. Views without a
    user are left out; only assigned chapters are reported.

    Events are de-duplicated with map-side partial dedup on (user, chapter,
    time), then counted per (user, chapter) and summed per chapter with
    partial aggregates, so a heavy user adds one row per chapter per task.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    events = (views.select("user_id", "chapter_id", "viewed_at")
              .where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
              .distinct())
    per_learner = events.groupBy("user_id", "chapter_id").agg(F.count(F.lit(1)).alias("n"))
    per_chapter = (per_learner.groupBy("chapter_id")
                   .agg(F.count(F.lit(1)).alias("learners"), F.sum("n").alias("views")))
    return (per_chapter.join(lookup, "chapter_id")
            .select("course_id", "chapter_id", "learners", "views",
                    (F.col("views") - F.col("learners")).alias("rewatches")))
