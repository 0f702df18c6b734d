"""What each learner views one after another: steps between chapters, study sessions, finish times.

A learner's views are first ordered within slices of time, and only a summary of each slice is
put in order over the whole period. So however many views one learner has, they are spread over
many tasks, and the summaries that meet in one task are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scoring import ENGAGEMENT_TIERS, ratio
from quarry.operators.engagement import assigned_chapters, chapter_catalogue
from quarry.operators.joins import bounded_broadcast, in_bounded_tasks
from quarry.operators.stats import exact_median
from quarry.session import shared_dir

DAY = 86_400_000_000  # microseconds
SLICE_DAYS = 28
SORTED_ROWS = 250_000  # views in a task that sorts them


def _slice(days: int = SLICE_DAYS) -> Column:
    return F.floor(F.unix_micros("viewed_at") / F.lit(days * DAY))


def chapter_transitions(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Learners who went from one chapter of a course directly to another: ``course_id,
    from_chapter_id, to_chapter_id, learners``.

    The views of one user in one course are ordered by time, then chapter. Every view counts, not
    only the first of a chapter, so a chapter may follow itself; exact resends are one view. Views
    without a time, and chapters without a course, play no part.

    A slice keeps each step once, at most the square of a course's chapters, with its first and last
    chapter; the last one is then joined to the first of the user's next slice.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    timed = (views.select("user_id", "chapter_id", "viewed_at").where("user_id IS NOT NULL AND viewed_at IS NOT NULL")
             .join(lookup, "chapter_id").withColumn("slice", _slice()))
    view, following = F.struct("viewed_at", "chapter_id"), F.col("following")
    order = Window.partitionBy("user_id", "course_id", "slice").orderBy("viewed_at", "chapter_id")
    step = F.when(~following.eqNullSafe(view), F.struct(F.col("chapter_id").alias("from"), following["chapter_id"].alias("to")))
    slices = (timed.withColumn("following", F.lead(view).over(order))
              .groupBy("user_id", "course_id", "slice")
              .agg(F.collect_set(F.when(following.isNotNull(), step)).alias("steps"), F.min(view).alias("first"), F.max(view).alias("last")))
    after = F.lead("first").over(Window.partitionBy("user_id", "course_id").orderBy("slice"))["chapter_id"]
    # A slice may hold many steps, so tasks are sized by the number of views.
    return (in_bounded_tasks(slices, ["user_id", "course_id"], views.count()).withColumn("after", after)
            .withColumn("bridge", F.when(F.col("after").isNotNull(), F.array(F.struct(F.col("last.chapter_id").alias("from"), F.col("after").alias("to")))))
            .select("user_id", "course_id", F.explode(F.concat("steps", F.coalesce("bridge", F.slice("steps", 1, 0)))).alias("step"))
            .distinct()
            .groupBy("course_id", F.col("step.from").alias("from_chapter_id"), F.col("step.to").alias("to_chapter_id"))
            .agg(F.count(F.lit(1)).alias("learners")))


def study_sessions(views: DataFrame, gap_hours: float = 12) -> DataFrame:
    """Each user's runs of views with at most ``gap_hours`` between neighbours: ``user_id, started_at,
    ended_at, views, chapters``.

    Exact resends are one view, views without a time none; ``chapters`` counts the distinct known
    ones. Sessions found within a slice are joined where the gap between them is short enough, so a
    session may span any number of slices. Both steps sort what they get, so their tasks are sized by the
    number of views, and slices are short to keep those of a very busy user small.
    """
    n_views = views.count()
    spread = lambda rows, *keys: in_bounded_tasks(rows, list(keys), n_views, SORTED_ROWS)
    gap = int(gap_hours * 3_600_000_000)
    order = Window.partitionBy("user_id", "slice").orderBy("viewed_at", "chapter_id")
    pause = lambda start, end: F.coalesce(F.unix_micros(start) - F.unix_micros(end) > gap, F.lit(False)).cast("int")
    resent = F.coalesce(F.lag("viewed_at").over(order).eqNullSafe(F.col("viewed_at"))
                        & F.lag("chapter_id").over(order).eqNullSafe(F.col("chapter_id")), F.lit(False))
    timed = views.select("user_id", "chapter_id", "viewed_at").where("viewed_at IS NOT NULL").withColumn("slice", _slice(7))
    parts = (spread(timed, "user_id", "slice")
             .select("*", (~resent).cast("int").alias("new"), pause(F.col("viewed_at"), F.lag("viewed_at").over(order)).alias("pause"))
             .withColumn("part", F.sum("pause").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("user_id", "slice", "part")
             .agg(F.min("viewed_at").alias("started_at"), F.max("viewed_at").alias("ended_at"), F.sum("new").alias("views"),
                  F.collect_set("chapter_id").alias("chapters")))
    order = Window.partitionBy("user_id").orderBy("started_at")
    return (spread(parts, "user_id").withColumn("pause", pause(F.col("started_at"), F.lag("ended_at").over(order)))
            .withColumn("session", F.sum("pause").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("views").alias("views"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("chapters")))).cast("bigint").alias("chapters"))
            .drop("session"))


def finish_times(views: DataFrame, chapters: DataFrame, share: float = ENGAGEMENT_TIERS[0][0]) -> DataFrame:
    """How many learners finish each course, and how soon: ``course_id, learners, finishers, median_days``.

    A learner finishes with the first view that brings their share of the course's chapters above
    ``share``; the days run from their first view of the course. Only timed views count. ``median_days``
    is exact, and null without finishers.

    Only the first view of each chapter matters, and tasks reduce the log to those before they send
    anything; a (user, course) pair then has at most one row per chapter. Learners who take equally long are
    counted together and kept, so that the counts and the median do not each go through the log.
    """
    catalogue = bounded_broadcast(chapter_catalogue(chapters).distinct(), bound_by=chapters)
    firsts = (views.select("user_id", "chapter_id", F.unix_micros("viewed_at").alias("at"))
              .where("user_id IS NOT NULL AND chapter_id IS NOT NULL AND at IS NOT NULL")
              .groupBy("user_id", "chapter_id").agg(F.min("at").alias("at"))
              .join(catalogue, "chapter_id").select("user_id", "course_id", "total", "at"))
    # Lists made before the shuffle would hold one or two views each and take more room than the views.
    firsts = (in_bounded_tasks(firsts, ["user_id", "course_id"], views.count(), SORTED_ROWS)
              .groupBy("user_id", "course_id", "total").agg(F.sort_array(F.collect_list("at")).alias("firsts")))
    enough = F.filter("firsts", lambda _, k: ratio(k + 1, F.col("total")) > share)
    shared_dir(views.sparkSession)
    taken = (firsts.select("course_id", (F.get(enough, F.lit(0)) - F.col("firsts")[0]).alias("taken"))
             .groupBy("course_id", "taken").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    finished = F.sum(F.when(F.col("taken").isNotNull(), F.col("n")).otherwise(0))
    counts = taken.groupBy("course_id").agg(F.sum("n").alias("learners"), finished.alias("finishers"))
    # Few learners finish within the same minute of their course, and a course has few such minutes.
    medians = exact_median(taken.where("taken IS NOT NULL"), "course_id", "taken", bucket=60_000_000, times="n")
    return (counts.join(medians, "course_id", "left")
            .select("course_id", "learners", "finishers", (F.col("median") / DAY).alias("median_days")))
