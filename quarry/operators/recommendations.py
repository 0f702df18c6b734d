"""Course recommendations from shared viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scoring import ratio
from quarry.operators.engagement import assigned_chapters
from quarry.operators.joins import bounded_broadcast


def courses_viewed(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The distinct courses of every user, ascending: ``user_id, seen``.

    Repeated rows go first, in every task, so a heavy user sends at most one row per course and
    task, and no list is longer than the number of courses.
    """
    lookup = bounded_broadcast(assigned_chapters(chapters), bound_by=chapters)
    return (views.select("user_id", "chapter_id").where("user_id IS NOT NULL").join(lookup, "chapter_id")
            .select("user_id", "course_id").distinct()
            .groupBy("user_id").agg(F.sort_array(F.collect_list("course_id")).alias("seen")))


def course_links(seen: DataFrame) -> DataFrame:
    """How much the viewers of two courses overlap: ``course_id, other_id, link``, both ways round.

    ``link`` is the number of users who viewed both over those who viewed at least one. Pairs
    are counted in each task before they move, so at most one row per pair and task does. A course
    paired with itself gives its number of viewers in the same pass.
    """
    pairs = (seen.select("seen", F.posexplode("seen").alias("at", "course_id"))
             .select("course_id", F.explode(F.expr("slice(seen, at + 1, size(seen))")).alias("other_id"))
             .groupBy("course_id", "other_id").agg(F.count(F.lit(1)).alias("both")))
    viewers = pairs.where("course_id = other_id")
    one = viewers.select("course_id", F.col("both").alias("viewers"))
    two = viewers.select("other_id", F.col("both").alias("other_viewers"))
    linked = (pairs.where("course_id <> other_id").join(one, "course_id").join(two, "other_id")
              .withColumn("link", ratio(F.col("both"), F.expr("viewers + other_viewers - both"))))
    return linked.select(F.explode(F.array(F.struct("course_id", "other_id", "link"),
                                           F.struct(F.col("other_id").alias("course_id"), F.col("course_id").alias("other_id"), "link")))
                         .alias("l")).select("l.*")


def recommend_courses(views: DataFrame, chapters: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` unviewed courses of every user: ``user_id, rank, course_id, score``.

    A course scores its greatest link to any course that the user has viewed; ties go to the lower
    course id. Users who viewed nothing, or everything linked, have no row.

    From the links of each viewed course, strongest first, only the first ``top`` unviewed ones can
    end up in the result, and they lie within its first ``size(seen) + top`` links.
    """
    seen = courses_viewed(views, chapters)
    strongest = F.sort_array(F.collect_list(F.struct((-F.col("link")).alias("order"), F.col("other_id").alias("course_id"))))
    links = course_links(seen).groupBy("course_id").agg(strongest.alias("links")).withColumnRenamed("course_id", "viewed")
    near = F.slice("links", F.lit(1), F.size("seen") + top)
    unviewed = F.slice(F.filter(near, lambda link: ~F.array_contains(F.col("seen"), link["course_id"])), 1, top)
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "course_id")
    return (seen.select("user_id", "seen", F.explode("seen").alias("viewed")).join(bounded_broadcast(links), "viewed")
            .select("user_id", F.explode(unviewed).alias("link"))
            .groupBy("user_id", F.col("link.course_id").alias("course_id")).agg((-F.min("link.order")).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("user_id", "rank", "course_id", "score"))
