"""A repeatable load of the raw view log into trusted and rejected views.

A warehouse folder holds one subfolder per load, with a table of trusted and a table of rejected
views in it, and a log of finished loads. Readers take the newest finished load. So a load that stops half
way is never seen, a repeated one changes nothing for them, and no load deletes another's files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.joins import bounded_broadcast, in_bounded_tasks

TRUSTED, REJECTED = "trusted", "rejected"
VIEW_SCHEMA = "user_id bigint, chapter_id bigint, viewed_at timestamp, course_id bigint, copies bigint, problem string"
LOG_SCHEMA = "load bigint, folder string, finished_at timestamp, log_rows bigint, trusted bigint, rejected bigint"


def check_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Every distinct view with its course, its number of copies and its first problem, if any.

    Nearly all views differ, so they are spread first and counted once. A chapter listed twice counts with its lowest course.
    """
    view = ["user_id", "chapter_id", "viewed_at"]
    distinct = in_bounded_tasks(views.select(*view), view, views.count()).groupBy(*view).agg(F.count(F.lit(1)).alias("copies"))
    catalogue = chapters.where("chapter_id IS NOT NULL").groupBy("chapter_id").agg(F.min("course_id").alias("course_id"))
    lookup = bounded_broadcast(catalogue.withColumn("known", F.lit(True)), bound_by=chapters)
    problem = (F.when(F.col("chapter_id").isNull(), "no chapter").when(F.col("known").isNull(), "unknown chapter")
               .when(F.col("course_id").isNull(), "no course").when(F.col("viewed_at").isNull(), "no time"))
    return (distinct.join(lookup, "chapter_id", "left")
            .select("user_id", "chapter_id", "viewed_at", "course_id", "copies", problem.alias("problem")))


def finished_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """The log of loads: number, folder, time, rows of the view log and of both tables."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(warehouse, "loads"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def load_views(views: DataFrame, chapters: DataFrame, warehouse: str) -> None:
    """Check all ``views`` and make them the current content of ``warehouse``."""
    spark = views.sparkSession
    number = (finished_loads(spark, warehouse).agg(F.max("load")).first()[0] or 0) + 1
    folder = f"load-{number:06d}-{uuid.uuid4().hex[:8]}"
    place = os.path.join(warehouse, folder)
    target = F.when(F.col("problem").isNull(), TRUSTED).otherwise(REJECTED)
    check_views(views, chapters).withColumn("table", target).write.partitionBy("table").parquet(place)
    written = _tables(spark, place)
    count = lambda table: F.count_if(F.col("table") == table)
    (written.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("log_rows"), count(TRUSTED).alias("trusted"), count(REJECTED).alias("rejected"))
     .select(F.lit(number).cast("bigint").alias("load"), F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"),
             "log_rows", "trusted", "rejected")
     .coalesce(1).write.mode("append").parquet(os.path.join(warehouse, "loads")))


def _tables(spark: SparkSession, place: str) -> DataFrame:
    return spark.read.schema(f"{VIEW_SCHEMA}, table string").parquet(place)


def current_views(spark: SparkSession, warehouse: str, table: str | None = None) -> DataFrame:
    """The views of the newest finished load: those of ``TRUSTED``, of ``REJECTED``, or of both tables."""
    newest = finished_loads(spark, warehouse).orderBy(F.desc("load"), F.desc("finished_at"), "folder").first()
    if newest is None:
        return spark.createDataFrame([], VIEW_SCHEMA)
    both = _tables(spark, os.path.join(warehouse, newest["folder"]))
    return (both if table is None else both.where(F.col("table") == table)).drop("table")
