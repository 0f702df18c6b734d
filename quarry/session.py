"""Session helpers: a builder with settings suited to the jobs, and the shared
folder for checkpoints and job output.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with adaptive execution and a UTC clock.

    ``master`` is left to the launcher when None (spark-submit sets it on a
    cluster). ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset on
    a local master (a laptop or a test run) is a fresh local folder made; on
    a cluster an unset setting is an error, since a machine-local folder is
    not visible to other executors. The folder becomes the context's
    checkpoint folder, so later calls and ``DataFrame.checkpoint`` agree.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is unset: point it at a folder every "
                             "executor can reach (HDFS, S3, a shared mount)")
        path = tempfile.mkdtemp(prefix="quarry-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder (not created yet)."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
