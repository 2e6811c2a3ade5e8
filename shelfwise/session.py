"""Session and working-folder helpers.

Jobs write intermediate and result tables under the folder the cluster names
in ``spark.checkpoint.dir``; that folder is shared by all executors, so a job
that loses an executor can re-read what was written instead of recomputing a
long lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def create_session(
    master: str = "local[*]",
    app_name: str = "shelfwise",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``driver_memory`` only matters in local mode, where the driver JVM also
    runs the tasks; it takes effect when this call starts the JVM.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs; it must be configured by the caller."""
    base = current_checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return os.path.join(work_dir(spark), "shelfwise", f"{name}-{uuid.uuid4().hex[:12]}")
