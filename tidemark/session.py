"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Return a SparkSession with the settings the library assumes.

    AQE stays on so Spark coalesces small shuffles and splits skewed join partitions at run time
    (one club owns a tenth of all match events). Time zone is pinned to UTC because every
    timestamp in the tables is wall-clock UTC without a zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and streaming state.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system path) as the session was
    started with. When the session has none -- a local run -- a fresh folder is created and
    registered as the checkpoint folder, so checkpoints still work.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if path:
        return path
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    path = tempfile.mkdtemp(prefix="tidemark-")
    _log.warning("spark.checkpoint.dir is unset; using local folder %s (local runs only)", path)
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one job run."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_dir(spark: SparkSession, name: str) -> str:
    """A stable folder below the work folder for a named, re-runnable table."""
    return os.path.join(work_dir(spark), "tables", name)


def feed_table_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable table folder for one named table fed from one source location."""
    import hashlib
    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return table_dir(spark, f"{name}-{digest}")
