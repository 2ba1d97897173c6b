"""Session construction and shared scratch locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "termgraph", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here expects.

    Adaptive execution stays on so that join strategies, partition counts and skewed
    partitions are re-planned from runtime statistics. The session time zone is UTC because
    sales days are UTC calendar days; the date helpers do not depend on it, but rendered
    timestamps then read the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, and a session without
    it is refused: files written to each machine's own disk could not be read back. Only a local
    session, as in tests, gets a fresh local folder when the setting is unset.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termgraph-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/termgraph/{name}-{uuid.uuid4().hex[:12]}"
