"""Session set-up and the shared work folder for jobs that write files.

Jobs that must write (text outputs, merged tables, stream checkpoints) put their
files under the cluster's shared checkpoint folder, named by the session setting
`spark.checkpoint.dir`. Only when that setting is missing on a local master is a
private folder created and registered, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this library; see README for the reasoning.
# Broadcasts are decided only at run time from measured shuffle sizes: the
# planner's estimate from compressed file sizes is switched off, and adaptive
# execution broadcasts a join side only when its materialized size is under the
# limit, keeping the shuffled join otherwise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tierbook", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI switched off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses `spark.checkpoint.dir` when the session names one. On a local master
    without it, a private folder is created and registered as the checkpoint
    folder. On a cluster without it, jobs that need to write refuse to run, since
    a machine-local folder would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = current if current else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write files")
        root = tempfile.mkdtemp(prefix="tierbook-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared work folder."""
    return f"{checkpoint_root(spark)}/tierbook/{purpose}-{uuid.uuid4().hex}"
