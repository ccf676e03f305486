"""Session construction and shared working folders.

Jobs that persist tables (curated extracts, fitted models, streaming sinks and
their checkpoints) write under one shared folder. On a cluster that folder is
the one named by ``spark.checkpoint.dir``; it is never a machine-local temporary
folder. Only a local-mode session with no checkpoint folder configured gets a
fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "bedside", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs assume.

    Adaptive execution stays on so that shuffle partition counts, join
    strategies and skewed partitions are re-planned from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only if unset.

    The folder named by ``spark.checkpoint.dir`` is used as is. A session with
    none is given a fresh temporary folder only when it runs in local mode;
    anything else must configure a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bedside-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that persist tables")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one persisted table or model under the shared root."""
    return f"{checkpoint_root(spark).rstrip('/')}/bedside/{name}-{uuid.uuid4().hex[:12]}"

