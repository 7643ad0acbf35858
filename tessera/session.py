"""Where jobs keep the files they write: checkpoints, snapshots, quarantine
tables and keyed tables.

Everything goes under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be a folder every executor
can reach. The setting is read from the session; only a ``local`` master with
no setting gets a fresh temporary folder, so that tests and notebooks work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, configuring it from
    ``spark.checkpoint.dir`` when the context has none yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no context: use the setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write state"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint directory for one run
    of one job. Nothing exists there yet."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def hold(rows: DataFrame) -> DataFrame:
    """The rows, computed once and held on the disks of two executors, so the
    loss of one does no harm. For the small steps of a search: a checkpoint
    writes a shared file for every partition, which on a local disk also starts
    a process or more for each. What outlives the search needs a checkpoint."""
    return rows.localCheckpoint(storageLevel=StorageLevel.DISK_ONLY_2)
