"""Where jobs write intermediate tables: the cluster's shared checkpoint folder.

Iterative jobs (training rounds, percentile refinement) cut their lineage by
writing tables under ``spark.checkpoint.dir``, so a lost executor costs a
re-read of a small table rather than a recomputation from the raw export.
The setting is read from the session; only a local session without one gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidewatch jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder path under the checkpoint folder for one job run."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
