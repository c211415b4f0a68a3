"""Locations a job may write to, derived from the session it runs in.

Jobs that need scratch space (checkpoints of iterative plans, stream checkpoints,
run outputs) take it from the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only a local-mode session that names none gets a
fresh local folder; on a cluster a machine-local folder would not be shared by
the executors, so a missing setting is an error there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder only if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    local = tempfile.mkdtemp(prefix="delaylake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/delaylake/{purpose}-{uuid.uuid4().hex[:12]}"
