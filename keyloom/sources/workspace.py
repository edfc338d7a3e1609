"""Working directories on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from keyloom import settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not settings.is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/keyloom/{app_id}/{prefix}-{uuid.uuid4().hex}"
