"""Session helpers: the shared scratch folder and fresh names for a run."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for staging, targets and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset (a
    local session, as in tests) a private temporary folder is made and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        # spark.checkpoint.dir cannot be changed on a running session; the
        # context's checkpoint folder can, and later calls find it there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedyard-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the scratch root."""
    base = scratch_root(spark)
    path = f"{base}/feedyard/{label}-{uuid.uuid4().hex[:12]}"
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def fresh_name(label: str) -> str:
    """A catalog table name nobody else uses."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
