"""Shared working folders for jobs that write tables.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), each run in
a fresh uniquely named subfolder, so every executor sees the same files and no run touches
another run's output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job output")
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run."""
    return os.path.join(checkpoint_root(spark), f"fleetpulse-{purpose}-{uuid.uuid4().hex}")
