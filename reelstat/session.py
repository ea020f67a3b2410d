"""Shared storage for jobs that write intermediate or output tables.

Jobs that write (ingestion, streaming sinks, their checkpoints) need a folder
that every executor and the Spark driver can reach. The cluster names it in
``spark.checkpoint.dir``; this module reads that setting from the session and
hands out a fresh sub-folder per run, so that a run never touches the output of
another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by "
            "the whole cluster; set spark.checkpoint.dir on the session"
        )
    return configured


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run."""
    return os.path.join(shared_dir(spark), "reelstat", f"{purpose}-{uuid.uuid4().hex}")
