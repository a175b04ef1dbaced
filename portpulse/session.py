"""Session-level helpers: where jobs keep their state on shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` so that checkpoints and written tables
    land on storage every executor (and a restarted driver) can reach. Only a
    local-mode session, where this machine is the whole cluster, gets a fresh
    temporary folder when the setting is missing; a cluster must name one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="portpulse-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; portpulse needs a shared folder for job state")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/portpulse/{name}-{uuid.uuid4().hex[:12]}"
