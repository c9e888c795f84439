"""Session settings and shared work folders.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster).  Only when the session
has none is a fresh local folder created, and only for a local master; on a
cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution with
# skew splitting, and partial results of JSON parsing kept off the hot path.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="firmlake-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return jsc.sc().getCheckpointDir().get()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared work root."""
    root = work_root(spark).rstrip("/")
    return f"{root}/firmlake/{job}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be tested for existence."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
