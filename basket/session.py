"""Spark session settings and shared folders for the jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins
# (broadcasting a side that turns out small, splitting skewed partitions)
# and coalesces small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "basket", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` (plus ``conf``); the UI stays off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job tables: ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach).
    Only in local mode, where driver and executors share one machine, a
    fresh temporary folder is used when the setting is absent.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured:
            if not re.match(r"local(\[|$)", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            configured = tempfile.mkdtemp(prefix="basket-")
        context.setCheckpointDir(configured)
    return configured or context.getCheckpointDir()


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job's tables under :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
