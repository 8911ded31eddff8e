"""Spark session helpers: sane defaults for the jobs and a shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "transitflow", **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset and pass cluster settings through ``conf`` or
    spark-submit; only unset options get the defaults above.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``transitflow.warehouse`` wins when set; otherwise the session's SQL warehouse
    folder, which on a cluster names shared storage.
    """
    root = spark.conf.get("transitflow.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
        root = root.rstrip("/") + "/transitflow"
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return root


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the warehouse, so no earlier output is touched."""
    return os.path.join(warehouse_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
