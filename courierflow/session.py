"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "courierflow.work.dir"


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app: str = "courierflow",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time, AQE on, no web UI.

    ``master=None`` leaves the master to the launcher (spark-submit on a cluster), and
    ``shuffle_partitions=None`` keeps the cluster's own setting.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the cluster's checkpoint folder, setting ``fallback`` only when none is configured."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: ``courierflow.work.dir`` or, else, under the checkpoint dir.

    Raises when neither is configured, since a machine-local default would not survive the loss
    of an executor on a cluster.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            raise ValueError(
                f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder before running jobs that write"
            )
        base = ckpt.rstrip("/") + "/courierflow-work"
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work dir for one run of the job ``name``."""
    return f"{work_dir(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a path Spark wrote."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def makedirs(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)
