"""Session helpers: shared work folders and the recommended configuration."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Trip times are wall-clock values; every operator assumes UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "cabcast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (trip times are UTC wall clock)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``.  On a cluster that
    setting must name shared storage, since lost executors recompute from
    it.  Only when the session has no such setting (a local run or a
    test) is a private folder created and registered as the checkpoint
    folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return _plain(configured)
    current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabcast-"))
        current = sc.getCheckpointDir()
    return _plain(current)


def _plain(path: str) -> str:
    """Drop a ``file:`` scheme so local paths work with both Spark and ``os.path``."""
    path = path.rstrip("/")
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one written table."""
    return os.path.join(shared_dir(spark), "cabcast", f"{name}-{uuid.uuid4().hex[:12]}")


def stable_work_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A deterministic path under the shared folder, keyed by ``parts``.

    Used for artefacts that later jobs look up again, such as a trained
    model keyed by the tables it was trained on.
    """
    import hashlib

    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "cabcast", name, digest)
