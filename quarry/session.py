"""Session helpers: building a session for scripts and tests, and locating shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library is tuned for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and the session is local (tests, scripts on one machine), a
    folder is created once per session and registered as the checkpoint directory.  On a
    cluster the setting must be present: a machine-local folder would be lost with its
    executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_ROOT:
        path = tempfile.mkdtemp(prefix="quarry-work-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_WORK_ROOT[app_id] = path
    return _LOCAL_WORK_ROOT[app_id]


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh folder under the checkpoint root for one job run's written tables."""
    root = checkpoint_root(spark)
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex[:12])
    path = "/".join([root, "quarry", *leaf])
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
