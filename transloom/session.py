"""Session helpers: a tuned local session, and shared folders for written tables.

Written tables, stream checkpoints and exported trees live under the folder the
cluster names in ``spark.checkpoint.dir``. Every run takes its own new sub-folder,
so nothing written by one run is overwritten or removed by another.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_UNSET = ("", None)


def build_session(master: str = "local[8]", app: str = "transloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none (a laptop or a test), a fresh local folder is made
    and registered, so later calls agree on it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current in _UNSET:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current in _UNSET:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            current = tempfile.mkdtemp(prefix="transloom-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/transloom/{name}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return path


def ensure_utc(spark: SparkSession) -> None:
    """All table timestamps are UTC instants; calendar work is done in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
