"""Session helpers: a tuned SparkSession and the shared storage locations jobs use."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STORAGE_CONF = "footfall.storage.dir"
# Part of every job folder name: bump it when a job's stored layout changes, so old output is not resumed.
LAYOUT_VERSION = "3"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "footfall",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and a UTC clock.

    On a cluster, leave ``master`` to spark-submit and size ``shuffle_partitions``
    so that one partition holds roughly 128-256 MB after the largest shuffle.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_machine_local(path: str) -> bool:
    return path.startswith(("file:", "/"))


def storage_root(spark: SparkSession) -> str:
    """Shared folder for models, stream checkpoints and intermediate datasets.

    Taken from ``footfall.storage.dir`` when set, else from the cluster's
    ``spark.checkpoint.dir``, else from the SQL warehouse folder. All three are
    meant to be shared storage that every executor and the driver can reach,
    so on a cluster a warehouse left on the machine's own disk is an error.
    """
    conf = spark.conf
    for key in (STORAGE_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    warehouse = conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
    if is_machine_local(warehouse) and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {STORAGE_CONF} to a folder that all machines share; {warehouse} is on one machine")
    return warehouse.rstrip("/") + "/_footfall"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a directory the cluster already names."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or storage_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return target


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job's durable output, keyed by the inputs it was computed from."""
    digest = hashlib.sha1("\x1f".join((LAYOUT_VERSION, *parts)).encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/{job}/{digest}"
