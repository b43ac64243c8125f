"""Session helpers: where a job may write, and sensible defaults for a local run.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir`` (or the session's checkpoint directory). Jobs never
fall back to a machine-local temporary folder; when nothing is configured they
use a folder under the SQL warehouse, which is shared storage on a cluster.
"""

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or the
    warehouse only where nothing is configured."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_pulseline_checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, archives and stream checkpoints that jobs write
    when the caller names no location."""
    return checkpoint_root(spark).rstrip("/") + "/pulseline"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def local_session(app_name="pulseline", cores="*", shuffle_partitions=8, extra=None) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, adaptive
    execution, UTC session time, no web UI."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()
