"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "shopframe", master: str | None = None,
                  shuffle_partitions: int | None = None, partition_mb: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are handled without zone, so the session zone is pinned to UTC.
    AQE stays on so shuffle partition counts and join strategies adapt at run
    time and skewed join partitions are split.

    On a large cluster set ``shuffle_partitions`` high (input size / 128 MB is
    a good start; AQE coalesces small ones) and ``partition_mb`` to the scan
    split and target shuffle partition size, so every task's share fits in
    executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Checkpoint files written by this session are removed by Spark once
               # the frames that use them are gone, so materialised steps do not pile up.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if partition_mb:
        size = f"{int(partition_mb)}m"
        builder = (builder.config("spark.sql.files.maxPartitionBytes", size)
                   .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", size))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir`` as configured for the
    cluster; it must be on storage every executor can reach. A session in one
    local process that names none gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        configured = tempfile.mkdtemp(prefix="shopframe-ckpt-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder under which jobs publish tables when no output folder is given.

    ``shopframe.output.dir`` wins; otherwise a ``shopframe`` folder beside the
    configured checkpoint folder, which the cluster configures on shared storage. With
    ``data_dir`` the folder is specific to that input, so models and tables
    built from different inputs never mix.
    """
    configured = spark.conf.get("shopframe.output.dir", None)
    if configured:
        base = configured.rstrip("/")
    else:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        base = ckpt.rstrip("/") + "/shopframe"
    if data_dir is None:
        return base
    name = "".join(ch if ch.isalnum() else "_" for ch in data_dir.rstrip("/").rsplit("/", 1)[-1])
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}/{name}-{digest}"


def new_run_id() -> str:
    """Sortable identifier for one run of a publishing job."""
    import datetime as _dt
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}-{os.getpid()}"
