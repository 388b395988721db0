"""Publishing of result tables with whole-table replacement.

A published table lives at ``<root>/<name>/`` as a series of versions
``run=<run id>/``. A run writes a new version; Spark's commit protocol adds
``_SUCCESS`` only when every task has committed, and readers take the newest
version holding ``_SUCCESS``. So a rerun replaces the table for every reader
at once, and a run that stops half-way leaves the previous complete version
in place. Nothing is deleted: older versions stay until an operator's
retention process removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write an empty ``_SUCCESS`` marker once every part of a version is written."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS"), False).close()


@contextmanager
def unsorted_partitions(spark: SparkSession, folders: int = 8) -> Iterator[None]:
    """Let tasks that write into partition folders keep up to ``folders`` files open.

    Otherwise Spark sorts every task's rows by folder first, which spills once a task has many lines.
    Tasks that meet more folders sort the rest.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, folders)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def version_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def publish_parquet(df: DataFrame, root: str, name: str, run_id: str,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name``; returns its folder."""
    path = version_path(root, name, run_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_csv(df: DataFrame, root: str, name: str, run_id: str) -> str:
    """Write ``df`` as header CSV files of a new version of report ``name``."""
    path = version_path(root, name, run_id)
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version of table ``name``, or None."""
    base = f"{root.rstrip('/')}/{name}"
    for entry in reversed(list_dir(spark, base)):
        if entry.startswith("run=") and path_exists(spark, f"{base}/{entry}/_SUCCESS"):
            return f"{base}/{entry}"
    return None


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of table {name} under {root}")
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.parquet(path)
