"""Intermediate tables on the storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopframe.session import ensure_checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder path of its own in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a reader of it.

    Later passes read only the columns they need, and a lost executor costs no
    recomputation. The folder lies in the session's checkpoint folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a small frame to shared storage; Spark removes the files with the frame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
