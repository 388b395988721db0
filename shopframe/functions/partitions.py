"""Shuffles whose partitions grow in number with the rows, not in size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups or sorts on average at most.
ROWS_PER_TASK = 1_000_000


def partitions_for(df: DataFrame) -> int:
    """Partitions that the rows of ``df`` need; at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_PER_TASK)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows out by ``keys``, about ``ROWS_PER_TASK`` to a partition.

    A compressed file packs tens of millions of lines into one scan task. Where
    nearly every line is a group of its own, grouping there saves nothing and
    fills the task's memory. After this step, grouping by ``keys`` (and more columns)
    needs no further shuffle, and a task's memory stays the same however long the table is.
    """
    return df.repartition(partitions_for(df), *keys)
