"""Versioned publishing: reruns replace tables whole; unfinished versions are ignored."""

from __future__ import annotations

import os
import tempfile

from shopframe.session import new_run_id
from shopframe.sources.sinks import current_version, publish_parquet, read_current


def test_newest_complete_version_wins(spark):
    root = tempfile.mkdtemp(prefix="shopframe-sinks-")
    first = spark.createDataFrame([(1,), (2,)], "v int")
    publish_parquet(first, root, "t", new_run_id())
    second = spark.createDataFrame([(3,)], "v int")
    path = publish_parquet(second, root, "t", new_run_id())
    assert current_version(spark, root, "t") == path
    assert [r.v for r in read_current(spark, root, "t").collect()] == [3]
    # A later run that stopped before committing leaves a folder without _SUCCESS.
    broken = os.path.join(root, "t", f"run={new_run_id()}")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet: made up for the test")
    assert current_version(spark, root, "t") == path
    assert [r.v for r in read_current(spark, root, "t").collect()] == [3]
