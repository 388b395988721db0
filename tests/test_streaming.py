"""Streaming jobs: batches, stops and restarts give the same final tables."""

from __future__ import annotations

import os
import tempfile
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from shopframe.streaming import jobs
from tests.compare import assert_same_rows


def _landing(small_dir, table, key, parts):
    """Split a raw table into ``parts`` staged files of a fresh landing folder by ``key(frame)``."""
    folder = tempfile.mkdtemp(prefix="shopframe-landing-")
    target = os.path.join(folder, table + ".parquet")
    os.makedirs(target)
    table_data = pq.read_table(f"{small_dir}/{table}.parquet")
    part = (key(table_data.to_pandas()) % parts).to_numpy()
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        chunk = table_data.filter(pa.array(part == i))
        pq.write_table(chunk, os.path.join(target, f".staged-{i}"))
        paths.append(path)
    return folder, paths


def _publish(paths):
    # Rename staged files into place, as an upstream system lands a finished file.
    for p in paths:
        os.rename(os.path.join(os.path.dirname(p), ".staged-" + p.rsplit("-", 1)[1].split(".")[0]), p)


def _crc(frame, cols):
    return frame[cols].astype(str).agg("|".join, axis=1).map(lambda v: zlib.crc32(v.encode()))


def test_retail_ingest_survives_restart(spark, small_dir, duck_small):
    # Parts by hash of the invoice, so late lines of an invoice arrive in later files.
    folder, paths = _landing(small_dir, "retail_lines", lambda f: _crc(f, ["InvoiceNo", "StockCode"]), 3)
    out = tempfile.mkdtemp(prefix="shopframe-stream-")
    src = jobs.stream_path(folder, "retail_lines")
    _publish(paths[:2])
    first = jobs.stream_retail_ingest(spark, small_dir, out, source=src, max_files=1).count()
    _publish(paths[2:])
    final = jobs.stream_retail_ingest(spark, small_dir, out, source=src, max_files=1)
    again = jobs.stream_retail_ingest(spark, small_dir, out, source=src, max_files=1)
    assert 0 < first < final.count() == again.count()
    assert_same_rows(final, jobs.STREAM_RETAIL_INGEST_SQL, duck_small)
    rejected = spark.read.parquet(f"{out}/streams/retail_ingest/rejected")
    raw = spark.read.parquet(f"{small_dir}/retail_lines.parquet").count()
    assert rejected.count() + final.count() == raw
    assert set(r[0] for r in rejected.select("rule").distinct().collect()) <= {
        "missing_customer", "cancelled", "non_positive_quantity", "non_positive_price", "missing_description"}


def test_monthly_revenue_counts_late_lines(spark, small_dir, duck_small):
    # The last file holds lines of every month, so each month gets late arrivals.
    folder, paths = _landing(small_dir, "retail_lines", lambda f: _crc(f, ["InvoiceNo"]), 3)
    out = tempfile.mkdtemp(prefix="shopframe-stream-")
    src = jobs.stream_path(folder, "retail_lines")
    _publish(paths[:1])
    jobs.stream_monthly_revenue(spark, small_dir, out, source=src, max_files=1).count()
    _publish(paths[1:])
    final = jobs.stream_monthly_revenue(spark, small_dir, out, source=src, max_files=1)
    assert_same_rows(final, jobs.STREAM_MONTHLY_REVENUE_SQL, duck_small, key_cols=["year_month"])


def test_order_files_each_once(spark, small_dir, duck_small):
    files = sorted(pq.read_table(f"{small_dir}/order_lines.parquet").column("source_file").unique().to_pylist())
    folder, paths = _landing(small_dir, "order_lines", lambda f: f["source_file"].map(files.index), len(files))
    out = tempfile.mkdtemp(prefix="shopframe-stream-")
    src = jobs.stream_path(folder, "order_lines")
    half = len(paths) // 2
    _publish(paths[:half])
    jobs.stream_order_files_ingest(spark, small_dir, out, source=src).count()
    _publish(paths[half:])
    jobs.stream_order_files_ingest(spark, small_dir, out, source=src)
    final = jobs.stream_order_files_ingest(spark, small_dir, out, source=src)
    assert_same_rows(final, jobs.STREAM_ORDER_FILES_INGEST_SQL, duck_small)
