"""Stops and mismatches while results are published."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopframe.operators import churn_model, cleaning
from shopframe.operators.churn import NUMERIC_FEATURES
from shopframe.operators.churn_model import Preparation
from shopframe.plans import reports, retail, warehouse
from shopframe.sources import files
from shopframe.streaming import jobs


def test_preparation_keeps_its_order_over_many_files(spark):
    levels = [f"land {i}" for i in range(11)]
    names = NUMERIC_FEATURES + [f"country_clean_{lv}" for lv in levels]
    before = Preparation(levels, {n: float(i) for i, n in enumerate(names)}, {n: i + 1.0 for i, n in enumerate(names)})
    path = tempfile.mkdtemp(prefix="shopframe-prep-") + "/preparation"
    before.to_frame(spark).repartition(64).write.parquet(path)
    assert Preparation.from_frame(spark.read.parquet(path)) == before


def test_a_failed_reconciliation_leaves_the_old_tables(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="shopframe-warehouse-")
    warehouse.retail_warehouse_load(spark, small_dir, root)
    before = warehouse.warehouse_tables(spark, small_dir, root)["transactions"].inputFiles()

    def mismatch(*_):
        raise warehouse.ReconciliationError("forced")

    monkeypatch.setattr(warehouse, "reconcile", mismatch)
    with pytest.raises(warehouse.ReconciliationError):
        warehouse.retail_warehouse_load(spark, small_dir, root)
    assert warehouse.warehouse_tables(spark, small_dir, root)["transactions"].inputFiles() == before


def test_a_stream_batch_stopped_before_its_marker_is_written_again(spark):
    folder = tempfile.mkdtemp(prefix="shopframe-stream-")
    rows = spark.range(3)
    # What a stopped attempt leaves: data without Spark's marker.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/batch={7:012d}/attempt=0")
    write = jobs._complete_versions(rows, folder)
    write(rows, 7)
    write(rows, 7)
    assert spark.read.parquet(jobs._latest(spark, folder)).count() == 3


def test_saved_transactions_come_in_files_that_one_task_can_read(spark, small_dir, monkeypatch):
    monkeypatch.setattr(files, "LINES_PER_FILE", 1000)
    saved = reports.transactions_csv(spark, small_dir, tempfile.mkdtemp(prefix="shopframe-csv-"))
    assert max(r["count"] for r in saved.groupBy(F.input_file_name()).count().collect()) <= 1000
    assert saved.count() == reports.fact(spark, small_dir).count() > 1000


def test_report_export_cleans_the_lines_once(spark, small_dir, tmp_path, monkeypatch):
    clean, estimators, cleaned = cleaning.clean_transactions, churn_model.estimators, []
    monkeypatch.setattr(cleaning, "clean_transactions", lambda lines: cleaned.append(1) or clean(lines))
    # The reports don't depend on how long the models train.
    monkeypatch.setattr(churn_model, "estimators", lambda n_train, *_: estimators(n_train, 2, 2))
    rows = {r["report"]: r["rows"] for r in reports.report_export(spark, small_dir, str(tmp_path)).collect()}
    assert len(cleaned) == 1 and len(rows) == 10
    customers = retail.customer_dim(spark, small_dir).count()
    for name in ("customer_summary", "simple_segments", "churn_risk_list", "integrated_customer_view"):
        assert rows[name] == customers > 0
