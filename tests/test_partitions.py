"""Long tables are grouped in many partitions of bounded size."""

from __future__ import annotations

import pytest

from shopframe.functions import partitions
from shopframe.operators import churn_model, customers
from shopframe.plans import churn_jobs, models, retail, warehouse
from shopframe.plans.forecasts import returns_reconciliation
from shopframe.sources.sinks import unsorted_partitions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _dealt_out(plan: str, key: str, least: int) -> bool:
    """Whether rows are dealt out by ``key`` and more, at least ``least`` ways."""
    steps = [line for line in plan.splitlines() if f"hashpartitioning({key}" in line and "REPARTITION_BY_NUM" in line]
    return bool(steps) and all(int(line.split("), REPARTITION")[0].rsplit(" ", 1)[1]) >= least for line in steps)


@pytest.fixture
def short_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)


def test_monthly_product_trend_does_not_multiply_lines(spark, small_dir, short_tasks):
    plan = _plan(retail.product_trend(spark, small_dir))
    assert "Expand" not in plan and _dealt_out(plan, "stock_code", 20)


def test_top_products_do_not_multiply_lines(spark, small_dir, short_tasks):
    plan = _plan(retail.top_products(spark, small_dir))
    assert "Expand" not in plan and _dealt_out(plan, "stock_code", 20)


def test_returns_are_matched_in_small_parts(spark, small_dir, short_tasks):
    plan = _plan(returns_reconciliation(spark, small_dir))
    assert _dealt_out(plan, "place", 20) and _dealt_out(plan, "key", 20)


def test_products_are_described_in_small_parts(spark, small_dir, short_tasks):
    assert _dealt_out(_plan(customers.product_dim(retail.fact(spark, small_dir))), "stock_code", 20)


def test_the_warehouse_writes_years_without_sorting(spark, small_dir, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)

    def watched(session):
        context = unsorted_partitions(session)
        with context:
            seen.append(int(session.conf.get(setting)))
        return unsorted_partitions(session)

    monkeypatch.setattr(warehouse, "unsorted_partitions", watched)
    warehouse.retail_warehouse_load(spark, small_dir, str(tmp_path))
    assert seen == [8] and spark.conf.get(setting) == before


def test_churn_solvers_step_over_few_partitions(spark, small_dir):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        _, train, test = churn_model.prepare(churn_jobs.churn_features(spark, small_dir))
        assert train.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert train.count() + test.count() == retail.customer_dim(spark, small_dir).count()
    finally:
        spark.conf.set(setting, before)


def test_risk_reports_train_on_the_features_they_have(spark, small_dir, tmp_path, monkeypatch):
    class Trained(Exception):
        pass

    def train(session, features, root, name):
        # Stored rows, not a plan that reads the raw lines again.
        assert "retail_lines" not in _plan(features)
        raise Trained

    monkeypatch.setattr(models, "_train_and_publish", train)
    monkeypatch.setattr(models, "churn_model_training", lambda *_: pytest.fail("computes the features again"))
    with pytest.raises(Trained):
        models.churn_reports(spark, small_dir, str(tmp_path))
