"""Dimension merges equal the dimensions built in one pass, whatever the batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shopframe.plans import dimensions
from shopframe.plans.retail import normalized
from tests.compare import assert_same_rows


def test_customer_dim_by_year(spark, small_dir, duck_small):
    out = tempfile.mkdtemp(prefix="shopframe-dims-")
    dim = dimensions.customer_dim_upsert(spark, small_dir, out)
    assert_same_rows(dim, dimensions.CUSTOMER_DIM_UPSERT_SQL, duck_small, key_cols=["customer_id"])


def test_product_dim_by_month_with_replay(spark, small_dir, duck_small):
    out = tempfile.mkdtemp(prefix="shopframe-dims-")
    lines = normalized(spark, small_dir)
    months = [r[0] for r in lines.select("year_month").distinct().orderBy("year_month").collect()]
    root = out + "/dimensions"
    for m in months[: len(months) // 2]:
        assert dimensions.merge_batch(spark, root, lines.where(F.col("year_month") == m), m, dimensions.PRODUCTS)
    # Replaying a merged batch is skipped and changes nothing.
    assert not dimensions.merge_batch(spark, root, lines.where(F.col("year_month") == months[0]), months[0],
                                      dimensions.PRODUCTS)
    for m in months[len(months) // 2:]:
        dimensions.merge_batch(spark, root, lines.where(F.col("year_month") == m), m, dimensions.PRODUCTS)
    dim = dimensions.current_dimension(spark, root, dimensions.PRODUCTS)
    assert_same_rows(dim, dimensions.PRODUCT_DIM_UPSERT_SQL, duck_small, key_cols=["stock_code"])


def test_a_merge_stopped_between_pairs_and_state_can_be_rerun(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="shopframe-dims-")
    lines = spark.sql("""SELECT 1L AS customer_id, 'A' AS country, 'i1' AS invoice_no, timestamp_ntz'2011-01-01' AS invoice_date,
                         2.5D AS total_price, 2.5D AS unit_price, 1 AS quantity""")
    with monkeypatch.context() as stopped:
        stopped.setattr(dimensions, "_batch_state", lambda *_: 1 / 0)
        try:
            dimensions.merge_batch(spark, root, lines, "a")
        except ZeroDivisionError:
            pass
    assert dimensions.merged_batches(spark, root, dimensions.CUSTOMERS) == []
    assert dimensions.merge_batch(spark, root, lines, "a") and not dimensions.merge_batch(spark, root, lines, "a")
    row = dimensions.current_dimension(spark, root).first()
    assert (row.total_transactions, row.total_revenue) == (1, 2.5)


def test_lines_that_arrive_in_a_merged_year_count(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="shopframe-dims-")
    lines = normalized(spark, small_dir)
    for rows in (lines.where(F.month("invoice_date") < 6), lines):
        monkeypatch.setattr(dimensions, "normalized", lambda *_, rows=rows: rows)
        dim = dimensions.backfill(spark, small_dir, root, dimensions.CUSTOMERS)
        got = dim.agg(F.sum("total_revenue"), F.count("*")).first()
        want = rows.agg(F.sum("total_price"), F.count_distinct("customer_id")).first()
        assert abs(got[0] - want[0]) < 0.01 and got[1] == want[1]
