"""Retail jobs against their reference SQL on the smallest data size."""

from __future__ import annotations

import pytest

from shopframe.plans import retail
from tests.compare import assert_same_rows

CASES = [
    ("filter_valid_lines", None),
    ("normalize_lines", None),
    ("outlier_bounds", None),
    ("clean_transactions", None),
    ("cleaning_audit", ["step"]),
    ("null_profile", ["column_name"]),
    ("describe_numeric", ["column_name"]),
    ("describe_categorical", ["column_name"]),
    ("summary_stats", None),
    ("business_summary", None),
    ("customer_dim", ["customer_id"]),
    ("product_dim", ["stock_code"]),
    ("customer_summary", ["customer_id"]),
    ("customer_profile", ["customer_id"]),
    ("customer_top_products", ["customer_id", "rank"]),
    ("simple_segments", ["customer_id"]),
    ("buyer_mix", None),
    ("revenue_concentration", None),
    ("top_product_share", None),
    ("country_stats", ["country"]),
    ("top_items", ["rank"]),
    ("top_products", ["rank"]),
    ("product_details", ["stock_code"]),
    ("product_top_countries", ["stock_code", "rank"]),
    ("product_trend", ["stock_code", "period"]),
    ("monthly_metrics", ["year_month"]),
    ("growth_rates", ["year_month"]),
    ("monthly_highlights", None),
    ("metric_time_series", ["period_start"]),
    ("weekday_stats", ["day_index"]),
    ("hourly_activity", ["hour"]),
    ("cohort_retention", ["cohort_month", "period_index"]),
    ("cohort_retention_rates", ["cohort_month", "period_index"]),
]


@pytest.mark.parametrize("name,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, name, keys):
    job = getattr(retail, name)
    sql = getattr(retail, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, small_dir), sql, duck_small, key_cols=keys)
