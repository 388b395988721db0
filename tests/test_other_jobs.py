"""Web-shop, dashboard, measures and venue jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shopframe.plans import dashboards, orders, venues
from tests.compare import assert_same_rows

CASES = [
    (orders, "drop_incomplete_rows", None),
    (orders, "clean_order_lines", None),
    (orders, "city_from_address", ["purchase_address"]),
    (orders, "enrich_order_lines", None),
    (orders, "sales_by_month", ["month"]),
    (orders, "sales_by_city", ["city"]),
    (orders, "product_quantity_price", ["product"]),
    (orders, "order_baskets", ["order_id"]),
    (orders, "product_pairs", ["rank"]),
    (orders, "order_hourly_activity", ["hour"]),
    (dashboards, "house_slice_filter", None),
    (dashboards, "price_bins", ["measure", "bin"]),
    (dashboards, "daily_average", ["sale_date"]),
    (dashboards, "calendar_heatmap", ["sale_date"]),
    (dashboards, "category_heatmap", None),
    (dashboards, "area_average", ["zip"]),
    (dashboards, "cross_filter", None),
    (dashboards, "base_measures", ["product_type", "year"]),
    (dashboards, "ytd_variance_by_country", ["rank"]),
    (dashboards, "variance_waterfall", None),
    (dashboards, "ytd_by_product_type", ["product_type", "month"]),
    (dashboards, "account_profitability", ["account_id"]),
    (dashboards, "ytd_monthly", ["year", "month"]),
    (venues, "store_kpis", None),
    (venues, "revenue_ranking", ["rank"]),
    (venues, "wait_time_efficiency", None),
    (venues, "satisfaction_breakdown", ["breakdown", "grp"]),
    (venues, "wait_satisfaction_corr", None),
    (venues, "per_capita_leaders", ["rank"]),
    (venues, "indicator_trend", ["country", "year"]),
    (venues, "share_by_source", ["source"]),
]


@pytest.mark.parametrize("module,name,keys", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, module, name, keys):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, small_dir), sql, duck_small, key_cols=keys)
