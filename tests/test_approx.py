"""Approximate queries checked against exact brute-force results."""

from __future__ import annotations

import numpy as np

from shopframe.operators.timeseries import approx_monthly_customers
from shopframe.plans import customer_value, retail


def test_monthly_estimates_within_five_percent(spark, small_dir):
    est = {r["year_month"]: (r["customers"], r["orders"]) for r in
           retail.approx_monthly_customers(spark, small_dir).collect()}
    exact = {r["year_month"]: (r["customers"], r["orders"]) for r in
             retail.monthly_metrics(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for month, (c, o) in exact.items():
        assert abs(est[month][0] - c) <= 0.05 * c and abs(est[month][1] - o) <= 0.05 * o, month


def test_approximate_tiers_differ_only_near_edges(spark, small_dir):
    exact = customer_value.clv_tiers(spark, small_dir).toPandas().set_index("customer_id")
    approx = customer_value.approx_clv_tiers(spark, small_dir).toPandas().set_index("customer_id")
    assert set(exact.index) == set(approx.index)
    assert np.allclose(exact.loc[approx.index, "predicted_clv"], approx["predicted_clv"])
    values = np.sort(exact["predicted_clv"].to_numpy())
    n = len(values)
    differ = exact.index[exact["value_segment"] != approx.loc[exact.index, "value_segment"]]
    for cid in differ:
        v = exact.loc[cid, "predicted_clv"]
        rank = np.searchsorted(values, v)
        near = [abs(rank - p * (n - 1)) <= 0.01 * n + 1 for p in (0.25, 0.5, 0.75, 0.9)]
        assert any(near), cid


def test_sketches_stay_within_five_percent_at_any_month_size(spark):
    sizes = spark.createDataFrame([(n,) for n in (10, 300, 5_000, 100_000)], "n long")
    rows = sizes.selectExpr("cast(n as string) AS year_month", "explode(sequence(1, n)) AS customer_id").selectExpr("*", "concat('i', customer_id) AS invoice_no")
    for r in approx_monthly_customers(rows.unionByName(rows)).collect():
        assert abs(r.customers - int(r.year_month)) <= 0.05 * int(r.year_month) and abs(r.orders - int(r.year_month)) <= 0.05 * int(r.year_month)
