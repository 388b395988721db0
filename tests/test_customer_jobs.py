"""RFM, lifetime value and churn jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shopframe.plans import churn_jobs, customer_value
from tests.compare import assert_same_rows

CASES = [
    (customer_value, "rfm_metrics", ["customer_id"]),
    (customer_value, "rfm_scores", ["customer_id"]),
    (customer_value, "rfm_segments", ["customer_id"]),
    (customer_value, "segment_summary", ["segment"]),
    (customer_value, "rfm_heatmap", ["r_score", "f_score"]),
    (customer_value, "score_distribution", ["score_name", "score"]),
    (customer_value, "distribution_summary", None),
    (customer_value, "monetary_histogram", ["bin"]),
    (customer_value, "historic_clv", ["customer_id"]),
    (customer_value, "clv_inputs", ["customer_id"]),
    (customer_value, "predicted_clv", ["customer_id"]),
    (customer_value, "clv_tiers", ["customer_id"]),
    (customer_value, "clv_tier_summary", ["value_segment"]),
    (customer_value, "clv_log_histogram", ["bin"]),
    (customer_value, "clv_report", ["customer_id"]),
    (customer_value, "segment_clv", ["segment"]),
    (customer_value, "high_value_customers", ["customer_id"]),
    (customer_value, "at_risk_high_value", ["customer_id"]),
    (customer_value, "clv_portfolio_kpis", None),
    (customer_value, "correlation_matrix", ["col_a", "col_b"]),
    (churn_jobs, "churn_labels", ["customer_id"]),
    (churn_jobs, "churn_features", ["customer_id"]),
    (churn_jobs, "churn_features_at_cutoff", ["customer_id"]),
    (churn_jobs, "churn_class_comparison", ["feature"]),
    (churn_jobs, "grouped_histogram", ["feature", "is_churned", "bin"]),
    (churn_jobs, "churn_confusion_matrix", None),
    (churn_jobs, "classification_report", ["label"]),
    (churn_jobs, "roc_curve", ["threshold"]),
    (churn_jobs, "precision_recall_curve", ["threshold"]),
    (churn_jobs, "churn_risk_bands", ["customer_id"]),
    (churn_jobs, "risk_profiles", ["customer_id"]),
    (churn_jobs, "high_risk_customers", ["customer_id"]),
    (churn_jobs, "integrated_customer_view", ["customer_id"]),
    (churn_jobs, "churn_by_segment", ["segment"]),
    (churn_jobs, "high_value_churn_risk", None),
    (churn_jobs, "churn_insights", None),
    (churn_jobs, "retention_budget", None),
]


@pytest.mark.parametrize("module,name,keys", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, module, name, keys):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, small_dir), sql, duck_small, key_cols=keys)
