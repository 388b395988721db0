"""Churn label, feature, risk and evaluation jobs over the cleaned retail fact.

The evaluation jobs score customers with the closed-form stand-in score of
``operators.churn.stand_in_scores`` so their results are exact and checkable;
the trained-model jobs live in ``plans.churn_model``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.histogram import equal_width_histogram
from shopframe.functions.ranking import materialize
from shopframe.operators import churn, evaluation
from shopframe.plans._sql import CHURN_CTES, CHURN_FEATURES, FACT_CTES, FULL_CUSTOMER_CTES, whole_days_sql, with_ctes
from shopframe.plans.customer_value import _base, _report
from shopframe.plans.retail import fact


def _features(spark: SparkSession, data_dir: str, f: DataFrame | None = None,
              base: DataFrame | None = None) -> DataFrame:
    f = fact(spark, data_dir) if f is None else f
    if base is None:
        return churn.churn_features(f)
    return churn.churn_features_from_base(base, churn.top_countries_by_lines(f))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.stand_in_scores(_features(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str, f: DataFrame | None = None,
              base: DataFrame | None = None) -> DataFrame:
    # The features feed both the scores and the profile join: materialise them once.
    features = materialize(_features(spark, data_dir, f, base))
    bands = churn.churn_risk_bands(churn.stand_in_scores(features))
    return churn.risk_profiles(bands, features)


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk profiles and the customer value report from one customer base."""
    f = fact(spark, data_dir)
    base = _base(spark, data_dir, f)
    return churn.integrated_customer_view(_profiles(spark, data_dir, f, base), _report(spark, data_dir, base))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_labels(fact(spark, data_dir))


CHURN_LABELS_SQL = with_ctes(CHURN_CTES, "SELECT * FROM labels")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


CHURN_FEATURES_SQL = with_ctes(CHURN_CTES, "SELECT * FROM features")


def churn_class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_class_comparison(_features(spark, data_dir))


CHURN_CLASS_COMPARISON_SQL = with_ctes(CHURN_CTES, " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, CAST(avg({c}) FILTER (WHERE is_churned = 1) AS DOUBLE) AS churned_mean,
  CAST(avg({c}) FILTER (WHERE is_churned = 0) AS DOUBLE) AS active_mean,
  CAST(avg({c}) FILTER (WHERE is_churned = 1) - avg({c}) FILTER (WHERE is_churned = 0) AS DOUBLE) AS difference
FROM features""" for c in churn.COMPARISON_FEATURES))


def grouped_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    features = _features(spark, data_dir)
    long = features.select("is_churned", *[F.col(c).cast("double").alias(c) for c in churn.COMPARISON_FEATURES]) \
        .unpivot(["is_churned"], churn.COMPARISON_FEATURES, "feature", "value")
    hist = equal_width_histogram(long, "value", bins, ["feature", "is_churned"])
    return hist.select("feature", "is_churned", "bin", "lower", "upper", "count")


GROUPED_HISTOGRAM_SQL = with_ctes(CHURN_CTES + [("long", " UNION ALL ".join(
    f"SELECT '{c}' AS feature, is_churned, CAST({c} AS DOUBLE) AS value FROM features"
    for c in churn.COMPARISON_FEATURES)), ("rng", """SELECT feature, is_churned,
  CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
  CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
FROM long WHERE value IS NOT NULL GROUP BY ALL"""), ("cnt", """SELECT l.feature, l.is_churned,
  least(greatest(CAST(floor((value - lo) / ((hi - lo) / 30)) AS BIGINT), 0), 29) AS b, count(*) AS c
FROM long l JOIN rng USING (feature, is_churned) WHERE value IS NOT NULL GROUP BY ALL""")],
    """SELECT r.feature, r.is_churned, CAST(t.b AS INTEGER) AS bin, lo + t.b * (hi - lo) / 30 AS lower,
  lo + (t.b + 1) * (hi - lo) / 30 AS upper, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM rng r CROSS JOIN range(0, 30) t(b) LEFT JOIN cnt ON cnt.feature = r.feature AND cnt.is_churned = r.is_churned AND cnt.b = t.b""")


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_scores(spark, data_dir))


_PRED = "SELECT *, CASE WHEN s > 0.5 THEN 1 ELSE 0 END AS predicted FROM scored"
CHURN_CONFUSION_MATRIX_SQL = with_ctes(CHURN_CTES + [("pred", _PRED)], """SELECT
  CAST(count_if(actual = 0 AND predicted = 0) AS BIGINT) AS tn, CAST(count_if(actual = 0 AND predicted = 1) AS BIGINT) AS fp,
  CAST(count_if(actual = 1 AND predicted = 0) AS BIGINT) AS fn, CAST(count_if(actual = 1 AND predicted = 1) AS BIGINT) AS tp,
  CASE WHEN count_if(predicted = 1) = 0 THEN NULL ELSE count_if(actual = 1 AND predicted = 1) / count_if(predicted = 1) END AS precision,
  CASE WHEN count_if(actual = 1) = 0 THEN NULL ELSE count_if(actual = 1 AND predicted = 1) / count_if(actual = 1) END AS recall
FROM pred""")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_scores(spark, data_dir))


CLASSIFICATION_REPORT_SQL = with_ctes(CHURN_CTES + [("pred", _PRED), ("cls", """SELECT c AS label,
  coalesce(CASE WHEN count_if(predicted = c) = 0 THEN NULL ELSE count_if(predicted = c AND actual = c) / count_if(predicted = c) END, 0.0) AS precision,
  coalesce(CASE WHEN count_if(actual = c) = 0 THEN NULL ELSE count_if(predicted = c AND actual = c) / count_if(actual = c) END, 0.0) AS recall,
  CAST(count_if(actual = c) AS BIGINT) AS support
FROM pred CROSS JOIN (VALUES (0), (1)) v(c) GROUP BY c"""), ("cls2", """SELECT CAST(label AS VARCHAR) AS label, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support FROM cls""")],
    """SELECT label, precision, recall, f1, support FROM cls2
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT count_if(actual = predicted) / count(*) FROM pred), (SELECT count(*) FROM pred)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM cls2
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM cls2""")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_scores(spark, data_dir))


_CUM = """SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
  sum(pos) OVER () AS P, sum(neg) OVER () AS N
FROM (SELECT s AS t, count_if(actual = 1) AS pos, count_if(actual = 0) AS neg FROM scored GROUP BY s)"""
ROC_CURVE_SQL = with_ctes(CHURN_CTES + [("cum", _CUM)], """SELECT t AS threshold,
  CASE WHEN N = 0 THEN NULL ELSE cn / N END AS fpr, CASE WHEN P = 0 THEN NULL ELSE cp / P END AS tpr,
  (SELECT sum(neg * (2.0 * cp - pos) / (2.0 * N * P)) FROM cum) AS auc FROM cum""")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.precision_recall_curve(_scores(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = with_ctes(CHURN_CTES + [("cum", _CUM)], """SELECT t AS threshold,
  cp / (cp + cn) AS precision, CASE WHEN P = 0 THEN NULL ELSE cp / P END AS recall FROM cum""")


def churn_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_risk_bands(_scores(spark, data_dir))


CHURN_RISK_BANDS_SQL = with_ctes(CHURN_CTES, "SELECT * FROM bands")


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiles(spark, data_dir)


RISK_PROFILES_SQL = with_ctes(CHURN_CTES, "SELECT * FROM profiles")


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.high_risk_customers(_profiles(spark, data_dir))


HIGH_RISK_CUSTOMERS_SQL = with_ctes(CHURN_CTES, """SELECT * FROM profiles
WHERE risk_category IN ('High Risk', 'Critical Risk')""")


def integrated_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir)


INTEGRATED_CUSTOMER_VIEW_SQL = with_ctes(FULL_CUSTOMER_CTES, "SELECT * FROM integrated")


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_segment(_view(spark, data_dir))


CHURN_BY_SEGMENT_SQL = with_ctes(FULL_CUSTOMER_CTES, """SELECT segment, count(*) AS customers,
  avg(churn_probability) AS avg_churn_probability, sum(monetary) AS revenue
FROM integrated WHERE segment IS NOT NULL GROUP BY segment""")


def high_value_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.high_value_churn_risk(_view(spark, data_dir))


HIGH_VALUE_CHURN_RISK_SQL = with_ctes(FULL_CUSTOMER_CTES, """SELECT count(*) AS customers,
  coalesce(sum(monetary), 0.0) AS revenue FROM integrated
WHERE risk_category IN ('High Risk', 'Critical Risk') AND value_segment = 'High Value'""")


def churn_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_insights(_profiles(spark, data_dir))


INSIGHTS_BODY = """SELECT count(*) AS total_customers, CAST(count_if(churn_probability > 0.5) AS BIGINT) AS predicted_churners,
  100.0 * count_if(churn_probability > 0.5) / count(*) AS predicted_churn_rate,
  CAST(count_if(risk_category IN ('High Risk', 'Critical Risk')) AS BIGINT) AS high_risk_customers,
  coalesce(sum(monetary) FILTER (WHERE risk_category IN ('High Risk', 'Critical Risk')), 0.0) AS revenue_at_risk,
  CAST(count_if(risk_category = 'Low Risk') AS BIGINT) AS low_risk,
  CAST(count_if(risk_category = 'Medium Risk') AS BIGINT) AS medium_risk,
  CAST(count_if(risk_category = 'High Risk') AS BIGINT) AS high_risk,
  CAST(count_if(risk_category = 'Critical Risk') AS BIGINT) AS critical_risk
FROM profiles"""
CHURN_INSIGHTS_SQL = with_ctes(CHURN_CTES, INSIGHTS_BODY)


def retention_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.retention_budget(churn.churn_insights(_profiles(spark, data_dir)))


RETENTION_BUDGET_SQL = with_ctes(CHURN_CTES + [("ins", INSIGHTS_BODY)], """SELECT revenue_at_risk,
  0.10 * revenue_at_risk AS budget, 0.50 * revenue_at_risk AS expected_recovery,
  CASE WHEN 0.10 * revenue_at_risk = 0 THEN NULL ELSE (0.50 * revenue_at_risk) / (0.10 * revenue_at_risk) END AS roi
FROM ins""")


def churn_features_at_cutoff(spark: SparkSession, data_dir: str, threshold_days: int = 90) -> DataFrame:
    """Point-in-time churn features: the cut-off is the latest purchase minus
    ``threshold_days``; features come from lines before it and the label from
    whether the customer bought again in the days after it."""
    f = fact(spark, data_dir)
    latest = f.agg(F.max("invoice_date")).first()[0]
    cutoff = latest - dt.timedelta(days=threshold_days)
    return churn.churn_features_at_cutoff(f, cutoff, threshold_days)


CHURN_FEATURES_AT_CUTOFF_SQL = with_ctes(FACT_CTES + [
    ("cut", "SELECT max(invoice_date) - INTERVAL 90 DAY AS c FROM fact"),
    ("before", "SELECT f.* FROM fact f, cut WHERE f.invoice_date < cut.c"),
    ("back", """SELECT DISTINCT customer_id FROM fact f, cut
      WHERE f.invoice_date >= cut.c AND f.invoice_date <= cut.c + INTERVAL 90 DAY"""),
    ("labels", f"""SELECT customer_id, {whole_days_sql('max(invoice_date)', '(SELECT c FROM cut)')} AS days_since_purchase,
      CASE WHEN customer_id IN (SELECT customer_id FROM back) THEN 0 ELSE 1 END AS is_churned
      FROM before GROUP BY customer_id"""),
    ("top_countries", "SELECT country FROM (SELECT country, count(*) AS n FROM before GROUP BY country) ORDER BY n DESC, country LIMIT 10"),
    ("fact2", "SELECT * FROM before")],
    CHURN_FEATURES.replace("FROM fact GROUP BY customer_id", "FROM fact2 GROUP BY customer_id"))
