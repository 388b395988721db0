"""RFM and customer lifetime value jobs over the cleaned retail fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.histogram import equal_width_histogram
from shopframe.functions.ranking import materialize
from shopframe.operators import clv, customers, profiling, rfm
from shopframe.plans._sql import CLV_CTES, FACT_CTES, RFM_CTES, with_ctes
from shopframe.plans.retail import CUSTOMER_SUMMARY_SQL_BODY, fact


def _base(spark: SparkSession, data_dir: str, f: DataFrame | None = None, shared: bool = True) -> DataFrame:
    """The per-customer base table. When several branches share it (``shared``)
    it is aggregated once and materialised, so RFM, lifetime value and churn do
    not each re-aggregate the lines; a single branch keeps it lazy."""
    f = fact(spark, data_dir) if f is None else f
    base = customers.customer_base(f)
    return materialize(base) if shared else base


def _segments(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    base = _base(spark, data_dir, shared=False) if base is None else base
    return rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_from_base(base)))


def _predicted(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    base = _base(spark, data_dir, shared=False) if base is None else base
    return clv.predicted_clv(clv.clv_inputs_from_base(base))


def _report(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """Segments joined with value tiers, both derived from one customer base."""
    base = _base(spark, data_dir) if base is None else base
    return clv.clv_report(_segments(spark, data_dir, base), clv.clv_tiers(_predicted(spark, data_dir, base)))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(fact(spark, data_dir))


RFM_METRICS_SQL = with_ctes(RFM_CTES[:5], "SELECT * FROM rfm")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(fact(spark, data_dir)))


RFM_SCORES_SQL = with_ctes(RFM_CTES[:6], "SELECT * FROM scores")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir)


RFM_SEGMENTS_SQL = with_ctes(RFM_CTES, "SELECT * FROM segments")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_summary(_segments(spark, data_dir))


SEGMENT_SUMMARY_BODY = """SELECT segment, count(*) AS num_customers, avg(recency) AS avg_recency,
  avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary, sum(monetary) AS total_revenue,
  100.0 * count(*) / (SELECT count(*) FROM segments) AS customer_pct,
  100.0 * sum(monetary) / (SELECT sum(monetary) FROM segments) AS revenue_pct
FROM segments GROUP BY segment"""
SEGMENT_SUMMARY_SQL = with_ctes(RFM_CTES, SEGMENT_SUMMARY_BODY)


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_heatmap(rfm.rfm_scores(rfm.rfm_metrics(fact(spark, data_dir))))


RFM_HEATMAP_SQL = with_ctes(RFM_CTES[:6], """SELECT r_score, f_score, avg(monetary) AS avg_monetary,
  count(*) AS customers FROM scores GROUP BY ALL""")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.score_distribution(rfm.rfm_scores(rfm.rfm_metrics(fact(spark, data_dir))))


SCORE_DISTRIBUTION_SQL = with_ctes(RFM_CTES[:6], " UNION ALL ".join(
    f"""SELECT '{c}' AS score_name, {c} AS score, count(*) AS customers,
  count(*) / (SELECT count(*) FROM scores) AS share FROM scores GROUP BY {c}"""
    for c in ("r_score", "f_score", "m_score")))


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distribution_summary(rfm.rfm_metrics(fact(spark, data_dir)), "monetary")


DISTRIBUTION_SUMMARY_SQL = with_ctes(RFM_CTES[:5], """SELECT count(monetary) AS customers, avg(monetary) AS mean,
  quantile_cont(monetary, 0.5) AS median, quantile_cont(monetary, 0.75) AS p75,
  quantile_cont(monetary, 0.95) AS p95 FROM rfm""")


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return equal_width_histogram(rfm.rfm_metrics(fact(spark, data_dir)), "monetary", 50)


def _hist_sql(source: str, expr: str, bins: int) -> str:
    return f"""SELECT CAST(b AS INTEGER) AS bin, lo + b * w AS lower, lo + (b + 1) * w AS upper,
  CAST(coalesce(c, 0) AS BIGINT) AS count
FROM (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / {bins} AS w
      FROM (SELECT min({expr}) AS lo0, max({expr}) AS hi0 FROM {source})) r
CROSS JOIN range(0, {bins}) t(b)
LEFT JOIN (SELECT least(greatest(CAST(floor(({expr} - lo) / w) AS BIGINT), 0), {bins - 1}) AS bb, count(*) AS c
           FROM {source}, (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / {bins} AS w
              FROM (SELECT min({expr}) AS lo0, max({expr}) AS hi0 FROM {source}))
           WHERE {expr} IS NOT NULL GROUP BY 1) h ON h.bb = t.b"""


MONETARY_HISTOGRAM_SQL = with_ctes(RFM_CTES[:5], _hist_sql("rfm", "monetary", 50))


def historic_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.historic_clv(fact(spark, data_dir))


HISTORIC_CLV_SQL = with_ctes(CLV_CTES, "SELECT * FROM historic")


def clv_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_inputs(fact(spark, data_dir))


CLV_INPUTS_SQL = with_ctes(CLV_CTES, "SELECT * FROM clv_inputs")


def predicted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predicted(spark, data_dir)


PREDICTED_CLV_SQL = with_ctes(CLV_CTES, "SELECT * FROM predicted")


def clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_tiers(_predicted(spark, data_dir))


CLV_TIERS_SQL = with_ctes(CLV_CTES, "SELECT * FROM tiers")


def approx_clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.approx_clv_tiers(_predicted(spark, data_dir))


def clv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_tier_summary(clv.clv_tiers(_predicted(spark, data_dir)))


CLV_TIER_SUMMARY_SQL = with_ctes(CLV_CTES, """SELECT CAST(CASE value_segment WHEN 'High Value' THEN 1
  WHEN 'Medium-High Value' THEN 2 WHEN 'Medium Value' THEN 3 WHEN 'Low-Medium Value' THEN 4 ELSE 5 END AS INTEGER) AS tier_order,
  value_segment, count(*) AS customers, sum(predicted_clv) AS total_clv, avg(predicted_clv) AS avg_clv,
  min(predicted_clv) AS min_clv, max(predicted_clv) AS max_clv FROM tiers GROUP BY value_segment""")


def clv_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    tiers = clv.clv_tiers(_predicted(spark, data_dir))
    return equal_width_histogram(tiers.select(F.log10(F.col("predicted_clv") + 1).alias("x")), "x", 50)


CLV_LOG_HISTOGRAM_SQL = with_ctes(CLV_CTES + [("logs", "SELECT log10(predicted_clv + 1) AS x FROM tiers")],
                                  _hist_sql("logs", "x", 50))


def clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir)


CLV_REPORT_SQL = with_ctes(CLV_CTES, "SELECT * FROM clv_report")


def segment_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.segment_clv(_report(spark, data_dir))


SEGMENT_CLV_SQL = with_ctes(CLV_CTES, """SELECT segment, count(*) AS customers, sum(monetary) AS historic_revenue,
  sum(predicted_clv) AS total_predicted_clv, avg(predicted_clv) AS avg_predicted_clv FROM clv_report GROUP BY segment""")


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.high_value_customers(_report(spark, data_dir))


HIGH_VALUE_CUSTOMERS_SQL = with_ctes(CLV_CTES, """SELECT customer_id, segment, value_segment, monetary, predicted_clv
FROM clv_report WHERE segment = 'Champions' OR value_segment = 'High Value'""")


def at_risk_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.at_risk_high_value(_report(spark, data_dir))


AT_RISK_BODY = """SELECT * FROM clv_report WHERE segment IN ('At Risk', 'Cannot Lose Them', 'About to Sleep')
  AND monetary > (SELECT quantile_cont(monetary, 0.75) FROM clv_report)"""
AT_RISK_HIGH_VALUE_SQL = with_ctes(CLV_CTES, AT_RISK_BODY)


def clv_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    segments = _segments(spark, data_dir, base)
    predicted = _predicted(spark, data_dir, base)
    tiers = clv.clv_tiers(predicted)
    report = clv.clv_report(segments, tiers)
    return clv.clv_portfolio_kpis(segments, clv.historic_from_base(base), predicted, tiers,
                                  clv.at_risk_high_value(report))


CLV_PORTFOLIO_KPIS_SQL = with_ctes(CLV_CTES + [("at_risk", AT_RISK_BODY)], """SELECT
  (SELECT count(DISTINCT segment) FROM segments) AS segments,
  (SELECT 100.0 * count_if(segment = 'Champions') / count(*) FROM segments) AS champion_pct,
  (SELECT avg(total_revenue) FROM historic) AS avg_historic_clv,
  (SELECT avg(predicted_clv) FROM predicted) AS avg_predicted_clv,
  (SELECT sum(predicted_clv) FROM predicted) AS total_predicted_clv,
  (SELECT 100.0 * count_if(value_segment = 'High Value') / count(*) FROM tiers) AS high_value_pct,
  (SELECT CAST(count_if(segment IN ('Need Attention', 'About to Sleep', 'At Risk')) AS BIGINT) FROM segments) AS attention_customers,
  (SELECT count(*) FROM at_risk) AS at_risk_high_value,
  0.15 * (SELECT sum(predicted_clv) FROM predicted) AS retention_uplift""")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = customers.customer_summary(fact(spark, data_dir))
    return profiling.correlation_matrix(summary, ["total_orders", "total_revenue", "avg_order_value", "lifespan_days"])


_CORR_COLS = ["total_orders", "total_revenue", "avg_order_value", "lifespan_days"]
CORRELATION_MATRIX_SQL = with_ctes(FACT_CTES + [("cs", CUSTOMER_SUMMARY_SQL_BODY)], " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN stddev_samp({a}) * stddev_samp({b}) > 0 THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS corr
FROM cs""" for a in _CORR_COLS for b in _CORR_COLS))
