"""Churn labels, behavioural features, risk bands and churn reports.

All per-customer frames come from one ``groupBy(customer_id)`` over the
cleaned fact; scalars such as the reference time and the top countries are
small aggregates joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import safe_div, whole_days
from shopframe.operators.cleaning import clean_transactions, filter_valid_lines
from shopframe.operators.customers import home_countries

RISK_BANDS = [("Low Risk", 0.3), ("Medium Risk", 0.6), ("High Risk", 0.8), ("Critical Risk", None)]
HIGH_RISK = ["High Risk", "Critical Risk"]
COMPARISON_FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value", "customer_age_days",
                       "unique_products"]
NUMERIC_FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value", "customer_age_days",
                    "total_quantity", "unique_products", "order_value_std", "order_value_cv",
                    "avg_days_between_orders", "min_order_value", "max_order_value", "order_value_range",
                    "avg_items_per_order", "product_diversity_ratio", "purchased_last_30_days",
                    "purchased_last_60_days"]


def churn_labels(fact: DataFrame, threshold_days: int = 90, reference_time=None) -> DataFrame:
    """is_churned = 1 when more than ``threshold_days`` whole days passed from the
    customer's last purchase to the reference (default: latest invoice_date)."""
    last = fact.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    if reference_time is None:
        ref = fact.agg(F.max("invoice_date").alias("_ref"))
    else:
        ref = fact.sparkSession.createDataFrame([(reference_time,)], "_ref timestamp_ntz")
    days = whole_days("last_purchase", "_ref")
    return (last.crossJoin(F.broadcast(ref))
            .select("customer_id", "last_purchase", days.alias("days_since_purchase"),
                    F.when(days > threshold_days, F.lit(1)).otherwise(F.lit(0)).alias("is_churned")))


def top_countries_by_lines(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most lines (ties by name); at most ``n`` rows."""
    return (fact.groupBy("country").agg(F.count(F.lit(1)).alias("_lines"))
            .orderBy(F.col("_lines").desc(), F.col("country").asc()).limit(n).select("country"))


def churn_features(fact: DataFrame, labels: DataFrame | None = None, top_countries: int = 10,
                   threshold_days: int = 90) -> DataFrame:
    """The 18 behavioural features per customer with the churn label attached.

    Recency and the label come from the same per-customer aggregate as the
    other features (last purchase against the latest invoice_date), so the
    lines are aggregated once; ``labels``, when given, supplies them instead.
    """
    agg = fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").cast("long").alias("frequency"),
        F.sum("total_price").cast("double").alias("monetary"),
        F.avg("total_price").alias("avg_order_value"),
        whole_days(F.min("invoice_date"), F.max("invoice_date")).alias("customer_age_days"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("stock_code").cast("long").alias("unique_products"),
        F.stddev_samp("total_price").alias("_sd"),
        F.min("total_price").cast("double").alias("min_order_value"),
        F.max("total_price").cast("double").alias("max_order_value"),
        F.max("invoice_date").alias("_last"))
    agg = agg.join(home_countries(fact).withColumnRenamed("home_country", "_home"), "customer_id")
    if labels is None:
        ref = fact.agg(F.max("invoice_date").alias("_ref"))
        days = whole_days("_last", "_ref")
        agg = (agg.crossJoin(F.broadcast(ref))
               .withColumn("days_since_purchase", days)
               .withColumn("is_churned", F.when(days > threshold_days, 1).otherwise(0)))
    else:
        agg = agg.join(labels.select("customer_id", "days_since_purchase", "is_churned"), "customer_id")
    return _finish_features(agg, top_countries_by_lines(fact, top_countries))


def _finish_features(agg: DataFrame, top: DataFrame) -> DataFrame:
    tops = F.broadcast(top.withColumnRenamed("country", "_top"))
    sd = F.coalesce(F.col("_sd"), F.lit(0.0))
    rec = F.col("days_since_purchase")
    return (agg.join(tops, F.col("_home") == F.col("_top"), "left")
            .select("customer_id", rec.alias("recency_days"), "frequency", "monetary", "avg_order_value",
                    "customer_age_days", "total_quantity", "unique_products", sd.alias("order_value_std"),
                    F.coalesce(safe_div(sd, "avg_order_value"), F.lit(0.0)).alias("order_value_cv"),
                    F.when(F.col("frequency") == 1, F.lit(0.0))
                    .otherwise(safe_div("customer_age_days", F.col("frequency") - 1))
                    .alias("avg_days_between_orders"),
                    "min_order_value", "max_order_value",
                    (F.col("max_order_value") - F.col("min_order_value")).alias("order_value_range"),
                    safe_div("total_quantity", "frequency").alias("avg_items_per_order"),
                    safe_div("unique_products", "frequency").alias("product_diversity_ratio"),
                    F.when(rec <= 30, 1).otherwise(0).alias("purchased_last_30_days"),
                    F.when(rec <= 60, 1).otherwise(0).alias("purchased_last_60_days"),
                    F.when(F.col("_top").isNotNull(), F.col("_home")).otherwise(F.lit("Other"))
                    .alias("country_clean"),
                    F.col("is_churned").cast("int")))


def churn_features_from_base(base: DataFrame, top: DataFrame, threshold_days: int = 90) -> DataFrame:
    """``churn_features`` from a ``customer_base`` table and the frame of top
    countries (``top_countries_by_lines``, at most a handful of rows)."""
    ref = base.agg(F.max("last_purchase").alias("_ref"))
    days = whole_days("last_purchase", "_ref")
    agg = (base.crossJoin(F.broadcast(ref))
           .select("customer_id", F.col("invoices").alias("frequency"), F.col("revenue").alias("monetary"),
                   F.col("mean_line_value").alias("avg_order_value"),
                   whole_days("first_purchase", "last_purchase").alias("customer_age_days"),
                   F.col("quantity").alias("total_quantity"), F.col("products").alias("unique_products"),
                   F.col("sd_line_value").alias("_sd"), F.col("min_line_value").alias("min_order_value"),
                   F.col("max_line_value").alias("max_order_value"), F.col("home_country").alias("_home"),
                   days.alias("days_since_purchase"),
                   F.when(days > threshold_days, 1).otherwise(0).alias("is_churned")))
    return _finish_features(agg, top)


def churn_features_at_cutoff(fact: DataFrame, cutoff, threshold_days: int = 90,
                             top_countries: int = 10) -> DataFrame:
    """Churn features without label leakage: features from lines before ``cutoff``
    and the label from what happens after it.

    Every customer with a line before the cut-off gets the 18 features computed
    from those lines only, recency measured to the cut-off. ``is_churned`` is 1
    when the customer buys nothing in the ``threshold_days`` days from the
    cut-off on, their last instant included. ``cutoff`` is a naive timestamp.
    """
    spark = fact.sparkSession
    ref = spark.createDataFrame([(cutoff,)], "_ref timestamp_ntz")
    before = fact.where(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz"))
    end = F.lit(cutoff).cast("timestamp_ntz") + F.make_interval(days=F.lit(threshold_days))
    came_back = (fact.where((F.col("invoice_date") >= F.lit(cutoff).cast("timestamp_ntz")) & (F.col("invoice_date") <= end))
                 .select("customer_id").distinct().withColumn("_back", F.lit(1)))
    last = before.groupBy("customer_id").agg(F.max("invoice_date").alias("_last"))
    labels = (last.crossJoin(F.broadcast(ref)).join(came_back, "customer_id", "left")
              .select("customer_id", whole_days("_last", "_ref").alias("days_since_purchase"),
                      F.when(F.col("_back").isNull(), 1).otherwise(0).alias("is_churned")))
    return churn_features(before, labels, top_countries, threshold_days)


def examples_before_latest(raw: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Training examples from raw lines whose label does not leak into the features.

    The cut-off lies ``horizon_days`` before the latest valid line. Features, and
    the outlier bounds behind them, are computed as if only the lines before it
    existed. ``is_churned`` is 1 for customers without any valid line, outliers
    included, from the cut-off on. A table without valid lines gives no example.
    """
    valid = filter_valid_lines(raw)
    latest = F.lit(valid.agg(F.max("InvoiceDate")).first()[0]).cast("timestamp_ntz")
    cutoff = latest - F.make_interval(days=F.lit(horizon_days))
    came_back = (valid.where(F.col("InvoiceDate") >= cutoff).select(F.col("CustomerID").alias("customer_id")).distinct()
                 .withColumn("_back", F.lit(1)))
    features = churn_features(clean_transactions(raw.where(F.col("InvoiceDate") < cutoff))).drop("is_churned")
    return (features.join(came_back, "customer_id", "left")
            .withColumn("is_churned", F.when(F.col("_back").isNull(), 1).otherwise(0)).drop("_back"))


def churn_class_comparison(features: DataFrame, cols: list[str] = COMPARISON_FEATURES) -> DataFrame:
    """Mean of each feature for churned and active customers, and the difference."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.when(F.col("is_churned") == 1, F.col(c))).alias(f"{c}__1"),
                 F.avg(F.when(F.col("is_churned") == 0, F.col(c))).alias(f"{c}__0")]
    compared = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__1").cast("double").alias("churned_mean"),
                         F.col(f"{c}__0").cast("double").alias("active_mean"),
                         (F.col(f"{c}__1") - F.col(f"{c}__0")).cast("double").alias("difference")) for c in cols]
    return features.agg(*aggs).select(F.inline(F.array(*compared)))


def stand_in_scores(features: DataFrame) -> DataFrame:
    """Deterministic churn score s = round(recency / (recency + 15 x frequency + 30), 4).

    A closed-form score that grows with idleness and shrinks with purchase
    count; it lets the evaluation reports be checked exactly without training.
    """
    r = F.col("recency_days").cast("double")
    s = F.round(r / (r + F.lit(15.0) * F.col("frequency") + F.lit(30.0)), 4)
    return features.select("customer_id", s.alias("score"), F.col("is_churned").alias("actual"),
                           F.when(s > 0.5, 1).otherwise(0).alias("predicted"))


def risk_category(p: Column) -> Column:
    """(-inf, .3] Low, (.3, .6] Medium, (.6, .8] High, above .8 Critical Risk."""
    expr = None
    for name, upper in RISK_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = F.when(p <= upper, F.lit(name)) if expr is None else expr.when(p <= upper, F.lit(name))
    return expr


def churn_risk_bands(scores: DataFrame, prob_col: str = "score", actual_col: str = "actual") -> DataFrame:
    """customer_id, churn_probability, actual_churn, risk_category."""
    p = F.col(prob_col).cast("double")
    return scores.select("customer_id", p.alias("churn_probability"),
                         F.col(actual_col).cast("int").alias("actual_churn"), risk_category(p).alias("risk_category"))


def risk_profiles(bands: DataFrame, features: DataFrame) -> DataFrame:
    """Risk bands with recency, frequency, monetary, mean line value and age."""
    return bands.join(features.select("customer_id", "recency_days", "frequency", "monetary", "avg_order_value",
                                      "customer_age_days"), "customer_id")


def high_risk_customers(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("risk_category").isin(HIGH_RISK))


def integrated_customer_view(profiles: DataFrame, report: DataFrame) -> DataFrame:
    """Every risk-profiled customer, left-joined with segment, tier and predicted CLV."""
    return (profiles.select("customer_id", "churn_probability", "risk_category", "monetary")
            .join(report.select("customer_id", "segment", "value_segment", "predicted_clv"), "customer_id", "left"))


def churn_by_segment(view: DataFrame) -> DataFrame:
    """Customers, mean churn probability and revenue per (non-null) segment."""
    return (view.where(F.col("segment").isNotNull()).groupBy("segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.avg("churn_probability").alias("avg_churn_probability"),
                 F.sum("monetary").cast("double").alias("revenue")))


def high_value_churn_risk(view: DataFrame) -> DataFrame:
    """Count and revenue of High Value customers at high or critical risk (0 if none)."""
    hit = view.where(F.col("risk_category").isin(HIGH_RISK) & (F.col("value_segment") == "High Value"))
    return hit.agg(F.count(F.lit(1)).cast("long").alias("customers"),
                   F.coalesce(F.sum("monetary"), F.lit(0.0)).cast("double").alias("revenue"))


def churn_insights(profiles: DataFrame) -> DataFrame:
    """One-row churn overview from the risk profiles."""
    rc = F.col("risk_category")
    high = rc.isin(HIGH_RISK)
    agg = profiles.agg(
        F.count(F.lit(1)).cast("long").alias("total_customers"),
        F.count_if(F.col("churn_probability") > 0.5).cast("long").alias("predicted_churners"),
        F.count_if(high).cast("long").alias("high_risk_customers"),
        F.coalesce(F.sum(F.when(high, F.col("monetary"))), F.lit(0.0)).cast("double").alias("revenue_at_risk"),
        *[F.count_if(rc == name).cast("long").alias(alias) for (name, _), alias in
          zip(RISK_BANDS, ["low_risk", "medium_risk", "high_risk", "critical_risk"])])
    return agg.select("total_customers", "predicted_churners",
                      safe_div(F.col("predicted_churners") * 100.0, "total_customers").alias("predicted_churn_rate"),
                      "high_risk_customers", "revenue_at_risk", "low_risk", "medium_risk", "high_risk",
                      "critical_risk")


def retention_budget(insights: DataFrame, budget_rate: float = 0.10, recovery_rate: float = 0.50) -> DataFrame:
    """Budget and expected recovery as shares of revenue at risk, and their ratio."""
    r = F.col("revenue_at_risk")
    return insights.select(r, (F.lit(budget_rate) * r).alias("budget"),
                           (F.lit(recovery_rate) * r).alias("expected_recovery")).select(
        "revenue_at_risk", "budget", "expected_recovery",
        F.when(F.col("budget") != 0, F.col("expected_recovery") / F.col("budget")).alias("roi"))
