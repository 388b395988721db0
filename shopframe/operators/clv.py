"""Customer lifetime value: historic value, run-rate prediction and value tiers.

Tier edges are percentiles of predicted value over all repeat buyers. The
exact edges come from the distributed percentile helper; ``approx_clv_tiers``
uses ``percentile_approx`` sketches instead, for very large customer bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import ordinal_of, pct, safe_div, whole_days
from shopframe.functions.ranking import exact_percentiles, materialize

TIER_ORDER = ["High Value", "Medium-High Value", "Medium Value", "Low-Medium Value", "Low Value"]
TIER_PROBS = [0.25, 0.5, 0.75, 0.9]


def historic_clv(fact: DataFrame) -> DataFrame:
    """Revenue, orders, first/last purchase, lifespan and revenue per invoice."""
    agg = fact.groupBy("customer_id").agg(
        F.sum("total_price").cast("double").alias("total_revenue"),
        F.count_distinct("invoice_no").cast("long").alias("num_orders"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"))
    return agg.select("customer_id", "total_revenue", "num_orders", "first_purchase", "last_purchase",
                      whole_days("first_purchase", "last_purchase").alias("customer_lifespan_days"),
                      safe_div("total_revenue", "num_orders").alias("avg_order_value"))


def clv_inputs(fact: DataFrame, observation_end=None, least_invoices: int = 2) -> DataFrame:
    """Customers with ``least_invoices``, by default repeat buyers only: frequency = invoices - 1, recency_days = first to last,
    t_days = first to the observation end (default latest invoice_date),
    monetary_value = revenue per invoice."""
    agg = fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("_inv"), F.sum("total_price").alias("_rev"),
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"))
    if observation_end is None:
        end = fact.agg(F.max("invoice_date").alias("_end"))
    else:
        end = fact.sparkSession.createDataFrame([(observation_end,)], "_end timestamp_ntz")
    return (agg.where(F.col("_inv") >= least_invoices).crossJoin(F.broadcast(end))
            .select("customer_id", (F.col("_inv") - 1).cast("long").alias("frequency"),
                    whole_days("_first", "_last").alias("recency_days"),
                    whole_days("_first", "_end").alias("t_days"),
                    safe_div("_rev", "_inv").alias("monetary_value")))


def clv_inputs_from_base(base: DataFrame) -> DataFrame:
    """``clv_inputs`` from a ``customer_base`` table (end = latest purchase)."""
    end = base.agg(F.max("last_purchase").alias("_end"))
    return (base.where(F.col("invoices") >= 2).crossJoin(F.broadcast(end))
            .select("customer_id", (F.col("invoices") - 1).cast("long").alias("frequency"),
                    whole_days("first_purchase", "last_purchase").alias("recency_days"),
                    whole_days("first_purchase", "_end").alias("t_days"),
                    safe_div("revenue", "invoices").alias("monetary_value")))


def historic_from_base(base: DataFrame) -> DataFrame:
    """``historic_clv`` from a ``customer_base`` table."""
    return base.select("customer_id", F.col("revenue").alias("total_revenue"), F.col("invoices").alias("num_orders"),
                       "first_purchase", "last_purchase",
                       whole_days("first_purchase", "last_purchase").alias("customer_lifespan_days"),
                       safe_div("revenue", "invoices").alias("avg_order_value"))


def discount_factor(months: int = 12, monthly_rate: float = 0.01) -> float:
    """Mean of (1 + d)^-m for m = 1..months (0.9379... for 12 months at 1%)."""
    return sum((1.0 + monthly_rate) ** -m for m in range(1, months + 1)) / months


def predicted_clv(inputs: DataFrame, months: int = 12, monthly_rate: float = 0.01) -> DataFrame:
    """Run-rate CLV: rate = frequency / t_days (0 when t_days = 0); purchases =
    rate x 30 x months; revenue = purchases x monetary_value; discounted."""
    rate = F.when(F.col("t_days") == 0, F.lit(0.0)).otherwise(safe_div("frequency", "t_days"))
    purchases = F.col("purchase_rate") * F.lit(30.0 * months)
    return (inputs.withColumn("purchase_rate", rate)
            .withColumn("predicted_purchases", purchases)
            .withColumn("predicted_revenue", F.col("predicted_purchases") * F.col("monetary_value"))
            .select("customer_id", "purchase_rate", "predicted_purchases", "predicted_revenue",
                    (F.col("predicted_revenue") * F.lit(discount_factor(months, monthly_rate)))
                    .alias("predicted_clv")))


def _tier(value, edges) -> F.Column:
    p25, p50, p75, p90 = edges
    return (F.when(value >= p90, F.lit(TIER_ORDER[0])).when(value >= p75, F.lit(TIER_ORDER[1]))
            .when(value >= p50, F.lit(TIER_ORDER[2])).when(value >= p25, F.lit(TIER_ORDER[3]))
            .otherwise(F.lit(TIER_ORDER[4])))


def clv_tiers(predicted: DataFrame) -> DataFrame:
    """Five value tiers by exact p25/p50/p75/p90 of predicted_clv."""
    predicted = materialize(predicted)
    edges = exact_percentiles(predicted, "predicted_clv", TIER_PROBS, ["_p25", "_p50", "_p75", "_p90"])
    v = F.col("predicted_clv")
    return (predicted.crossJoin(F.broadcast(edges))
            .select("customer_id", "predicted_clv",
                    _tier(v, [F.col(c) for c in ("_p25", "_p50", "_p75", "_p90")]).alias("value_segment")))


def approx_clv_tiers(predicted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Tiers from ``percentile_approx`` edges (rank error about 1/accuracy of n).

    Each edge is an actual predicted_clv value whose rank is within n/accuracy
    of the exact percentile's rank, from mergeable sketches of bounded size.
    """
    edges = predicted.agg(F.percentile_approx("predicted_clv", TIER_PROBS, accuracy).alias("_e"))
    v = F.col("predicted_clv")
    return (predicted.crossJoin(F.broadcast(edges))
            .select("customer_id", "predicted_clv",
                    _tier(v, [F.col("_e")[i] for i in range(4)]).alias("value_segment")))


def clv_tier_summary(tiers: DataFrame) -> DataFrame:
    """Count, total, mean, min and max predicted CLV per tier, with tier order."""
    return tiers.groupBy("value_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.sum("predicted_clv").alias("total_clv"),
        F.avg("predicted_clv").alias("avg_clv"), F.min("predicted_clv").alias("min_clv"),
        F.max("predicted_clv").alias("max_clv")).select(
        ordinal_of("value_segment", TIER_ORDER).alias("tier_order"), "value_segment", "customers", "total_clv",
        "avg_clv", "min_clv", "max_clv")


def clv_report(segments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Inner join of RFM segments with value tiers: repeat buyers only."""
    return segments.join(tiers.select("customer_id", "predicted_clv", "value_segment"), "customer_id", "inner")


def segment_clv(report: DataFrame) -> DataFrame:
    """Per segment of repeat buyers: customers, historic revenue, total and mean predicted CLV."""
    return report.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.sum("monetary").alias("historic_revenue"),
        F.sum("predicted_clv").alias("total_predicted_clv"), F.avg("predicted_clv").alias("avg_predicted_clv"))


def high_value_customers(report: DataFrame) -> DataFrame:
    """Champions or High Value tier customers with their value figures."""
    return (report.where((F.col("segment") == "Champions") | (F.col("value_segment") == "High Value"))
            .select("customer_id", "segment", "value_segment", "monetary", "predicted_clv"))


FADING_SEGMENTS = ["At Risk", "Cannot Lose Them", "About to Sleep"]


def at_risk_high_value(report: DataFrame, segments: list[str] = FADING_SEGMENTS) -> DataFrame:
    """Customers in fading segments with monetary above the report's p75."""
    report = materialize(report)
    p75 = exact_percentiles(report, "monetary", [0.75], ["_p75"])
    return (report.crossJoin(F.broadcast(p75))
            .where(F.col("segment").isin(segments) & (F.col("monetary") > F.col("_p75")))
            .drop("_p75"))


ATTENTION_SEGMENTS = ["Need Attention", "About to Sleep", "At Risk"]


def clv_portfolio_kpis(segments: DataFrame, historic: DataFrame, predicted: DataFrame, tiers: DataFrame,
                       at_risk: DataFrame, uplift: float = 0.15) -> DataFrame:
    """One-row portfolio overview assembled from one-row aggregates."""
    seg = segments.agg(F.count_distinct("segment").cast("long").alias("segments"),
                       pct(F.count_if(F.col("segment") == "Champions"), F.count(F.lit(1))).alias("champion_pct"),
                       F.count_if(F.col("segment").isin(ATTENTION_SEGMENTS)).cast("long").alias("attention_customers"))
    hist = historic.agg(F.avg("total_revenue").alias("avg_historic_clv"))
    pred = predicted.agg(F.avg("predicted_clv").alias("avg_predicted_clv"),
                         F.sum("predicted_clv").alias("total_predicted_clv"))
    tier = tiers.agg(pct(F.count_if(F.col("value_segment") == "High Value"), F.count(F.lit(1))).alias("high_value_pct"))
    risk = at_risk.agg(F.count(F.lit(1)).cast("long").alias("at_risk_high_value"))
    return (seg.crossJoin(hist).crossJoin(pred).crossJoin(tier).crossJoin(risk)
            .select("segments", "champion_pct", "avg_historic_clv", "avg_predicted_clv", "total_predicted_clv",
                    "high_value_pct", "attention_customers", "at_risk_high_value",
                    (F.lit(uplift) * F.col("total_predicted_clv")).alias("retention_uplift")))
