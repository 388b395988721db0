"""Recency / frequency / monetary scoring and segmentation.

Quantile scores follow the rules of a value-quantile cut for recency and a
rank-quantile cut for frequency and monetary value. Ranks come from the
distributed ``global_rank`` helper, never from an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import money_sum, pct, whole_days
from shopframe.functions.ranking import global_rank, materialize


def rfm_metrics(fact: DataFrame, reference_time=None) -> DataFrame:
    """recency (whole days from last purchase to the reference), frequency
    (distinct invoices) and monetary (revenue) per customer.

    The default reference is the latest invoice_date plus one day, taken as a
    one-row aggregate joined by broadcast so the plan stays lazy.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice_no").alias("frequency"),
        money_sum("total_price").alias("monetary"))
    if reference_time is None:
        ref = fact.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
    else:
        ref = fact.sparkSession.createDataFrame([(reference_time,)], "_ref timestamp_ntz")
    return (per_customer.crossJoin(F.broadcast(ref))
            .select("customer_id", whole_days("_last", "_ref").alias("recency"),
                    F.col("frequency").cast("long").alias("frequency"),
                    F.col("monetary").cast("double").alias("monetary")))


def rfm_from_base(base: DataFrame) -> DataFrame:
    """``rfm_metrics`` from a ``customer_base`` table; the reference time is the
    latest last purchase plus one day, which equals the latest invoice_date."""
    ref = base.agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
    return base.crossJoin(F.broadcast(ref)).select(
        "customer_id", whole_days("last_purchase", "_ref").alias("recency"),
        F.col("invoices").alias("frequency"), F.col("revenue").alias("monetary"))


def rfm_scores(rfm: DataFrame, quantiles: int = 5) -> DataFrame:
    """Add r_score, f_score, m_score (1..q), rfm_score (digits) and total_score.

    r_score = q - (number of recency quantile edges strictly below recency);
    recency is bounded by the data's day span, so the exact ``percentile``
    aggregate holds at most that many distinct values.
    f_score and m_score come from global ranks by (value, customer_id).
    """
    rfm = materialize(rfm)
    probs = [i / quantiles for i in range(1, quantiles)]
    edges = rfm.agg(F.percentile(F.col("recency").cast("double"), F.array(*[F.lit(p) for p in probs]))
                    .alias("_edges"))
    n = rfm.agg(F.count(F.lit(1)).alias("_n"))
    r_score = F.lit(quantiles) - F.size(F.filter("_edges", lambda e: e < F.col("recency").cast("double")))
    ranked = global_rank(rfm, ["frequency", "customer_id"], "_f_rank")
    ranked = global_rank(ranked, ["monetary", "customer_id"], "_m_rank")

    def score(rank_col: str) -> Column:
        r = F.col(rank_col)
        nn = F.col("_n")
        num = (r - 1) * F.lit(quantiles) + nn - 2
        return F.when(nn <= 1, F.lit(1)).otherwise(
            F.greatest(F.lit(1), F.floor(num / (nn - 1)).cast("long"))).cast("int")

    out = (ranked.crossJoin(F.broadcast(edges)).crossJoin(F.broadcast(n))
           .withColumn("r_score", r_score.cast("int"))
           .withColumn("f_score", score("_f_rank"))
           .withColumn("m_score", score("_m_rank")))
    return out.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("total_score"))


# Ordered segment rules on (r, f, m) scores; the first match wins. With this
# order "At Risk" and "Cannot Lose Them" are shadowed by earlier rules.
SEGMENT_RULES: list[tuple[str, str]] = [
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal Customers", "f_score >= 4 AND r_score >= 3"),
    ("Potential Loyalists", "r_score >= 4 AND f_score BETWEEN 2 AND 3"),
    ("Recent Customers", "r_score >= 4 AND f_score <= 2"),
    ("Promising", "r_score >= 3 AND f_score >= 2 AND m_score >= 2"),
    ("Need Attention", "r_score BETWEEN 2 AND 3"),
    ("About to Sleep", "r_score <= 2 AND f_score >= 2"),
    ("At Risk", "r_score <= 2 AND f_score >= 4 AND m_score >= 4"),
    ("Cannot Lose Them", "r_score <= 1 AND f_score >= 4 AND m_score >= 4"),
    ("Hibernating", "r_score <= 2 AND f_score <= 2 AND m_score <= 2"),
]
DEFAULT_SEGMENT = "Lost"


def segment_expression(rules: list[tuple[str, str]] = SEGMENT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """CASE expression applying ``rules`` (SQL conditions on the score columns) in order."""
    parts = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules)
    return F.expr(f"CASE {parts} ELSE '{default}' END")


def rfm_segments(scored: DataFrame, rules: list[tuple[str, str]] = SEGMENT_RULES,
                 default: str = DEFAULT_SEGMENT) -> DataFrame:
    """Add ``segment`` by the first matching score rule."""
    return scored.withColumn("segment", segment_expression(rules, default))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: customers, mean R/F/M, revenue, and shares of customers and revenue."""
    per = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_revenue"))
    totals = segmented.agg(F.count(F.lit(1)).alias("_all_c"), F.sum("monetary").alias("_all_m"))
    return (per.crossJoin(F.broadcast(totals))
            .select("segment", F.col("num_customers").cast("long"), "avg_recency", "avg_frequency",
                    "avg_monetary", F.col("total_revenue").cast("double"),
                    pct("num_customers", "_all_c").alias("customer_pct"),
                    pct("total_revenue", "_all_m").alias("revenue_pct")))


def rfm_heatmap(scored: DataFrame) -> DataFrame:
    """Mean monetary and customer count per (r_score, f_score) cell with customers."""
    return scored.groupBy("r_score", "f_score").agg(
        F.avg("monetary").alias("avg_monetary"), F.count(F.lit(1)).alias("customers"))


def score_distribution(scored: DataFrame, score_cols: tuple[str, ...] = ("r_score", "f_score", "m_score")
                       ) -> DataFrame:
    """Customers and share per value of each score column (long form)."""
    stacked = scored.unpivot([], list(score_cols), "score_name", "score")
    counts = stacked.groupBy("score_name", "score").agg(F.count(F.lit(1)).alias("customers"))
    totals = scored.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(totals))
            .select("score_name", F.col("score").cast("int"), F.col("customers").cast("long"),
                    (F.col("customers") / F.col("_n")).alias("share")))
