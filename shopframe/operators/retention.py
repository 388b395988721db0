"""How long customers stay, how they move between segments, and whether a campaign or a forecast held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import ordinal_of, pct, safe_div, whole_days
from shopframe.functions.ranking import global_rank, materialize
from shopframe.operators.churn import churn_labels
from shopframe.operators.clv import TIER_ORDER, clv_inputs, clv_tiers, predicted_clv
from shopframe.operators.rfm import rfm_metrics, rfm_scores, rfm_segments


def latest(fact: DataFrame, days_before: int = 0) -> Column:
    """The latest purchase time, or the instant some whole days before it, as a constant; null without rows."""
    end = fact.agg(F.max("invoice_date")).first()[0]
    return F.lit(end).cast("timestamp_ntz") - F.make_interval(days=F.lit(days_before))


def survival_curve(fact: DataFrame, threshold_days: int = 90) -> DataFrame:
    """Share of customers still buying by days since their first purchase (Kaplan-Meier).

    A churned customer is lost ``threshold_days`` + 1 days after the last purchase, when the
    churn rule first counts them; the others are open cases, censored at the latest
    purchase of all. Returns per distinct duration ``day``: customers ``at_risk``,
    ``lost`` and ``censored``, the ``survival`` and Greenwood's ``std_error``. There are at
    most as many rows as days in the data, so only these meet in one task.
    """
    spans = fact.groupBy("customer_id").agg(F.min("invoice_date").alias("first_purchase"))
    known = churn_labels(fact, threshold_days).join(spans, "customer_id")
    day = F.when(F.col("is_churned") == 1, whole_days("first_purchase", "last_purchase") + threshold_days + 1).otherwise(
        whole_days("first_purchase", latest(fact)))
    days = known.groupBy(day.cast("int").alias("day")).agg(F.count_if(F.col("is_churned") == 1).alias("lost"),
                                                         F.count_if(F.col("is_churned") == 0).alias("censored"))
    onwards = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = days.withColumn("at_risk", F.sum(F.col("lost") + F.col("censored")).over(onwards))
    hazard = safe_div("lost", F.col("at_risk") * (F.col("at_risk") - F.col("lost")))
    found = counted.withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(until)).withColumn("spread", F.sum(hazard).over(until))
    return found.select("day", "at_risk", "lost", "censored", "survival",
                        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("std_error"))


def segments_of(fact: DataFrame) -> DataFrame:
    """Customers with their RFM segment, computed on these rows alone."""
    return rfm_segments(rfm_scores(rfm_metrics(fact))).select("customer_id", "segment")


def segment_migration(fact: DataFrame, days: int = 365) -> DataFrame:
    """Customers by the segment they were in ``days`` ago and the one they are in now, with their revenue since.

    Each segment is computed as on its day, from the rows up to then. Customers without earlier rows come from ``New``.
    """
    start = latest(fact, days)
    old = segments_of(fact.where(F.col("invoice_date") <= start)).withColumnRenamed("segment", "from_segment")
    since = fact.where(F.col("invoice_date") > start).groupBy("customer_id").agg(F.sum("total_price").alias("revenue"))
    moved = (segments_of(fact).withColumnRenamed("segment", "to_segment").join(old, "customer_id", "left").join(since, "customer_id", "left")
             .groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment")
             .agg(F.count("*").alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue_since")))
    everyone = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moved.select("from_segment", "to_segment", "customers", pct("customers", everyone).alias("pct_of_from"), "revenue_since")


def experiment_groups(fact: DataFrame, days: int = 90) -> DataFrame:
    """Customers who had lapsed ``days`` ago, split evenly within their segment by a hash of their id.

    Returns ``customer_id``, ``segment``, ``treated`` and ``returned``: whether they bought since. The
    split needs no stored list: the same customers always fall into the same order.
    """
    start = latest(fact, days)
    past = materialize(fact.where(F.col("invoice_date") <= start))
    back = fact.where(F.col("invoice_date") > start).select("customer_id").distinct().withColumn("back", F.lit(True))
    lapsed = (churn_labels(past).where("is_churned = 1").select("customer_id").join(segments_of(past), "customer_id")
              .withColumn("draw", F.sha2(F.concat(F.lit("retention:"), F.col("customer_id").cast("string")), 256)))
    placed = materialize(global_rank(lapsed, ["segment", "draw", "customer_id"], "place"))
    first = placed.groupBy("segment").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "segment").join(back, "customer_id", "left")
            .select("customer_id", "segment", ((F.col("place") - F.col("first")) % 2 == 0).alias("treated"), F.coalesce("back", F.lit(False)).alias("returned")))


def experiment_result(groups: DataFrame) -> DataFrame:
    """Returned customers per segment and for ``All``, with the lift and its 95% interval (null if a group is empty)."""
    def group(treated: bool, name: str) -> list[Column]:
        own = F.col("treated") == treated
        return [F.count_if(own).alias(name), F.count_if(own & F.col("returned")).alias(f"{name}_returned")]

    each = groups.select(F.explode(F.array("segment", F.lit("All"))).alias("segment"), "treated", "returned")
    counted = each.groupBy("segment").agg(*group(True, "treated"), *group(False, "control"))
    shares = [safe_div(f"{name}_returned", name) for name in ("treated", "control")]
    spread = F.sqrt(sum(safe_div(s * (1 - s), name) for s, name in zip(shares, ("treated", "control"))))
    lift = shares[0] - shares[1]
    return counted.select("segment", "treated", "control", "treated_returned", "control_returned", lift.alias("lift"),
                          (lift - 1.96 * spread).alias("ci_low"), (lift + 1.96 * spread).alias("ci_high"))


def clv_backtest(fact: DataFrame, days: int = 360) -> DataFrame:
    """Revenue predicted ``days`` ago against what came, per value tier of that time.

    Predictions and tiers use only the rows up to then, for customers with two invoices by that time.
    """
    cutoff = fact.agg(F.max("invoice_date") - F.make_interval(days=F.lit(days))).first()[0]
    at = F.lit(cutoff).cast("timestamp_ntz")
    predicted = materialize(predicted_clv(clv_inputs(fact.where(F.col("invoice_date") <= at), cutoff)))
    actual = fact.where(F.col("invoice_date") > at).groupBy("customer_id").agg(F.sum("total_price").alias("actual"))
    joined = (clv_tiers(predicted).select("customer_id", "value_segment").join(predicted.select("customer_id", "predicted_revenue"), "customer_id")
              .join(actual, "customer_id", "left").withColumn("returned", F.col("actual").isNotNull()).fillna(0.0, ["actual"]))
    tiers = joined.groupBy("value_segment").agg(
        F.count("*").alias("customers"), F.count_if("returned").alias("returned"), F.sum("predicted_revenue").alias("predicted_revenue"),
        F.sum("actual").alias("actual_revenue"), F.avg(F.abs(F.col("predicted_revenue") - F.col("actual"))).alias("mean_abs_error"))
    return tiers.select(ordinal_of("value_segment", TIER_ORDER).alias("tier_order"), "*", safe_div("predicted_revenue", "actual_revenue").alias("ratio"))
