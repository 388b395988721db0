"""Time series, calendar profiles and cohorts over the cleaned fact.

Per-period results are bounded by the number of periods (months, hours,
weekdays), so the windows that run over them (growth, peaks) are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import DAY_NAMES, flag_extreme, iso_day_index, safe_div


def monthly_metrics(fact: DataFrame) -> DataFrame:
    """Per year_month: revenue, distinct customers, orders and products, and
    revenue per order and per customer."""
    agg = fact.groupBy("year_month").agg(
        F.sum("total_price").cast("double").alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count_distinct("invoice_no").cast("long").alias("orders"),
        F.count_distinct("stock_code").cast("long").alias("products"))
    return agg.select("year_month", "revenue", "customers", "orders", "products",
                      safe_div("revenue", "orders").alias("revenue_per_order"),
                      safe_div("revenue", "customers").alias("revenue_per_customer"))


def growth_rates(monthly: DataFrame, metric_col: str = "revenue") -> DataFrame:
    """Row-over-row (mom) and 12-rows-back (yoy) percentage growth of ``metric_col``."""
    w = Window.orderBy("year_month")
    v = F.col(metric_col)

    def growth(k: int):
        prev = F.lag(v, k).over(w)
        return F.when(prev != 0, F.lit(100.0) * (v - prev) / prev)

    return monthly.select("year_month", v.alias(metric_col), growth(1).alias("mom_growth"),
                          growth(12).alias("yoy_growth"))


def monthly_highlights(monthly: DataFrame) -> DataFrame:
    """Peak month (ties to the earliest), mean monthly revenue, last / first - 1."""
    peak = F.min(F.struct((-F.col("revenue")).alias("k"), F.col("year_month").alias("m"), F.col("revenue").alias("r")))
    return monthly.agg(peak["m"].alias("peak_month"), peak["r"].alias("peak_revenue"),
                       F.avg("revenue").alias("avg_monthly_revenue"),
                       (F.max_by("revenue", "year_month") / F.min_by("revenue", "year_month") - F.lit(1.0))
                       .alias("first_to_last_growth"))


def period_start(ts, period: str):
    """Date starting the day (D), Monday-to-Sunday week (W) or month (M) of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if period == "D":
        return F.to_date(c)
    if period == "W":
        return F.date_sub(F.to_date(c), iso_day_index(c) - 1)
    return F.trunc(c, "MM")


def metric_time_series(fact: DataFrame, metric: str = "revenue", period: str = "M") -> DataFrame:
    """Revenue, distinct customers or distinct orders per day, week or month."""
    value = {"customers": F.count_distinct("customer_id"),
             "orders": F.count_distinct("invoice_no")}.get(metric, F.sum("total_price"))
    return (fact.groupBy(period_start("invoice_date", period).alias("period_start"))
            .agg(value.cast("double").alias("value")))


def weekday_stats(fact: DataFrame) -> DataFrame:
    """Seven rows Monday..Sunday with revenue and orders (null on a day without
    lines), flagging the busiest and the slowest day."""
    per = fact.groupBy(iso_day_index("invoice_date").alias("day_index")).agg(
        F.sum("total_price").cast("double").alias("revenue"),
        F.count_distinct("invoice_no").cast("long").alias("orders"))
    spark = fact.sparkSession
    days = spark.createDataFrame(list(enumerate(DAY_NAMES, start=1)), "day_index int, day_of_week string")
    joined = days.join(per, "day_index", "left")
    return joined.select("day_index", "day_of_week", "revenue", "orders",
                         flag_extreme("revenue", "day_index", largest=True).alias("is_busiest"),
                         flag_extreme("revenue", "day_index", largest=False).alias("is_slowest"))


def hourly_activity(fact: DataFrame, ts_col: str = "invoice_date", value_col: str = "total_price") -> DataFrame:
    """Revenue and line count per hour of day with lines; peak hour by revenue."""
    per = fact.groupBy(F.hour(ts_col).alias("hour")).agg(
        F.sum(value_col).cast("double").alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines"))
    return per.select("hour", "revenue", "lines", flag_extreme("revenue", "hour").alias("is_peak"))


def cohort_retention(fact: DataFrame, index: str = "days30") -> DataFrame:
    """Distinct customers per (first-purchase month, period index).

    The default index is floor(days between month starts / 30); ``index='months'``
    counts calendar months instead. Lines are first reduced to distinct
    (customer, month) pairs, so the per-customer window sees at most one row
    per active month.
    """
    active = fact.select("customer_id", F.trunc("invoice_date", "MM").alias("activity_month")).distinct()
    cohort = active.withColumn("cohort_month",
                               F.min("activity_month").over(Window.partitionBy("customer_id")))
    if index == "months":
        idx = F.months_between("activity_month", "cohort_month").cast("int")
    else:
        idx = F.floor(F.datediff("activity_month", "cohort_month") / F.lit(30)).cast("int")
    return (cohort.withColumn("period_index", idx)
            .groupBy("cohort_month", "period_index")
            .agg(F.count_distinct("customer_id").cast("long").alias("customers")))


def cohort_retention_rates(retention: DataFrame) -> DataFrame:
    """Share of each cohort still active per period: customers over the cohort's
    size (its customers at index 0, one row per cohort month)."""
    size = retention.where(F.col("period_index") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_size"))
    return retention.join(size, "cohort_month").select(
        "cohort_month", "period_index", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention_rate"))


def cohort_matrix(retention: DataFrame, max_index: int) -> DataFrame:
    """Pivot of ``cohort_retention`` with explicit period columns 0..max_index."""
    return (retention.groupBy("cohort_month").pivot("period_index", list(range(max_index + 1)))
            .agg(F.first("customers")))


def approx_monthly_customers(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Estimates of distinct customers and orders per month from one pass of HyperLogLog sketches.

    A sketch of 2**``precision`` registers (16 KB at most) is exact for small
    months in practice and within about 1% for large ones.
    """
    def distinct(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(precision))).cast("long")

    return fact.groupBy("year_month").agg(distinct("customer_id").alias("customers"), distinct("invoice_no").alias("orders"))
