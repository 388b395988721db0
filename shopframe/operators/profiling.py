"""Profiling and data-quality summaries.

Each operator is one or a few global aggregates; results are long-form
DataFrames (one row per column or statistic) rather than printed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import money_sum, pct, safe_div
from shopframe.functions.ranking import exact_percentiles


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count, null count, null %."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}"))
    columns = [F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f"_nn{i}").cast("long").alias("non_null"),
        (F.col("_rows") - F.col(f"_nn{i}")).cast("long").alias("nulls"),
        pct(F.col("_rows") - F.col(f"_nn{i}"), "_rows").alias("null_pct")) for i, f in enumerate(fields)]
    return df.agg(*aggs).select(F.inline(F.array(*columns)))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column."""
    aggs, columns = [], []
    for i, c in enumerate(cols):
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(c).cast("long").alias("count"), F.avg(c).alias("mean"),
                             F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
                             F.max(c).cast("double").alias("max")).alias(f"_basic{i}"))
        basic = [F.col(f"_basic{i}")[m].alias(m) for m in ("column_name", "count", "mean", "std", "min")]
        quartiles = [F.col(f"_p{p}_{i}").alias(f"p{p}") for p in (25, 50, 75)]
        columns.append(F.struct(*basic, *quartiles, F.col(f"_basic{i}")["max"].alias("max")))
    row = df.agg(*aggs)
    for i, c in enumerate(cols):
        row = row.crossJoin(exact_percentiles(df, c, [0.25, 0.5, 0.75], [f"_p{p}_{i}" for p in (25, 50, 75)]))
    return row.select(F.inline(F.array(*columns)))


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Filled count, distinct values, most frequent value (ties to the smallest)
    and its frequency per text column, from one distributed value count."""
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    return counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("distinct"),
        best["value"].alias("top"), (-best["neg"]).cast("long").alias("freq"))


def summary_stats(fact: DataFrame) -> DataFrame:
    """Headline statistics of the cleaned fact."""
    agg = fact.agg(
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.count_distinct("stock_code").cast("long").alias("unique_products"),
        F.count_distinct("invoice_no").cast("long").alias("unique_invoices"),
        F.count_distinct("country").cast("long").alias("unique_countries"),
        F.min("invoice_date").alias("date_min"), F.max("invoice_date").alias("date_max"),
        F.sum("total_price").cast("double").alias("total_revenue"),
        F.avg("total_price").alias("avg_transaction_value"))
    med = exact_percentiles(fact, "total_price", [0.5], ["median_transaction_value"])
    return agg.crossJoin(med)


def business_summary(fact: DataFrame) -> DataFrame:
    """One-row overview: span, revenue, items, customers, orders, products,
    averages per customer and per order, and the top country by revenue."""
    agg = fact.agg(
        F.timestamp_diff("DAY", F.min("invoice_date"), F.max("invoice_date")).cast("long").alias("duration_days"),
        F.sum("total_price").cast("double").alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count_distinct("invoice_no").cast("long").alias("orders"),
        F.count_distinct("stock_code").cast("long").alias("products"))
    top = (fact.groupBy("country").agg(money_sum("total_price").alias("top_country_revenue"))
           .orderBy(F.col("top_country_revenue").desc(), F.col("country").asc()).limit(1)
           .select(F.col("country").alias("top_country"), "top_country_revenue"))
    return agg.crossJoin(top).select(
        "duration_days", "total_revenue", "total_items", "customers", "orders", "products",
        safe_div("total_revenue", "customers").alias("avg_revenue_per_customer"),
        safe_div("orders", "customers").alias("avg_orders_per_customer"),
        safe_div("total_revenue", "orders").alias("avg_order_value"),
        "top_country", "top_country_revenue")


def distribution_summary(values: DataFrame, col: str) -> DataFrame:
    """customers, mean, median, p75 and p95 of ``col`` (exact percentiles)."""
    basic = values.agg(F.count(col).cast("long").alias("customers"), F.avg(col).alias("mean"))
    q = exact_percentiles(values, col, [0.5, 0.75, 0.95], ["median", "p75", "p95"])
    return basic.crossJoin(q)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (long form).

    Computed as covariance over the product of standard deviations on the
    pair's non-null rows; null when either side has zero variance.
    """
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            aggs.append(F.when(F.stddev_samp(xa) * F.stddev_samp(xb) > 0, r).alias(f"c{i}_{j}"))
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{i}_{j}").alias("corr"))
             for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.col_a", "p.col_b", "p.corr")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each value of ``col`` (null is its own value)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("count"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(col, "count", (F.col("count") / F.col("_n")).alias("share"))
