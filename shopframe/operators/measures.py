"""Year-to-date sales measures of the plant wholesaler dashboard.

Measures: sales (sum Sales_USD), quantity (sum quantity) and gross profit
(sales minus cost, null cost counting as 0). "last" is the date of the latest
sale; the prior-year window ends 12 calendar months before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import money_sum


METRICS = ("sales", "quantity", "gross_profit")


def with_measures(sales: DataFrame) -> DataFrame:
    """Add per-row sales, quantity, gross_profit and the sale date."""
    return sales.withColumns({
        "sale_date": F.to_date("Date_Time"),
        "_sales": F.col("Sales_USD"),
        "_quantity": F.col("quantity").cast("long"),
        "_gross_profit": F.col("Sales_USD") - F.coalesce(F.col("COGS"), F.lit(0.0)),
    })


def last_sale_date(sales: DataFrame) -> DataFrame:
    """One row: the date of the latest sale, and that date 12 months earlier."""
    return sales.agg(F.to_date(F.max("Date_Time")).alias("last")).withColumn(
        "last_py", F.add_months("last", -12))


def base_measures(sales: DataFrame) -> DataFrame:
    """Sales, quantity, gross profit and gross-profit ratio per product type and year."""
    m = with_measures(sales)
    agg = m.groupBy(F.col("Product_Type").alias("product_type"), F.year("Date_Time").alias("year")).agg(
        F.sum("_sales").alias("sales"), F.sum("_quantity").cast("long").alias("quantity"),
        F.sum("_gross_profit").alias("gross_profit"))
    return agg.select("product_type", "year", "sales", "quantity", "gross_profit",
                      F.when(F.col("sales") != 0, F.col("gross_profit") / F.col("sales")).alias("gp_pct"))


def _windows(sales: DataFrame, year: int, within_year: bool) -> DataFrame:
    """Rows of the current and prior year-to-date windows, flagged ``_cy`` / ``_py``.

    The current window runs from 1 January of ``year`` to the last sale date,
    the prior one from 1 January of ``year - 1`` to 12 months before it. With
    ``within_year`` each window is also limited to its own calendar year (used
    by the per-month views).
    """
    # Both windows start on 1 January of year - 1; stated on the raw timestamp,
    # this bound reaches the Parquet scan as a pushed filter.
    start = F.expr(f"TIMESTAMP_NTZ '{year - 1:04d}-01-01 00:00:00'")
    m = with_measures(sales.where(F.col("Date_Time") >= start)).crossJoin(F.broadcast(last_sale_date(sales)))
    d = F.col("sale_date")
    cy = (d >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (d <= F.col("last"))
    py = (d >= F.make_date(F.lit(year - 1), F.lit(1), F.lit(1))) & (d <= F.col("last_py"))
    if within_year:
        cy = cy & (F.year(d) == year)
        py = py & (F.year(d) == year - 1)
    return m.withColumn("_cy", cy).withColumn("_py", py).where(F.col("_cy") | F.col("_py"))


def ytd_variance_by_country(sales: DataFrame, year: int = 2024, metric: str = "sales",
                            top_n: int = 10) -> DataFrame:
    """Top countries by year-to-date metric with prior-year-to-date, variance,
    % change and direction. A null country is its own group."""
    m = metric if metric in METRICS else "sales"
    rows = _windows(sales, year, within_year=False)
    v = F.col(f"_{m}")
    per = rows.groupBy("country").agg(
        F.coalesce(money_sum(F.when(F.col("_cy"), v)), F.lit(0.0)).alias("ytd"),
        F.coalesce(money_sum(F.when(F.col("_py"), v)), F.lit(0.0)).alias("pytd"))
    order = [F.col("ytd").desc(), F.col("country").asc_nulls_last()]
    top = per.orderBy(*order).limit(top_n)
    var = F.col("ytd") - F.col("pytd")
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "ytd",
                      "pytd", var.alias("variance"),
                      F.when(F.col("pytd") != 0, F.lit(100.0) * var / F.col("pytd")).alias("variance_pct"),
                      F.when(var >= 0, F.lit("Increase")).otherwise(F.lit("Decrease")).alias("direction"))


def variance_waterfall(sales: DataFrame, year: int = 2024, metric: str = "sales") -> DataFrame:
    """Year-over-year variance by month, drilled to country and product, with
    running variance across months on the month level."""
    m = metric if metric in METRICS else "sales"
    rows = _windows(sales, year, within_year=True).withColumn("month", F.month("sale_date"))
    v = F.col(f"_{m}")
    agg = rows.rollup("month", "country", "Product_id").agg(
        F.coalesce(F.sum(F.when(F.col("_cy"), v)), F.lit(0)).cast("double").alias("cy"),
        F.coalesce(F.sum(F.when(F.col("_py"), v)), F.lit(0)).cast("double").alias("py"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1))
    out = agg.withColumn("level", level.cast("int")).where(F.col("level").isNotNull())
    # Month rows have no country or product, so they alone share a window; detail rows spread by theirs.
    running = F.when(F.col("level") == 1, F.sum(F.col("cy") - F.col("py")).over(
        Window.partitionBy("level", "country", "Product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)))
    return out.select("level", F.col("month").cast("int"), "country", F.col("Product_id").alias("product_id"), "cy",
                      "py", (F.col("cy") - F.col("py")).alias("variance"), running.alias("running_variance"))


def ytd_by_product_type(sales: DataFrame, year: int = 2024, metric: str = "sales") -> DataFrame:
    """Per product type and month 1..month(last): cy, py and their running totals."""
    m = metric if metric in METRICS else "sales"
    rows = _windows(sales, year, within_year=True).withColumn("month", F.month("sale_date"))
    v = F.col(f"_{m}")
    per = rows.groupBy(F.col("Product_Type").alias("product_type"), "month").agg(
        F.sum(F.when(F.col("_cy"), v)).alias("_cy_v"), F.sum(F.when(F.col("_py"), v)).alias("_py_v"))
    types = sales.select(F.col("Product_Type").alias("product_type")).distinct()
    months = last_sale_date(sales).select(F.explode(F.sequence(F.lit(1), F.month("last"))).alias("month"))
    spine = types.crossJoin(F.broadcast(months))
    w = Window.partitionBy("product_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.join(per, ["product_type", "month"], "left").select(
        "product_type", F.col("month").cast("int"),
        F.coalesce(F.col("_cy_v"), F.lit(0)).cast("double").alias("cy"),
        F.coalesce(F.col("_py_v"), F.lit(0)).cast("double").alias("py"))
    return out.withColumn("ytd", F.sum("cy").over(w)).withColumn("pytd", F.sum("py").over(w))


def account_profitability(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Per account over 1 January of ``year`` to the last sale date: sales,
    quantity, gross profit and gross-profit ratio."""
    rows = _windows(sales, year, within_year=False).where(F.col("_cy"))
    agg = rows.groupBy(F.col("Account_id").alias("account_id")).agg(
        F.sum("_sales").alias("ytd_sales"), F.sum("_quantity").cast("long").alias("ytd_quantity"),
        F.sum("_gross_profit").alias("ytd_gross_profit"))
    return agg.select("account_id", "ytd_sales", "ytd_quantity", "ytd_gross_profit",
                      F.when(F.col("ytd_sales") != 0, F.col("ytd_gross_profit") / F.col("ytd_sales")).alias("gp_pct"))


def monthly_ytd(sales: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last month with sales:
    monthly measures, year-to-date totals and prior-year-to-date totals.

    The prior-year figures are the year-to-date totals of the same month a
    year earlier, counting only sales on or before the date 12 months before
    the last sale; null where that month precedes the data.
    """
    m = with_measures(sales).crossJoin(F.broadcast(last_sale_date(sales)))
    month_start = F.trunc("sale_date", "MM")
    cut = F.col("sale_date") <= F.col("last_py")
    per = m.groupBy(month_start.alias("month_start")).agg(
        F.sum("_sales").alias("sales"), F.sum("_quantity").alias("quantity"),
        F.sum("_gross_profit").alias("gross_profit"),
        F.sum(F.when(cut, F.col("_sales"))).alias("c_sales"), F.sum(F.when(cut, F.col("_quantity"))).alias("c_quantity"),
        F.sum(F.when(cut, F.col("_gross_profit"))).alias("c_gross_profit"))
    bounds = per.agg(F.min("month_start").alias("_first"), F.max("month_start").alias("_last"))
    spine = bounds.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    full = spine.join(per, "month_start", "left").select(
        "month_start", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                         ("sales", "quantity", "gross_profit", "c_sales", "c_quantity", "c_gross_profit")])
    # Months are few (one row each), so these windows are cheap.
    w = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    ytd = full.select("month_start", "sales", "quantity", "gross_profit",
                      *[F.sum(c).over(w).alias(f"ytd_{c}") for c in METRICS],
                      *[F.sum(f"c_{c}").over(w).alias(f"cut_{c}") for c in METRICS])
    prior = ytd.select(F.add_months("month_start", 12).alias("month_start"),
                       *[F.col(f"cut_{c}").alias(f"pytd_{c}") for c in METRICS])
    out = ytd.join(prior, "month_start", "left")
    return out.select(F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                      F.col("sales").cast("double"), F.col("quantity").cast("long"),
                      F.col("gross_profit").cast("double"),
                      F.col("ytd_sales").cast("double"), F.col("ytd_quantity").cast("long"),
                      F.col("ytd_gross_profit").cast("double"),
                      F.col("pytd_sales").cast("double"), F.col("pytd_quantity").cast("long"),
                      F.col("pytd_gross_profit").cast("double"))
