"""Web-shop order-line aggregations: months, cities, products, baskets, pairs, hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import flag_extreme


def sales_by_month(lines: DataFrame) -> DataFrame:
    """Units and sales per month number 1-12, all years merged."""
    return lines.groupBy("month").agg(F.sum("quantity_ordered").cast("long").alias("quantity"),
                                      F.sum("sales").alias("sales"))


def sales_by_city(lines: DataFrame) -> DataFrame:
    """Units and sales per 'City (ST)' label."""
    return lines.groupBy("city").agg(F.sum("quantity_ordered").cast("long").alias("quantity"),
                                     F.sum("sales").alias("sales"))


def product_quantity_price(lines: DataFrame) -> DataFrame:
    """Units sold and unweighted mean unit price per product."""
    return lines.groupBy("product").agg(F.sum("quantity_ordered").cast("long").alias("quantity"),
                                        F.avg("price_each").alias("avg_price"))


def _order_products(lines: DataFrame) -> DataFrame:
    """Lines reduced to (order, product, multiplicity): the shuffle carries one
    row per distinct product of an order, not one per line."""
    return lines.groupBy("order_id", "product").agg(F.count(F.lit(1)).alias("m"))


def order_baskets(lines: DataFrame, min_lines: int = 2) -> DataFrame:
    """Orders with at least ``min_lines`` lines and their products, repeats kept,
    sorted in binary string order."""
    per = _order_products(lines)
    grouped = per.groupBy("order_id").agg(
        F.sum("m").cast("long").alias("n_lines"),
        F.array_sort(F.collect_list(F.struct(F.col("product").alias("p"), F.col("m").alias("m")))).alias("_pm"))
    products = F.flatten(F.transform("_pm", lambda s: F.array_repeat(s["p"], s["m"].cast("int"))))
    return grouped.where(F.col("n_lines") >= min_lines).select("order_id", "n_lines", products.alias("products"))


def product_pairs(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Most frequent unordered product pairs bought in the same order.

    Every basket contributes each 2-element combination of its lines, so a
    product bought m times pairs with itself m(m-1)/2 times and with another
    product bought k times m*k times. Pairs are formed between the distinct
    products of an order with those multiplicities, so an order's pair rows
    are bounded by its distinct products, not by its line count.
    """
    per = _order_products(lines.where(F.col("product").isNotNull()))
    a = per.select("order_id", F.col("product").alias("product_a"), F.col("m").alias("ma"))
    b = per.select("order_id", F.col("product").alias("product_b"), F.col("m").alias("mb"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") <= F.col("product_b"))
             .select("product_a", "product_b",
                     F.when(F.col("product_a") == F.col("product_b"), F.col("ma") * (F.col("ma") - 1) / 2)
                     .otherwise(F.col("ma") * F.col("mb")).cast("long").alias("c")))
    counts = (pairs.where(F.col("c") > 0).groupBy("product_a", "product_b")
              .agg(F.sum("c").cast("long").alias("count")))
    order = [F.col("count").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    top = counts.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_a", "product_b", "count")


def order_hourly_activity(lines: DataFrame) -> DataFrame:
    """Lines and sales per hour of day; the peak hour has most lines."""
    per = lines.groupBy("hour").agg(F.count(F.lit(1)).cast("long").alias("lines"), F.sum("sales").alias("sales"))
    return per.select("hour", "lines", "sales", flag_extreme("lines", "hour").alias("is_peak"))
