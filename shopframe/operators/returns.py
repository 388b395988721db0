"""Cancelled units matched to the purchases that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import safe_div
from shopframe.functions.partitions import partitions_for
from shopframe.operators.cleaning import filter_valid_lines


def match_returns(raw: DataFrame) -> DataFrame:
    """Sold, returned and unexplained units per product, from raw retail lines.

    A customer's sales of a product open units, and later cancellations close as many
    as are open; the rest of their units stay unmatched. At equal times sales
    come first, then the dearest cancellations. Returns ``stock_code``, ``sold_units``,
    ``matched_units``, ``unmatched_units``, ``refunded`` (matched units at the
    cancellation's price) and ``return_rate`` (null without sales).

    The open units are a running balance that cannot fall below zero: the plain
    running sum, raised by its lowest value so far. That lowest value falls exactly
    by the unmatched units. Equal events are merged first. Each customer's product is worked off
    in months, so that a pair with a great many lines spreads over tasks;
    a month needs only the sum and the lowest value that the months before it leave behind.
    """
    sales = filter_valid_lines(raw).select("CustomerID", "StockCode", "InvoiceDate", "UnitPrice", "Quantity", F.lit(0).alias("cancelled"))
    back = (raw.where(F.col("CustomerID").isNotNull() & F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0))
            .select("CustomerID", "StockCode", "InvoiceDate", "UnitPrice", "Quantity", F.lit(1).alias("cancelled")))
    # The price of a sale does not matter, that of a cancellation decides its place.
    lines = (sales.withColumn("UnitPrice", F.lit(None).cast("double")).unionByName(back)
             .withColumn("place", F.struct("CustomerID", "StockCode", F.trunc("InvoiceDate", "month").alias("month"))))
    parts = partitions_for(lines)
    events = (lines.drop("CustomerID", "StockCode").repartition(parts, "place")
              .groupBy("place", "InvoiceDate", "cancelled", "UnitPrice").agg(F.sum("Quantity").alias("units")))

    order = Window.partitionBy("place").orderBy("InvoiceDate", "cancelled", F.desc("UnitPrice"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (events.withColumn("balance", F.sum("units").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("lowest", F.min("balance").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("lowest_before", F.coalesce(F.min("balance").over(before), F.lit(0))))

    earlier = Window.partitionBy("key").orderBy("place.month").rowsBetween(Window.unboundedPreceding, -1)
    months = (placed.groupBy("place").agg(F.sum("units").alias("total"), F.min("balance").alias("least"))
              .withColumn("key", F.struct("place.CustomerID", "place.StockCode")).repartition(parts, "key")
              .withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
              .withColumn("least", F.col("start") + F.col("least"))
              .select("place", "start", F.least(F.lit(0), F.coalesce(F.min("least").over(earlier), F.lit(0))).alias("floor")))
    joined = placed.join(months, "place")
    unmatched = (F.least("floor", F.col("start") + F.col("lowest_before")) - F.least("floor", F.col("start") + F.col("lowest")))
    lines = joined.select(F.col("place.StockCode").alias("stock_code"), "cancelled", "units", "UnitPrice",
                          F.when(F.col("cancelled") == 1, unmatched).otherwise(0).alias("unmatched"))
    lines = lines.withColumn("matched", F.when(F.col("cancelled") == 1, -F.col("units") - F.col("unmatched")).otherwise(0))
    return (lines.groupBy("stock_code").agg(
        F.sum(F.when(F.col("cancelled") == 0, F.col("units")).otherwise(0)).alias("sold_units"),
        F.sum("matched").alias("matched_units"), F.sum("unmatched").alias("unmatched_units"),
        F.coalesce(F.sum(F.col("matched") * F.col("UnitPrice")), F.lit(0.0)).alias("refunded"))
        .withColumn("return_rate", F.when(F.col("sold_units") > 0, safe_div("matched_units", "sold_units"))))
