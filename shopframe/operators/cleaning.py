"""Cleaning of raw retail lines, web-shop order files and the house-sales slice.

The retail chain is ``filter_valid_lines -> normalize_lines -> remove_outliers``
(``clean_transactions`` runs all three). Rules are plain column predicates,
so Catalyst fuses them into one filter next to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import day_name, month_label, strip_text
from shopframe.functions.ranking import exact_percentiles

FACT_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
                "customer_id", "country", "total_price", "year", "month", "year_month", "day_of_week"]

def retail_rules() -> list[tuple[str, Column]]:
    """Cleaning rules in the order they apply to raw lines: (name, predicate that FAILS the rule)."""
    return [
        ("missing_customer", F.col("CustomerID").isNull()),
        ("cancelled", F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))),
        ("non_positive_quantity", F.coalesce(F.col("Quantity") <= 0, F.lit(True))),
        ("non_positive_price", F.coalesce(F.col("UnitPrice") <= 0, F.lit(True))),
        ("missing_description", F.col("Description").isNull()),
    ]


def _valid_predicate() -> Column:
    ok = F.lit(True)
    for _, fails in retail_rules():
        ok = ok & ~fails
    return ok


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Keep real sales to known customers: no cancellation, quantity and price > 0,
    a description. Rows come back unchanged with the raw column names."""
    return raw.where(_valid_predicate())


def normalize_lines(valid: DataFrame) -> DataFrame:
    """Rename valid lines to the fact's snake-case names, strip description and
    country, and add line value and calendar columns (no outlier step)."""
    ts = F.col("InvoiceDate")
    return valid.select(
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        strip_text("Description").alias("description"),
        F.col("Quantity").alias("quantity"),
        ts.alias("invoice_date"),
        F.col("UnitPrice").alias("unit_price"),
        F.col("CustomerID").alias("customer_id"),
        strip_text("Country").alias("country"),
        (F.col("Quantity") * F.col("UnitPrice")).alias("total_price"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        month_label(ts).alias("year_month"),
        day_name(ts).alias("day_of_week"),
    )


def value_bounds(lines: DataFrame, value_col: str = "total_price", k: float = 3.0) -> DataFrame:
    """One row: q1, q3, iqr, lower_bound, upper_bound.

    Quartiles are exact (linear interpolation between order statistics) and are
    computed with the distributed percentile helper, so no task holds all values.
    """
    q = exact_percentiles(lines, value_col, [0.25, 0.75], ["q1", "q3"])
    return q.select("q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")).select(
        "q1", "q3", "iqr",
        (F.col("q1") - F.lit(k) * F.col("iqr")).alias("lower_bound"),
        (F.col("q3") + F.lit(k) * F.col("iqr")).alias("upper_bound"))


def outlier_bounds(lines: DataFrame, value_col: str = "total_price", k: float = 3.0) -> DataFrame:
    """The value bounds, with the number of lines and of outliers: n_lines, n_outliers."""
    bounds = value_bounds(lines, value_col, k)
    v = F.col(value_col)
    counts = (lines.select(v.alias("_v")).crossJoin(F.broadcast(bounds))
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count_if((F.col("_v") < F.col("lower_bound")) | (F.col("_v") > F.col("upper_bound")))
                   .alias("n_outliers")))
    return bounds.crossJoin(counts)


def remove_outliers(lines: DataFrame, bounds: DataFrame, value_col: str = "total_price") -> DataFrame:
    """Keep lines with lower_bound <= value <= upper_bound (bounds inclusive)."""
    b = bounds.select("lower_bound", "upper_bound")
    return (lines.crossJoin(F.broadcast(b))
            .where(F.col(value_col).between(F.col("lower_bound"), F.col("upper_bound")))
            .drop("lower_bound", "upper_bound"))


def clean_transactions(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """Raw retail lines to the cleaned transaction fact (13 columns, duplicates kept)."""
    normalized = normalize_lines(filter_valid_lines(raw))
    bounds = value_bounds(normalized, k=k)
    return remove_outliers(normalized, bounds).select(*FACT_COLUMNS)


def cleaning_audit(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """Lines removed and left per cleaning rule, each charged to the first rule it fails."""
    normalized = normalize_lines(filter_valid_lines(raw))
    bounds = value_bounds(normalized, k=k).select("lower_bound", "upper_bound")
    rules = retail_rules()
    rule_names = [n for n, _ in rules] + ["outlier"]
    step = F.lit(0)
    for i, (_, fails) in reversed(list(enumerate(rules, start=1))):
        step = F.when(fails, F.lit(i)).otherwise(step)
    tp = F.col("Quantity") * F.col("UnitPrice")
    is_outlier = (tp < F.col("lower_bound")) | (tp > F.col("upper_bound"))
    tagged = (raw.crossJoin(F.broadcast(bounds))
              .select(F.when(step > 0, step).when(is_outlier, F.lit(6)).otherwise(F.lit(0)).alias("step")))
    counts = tagged.groupBy("step").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    spark = raw.sparkSession
    spine = spark.createDataFrame([(i + 1, n) for i, n in enumerate(rule_names)], "step int, rule string")
    # Seven rows at most (six rules and "kept"): a single-partition window is fine.
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(counts, "step", "left").crossJoin(total)
            .withColumn("rows_removed", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
            .withColumn("rows_left", (F.col("total") - F.sum("rows_removed").over(w)).cast("long"))
            .select("step", "rule", "rows_removed", "rows_left",
                    (F.lit(100.0) * F.col("rows_removed") / F.col("total")).alias("pct_removed")))


# ---------------------------------------------------------------- order files

ORDER_COLUMNS = ["order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address",
                 "source_file"]
ORDER_DATE_FORMAT = "MM/dd/yy HH:mm"


def drop_incomplete_rows(orders: DataFrame) -> DataFrame:
    """Drop order-file rows with any null value; empty strings are values."""
    return orders.dropna(how="any", subset=ORDER_COLUMNS).select(*ORDER_COLUMNS)


def _parse_order_date(c: Column) -> Column:
    fmt = F.lit(ORDER_DATE_FORMAT)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def clean_order_lines(orders: DataFrame) -> DataFrame:
    """Drop null and repeated header rows (date starting with 'Or') and type the columns.

    A value that does not parse becomes null and the row stays.
    """
    complete = drop_incomplete_rows(orders)
    return complete.where(~F.col("order_date").startswith("Or")).select(
        "order_id", "product",
        F.col("quantity_ordered").try_cast("int").alias("quantity_ordered"),
        F.col("price_each").try_cast("double").alias("price_each"),
        _parse_order_date(F.col("order_date")).alias("order_date"),
        "purchase_address", "source_file")


def city_label(address: str | Column) -> Column:
    """'street, city, ST zip' -> 'city (ST)'; equal city names in other states stay apart."""
    a = F.col(address) if isinstance(address, str) else address
    city = F.trim(F.split_part(a, F.lit(","), F.lit(2)))
    state = F.split_part(F.split_part(a, F.lit(","), F.lit(3)), F.lit(" "), F.lit(2))
    return F.concat(city, F.lit(" ("), state, F.lit(")"))


def city_from_address(clean_lines: DataFrame) -> DataFrame:
    """One row per distinct purchase address with its city label."""
    return (clean_lines.select("purchase_address").distinct()
            .select("purchase_address", city_label("purchase_address").alias("city")))


def enrich_order_lines(clean_lines: DataFrame) -> DataFrame:
    """Add month, sales, city, hour and minute to cleaned order lines."""
    d = F.col("order_date")
    return clean_lines.select(
        "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address",
        F.month(d).alias("month"),
        (F.col("quantity_ordered") * F.col("price_each")).alias("sales"),
        city_label("purchase_address").alias("city"),
        F.hour(d).alias("hour"),
        F.minute(d).alias("minute"))


# ---------------------------------------------------------------- house sales

HOUSE_COLUMNS = ["id", "sale_date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "view",
                 "condition", "yr_built", "zipcode"]


def sale_date(c: str = "date") -> Column:
    """Date in the first eight characters (yyyyMMdd) of the register's date text."""
    return F.to_date(F.substring(F.col(c), 1, 8), "yyyyMMdd")


def _month_bounds(month: str) -> tuple[_dt.date, _dt.date]:
    y, m = (int(p) for p in month.split("-"))
    start = _dt.date(y, m, 1)
    end = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return start, end


def house_month_filter(houses: DataFrame, month: str = "2021-07",
                       yr_built: tuple[int, int] = (1900, 2015)) -> DataFrame:
    """Sales of one month with yr_built in range, as (date-parsed) rows.

    The month test is also stated on the raw ``yyyyMMdd...`` text, which sorts
    like the date, so it reaches the Parquet scan as a pushed filter.
    """
    start, end = _month_bounds(month)
    text_lo, text_hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    sd = sale_date()
    return (houses.where((F.col("date") >= text_lo) & (F.col("date") < text_hi))
            .where(F.col("yr_built").between(*yr_built))
            .withColumn("sale_date", sd)
            .where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))))


def house_slice_filter(houses: DataFrame, month: str = "2021-07",
                       sqft_living: tuple[int, int] = (370, 7480),
                       sqft_lot: tuple[int, int] = (746, 1651359),
                       yr_built: tuple[int, int] = (1900, 2015)) -> DataFrame:
    """The dashboard's saved slice: one sale month and inclusive area and build-year ranges."""
    return (house_month_filter(houses, month, yr_built)
            .where(F.col("sqft_living").between(*sqft_living) & F.col("sqft_lot").between(*sqft_lot))
            .select(*HOUSE_COLUMNS))
