"""Customer, product, country and basket aggregations over the cleaned fact.

"Order value" means two things in this domain and each operator states which:
the mean *line* value (``avg_order_value`` of the dimensions and summaries)
or revenue per *invoice* (profiles and historic value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import first_by_order, money_sum, pct, safe_div, whole_days
from shopframe.functions.partitions import spread
from shopframe.functions.ranking import global_rank


def _home_country():
    return first_by_order("country", "invoice_date", "invoice_no", "country")


def home_countries(fact: DataFrame) -> DataFrame:
    """``home_country`` of each customer: that of the earliest line.

    Taking the smallest row with text sorts its input, so lines are first
    reduced to one row per invoice and country.
    """
    invoices = fact.select("customer_id", "invoice_date", "invoice_no", "country").distinct()
    return invoices.groupBy("customer_id").agg(_home_country().alias("home_country"))


def customer_base(fact: DataFrame) -> DataFrame:
    """Every per-customer measure the customer analyses need, in one aggregate.

    RFM, lifetime value and churn features are all projections of this table,
    so a job that needs several of them aggregates the lines once (and can
    materialise this customer-sized table) instead of once per analysis.
    """
    measures = fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").cast("long").alias("invoices"),
        money_sum("total_price").alias("revenue"),
        F.avg("total_price").alias("mean_line_value"),
        F.stddev_samp("total_price").alias("sd_line_value"),
        F.min("total_price").cast("double").alias("min_line_value"),
        F.max("total_price").cast("double").alias("max_line_value"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count_distinct("stock_code").cast("long").alias("products"))
    return measures.join(home_countries(fact), "customer_id")


def customer_dim(fact: DataFrame) -> DataFrame:
    """Customers dimension: home country (earliest line), first/last purchase,
    distinct invoices, revenue and mean line value."""
    invoices = fact.groupBy("customer_id", "invoice_no", "invoice_date", "country").agg(
        F.count("total_price").alias("lines"), money_sum("total_price").alias("revenue"))
    return invoices.groupBy("customer_id").agg(
        _home_country().alias("country"),
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice_no").cast("long").alias("total_transactions"),
        F.sum("revenue").alias("total_revenue"),
        safe_div(F.sum("revenue"), F.sum("lines")).alias("avg_order_value"))


def _product_invoices(fact: DataFrame, *more: str) -> DataFrame:
    """Sums per product, invoice, description and ``more``, so that finding a first description sorts no lines."""
    return spread(fact, "stock_code", "invoice_no").groupBy("stock_code", "invoice_no", "invoice_date", "description", *more).agg(
        F.sum("unit_price").alias("prices"), F.count("unit_price").alias("priced"),
        F.sum("quantity").alias("quantity"), F.count("quantity").alias("counted"), F.sum("total_price").alias("revenue"))


def product_dim(fact: DataFrame) -> DataFrame:
    """Products dimension: description of the earliest line, unweighted mean
    price, quantity, revenue and distinct invoices per stock code."""
    return _product_invoices(fact).groupBy("stock_code").agg(
        first_by_order("description", "invoice_date", "invoice_no", "description").alias("description"),
        safe_div(F.sum("prices"), F.sum("priced")).alias("avg_unit_price"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count_distinct("invoice_no").cast("long").alias("num_transactions"))


def customer_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, mean line value, first/last purchase,
    products, home country and lifespan in whole days."""
    agg = fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").cast("long").alias("total_orders"),
        money_sum("total_price").alias("total_revenue"),
        F.avg("total_price").alias("avg_order_value"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("stock_code").cast("long").alias("unique_products"))
    homes = home_countries(fact).withColumnRenamed("home_country", "country")
    return agg.join(homes, "customer_id").withColumn("lifespan_days", whole_days("first_purchase", "last_purchase"))


def customer_profile(fact: DataFrame) -> DataFrame:
    """Profile of every customer; avg_order_value is revenue per invoice and
    purchase_frequency_days = lifespan / orders (0 for a single order)."""
    agg = fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").cast("long").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.sum("total_price").cast("double").alias("total_revenue"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("stock_code").cast("long").alias("unique_products"))
    life = whole_days("first_purchase", "last_purchase")
    return agg.join(home_countries(fact), "customer_id").select(
        "customer_id", F.col("home_country").alias("country"), "total_orders", "total_items", "total_revenue",
        safe_div("total_revenue", "total_orders").alias("avg_order_value"),
        "first_purchase", "last_purchase", "unique_products", life.alias("lifespan_days"),
        F.when(F.col("total_orders") == 1, F.lit(0.0))
        .otherwise(safe_div(life, "total_orders")).alias("purchase_frequency_days"))


def customer_top_products(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Each customer's ``top_n`` (stock_code, description) by quantity.

    Lines are first reduced to one row per (customer, product), so even a
    customer with a large share of all lines ranks only its distinct products.
    """
    per = fact.groupBy("customer_id", "stock_code", "description").agg(
        F.sum("quantity").cast("long").alias("quantity"))
    w = Window.partitionBy("customer_id").orderBy(F.col("quantity").desc(), "stock_code", "description")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("customer_id", F.col("rank").cast("int"), "stock_code", "description", "quantity"))


# Simple segment thresholds: (label, min orders, min revenue); first match wins.
SIMPLE_SEGMENT_RULES = [("VIP", 10, 1000.0), ("Loyal", 5, 500.0), ("Regular", 3, None)]


def simple_segments(summary: DataFrame, rules=SIMPLE_SEGMENT_RULES) -> DataFrame:
    """VIP / Loyal / Regular by order and revenue thresholds, One-Time for a
    single order, otherwise Occasional."""
    seg = None
    for label, min_orders, min_revenue in rules:
        cond = F.col("total_orders") >= min_orders
        if min_revenue is not None:
            cond = cond & (F.col("total_revenue") >= min_revenue)
        seg = F.when(cond, F.lit(label)) if seg is None else seg.when(cond, F.lit(label))
    seg = seg.when(F.col("total_orders") == 1, F.lit("One-Time")).otherwise(F.lit("Occasional"))
    return summary.select("customer_id", "total_orders", "total_revenue", seg.alias("segment"))


def buyer_mix(summary: DataFrame, loyal_orders: int = 5) -> DataFrame:
    """Counts and shares of one-time, repeat and loyal buyers (groups overlap)."""
    o = F.col("total_orders")
    agg = summary.agg(F.count(F.lit(1)).alias("customers"), F.count_if(o == 1).alias("one_time"),
                      F.count_if(o > 1).alias("repeat"), F.count_if(o >= loyal_orders).alias("loyal"))
    return agg.select(*[F.col(c).cast("long") for c in ("customers", "one_time", "repeat", "loyal")],
                      pct("one_time", "customers").alias("one_time_pct"),
                      pct("repeat", "customers").alias("repeat_pct"),
                      pct("loyal", "customers").alias("loyal_pct"))


def revenue_concentration(summary: DataFrame, top_fraction: float = 0.2) -> DataFrame:
    """Share of revenue from the top floor(fraction x n) customers by revenue.

    The top set is found with a distributed global rank, not a single-task sort.
    """
    base = summary.select("customer_id", F.col("total_revenue").cast("double").alias("rev"),
                          (-F.col("total_revenue").cast("double")).alias("_neg"))
    ranked = global_rank(base, ["_neg", "customer_id"], "_rank")
    n = ranked.agg(F.count(F.lit(1)).alias("customers"))
    k = F.floor(F.col("customers") * F.lit(top_fraction)).cast("long")
    agg = (ranked.crossJoin(F.broadcast(n))
           .agg(F.first("customers").alias("customers"), F.first(k).alias("top_customers"),
                F.sum(F.when(F.col("_rank") <= k, F.col("rev")).otherwise(F.lit(0.0))).alias("top_revenue"),
                F.sum("rev").alias("total_revenue")))
    return agg.select(F.col("customers").cast("long"), F.col("top_customers").cast("long"),
                      "top_revenue", "total_revenue", pct("top_revenue", "total_revenue").alias("top_share_pct"))


def product_details(fact: DataFrame, stock_code: str) -> DataFrame:
    """One product's figures (code matched exactly); an unknown code gives no row."""
    return product_figures(fact.where(F.col("stock_code") == F.lit(stock_code)))


def product_figures(lines: DataFrame) -> DataFrame:
    """Description, orders, customers, quantity, revenue, mean price and line
    quantity, first and last sale per stock code of ``lines``."""
    return _product_invoices(lines, "customer_id").groupBy("stock_code").agg(
        first_by_order("description", "invoice_date", "invoice_no", "description").alias("description"),
        F.count_distinct("invoice_no").cast("long").alias("num_orders"),
        F.count_distinct("customer_id").cast("long").alias("num_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        safe_div(F.sum("prices"), F.sum("priced")).alias("avg_price"),
        safe_div(F.sum("quantity"), F.sum("counted")).alias("avg_quantity"),
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"))


def most_sold_code(fact: DataFrame) -> DataFrame:
    """The stock code with the most lines (ties to the smallest code), one row."""
    return (fact.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("lines").desc(), "stock_code").limit(1))


def product_top_countries(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Each product's top countries by revenue and their share of its revenue."""
    per = fact.groupBy("stock_code", "country").agg(money_sum("total_price").alias("revenue"))
    w_rank = Window.partitionBy("stock_code").orderBy(F.col("revenue").desc(), "country")
    w_all = Window.partitionBy("stock_code")
    total = F.sum("revenue").over(w_all)
    return (per.withColumn("rank", F.row_number().over(w_rank)).withColumn("_total", total)
            .where(F.col("rank") <= top_n)
            .select("stock_code", F.col("rank").cast("int"), "country", "revenue",
                    F.when(F.col("_total") > 0, F.lit(100.0) * F.col("revenue") / F.col("_total"))
                    .otherwise(F.lit(0.0)).alias("pct")))


def _product_measures(fact: DataFrame, *keys: str, add=money_sum) -> DataFrame:
    """Quantity, revenue (summed by ``add``), distinct invoices and distinct customers per ``keys``.

    Invoices and customers are counted side by side and put together at the end. Two
    distinct counts in one aggregate would triple the lines first.
    """
    invoices = (spread(fact.select(*keys, "invoice_no", "quantity", "total_price"), *keys, "invoice_no")
                .groupBy(*keys, "invoice_no").agg(F.sum("quantity").alias("quantity"), add("total_price").alias("revenue"))
                .groupBy(*keys).agg(F.sum("quantity").alias("quantity"), add("revenue").alias("revenue"),
                                    F.count("invoice_no").alias("orders")))
    customers = (spread(fact.select(*keys, "customer_id"), *keys, "customer_id").distinct()
                 .groupBy(*keys).agg(F.count("customer_id").alias("customers")))
    # Each key has one row on either side, so these sums only fill the gaps, and null keys meet too.
    return (invoices.unionByName(customers, allowMissingColumns=True).groupBy(*keys)
            .agg(*[F.sum(c).alias(c) for c in ("quantity", "revenue", "orders", "customers")]))


def top_products(fact: DataFrame, by: str = "orders", top_n: int = 20) -> DataFrame:
    """Top N (stock_code, description) groups by orders, customers, quantity or
    revenue (unknown ``by`` means orders), with all four measures."""
    by = by if by in ("orders", "customers", "quantity", "revenue") else "orders"
    m = _product_measures(fact, "stock_code", "description").withColumn("quantity_per_order", safe_div("quantity", "orders"))
    order = [F.col(by).desc(), F.col("stock_code").asc(), F.col("description").asc()]
    top = m.orderBy(*order).limit(top_n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "stock_code", "description", "orders", "customers", "quantity", "revenue",
                    "quantity_per_order"))


def top_product_share(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Share of revenue of the ``top_n`` (stock_code, description) groups."""
    per = fact.groupBy("stock_code", "description").agg(F.sum("total_price").alias("revenue"))
    top = per.orderBy(F.col("revenue").desc()).limit(top_n).agg(F.sum("revenue").alias("top10_revenue"))
    total = fact.agg(F.sum("total_price").alias("total_revenue"))
    return top.crossJoin(total).select(F.col("top10_revenue").cast("double"),
                                       F.col("total_revenue").cast("double"),
                                       pct("top10_revenue", "total_revenue").alias("share_pct"))


def product_trend(fact: DataFrame) -> DataFrame:
    """Per (stock_code, month start): quantity, revenue, orders, customers."""
    lines = fact.withColumn("period", F.trunc("invoice_date", "MM"))
    return _product_measures(lines, "stock_code", "period", add=F.sum).select(
        "stock_code", "period", "quantity", "revenue", "orders", "customers")


def country_stats(fact: DataFrame) -> DataFrame:
    """Revenue, customers, orders, revenue share and rank per country."""
    per = fact.groupBy("country").agg(
        money_sum("total_price").alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count_distinct("invoice_no").cast("long").alias("orders"))
    # One row per country: bounded, so one ordered window is fine.
    w = Window.orderBy(F.col("revenue").desc(), F.col("country").asc())
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("country", "revenue", "customers", "orders",
                      pct(F.col("revenue"), total).alias("revenue_pct"),
                      F.row_number().over(w).cast("int").alias("rank"))


def top_items(fact: DataFrame, by: str = "products", top_n: int = 10) -> DataFrame:
    """Top N products, customers or countries by revenue."""
    if by == "customers":
        item = label = F.col("customer_id").cast("string")
        keys = ["customer_id"]
    elif by == "countries":
        item = label = F.col("country")
        keys = ["country"]
    else:
        item, label = F.col("stock_code"), F.col("description")
        keys = ["stock_code", "description"]
    per = (fact.groupBy(*keys).agg(money_sum("total_price").alias("revenue"))
           .select(item.alias("item"), label.alias("label"), "revenue"))
    order = [F.col("revenue").desc(), F.col("item").asc(), F.col("label").asc()]
    top = per.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item", "label", "revenue")
