"""Retail jobs: cleaning, profiling and customer/product aggregations.

Every job takes ``(spark, data_dir)``, reads the raw ``retail_lines`` table
from ``data_dir`` with its declared schema and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import cleaning, customers, profiling, timeseries
from shopframe.plans._sql import FACT_CTES, HOME_COUNTRY, whole_days_sql, with_ctes
from shopframe.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transaction fact built from the raw lines."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_lines(cleaning.filter_valid_lines(raw_lines(spark, data_dir)))


# ------------------------------------------------------------------ cleaning

def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_lines(raw_lines(spark, data_dir))


FILTER_VALID_LINES_SQL = with_ctes(FACT_CTES[:1], "SELECT * FROM valid_lines")


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized(spark, data_dir)


NORMALIZE_LINES_SQL = with_ctes(FACT_CTES[:2], "SELECT * FROM normalized")


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.outlier_bounds(normalized(spark, data_dir))


OUTLIER_BOUNDS_SQL = with_ctes(FACT_CTES[:3], """SELECT b.*, (SELECT count(*) FROM normalized) AS n_lines,
  (SELECT count(*) FROM normalized n WHERE n.total_price < b.lower_bound OR n.total_price > b.upper_bound) AS n_outliers
FROM bounds b""")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = with_ctes(FACT_CTES, "SELECT * FROM fact")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(raw_lines(spark, data_dir))


CLEANING_AUDIT_SQL = with_ctes(FACT_CTES[:3] + [("tagged", """SELECT CASE
    WHEN CustomerID IS NULL THEN 1 WHEN coalesce(starts_with(InvoiceNo, 'C'), false) THEN 2
    WHEN NOT coalesce(Quantity > 0, false) THEN 3 WHEN NOT coalesce(UnitPrice > 0, false) THEN 4
    WHEN Description IS NULL THEN 5
    WHEN Quantity * UnitPrice < (SELECT lower_bound FROM bounds) OR Quantity * UnitPrice > (SELECT upper_bound FROM bounds) THEN 6
    ELSE 0 END AS step FROM retail_lines"""), ("rules", """SELECT * FROM (VALUES (1, 'missing_customer'),
    (2, 'cancelled'), (3, 'non_positive_quantity'), (4, 'non_positive_price'), (5, 'missing_description'),
    (6, 'outlier')) t(step, rule)""")], """SELECT r.step, r.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_removed,
  CAST((SELECT count(*) FROM tagged) - sum(coalesce(c.n, 0)) OVER (ORDER BY r.step) AS BIGINT) AS rows_left,
  100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM tagged) AS pct_removed
FROM rules r LEFT JOIN (SELECT step, count(*) AS n FROM tagged GROUP BY step) c USING (step)""")


# ------------------------------------------------------------------ profiling

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(raw_lines(spark, data_dir))


_RAW_TYPES = [("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"), ("Quantity", "int"),
              ("InvoiceDate", "timestamp_ntz"), ("UnitPrice", "double"), ("CustomerID", "bigint"), ("Country", "string")]
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS nulls,
  100.0 * (count(*) - count({c})) / count(*) AS null_pct FROM retail_lines""" for c, t in _RAW_TYPES)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(fact(spark, data_dir), ["quantity", "unit_price", "total_price"])


DESCRIBE_NUMERIC_SQL = with_ctes(FACT_CTES, " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75,
  CAST(max({c}) AS DOUBLE) AS max FROM fact""" for c in ["quantity", "unit_price", "total_price"]))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_categorical(
        fact(spark, data_dir), ["invoice_no", "stock_code", "description", "country", "day_of_week"])


DESCRIBE_CATEGORICAL_SQL = with_ctes(FACT_CTES, " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM fact) AS count,
  (SELECT count(DISTINCT {c}) FROM fact) AS "distinct", v AS top, n AS freq
FROM (SELECT {c} AS v, count(*) AS n FROM fact WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY n DESC, v LIMIT 1)"""
    for c in ["invoice_no", "stock_code", "description", "country", "day_of_week"]))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_stats(fact(spark, data_dir))


SUMMARY_STATS_SQL = with_ctes(FACT_CTES, """SELECT count(*) AS total_transactions,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT stock_code) AS unique_products,
  count(DISTINCT invoice_no) AS unique_invoices, count(DISTINCT country) AS unique_countries,
  min(invoice_date) AS date_min, max(invoice_date) AS date_max, sum(total_price) AS total_revenue,
  avg(total_price) AS avg_transaction_value, quantile_cont(total_price, 0.5) AS median_transaction_value
FROM fact""")


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.business_summary(fact(spark, data_dir))


BUSINESS_SUMMARY_SQL = with_ctes(FACT_CTES, f"""SELECT
  CAST(date_sub('day', min(invoice_date), max(invoice_date)) AS BIGINT) AS duration_days,
  sum(total_price) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_items,
  count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
  count(DISTINCT stock_code) AS products, sum(total_price) / count(DISTINCT customer_id) AS avg_revenue_per_customer,
  count(DISTINCT invoice_no) / count(DISTINCT customer_id) AS avg_orders_per_customer,
  sum(total_price) / count(DISTINCT invoice_no) AS avg_order_value,
  (SELECT country FROM (SELECT country, (sum(CAST(round((total_price) * 10000) AS BIGINT)) / 10000.0) r FROM fact GROUP BY country) ORDER BY r DESC, country LIMIT 1) AS top_country,
  (SELECT max(r) FROM (SELECT country, (sum(CAST(round((total_price) * 10000) AS BIGINT)) / 10000.0) r FROM fact GROUP BY country)) AS top_country_revenue
FROM fact""")


# ------------------------------------------------------- customers, products

def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_dim(fact(spark, data_dir))


CUSTOMER_DIM_SQL = with_ctes(FACT_CTES, f"""SELECT customer_id, {HOME_COUNTRY} AS country,
  min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
  count(DISTINCT invoice_no) AS total_transactions, sum(total_price) AS total_revenue,
  avg(total_price) AS avg_order_value
FROM fact GROUP BY customer_id""")


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.product_dim(fact(spark, data_dir))


PRODUCT_DIM_SQL = with_ctes(FACT_CTES, """SELECT stock_code,
  arg_min(description, (invoice_date, invoice_no, description)) AS description,
  avg(unit_price) AS avg_unit_price, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  sum(total_price) AS total_revenue, count(DISTINCT invoice_no) AS num_transactions
FROM fact GROUP BY stock_code""")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_summary(fact(spark, data_dir))


CUSTOMER_SUMMARY_SQL_BODY = f"""SELECT customer_id, count(DISTINCT invoice_no) AS total_orders,
  sum(total_price) AS total_revenue, avg(total_price) AS avg_order_value,
  min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
  count(DISTINCT stock_code) AS unique_products, {HOME_COUNTRY} AS country,
  {whole_days_sql('min(invoice_date)', 'max(invoice_date)')} AS lifespan_days
FROM fact GROUP BY customer_id"""
CUSTOMER_SUMMARY_SQL = with_ctes(FACT_CTES, CUSTOMER_SUMMARY_SQL_BODY)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_profile(fact(spark, data_dir))


CUSTOMER_PROFILE_SQL = with_ctes(FACT_CTES, f"""SELECT customer_id, {HOME_COUNTRY} AS country,
  count(DISTINCT invoice_no) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_items,
  sum(total_price) AS total_revenue, sum(total_price) / count(DISTINCT invoice_no) AS avg_order_value,
  min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
  count(DISTINCT stock_code) AS unique_products,
  {whole_days_sql('min(invoice_date)', 'max(invoice_date)')} AS lifespan_days,
  CASE WHEN count(DISTINCT invoice_no) = 1 THEN 0.0
       ELSE {whole_days_sql('min(invoice_date)', 'max(invoice_date)')} / count(DISTINCT invoice_no) END AS purchase_frequency_days
FROM fact GROUP BY customer_id""")


def customer_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_top_products(fact(spark, data_dir))


CUSTOMER_TOP_PRODUCTS_SQL = with_ctes(FACT_CTES, """SELECT customer_id, CAST(rank AS INTEGER) AS rank, stock_code,
  description, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY quantity DESC, stock_code, description) AS rank
  FROM (SELECT customer_id, stock_code, description, CAST(sum(quantity) AS BIGINT) AS quantity
        FROM fact GROUP BY customer_id, stock_code, description)) WHERE rank <= 5""")


def simple_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.simple_segments(customers.customer_summary(fact(spark, data_dir)))


SIMPLE_SEGMENTS_SQL = with_ctes(FACT_CTES + [("cs", CUSTOMER_SUMMARY_SQL_BODY)], """SELECT customer_id,
  total_orders, total_revenue, CASE
  WHEN total_orders >= 10 AND total_revenue >= 1000 THEN 'VIP'
  WHEN total_orders >= 5 AND total_revenue >= 500 THEN 'Loyal'
  WHEN total_orders >= 3 THEN 'Regular' WHEN total_orders = 1 THEN 'One-Time' ELSE 'Occasional' END AS segment
FROM cs""")


def buyer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.buyer_mix(customers.customer_summary(fact(spark, data_dir)))


BUYER_MIX_SQL = with_ctes(FACT_CTES + [("cs", CUSTOMER_SUMMARY_SQL_BODY)], """SELECT count(*) AS customers,
  CAST(count_if(total_orders = 1) AS BIGINT) AS one_time, CAST(count_if(total_orders > 1) AS BIGINT) AS repeat,
  CAST(count_if(total_orders >= 5) AS BIGINT) AS loyal, 100.0 * count_if(total_orders = 1) / count(*) AS one_time_pct,
  100.0 * count_if(total_orders > 1) / count(*) AS repeat_pct, 100.0 * count_if(total_orders >= 5) / count(*) AS loyal_pct
FROM cs""")


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.revenue_concentration(customers.customer_summary(fact(spark, data_dir)))


REVENUE_CONCENTRATION_SQL = with_ctes(FACT_CTES + [("cs", CUSTOMER_SUMMARY_SQL_BODY)], """SELECT
  (SELECT count(*) FROM cs) AS customers, CAST(floor(0.2 * (SELECT count(*) FROM cs)) AS BIGINT) AS top_customers,
  coalesce((SELECT sum(total_revenue) FROM (SELECT total_revenue FROM cs ORDER BY total_revenue DESC
            LIMIT (SELECT CAST(floor(0.2 * count(*)) AS BIGINT) FROM cs))), 0.0) AS top_revenue,
  (SELECT sum(total_revenue) FROM cs) AS total_revenue,
  100.0 * coalesce((SELECT sum(total_revenue) FROM (SELECT total_revenue FROM cs ORDER BY total_revenue DESC
            LIMIT (SELECT CAST(floor(0.2 * count(*)) AS BIGINT) FROM cs))), 0.0) / (SELECT sum(total_revenue) FROM cs) AS top_share_pct""")


def top_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_product_share(fact(spark, data_dir))


TOP_PRODUCT_SHARE_SQL = with_ctes(FACT_CTES, """SELECT t.top10_revenue, a.total_revenue,
  100.0 * t.top10_revenue / a.total_revenue AS share_pct
FROM (SELECT sum(r) AS top10_revenue FROM (SELECT sum(total_price) AS r FROM fact GROUP BY stock_code, description
      ORDER BY r DESC LIMIT 10)) t, (SELECT sum(total_price) AS total_revenue FROM fact) a""")


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_stats(fact(spark, data_dir))


COUNTRY_STATS_SQL = with_ctes(FACT_CTES, """SELECT country, revenue, customers, orders,
  100.0 * revenue / sum(revenue) OVER () AS revenue_pct,
  CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank
FROM (SELECT country, (sum(CAST(round((total_price) * 10000) AS BIGINT)) / 10000.0) AS revenue, count(DISTINCT customer_id) AS customers,
      count(DISTINCT invoice_no) AS orders FROM fact GROUP BY country)""")


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_items(fact(spark, data_dir), "products", 10)


TOP_ITEMS_SQL = with_ctes(FACT_CTES, """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item, label) AS INTEGER) AS rank,
  item, label, revenue FROM (SELECT stock_code AS item, description AS label, (sum(CAST(round((total_price) * 10000) AS BIGINT)) / 10000.0) AS revenue
  FROM fact GROUP BY stock_code, description) QUALIFY rank <= 10""")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_products(fact(spark, data_dir), "orders", 20)


TOP_PRODUCTS_SQL = with_ctes(FACT_CTES, """SELECT CAST(row_number() OVER (ORDER BY orders DESC, stock_code, description) AS INTEGER) AS rank,
  stock_code, description, orders, customers, quantity, revenue, quantity / orders AS quantity_per_order
FROM (SELECT stock_code, description, count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
      CAST(sum(quantity) AS BIGINT) AS quantity, (sum(CAST(round((total_price) * 10000) AS BIGINT)) / 10000.0) AS revenue FROM fact GROUP BY stock_code, description)
QUALIFY rank <= 20""")


def product_details(spark: SparkSession, data_dir: str, stock_code: str | None = None) -> DataFrame:
    """Details of ``stock_code``; by default the code with the most lines."""
    f = fact(spark, data_dir)
    if stock_code is None:
        # The one-row code frame is joined by broadcast, keeping the plan lazy.
        code = customers.most_sold_code(f).select("stock_code")
        return customers.product_figures(f.join(F.broadcast(code), "stock_code", "left_semi"))
    return customers.product_details(f, stock_code)


PRODUCT_DETAILS_SQL = with_ctes(FACT_CTES + [("code", """SELECT stock_code FROM fact GROUP BY stock_code
  ORDER BY count(*) DESC, stock_code LIMIT 1""")], """SELECT stock_code,
  arg_min(description, (invoice_date, invoice_no, description)) AS description,
  count(DISTINCT invoice_no) AS num_orders, count(DISTINCT customer_id) AS num_customers,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_price) AS total_revenue, avg(unit_price) AS avg_price,
  avg(quantity) AS avg_quantity, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale
FROM fact WHERE stock_code IN (SELECT stock_code FROM code) GROUP BY stock_code""")


def product_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.product_top_countries(fact(spark, data_dir))


PRODUCT_TOP_COUNTRIES_SQL = with_ctes(FACT_CTES, """SELECT stock_code, CAST(rank AS INTEGER) AS rank, country, revenue,
  CASE WHEN total > 0 THEN 100.0 * revenue / total ELSE 0.0 END AS pct FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY revenue DESC, country) AS rank,
    sum(revenue) OVER (PARTITION BY stock_code) AS total
  FROM (SELECT stock_code, country, (sum(CAST(round((total_price) * 10000) AS BIGINT)) / 10000.0) AS revenue FROM fact GROUP BY stock_code, country))
WHERE rank <= 5""")


def product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.product_trend(fact(spark, data_dir))


PRODUCT_TREND_SQL = with_ctes(FACT_CTES, """SELECT stock_code, CAST(date_trunc('month', invoice_date) AS DATE) AS period,
  CAST(sum(quantity) AS BIGINT) AS quantity, sum(total_price) AS revenue, count(DISTINCT invoice_no) AS orders,
  count(DISTINCT customer_id) AS customers FROM fact GROUP BY ALL""")


# ------------------------------------------------------------- time series

def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_metrics(fact(spark, data_dir))


MONTHLY_METRICS_BODY = """SELECT year_month, sum(total_price) AS revenue, count(DISTINCT customer_id) AS customers,
  count(DISTINCT invoice_no) AS orders, count(DISTINCT stock_code) AS products,
  sum(total_price) / count(DISTINCT invoice_no) AS revenue_per_order,
  sum(total_price) / count(DISTINCT customer_id) AS revenue_per_customer
FROM fact GROUP BY year_month"""
MONTHLY_METRICS_SQL = with_ctes(FACT_CTES, MONTHLY_METRICS_BODY)


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.growth_rates(timeseries.monthly_metrics(fact(spark, data_dir)))


GROWTH_RATES_SQL = with_ctes(FACT_CTES + [("mm", MONTHLY_METRICS_BODY)], """SELECT year_month, revenue,
  CASE WHEN lag(revenue, 1) OVER w = 0 THEN NULL ELSE 100.0 * (revenue - lag(revenue, 1) OVER w) / lag(revenue, 1) OVER w END AS mom_growth,
  CASE WHEN lag(revenue, 12) OVER w = 0 THEN NULL ELSE 100.0 * (revenue - lag(revenue, 12) OVER w) / lag(revenue, 12) OVER w END AS yoy_growth
FROM mm WINDOW w AS (ORDER BY year_month)""")


def monthly_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_highlights(timeseries.monthly_metrics(fact(spark, data_dir)))


MONTHLY_HIGHLIGHTS_SQL = with_ctes(FACT_CTES + [("mm", MONTHLY_METRICS_BODY)], """SELECT
  (SELECT year_month FROM mm ORDER BY revenue DESC, year_month LIMIT 1) AS peak_month,
  (SELECT max(revenue) FROM mm) AS peak_revenue, (SELECT avg(revenue) FROM mm) AS avg_monthly_revenue,
  (SELECT arg_max(revenue, year_month) FROM mm) / (SELECT arg_min(revenue, year_month) FROM mm) - 1 AS first_to_last_growth""")


def metric_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.metric_time_series(fact(spark, data_dir), "revenue", "M")


METRIC_TIME_SERIES_SQL = with_ctes(FACT_CTES, """SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS period_start,
  sum(total_price) AS value FROM fact GROUP BY 1""")


def weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.weekday_stats(fact(spark, data_dir))


WEEKDAY_STATS_SQL = with_ctes(FACT_CTES + [("days", """SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'),
  (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) t(day_index, day_of_week)"""),
  ("per", """SELECT CAST(isodow(invoice_date) AS INTEGER) AS day_index, sum(total_price) AS revenue,
  count(DISTINCT invoice_no) AS orders FROM fact GROUP BY 1""")], """SELECT d.day_index, d.day_of_week, p.revenue, p.orders,
  coalesce(d.day_index = (SELECT day_index FROM per ORDER BY revenue DESC, day_index LIMIT 1), false) AS is_busiest,
  coalesce(d.day_index = (SELECT day_index FROM per ORDER BY revenue ASC, day_index LIMIT 1), false) AS is_slowest
FROM days d LEFT JOIN per p USING (day_index)""")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hourly_activity(fact(spark, data_dir))


HOURLY_ACTIVITY_SQL = with_ctes(FACT_CTES + [("per", """SELECT CAST(hour(invoice_date) AS INTEGER) AS hour,
  sum(total_price) AS revenue, count(*) AS lines FROM fact GROUP BY 1""")], """SELECT hour, revenue, lines,
  hour = (SELECT hour FROM per ORDER BY revenue DESC, hour LIMIT 1) AS is_peak FROM per""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.cohort_retention(fact(spark, data_dir))


COHORT_RETENTION_SQL = with_ctes(FACT_CTES + [("act", """SELECT DISTINCT customer_id,
  CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM fact"""), ("coh", """SELECT customer_id, m,
  min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM act""")], """SELECT cohort_month,
  CAST(floor(date_diff('day', cohort_month, m) / 30) AS INTEGER) AS period_index, count(DISTINCT customer_id) AS customers
FROM coh GROUP BY 1, 2""")


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_monthly_customers(fact(spark, data_dir))


def cohort_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.cohort_retention_rates(timeseries.cohort_retention(fact(spark, data_dir)))


COHORT_RETENTION_RATES_SQL = with_ctes(FACT_CTES + [("act", """SELECT DISTINCT customer_id,
  CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM fact"""), ("coh", """SELECT customer_id, m,
  min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM act"""), ("r", """SELECT cohort_month,
  CAST(floor(date_diff('day', cohort_month, m) / 30) AS INTEGER) AS period_index, count(DISTINCT customer_id) AS customers
FROM coh GROUP BY 1, 2""")], """SELECT r.cohort_month, r.period_index, r.customers, s.customers AS cohort_size,
  r.customers / s.customers AS retention_rate
FROM r JOIN (SELECT cohort_month, customers FROM r WHERE period_index = 0) s USING (cohort_month)""")
