"""Web-shop order-file jobs: cleaning, enrichment and order aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import cleaning, webshop
from shopframe.plans._sql import CITY_LABEL, CLEAN_ORDERS, ORDER_CTES, with_ctes
from shopframe.sources.files import PLAIN_TEXT, csv_folder_union
from shopframe.sources.tables import SCHEMAS, read_table


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich_order_lines(cleaning.clean_order_lines(raw_orders(spark, data_dir)))


def union_order_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read a folder of monthly order files as one table, whatever their column order, and write it to ``out`` as CSV."""
    columns = SCHEMAS["order_lines"].names
    lines = csv_folder_union(spark, folder).select(*columns)
    lines.write.options(**PLAIN_TEXT).csv(out)
    return lines


ORDER_FILES_SQL = """SELECT nullif(order_id, '') AS order_id, nullif(product, '') AS product,
  nullif(quantity_ordered, '') AS quantity_ordered, nullif(price_each, '') AS price_each, nullif(order_date, '') AS order_date,
  nullif(purchase_address, '') AS purchase_address, source_file FROM order_lines"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(raw_orders(spark, data_dir))


DROP_INCOMPLETE_ROWS_SQL = """SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address,
  source_file FROM order_lines
WHERE order_id IS NOT NULL AND product IS NOT NULL AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL
  AND order_date IS NOT NULL AND purchase_address IS NOT NULL AND source_file IS NOT NULL"""


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(raw_orders(spark, data_dir))


CLEAN_ORDER_LINES_SQL = CLEAN_ORDERS


def city_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.city_from_address(cleaning.clean_order_lines(raw_orders(spark, data_dir)))


CITY_FROM_ADDRESS_SQL = with_ctes(ORDER_CTES[:1], f"""SELECT purchase_address, {CITY_LABEL} AS city
FROM (SELECT DISTINCT purchase_address FROM clean_orders)""")


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


ENRICH_ORDER_LINES_SQL = with_ctes(ORDER_CTES, "SELECT * FROM enriched")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return webshop.sales_by_month(enriched(spark, data_dir))


SALES_BY_MONTH_SQL = with_ctes(ORDER_CTES, """SELECT month, CAST(sum(quantity_ordered) AS BIGINT) AS quantity,
  sum(sales) AS sales FROM enriched GROUP BY month""")


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return webshop.sales_by_city(enriched(spark, data_dir))


SALES_BY_CITY_SQL = with_ctes(ORDER_CTES, """SELECT city, CAST(sum(quantity_ordered) AS BIGINT) AS quantity,
  sum(sales) AS sales FROM enriched GROUP BY city""")


def product_quantity_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return webshop.product_quantity_price(enriched(spark, data_dir))


PRODUCT_QUANTITY_PRICE_SQL = with_ctes(ORDER_CTES, """SELECT product, CAST(sum(quantity_ordered) AS BIGINT) AS quantity,
  avg(price_each) AS avg_price FROM enriched GROUP BY product""")


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return webshop.order_baskets(enriched(spark, data_dir))


ORDER_BASKETS_SQL = with_ctes(ORDER_CTES, """SELECT order_id, count(*) AS n_lines, list_sort(list(product)) AS products
FROM enriched GROUP BY order_id HAVING count(*) >= 2""")


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return webshop.product_pairs(enriched(spark, data_dir))


PRODUCT_PAIRS_SQL = with_ctes(ORDER_CTES + [("b", """SELECT order_id, list_sort(list(product)) AS p FROM enriched
GROUP BY order_id HAVING count(*) >= 2"""), ("pairs", """SELECT p[i] AS product_a, p[j] AS product_b
FROM b, range(1, len(p) + 1) t1(i), range(1, len(p) + 1) t2(j) WHERE i < j""")],
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_a, product_b) AS INTEGER) AS rank,
  product_a, product_b, count(*) AS count FROM pairs GROUP BY product_a, product_b QUALIFY rank <= 10""")


def order_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return webshop.order_hourly_activity(enriched(spark, data_dir))


ORDER_HOURLY_ACTIVITY_SQL = with_ctes(ORDER_CTES + [("per", """SELECT hour, count(*) AS lines, sum(sales) AS sales
FROM enriched GROUP BY hour""")], """SELECT hour, lines, sales,
  hour IS NOT DISTINCT FROM (SELECT hour FROM per ORDER BY lines DESC, hour LIMIT 1) AS is_peak FROM per""")
