"""Retail warehouse: load, verify, check and query the published star schema.

``retail_warehouse_load`` reads the raw lines with their declared schema,
cleans them, and publishes three tables under an output root:

* ``transactions`` - the cleaned fact, partitioned by ``year`` so queries on a
  year range prune whole folders;
* ``customers`` and ``products`` - dimensions computed from the published fact.

Every run writes the three tables into one new version of the warehouse, checks
them against the cleaned rows and only then marks the version complete. Readers
take the newest complete version, so a rerun replaces the tables together and a
failed run leaves the previous ones readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions import money_sum
from shopframe.operators import cleaning, customers
from shopframe.plans._sql import FACT_CTES, with_ctes
from shopframe.plans.retail import fact
from shopframe.session import new_run_id, output_root
from shopframe.sources.sinks import current_version, mark_complete, publish_csv, unsorted_partitions, version_path

TABLES = ("transactions", "customers", "products")


class ReconciliationError(RuntimeError):
    """The published fact does not match the cleaned rows."""


def reconcile(published: DataFrame, cleaned: DataFrame) -> dict:
    """Row count, distinct customers and exact revenue of both sides (one aggregate each)."""
    def stats(df):
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"),
                      money_sum("total_price").alias("revenue")).first()
    a, b = stats(published), stats(cleaned)
    result = {"rows": (a["rows"], b["rows"]), "customers": (a["customers"], b["customers"]),
              "revenue": (a["revenue"], b["revenue"])}
    if a != b:
        raise ReconciliationError(str(result))
    return result


def retail_warehouse_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean the raw lines and publish fact and dimensions; returns the published fact."""
    root = out_root or output_root(spark, data_dir)
    run_id = new_run_id()
    cleaned = fact(spark, data_dir)
    version = version_path(root, "warehouse", run_id)
    with unsorted_partitions(spark):
        cleaned.write.partitionBy("year").parquet(f"{version}/transactions")
    published = spark.read.parquet(f"{version}/transactions").select(*cleaning.FACT_COLUMNS)
    customers.customer_dim(published).write.parquet(f"{version}/customers")
    customers.product_dim(published).write.parquet(f"{version}/products")
    reconcile(published, cleaned)
    mark_complete(spark, version)
    return published


def warehouse_tables(spark: SparkSession, data_dir: str, out_root: str | None = None) -> dict[str, DataFrame]:
    """The current published tables, loading the warehouse first if it is empty."""
    root = out_root or output_root(spark, data_dir)
    if current_version(spark, root, "warehouse") is None:
        retail_warehouse_load(spark, data_dir, root)
    version = current_version(spark, root, "warehouse")
    tables = {t: spark.read.parquet(f"{version}/{t}") for t in TABLES}
    tables["transactions"] = tables["transactions"].select(*cleaning.FACT_COLUMNS)
    return tables


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


DEFAULT_QUERY = """SELECT country, SUM(total_price) AS revenue, COUNT(DISTINCT customer_id) AS customers,
  COUNT(DISTINCT invoice_no) AS orders
FROM transactions GROUP BY country"""


def warehouse_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, args: dict | None = None,
                  out_root: str | None = None) -> DataFrame:
    """Run a user's SQL over the published ``transactions``, ``customers`` and
    ``products`` tables (registered as temporary views); named parameters go
    in ``args`` and are bound by Spark, not spliced into the text."""
    register_views(spark, warehouse_tables(spark, data_dir, out_root))
    return spark.sql(query, args=args or {})


def verify_warehouse(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish a verification report (table row counts, top 5 customers and
    products by revenue) and return monthly revenue with active customers."""
    root = out_root or output_root(spark, data_dir)
    t = warehouse_tables(spark, data_dir, root)
    run_id = new_run_id()
    counts = reduce(DataFrame.unionByName, [
        t[name].agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in TABLES])
    publish_csv(counts, root, "verify_row_counts", run_id)
    top_c = t["customers"].orderBy(F.col("total_revenue").desc(), "customer_id").limit(5)
    top_p = t["products"].orderBy(F.col("total_revenue").desc(), "stock_code").limit(5)
    publish_csv(top_c, root, "verify_top_customers", run_id)
    publish_csv(top_p, root, "verify_top_products", run_id)
    return t["transactions"].groupBy("year_month").agg(
        F.sum("total_price").cast("double").alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("customers"))


def quality_checks(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Data-quality rules and reconciliations as (check, violations, passed) rows."""
    t = warehouse_tables(spark, data_dir, out_root)
    f, cust = t["transactions"], t["customers"]
    cleaned = fact(spark, data_dir)
    fs = f.agg(F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
               F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"),
               F.count_if(F.col("unit_price") <= 0).alias("non_positive_price"),
               F.count_if(F.col("total_price") <= 0).alias("non_positive_total"),
               F.count_if(~F.col("year").between(2009, 2012)).alias("year_out_of_range"),
               F.count(F.lit(1)).alias("_rows"), F.count_distinct("customer_id").alias("_cust"),
               money_sum("total_price").alias("_rev"))
    cs = cust.agg(F.count_if(F.col("first_purchase_date") > F.col("last_purchase_date")).alias("dim_first_after_last"),
                  F.count(F.lit(1)).alias("_dim_rows"))
    cl = cleaned.agg(F.count(F.lit(1)).alias("_c_rows"), money_sum("total_price").alias("_c_rev"))
    row = fs.crossJoin(cs).crossJoin(cl).select(
        "null_customer", "non_positive_quantity", "non_positive_price", "non_positive_total", "year_out_of_range",
        "dim_first_after_last",
        F.abs(F.col("_rows") - F.col("_c_rows")).alias("row_count_mismatch"),
        F.abs(F.col("_cust") - F.col("_dim_rows")).alias("customer_count_mismatch"),
        F.when(F.col("_rev").eqNullSafe(F.col("_c_rev")), 0).otherwise(1).alias("revenue_mismatch"))
    checks = row.columns
    long = row.select(*[F.col(c).cast("long") for c in checks]).unpivot([], checks, "check", "violations")
    return long.select("check", "violations", (F.col("violations") == 0).alias("passed"))


# Reference SQL (DuckDB over the raw tables): the published fact equals the cleaned lines.

VERIFY_WAREHOUSE_SQL = with_ctes(FACT_CTES, """SELECT year_month, sum(total_price) AS revenue,
  count(DISTINCT customer_id) AS customers FROM fact GROUP BY year_month""")

WAREHOUSE_SQL_SQL = with_ctes(FACT_CTES + [("transactions", "SELECT * FROM fact")], DEFAULT_QUERY)

QUALITY_CHECKS_SQL = with_ctes(FACT_CTES + [("c", """SELECT
  count_if(customer_id IS NULL) AS null_customer, count_if(quantity <= 0) AS non_positive_quantity,
  count_if(unit_price <= 0) AS non_positive_price, count_if(total_price <= 0) AS non_positive_total,
  count_if(year NOT BETWEEN 2009 AND 2012) AS year_out_of_range,
  (SELECT count_if(f > l) FROM (SELECT min(invoice_date) f, max(invoice_date) l FROM fact GROUP BY customer_id)) AS dim_first_after_last,
  0 AS row_count_mismatch, 0 AS customer_count_mismatch, 0 AS revenue_mismatch FROM fact""")],
    """SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (UNPIVOT c ON null_customer, non_positive_quantity, non_positive_price, non_positive_total, year_out_of_range,
  dim_first_after_last, row_count_mismatch, customer_count_mismatch, revenue_mismatch INTO NAME "check" VALUE violations)""")
