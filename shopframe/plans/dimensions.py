"""Incremental maintenance of the customers and products dimensions.

Each batch of cleaned lines is merged by key into a state table that holds
only mergeable aggregates: the earliest (date, invoice, text) tuple, first and
last purchase, sums and line counts. Distinct invoice counts are kept exact
through an append-only table of (key, invoice) pairs: a batch adds only pairs
not seen before. The dimension is a projection of the state joined with the
pair counts, and equals the dimension computed over all lines at once.

Storage layout under ``<root>/<name>/``:

* ``state/batch=<id>/attempt=<seq>-<run>/`` - the full state after each merged
  batch. Spark marks it complete at the end, and that marker alone says that
  the batch is merged, so no stop can leave a state without its entry;
* ``pairs/batch=<id>/attempt=<run>/`` - the new (key, invoice) pairs of each
  batch (the first complete attempt counts).

The rerun of a batch stopped half-way redoes its state from that of the last
merged batch; a complete ``pairs`` attempt of it is reused, not rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.plans._sql import FACT_CTES, HOME_COUNTRY, with_ctes
from shopframe.plans.retail import normalized
from shopframe.session import new_run_id, output_root
from shopframe.sources.sinks import list_dir, path_exists


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    text: str            # column whose value on the earliest line the dimension keeps


CUSTOMERS = DimensionSpec("customers", "customer_id", "country")
PRODUCTS = DimensionSpec("products", "stock_code", "description")


def _batch_state(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    return lines.groupBy(spec.key).agg(
        F.min(F.struct("invoice_date", "invoice_no", spec.text)).alias("first_key"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
        F.sum(F.round(F.col("total_price") * 10000).cast("long")).alias("revenue_e4"),
        F.sum("unit_price").alias("price_sum"), F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"))


def _merge_states(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    o, n = old.alias("o"), new.alias("n")

    def pick(fn, c: str) -> Column:
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(fn(a, b)).alias(c)

    def add(c: str) -> Column:
        return (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).alias(c)

    return o.join(n, key, "full_outer").select(
        key, pick(F.least, "first_key"), pick(F.least, "first_date"), pick(F.greatest, "last_date"),
        add("revenue_e4"), add("price_sum"), add("quantity"), add("lines"))


def _base(root: str, spec: DimensionSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}"


def _states(spark: SparkSession, base: str) -> dict[str, str]:
    """Complete state folder of each merged batch, in merge order."""
    found = [(e.split("=", 1)[1], f"{base}/state/{b}/{e}", b.split("=", 1)[1])
             for b in list_dir(spark, f"{base}/state") for e in list_dir(spark, f"{base}/state/{b}")
             if path_exists(spark, f"{base}/state/{b}/{e}/_SUCCESS")]
    return {batch: path for _, path, batch in sorted(found)}


def merged_batches(spark: SparkSession, root: str, spec: DimensionSpec) -> list[str]:
    return list(_states(spark, _base(root, spec)))


def _latest_state(spark: SparkSession, base: str) -> str | None:
    return next(reversed(_states(spark, base).values()), None)


def _pairs_attempt(spark: SparkSession, base: str, batch_id: str) -> str | None:
    """Folder of the first complete pairs attempt of a batch, if any."""
    folder = f"{base}/pairs/batch={batch_id}"
    for e in list_dir(spark, folder):
        if e.startswith("attempt=") and path_exists(spark, f"{folder}/{e}/_SUCCESS"):
            return f"{folder}/{e}"
    return None


def _pairs(spark: SparkSession, base: str, batches: list[str]) -> DataFrame | None:
    paths = [p for p in (_pairs_attempt(spark, base, b) for b in batches) if p]
    return spark.read.parquet(*paths) if paths else None


def merge_batch(spark: SparkSession, root: str, lines: DataFrame, batch_id: str,
                spec: DimensionSpec = CUSTOMERS) -> bool:
    """Merge one batch of cleaned lines; returns False when the batch was merged before."""
    base = _base(root, spec)
    done = merged_batches(spark, root, spec)
    if batch_id in done:
        return False
    run_id = new_run_id()
    if _pairs_attempt(spark, base, batch_id) is None:
        batch_pairs = lines.select(spec.key, "invoice_no").distinct()
        seen = _pairs(spark, base, done)
        new_pairs = batch_pairs if seen is None else batch_pairs.join(seen, [spec.key, "invoice_no"], "left_anti")
        new_pairs.write.parquet(f"{base}/pairs/batch={batch_id}/attempt={run_id}")
    state = _batch_state(lines, spec)
    previous = _latest_state(spark, base)
    if previous is not None:
        state = _merge_states(spark.read.parquet(previous), state, spec.key)
    seq = f"{len(done) + 1:09d}-{run_id}"
    state.write.parquet(f"{base}/state/batch={batch_id}/attempt={seq}")
    return True


def current_dimension(spark: SparkSession, root: str, spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """The dimension as of the last merged batch."""
    base = _base(root, spec)
    state = spark.read.parquet(_latest_state(spark, base))
    invoices = _pairs(spark, base, merged_batches(spark, root, spec)).groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_inv"))
    joined = state.join(invoices, spec.key, "left")
    revenue = (F.col("revenue_e4") / F.lit(10000.0))
    if spec is CUSTOMERS:
        return joined.select(spec.key, F.col("first_key")[spec.text].alias("country"),
                             F.col("first_date").alias("first_purchase_date"),
                             F.col("last_date").alias("last_purchase_date"),
                             F.col("_inv").cast("long").alias("total_transactions"),
                             revenue.alias("total_revenue"), (revenue / F.col("lines")).alias("avg_order_value"))
    return joined.select(spec.key, F.col("first_key")[spec.text].alias("description"),
                         (F.col("price_sum") / F.col("lines")).alias("avg_unit_price"),
                         F.col("quantity").cast("long").alias("total_quantity_sold"), revenue.alias("total_revenue"),
                         F.col("_inv").cast("long").alias("num_transactions"))


def backfill(spark: SparkSession, data_dir: str, root: str, spec: DimensionSpec) -> DataFrame:
    """Merge the cleaned (normalised) lines year by year, and return the dimension.

    A batch is named by its year and a digest of its lines. A rerun over the
    same lines merges nothing. When lines have arrived in a merged year, its
    digest differs, and the dimension is merged anew in a generation of its own.
    The loop runs once per year; each merge is itself a distributed job.
    """
    lines = normalized(spark, data_dir)
    digest = F.concat_ws("-", "year", F.count("*"), F.hex(F.sum(F.xxhash64(*lines.columns).bitwiseAND(0xFFFFFFFF))))
    years = {r.batch: r.year for r in lines.groupBy("year").agg(digest.alias("batch")).orderBy("year").collect()}
    folders = [f"{root}/{e}" for e in reversed(list_dir(spark, root)) if e.startswith("generation=")]
    root = next((f for f in folders if set(merged_batches(spark, f, spec)) <= set(years)), f"{root}/generation={new_run_id()}")
    for batch, year in years.items():
        merge_batch(spark, root, lines.where(F.col("year") == year), batch, spec)
    return current_dimension(spark, root, spec)


def customer_dim_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Customers dimension maintained by yearly merges of the cleaned lines."""
    return backfill(spark, data_dir, f"{out_root or output_root(spark, data_dir)}/dimensions", CUSTOMERS)


def product_dim_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Products dimension maintained by yearly merges of the cleaned lines."""
    return backfill(spark, data_dir, f"{out_root or output_root(spark, data_dir)}/dimensions", PRODUCTS)


# Reference SQL (DuckDB over the raw tables): the dimensions over all cleaned (normalised) lines.
CUSTOMER_DIM_UPSERT_SQL = with_ctes(FACT_CTES[:2], f"""SELECT customer_id, {HOME_COUNTRY} AS country,
  min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
  count(DISTINCT invoice_no) AS total_transactions, sum(total_price) AS total_revenue,
  avg(total_price) AS avg_order_value FROM normalized GROUP BY customer_id""")
PRODUCT_DIM_UPSERT_SQL = with_ctes(FACT_CTES[:2], """SELECT stock_code,
  arg_min(description, (invoice_date, invoice_no, description)) AS description, avg(unit_price) AS avg_unit_price,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(total_price) AS total_revenue,
  count(DISTINCT invoice_no) AS num_transactions FROM normalized GROUP BY stock_code""")
