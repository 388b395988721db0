"""Structured Streaming jobs: retail ingest, monthly revenue and order-file ingest.

Sources are file streams with declared schemas; each job keeps its progress
in a checkpoint folder on shared storage, so a stopped job resumes where it
left off. Appends go to Spark's file sink, whose commit log makes every
micro-batch land exactly once even when a batch is retried. Jobs run with an
``availableNow`` trigger (process what has arrived, then stop), which suits
scheduled runs; pass ``trigger={"processingTime": "1 minute"}`` for a
continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.cleaning import (clean_order_lines, enrich_order_lines, filter_valid_lines,
                                          normalize_lines, retail_rules)
from shopframe.plans._sql import FACT_CTES, ORDER_CTES, with_ctes
from shopframe.session import new_run_id, output_root
from shopframe.sources.sinks import list_dir, path_exists
from shopframe.sources.tables import SCHEMAS


def stream_path(data_dir: str, name: str) -> str:
    """Glob matching exactly ``<name>.parquet`` (a file or a folder of files) in ``data_dir``.

    A glob lets a stream read a single file as well as a landing folder.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, trigger: dict | None):
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    return q


def _wait(queries, trigger: dict | None) -> None:
    if trigger is None or trigger.get("availableNow"):
        for q in queries:
            q.awaitTermination()


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines failing a validity rule, with the first rule they fail."""
    rule = None
    for name, fails in retail_rules():
        rule = F.when(fails, F.lit(name)) if rule is None else rule.when(fails, F.lit(name))
    return raw.withColumn("rule", rule).where(F.col("rule").isNotNull())


def stream_retail_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         source: str | None = None, max_files: int | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Validate and normalise arriving retail lines, append valid ones to the
    fact table and rejected ones (with their rule) to a rejects table.

    Returns the fact table as appended so far.
    """
    base = f"{out_root or output_root(spark, data_dir)}/streams/retail_ingest"
    raw = read_stream(spark, source or stream_path(data_dir, "retail_lines"), "retail_lines", max_files)
    valid = normalize_lines(filter_valid_lines(raw))
    q1 = _run(valid.writeStream.format("parquet").option("path", f"{base}/fact")
              .option("checkpointLocation", f"{base}/_checkpoints/fact"), trigger)
    q2 = _run(rejected_lines(raw).writeStream.format("parquet").option("path", f"{base}/rejected")
              .option("checkpointLocation", f"{base}/_checkpoints/rejected"), trigger)
    _wait([q1, q2], trigger)
    return spark.read.schema(valid.schema).parquet(f"{base}/fact")


def _complete_versions(df: DataFrame, folder: str):
    """foreachBatch sink writing each complete result as version ``batch=<id>``.

    Every attempt writes a folder of its own, which Spark marks complete at the
    end, so a batch stopped half-way can be retried. A batch that has a complete
    attempt is skipped; readers take the newest complete version.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch={batch_id:012d}"
        spark = batch.sparkSession
        if _complete_attempt(spark, target) is None:
            batch.write.parquet(f"{target}/attempt={new_run_id()}")
    return write


def _complete_attempt(spark: SparkSession, target: str) -> str | None:
    attempts = (f"{target}/{e}" for e in list_dir(spark, target) if e.startswith("attempt="))
    return next((a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")), None)


def _latest(spark: SparkSession, folder: str) -> str | None:
    for entry in reversed(list_dir(spark, folder)):
        if entry.startswith("batch=") and (found := _complete_attempt(spark, f"{folder}/{entry}")):
            return found
    return None


def stream_monthly_revenue(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           source: str | None = None, max_files: int | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Monthly revenue, lines, distinct orders and distinct customers kept up to
    date from a stream of retail lines; late lines count in their own month.

    Revenue and lines are one streaming aggregation. Exact distinct counts are
    a streaming de-duplication on (month, key) followed by a count; the
    de-duplication state is spread over the state store's partitions, so it
    scales with the number of distinct keys rather than sitting in one task.
    No watermark is set because a late line, however late, must still count.
    """
    base = f"{out_root or output_root(spark, data_dir)}/streams/monthly_revenue"
    raw = read_stream(spark, source or stream_path(data_dir, "retail_lines"), "retail_lines", max_files)
    lines = normalize_lines(filter_valid_lines(raw))
    parts = {
        "totals": lines.groupBy("year_month").agg(
            F.sum(F.round(F.col("total_price") * 10000).cast("long")).alias("revenue_e4"),
            F.count(F.lit(1)).alias("lines")),
        "orders": lines.dropDuplicates(["year_month", "invoice_no"]).groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("orders")),
        "customers": lines.dropDuplicates(["year_month", "customer_id"]).groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("customers")),
    }
    queries = [_run(df.writeStream.outputMode("complete").foreachBatch(_complete_versions(df, f"{base}/{name}"))
                    .option("checkpointLocation", f"{base}/_checkpoints/{name}"), trigger)
               for name, df in parts.items()]
    _wait(queries, trigger)
    frames = {}
    for name, df in parts.items():
        path = _latest(spark, f"{base}/{name}")
        frames[name] = spark.read.parquet(path) if path else spark.createDataFrame([], df.schema)
    out = frames["totals"].join(frames["orders"], "year_month", "left").join(frames["customers"], "year_month", "left")
    return out.select("year_month", (F.col("revenue_e4") / F.lit(10000.0)).alias("revenue"),
                      F.col("lines").cast("long"), F.col("orders").cast("long"), F.col("customers").cast("long"))


def stream_order_files_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None,
                              source: str | None = None, max_files: int | None = 1,
                              trigger: dict | None = None) -> DataFrame:
    """Clean and enrich order files as they land (one file per micro-batch by
    default) and append their lines to the order table; each file once."""
    base = f"{out_root or output_root(spark, data_dir)}/streams/order_files"
    raw = read_stream(spark, source or stream_path(data_dir, "order_lines"), "order_lines", max_files)
    lines = enrich_order_lines(clean_order_lines(raw))
    q = _run(lines.writeStream.format("parquet").option("path", f"{base}/orders")
             .option("checkpointLocation", f"{base}/_checkpoints/orders"), trigger)
    _wait([q], trigger)
    return spark.read.schema(lines.schema).parquet(f"{base}/orders")


# Reference SQL (DuckDB over the raw tables) for the final state after all input.
STREAM_RETAIL_INGEST_SQL = with_ctes(FACT_CTES[:2], "SELECT * FROM normalized")
STREAM_MONTHLY_REVENUE_SQL = with_ctes(FACT_CTES[:2], """SELECT year_month,
  sum(CAST(round(total_price * 10000) AS BIGINT)) / 10000.0 AS revenue, count(*) AS lines,
  count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers FROM normalized GROUP BY year_month""")
STREAM_ORDER_FILES_INGEST_SQL = with_ctes(ORDER_CTES, "SELECT * FROM enriched")
