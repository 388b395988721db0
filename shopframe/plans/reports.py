"""Report jobs: compute a family of result tables once and publish them.

Each job returns its headline table and writes the others beside it under
the output root, one versioned folder per table (see ``sources.sinks``).
Intermediate customer-level frames that several outputs share are written
once and read back, so the upstream plan is not recomputed per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import clv, customers, dashboard, measures, rfm
from shopframe.functions.ranking import materialize
from shopframe.operators.cleaning import clean_order_lines, enrich_order_lines
from shopframe.plans.dashboards import house_month, house_slice, plant
from shopframe.plans.models import churn_reports
from shopframe.plans.orders import raw_orders
from shopframe.plans.retail import fact
from shopframe.session import new_run_id, output_root
from shopframe.sources import files
from shopframe.sources.sinks import publish_csv, publish_parquet, version_path


def _root(spark: SparkSession, data_dir: str, out_root: str | None) -> str:
    return out_root or output_root(spark, data_dir)


def rfm_segment_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Score and segment every customer, publish the per-customer table and the
    segment summary (CSV with header); returns the summary."""
    root, run_id = _root(spark, data_dir, out_root), new_run_id()
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(fact(spark, data_dir))))
    seg_path = publish_parquet(segments, root, "customer_segments", run_id)
    summary = rfm.segment_summary(spark.read.parquet(seg_path))
    path = publish_csv(summary.coalesce(1), root, "segment_summary", run_id)
    return spark.read.schema(summary.schema).option("header", True).csv(path)


def clv_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Join RFM segments with value tiers of repeat buyers; publish the joined
    table, the high-value list and the at-risk high-value list as CSV."""
    root, run_id = _root(spark, data_dir, out_root), new_run_id()
    base = materialize(customers.customer_base(fact(spark, data_dir)))
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_from_base(base)))
    tiers = clv.clv_tiers(clv.predicted_clv(clv.clv_inputs_from_base(base)))
    path = publish_parquet(clv.clv_report(segments, tiers), root, "customer_value", run_id)
    report = spark.read.parquet(path)
    publish_csv(report, root, "customer_value_csv", run_id)
    publish_csv(clv.high_value_customers(report), root, "high_value_customers", run_id)
    publish_csv(clv.at_risk_high_value(report), root, "at_risk_high_value_customers", run_id)
    return report


def order_files_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean, type and enrich the monthly order files and publish the order lines."""
    root, run_id = _root(spark, data_dir, out_root), new_run_id()
    lines = enrich_order_lines(clean_order_lines(raw_orders(spark, data_dir)))
    return spark.read.parquet(publish_parquet(lines, root, "order_lines_clean", run_id))


def house_dashboard_extract(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish one table per dashboard sheet; returns the filtered sales."""
    root, run_id = _root(spark, data_dir, out_root), new_run_id()
    slice_path = publish_parquet(house_slice(spark, data_dir), root, "house_slice", run_id)
    sliced = spark.read.parquet(slice_path)
    month = house_month(spark, data_dir)
    publish_parquet(dashboard.price_bins(sliced), root, "sheet_price_bins", run_id)
    publish_parquet(dashboard.daily_average(month), root, "sheet_daily_average", run_id)
    publish_parquet(dashboard.calendar_heatmap(sliced), root, "sheet_calendar", run_id)
    publish_parquet(dashboard.category_heatmap(sliced), root, "sheet_heatmap", run_id)
    publish_parquet(dashboard.area_average(month), root, "sheet_map", run_id)
    return sliced


def calendar_dimension(sales: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale, with year, month and
    whether the day lies on or before the prior-year cut-off."""
    bounds = sales.agg(F.to_date(F.min("Date_Time")).alias("_a"), F.to_date(F.max("Date_Time")).alias("_b"))
    days = bounds.select(F.explode(F.sequence("_a", "_b")).alias("date"), F.add_months("_b", -12).alias("_cut"))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       (F.col("date") <= F.col("_cut")).alias("in_past"))


def ytd_dashboard_extract(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          year: int = 2024, metric: str = "sales") -> DataFrame:
    """Publish the calendar and the dashboard's visual tables; returns the
    monthly year-to-date and prior-year-to-date table."""
    root, run_id = _root(spark, data_dir, out_root), new_run_id()
    sales = plant(spark, data_dir)
    publish_parquet(calendar_dimension(sales), root, "dim_date", run_id)
    publish_parquet(measures.ytd_variance_by_country(sales, year, metric), root, "visual_country", run_id)
    publish_parquet(measures.ytd_by_product_type(sales, year, metric), root, "visual_product_type", run_id)
    publish_parquet(measures.variance_waterfall(sales, year, metric), root, "visual_waterfall", run_id)
    publish_parquet(measures.account_profitability(sales, year), root, "visual_account", run_id)
    path = publish_parquet(measures.monthly_ytd(sales), root, "monthly_ytd", run_id)
    return spark.read.parquet(path)


def report_export(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the customer report tables of one run as header CSV folders under
    one export folder; returns (report, path, rows) per written table.

    The lines are cleaned once, and tables that several reports need are kept.
    """
    root, run_id = _root(spark, data_dir, out_root), new_run_id()
    export = f"{root}/exports/run={run_id}"
    f = fact(spark, data_dir)
    summary = materialize(customers.customer_summary(f))
    base = materialize(customers.customer_base(f))
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_from_base(base)))
    seg_path = publish_parquet(segments, export, "_customer_segments", "base")
    segments = spark.read.parquet(seg_path)
    tiers = clv.clv_tiers(clv.predicted_clv(clv.clv_inputs_from_base(base)))
    value = materialize(clv.clv_report(segments, tiers))
    reports = {
        "customer_summary": summary,
        "simple_segments": customers.simple_segments(summary),
        "segment_summary": rfm.segment_summary(segments),
        "customer_value": value,
        "high_value_customers": clv.high_value_customers(value),
        "at_risk_high_value_customers": clv.at_risk_high_value(value),
        **churn_reports(spark, data_dir, out_root, f, value),
    }
    rows = []
    for name, df in reports.items():
        path = f"{export}/{name}"
        df.write.mode("errorifexists").option("header", True).csv(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = None
    for name, path in rows:
        c = spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).cast("long").alias("rows")) \
            .select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "report")


def transactions_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Save the cleaned fact as header CSV for the next job and return what that job reads.

    Quotes are doubled and white space kept, so text with commas, quotes,
    backslashes or line breaks comes back unchanged. A rerun replaces the files.
    """
    root, cleaned = _root(spark, data_dir, out_root), fact(spark, data_dir)
    text = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    path = version_path(root, "transactions_csv", new_run_id())
    cleaned.write.options(**text, maxRecordsPerFile=files.LINES_PER_FILE).csv(path)
    return spark.read.schema(cleaned.schema).options(**text, multiLine=True).csv(path)
