"""Jobs that look ahead or check a look ahead: churn forecast, survival, migration, experiment, lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.ranking import materialize
from shopframe.operators import buying_model, churn, retention
from shopframe.operators.churn_forecast import Forecast, fit_forecast
from shopframe.operators.cleaning import FACT_COLUMNS, filter_valid_lines, normalize_lines, remove_outliers, value_bounds
from shopframe.operators.clv import clv_inputs
from shopframe.operators.returns import match_returns
from shopframe.plans._sql import FACT_CTES, RFM_CTES, VALID_LINES, with_ctes, whole_days_sql
from shopframe.plans.retail import fact, raw_lines
from shopframe.session import new_run_id, output_root
from shopframe.sources.sinks import current_version, mark_complete, publish_csv, publish_parquet, version_path
from shopframe.streaming.jobs import read_stream, stream_path


def returns_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate, refunds and unexplained cancellations per product."""
    return match_returns(raw_lines(spark, data_dir))


RETURNS_SQL = f"""WITH events AS (
  SELECT CustomerID AS c, StockCode AS s, InvoiceDate AS t, 0 AS back, NULL AS price, Quantity AS q FROM ({VALID_LINES})
  UNION ALL SELECT CustomerID, StockCode, InvoiceDate, 1, UnitPrice, Quantity FROM retail_lines
  WHERE CustomerID IS NOT NULL AND starts_with(InvoiceNo, 'C') AND Quantity < 0),
placed AS (SELECT *, row_number() OVER w AS place, sum(q) OVER (w ROWS UNBOUNDED PRECEDING) AS balance FROM events
  WINDOW w AS (PARTITION BY c, s ORDER BY t, back, price DESC)),
floors AS (SELECT *, least(0, min(balance) OVER (PARTITION BY c, s ORDER BY place)) AS low FROM placed),
closed AS (SELECT *, coalesce(lag(low) OVER (PARTITION BY c, s ORDER BY place), 0) - low AS missing FROM floors)
SELECT s AS stock_code, CAST(coalesce(sum(q) FILTER (back = 0), 0) AS BIGINT) AS sold_units,
  CAST(coalesce(sum(-q - missing) FILTER (back = 1), 0) AS BIGINT) AS matched_units,
  CAST(coalesce(sum(missing) FILTER (back = 1), 0) AS BIGINT) AS unmatched_units,
  CAST(coalesce(sum((-q - missing) * price) FILTER (back = 1), 0) AS DOUBLE) AS refunded,
  CASE WHEN sold_units > 0 THEN matched_units / sold_units END AS return_rate FROM closed GROUP BY s"""


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still buying by days since their first purchase."""
    return retention.survival_curve(materialize(fact(spark, data_dir)))


CUSTOMER_SURVIVAL_SQL = with_ctes(FACT_CTES + [
    ("spans", """SELECT min(invoice_date) AS a, max(invoice_date) AS b, (SELECT max(invoice_date) FROM fact) AS z FROM fact GROUP BY customer_id"""),
    ("cases", f"""SELECT {whole_days_sql('b', 'z')} > 90 AS gone,
  CASE WHEN {whole_days_sql('b', 'z')} > 90 THEN {whole_days_sql('a', 'b')} + 91 ELSE {whole_days_sql('a', 'z')} END AS day FROM spans"""),
    ("days", "SELECT CAST(day AS INTEGER) AS day, count(*) FILTER (gone) AS lost, count(*) FILTER (NOT gone) AS censored FROM cases GROUP BY 1"),
    ("risks", "SELECT day, CAST(sum(lost + censored) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk, lost, censored FROM days"),
    ("curve", """SELECT *, product(1 - lost / at_risk) OVER (ORDER BY day) AS survival,
  sum(CASE WHEN at_risk > lost THEN lost / (at_risk * (at_risk - lost)) END) OVER (ORDER BY day) AS spread FROM risks""")],
    "SELECT day, at_risk, lost, censored, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM curve")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers moved between segments over the last year."""
    return retention.segment_migration(materialize(fact(spark, data_dir)))


def retention_experiment(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Split lapsed customers into campaign and control, publish the groups, and measure who came back."""
    groups = retention.experiment_groups(materialize(fact(spark, data_dir)))
    path = publish_parquet(groups, out_root or output_root(spark, data_dir), "retention_groups", new_run_id())
    return retention.experiment_result(spark.read.parquet(path))


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value predicted a year ago against the revenue since."""
    return retention.clv_backtest(materialize(fact(spark, data_dir)))


def probabilistic_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is still active, how often they will buy in the next 12 months, and what they are worth."""
    return buying_model.probabilistic_clv(clv_inputs(materialize(fact(spark, data_dir)), least_invoices=1))


def churn_forecast(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Forecast who will buy nothing in the next 90 days, learned from the latest 90, and publish the list.

    The model is saved with its encoding, scaling, calibration and the outlier bounds of
    today's lines, so that arriving lines can be cleaned and scored alike.
    """
    raw, root, run_id = raw_lines(spark, data_dir), out_root or output_root(spark, data_dir), new_run_id()
    forecast = fit_forecast(materialize(churn.examples_before_latest(raw)))
    lines = normalize_lines(filter_valid_lines(raw))
    bounds = materialize(value_bounds(lines))
    folder = version_path(root, "churn_forecast_model", run_id)
    forecast.save(folder)
    bounds.write.parquet(f"{folder}/bounds")
    mark_complete(spark, folder)
    features = churn.churn_features(remove_outliers(lines, bounds).select(*FACT_COLUMNS))
    path = publish_parquet(forecast.risk_list(materialize(features)), root, "churn_forecast", run_id)
    found = spark.read.parquet(path).orderBy(F.desc("churn_probability"), "customer_id")
    publish_csv(found, root, "churn_forecast_list", run_id)
    return found


def stream_churn_scoring(spark: SparkSession, data_dir: str, out_root: str | None = None, source: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Take in arriving retail lines and score every customer anew with the saved forecast model.

    Valid lines are appended to a table by Spark's file sink, each once whatever stops
    and restarts; the model's outlier bounds apply when they are scored, so a newer model
    finds all of them. A run takes in what has arrived;
    then all customers are scored, since time moves on for those without new lines too.
    Late lines count as if they had come in time. Trains and publishes a model if there is none.
    """
    root = out_root or output_root(spark, data_dir)
    if current_version(spark, root, "churn_forecast_model") is None:
        churn_forecast(spark, data_dir, out_root)
    folder = current_version(spark, root, "churn_forecast_model")
    base = f"{root}/streams/churn_scoring"
    raw = read_stream(spark, source or stream_path(data_dir, "retail_lines"), "retail_lines", max_files)
    lines = normalize_lines(filter_valid_lines(raw))
    (lines.writeStream.format("parquet").option("path", f"{base}/lines").option("checkpointLocation", f"{base}/_checkpoints/lines")
     .trigger(availableNow=True).start().awaitTermination())
    kept = remove_outliers(spark.read.schema(lines.schema).parquet(f"{base}/lines"), spark.read.parquet(f"{folder}/bounds"))
    features = materialize(churn.churn_features(kept.select(*FACT_COLUMNS)))
    path = publish_parquet(Forecast.load(spark, folder).risk_list(features), root, "churn_scores_live", new_run_id())
    return spark.read.parquet(path)
