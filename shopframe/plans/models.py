"""Model jobs: the spend regression and the churn classifiers.

Training jobs publish their fitted models and reports under an output root
(by default ``session.output_root``); scoring jobs load the newest published
model and fall back to training one when none exists yet.
"""

from __future__ import annotations

from pyspark.ml.classification import (GBTClassificationModel, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.ranking import materialize
from shopframe.operators import churn, churn_model, regression
from shopframe.plans.churn_jobs import _features
from shopframe.plans.customer_value import _report
from shopframe.session import new_run_id, output_root
from shopframe.sources.sinks import current_version, mark_complete, publish_csv, publish_parquet, version_path
from shopframe.sources.tables import read_table

MODEL_CLASSES = {"Logistic Regression": LogisticRegressionModel, "Random Forest": RandomForestClassificationModel,
                 "Gradient Boosting": GBTClassificationModel}
MODEL_FOLDERS = {"Logistic Regression": "logistic_regression", "Random Forest": "random_forest",
                 "Gradient Boosting": "gradient_boosting"}

# ------------------------------------------------------------ spend regression


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_spend")


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.joint_distribution(_members(spark, data_dir))


_JOINT = """WITH r AS (SELECT CAST(time_on_app AS DOUBLE) AS x, CAST(yearly_amount_spent AS DOUBLE) AS y FROM member_spend
  WHERE time_on_app IS NOT NULL AND yearly_amount_spent IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
  CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh FROM r),
c AS (SELECT CAST(least(greatest(floor((x - xl) / ((xh - xl) / 30)), 0), 29) AS INTEGER) AS x_bin,
  CAST(least(greatest(floor((y - yl) / ((yh - yl) / 30)), 0), 29) AS INTEGER) AS y_bin FROM r, b)
SELECT x_bin, y_bin, count(*) AS count FROM c GROUP BY GROUPING SETS ((x_bin, y_bin), (x_bin), (y_bin))"""
JOINT_DISTRIBUTION_SQL = _JOINT


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.linear_trend(_members(spark, data_dir))


LINEAR_TREND_SQL = """SELECT count(*) AS n, regr_slope(yearly_amount_spent, length_of_membership) AS slope,
  regr_intercept(yearly_amount_spent, length_of_membership) AS intercept,
  CASE WHEN var_samp(length_of_membership) > 0 THEN pow(corr(length_of_membership, yearly_amount_spent), 2) END AS r2
FROM member_spend WHERE length_of_membership IS NOT NULL AND yearly_amount_spent IS NOT NULL"""


def spend_regression_fit(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fit the spend model on 70% of complete rows, publish the model and the
    hold-out predictions, and return the coefficient table."""
    root = out_root or output_root(spark, data_dir)
    run_id = new_run_id()
    model, _, test = regression.fit_spend_model(_members(spark, data_dir))
    model.save(f"{root}/spend_model/run={run_id}")
    publish_parquet(test.select(*regression.SPEND_FEATURES, regression.SPEND_LABEL, "prediction"),
                    root, "spend_holdout_predictions", run_id)
    return spark.createDataFrame(regression.coefficient_table(model), "term string, coefficient double")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, test = regression.fit_spend_model(_members(spark, data_dir))
    return test


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.regression_metrics(_holdout(spark, data_dir))


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.residual_distribution(regression.residuals(_holdout(spark, data_dir)))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.residual_qq(regression.residuals(_holdout(spark, data_dir)))


# ------------------------------------------------------------ churn classifiers


def train_churn_models(spark: SparkSession, features: DataFrame, trees: int = 100, boosting_rounds: int = 100):
    """Fit the three classifiers; returns (prep, train, test, {name: model}, comparison frame)."""
    prep, train, test = churn_model.prepare(features)
    n_train = train.count()
    fitted = {name: est.fit(train) for name, est in churn_model.estimators(n_train, trees, boosting_rounds).items()}
    rows = None
    for name, model in fitted.items():
        m = churn_model.evaluate(model.transform(test)).select(F.lit(name).alias("model"), "accuracy", "roc_auc", "f1")
        rows = m if rows is None else rows.unionByName(m)
    # Three rows: a single-partition ordering is fine.
    comparison = rows.orderBy(F.col("roc_auc").desc(), F.col("model").asc())
    return prep, train, test, fitted, comparison


def _train_and_publish(spark: SparkSession, features: DataFrame, root: str, name: str) -> DataFrame:
    """Train, compare on the hold-out part, and publish models, preparation and report under ``name``."""
    run_id = new_run_id()
    prep, train, test, fitted, comparison = train_churn_models(spark, features)
    # Three rows of metrics: keep them as a fixed frame so publishing does not retrain.
    report = spark.createDataFrame(comparison.collect(), comparison.schema)
    base = version_path(root, name, run_id)
    for kind, model in fitted.items():
        model.save(f"{base}/{MODEL_FOLDERS[kind]}")
    prep.to_frame(spark).write.parquet(f"{base}/preparation")
    report.coalesce(1).write.option("header", True).csv(f"{base}/model_comparison")
    mark_complete(spark, base)
    train.unpersist()
    test.unpersist()
    return report


def churn_model_training(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Train the churn classifiers on all customers and publish them; returns their hold-out quality."""
    features = materialize(_features(spark, data_dir))
    return _train_and_publish(spark, features, out_root or output_root(spark, data_dir), "churn_models")


def churn_model_training_at_cutoff(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Train the churn classifiers on behaviour before a cut-off and what customers did in the 90 days after.

    Recency can't give the label away here, so the hold-out quality is what a
    forecast can expect. Models, preparation and report are published.
    """
    examples = materialize(churn.examples_before_latest(read_table(spark, data_dir, "retail_lines")))
    report = _train_and_publish(spark, examples, out_root or output_root(spark, data_dir), "churn_models_at_cutoff")
    counts = examples.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_churned") == 1).alias("churned"))
    return (report.crossJoin(F.broadcast(counts)).select("model", "customers", "churned", "accuracy", "roc_auc", "f1")
            .orderBy(F.col("roc_auc").desc(), "model"))


def churn_model_cross_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Compare the churn classifiers over five folds, so that the choice does not hang on one split.

    Examples and settings are those of ``churn_model_training_at_cutoff``. The
    results of every fold and the comparison are published.
    """
    root, run_id = out_root or output_root(spark, data_dir), new_run_id()
    examples = materialize(churn.examples_before_latest(read_table(spark, data_dir, "retail_lines")))
    results = churn_model.cross_validate(examples)
    publish_parquet(results, root, "churn_fold_results", run_id)
    counts = examples.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_churned") == 1).alias("churned"))
    report = (churn_model.summarise_folds(results).crossJoin(F.broadcast(counts))
              .select("model", "customers", "churned", "mean_accuracy", "mean_roc_auc", "sd_roc_auc", "mean_f1")
              .orderBy(F.col("mean_roc_auc").desc(), "model"))
    publish_csv(report, root, "churn_fold_comparison", run_id)
    return report


def _load_or_train(spark: SparkSession, data_dir: str, out_root: str | None, name: str | None = None,
                   features: DataFrame | None = None):
    """(model name, model, preparation) of the best published model.

    Trains and publishes when there is none, on ``features`` if the caller has them already.
    """
    root = out_root or output_root(spark, data_dir)
    if current_version(spark, root, "churn_models") is None:
        if features is None:
            churn_model_training(spark, data_dir, out_root)
        else:
            _train_and_publish(spark, features, root, "churn_models")
    version = current_version(spark, root, "churn_models")
    report = spark.read.option("header", True).option("inferSchema", True).csv(f"{version}/model_comparison")
    best = name or report.orderBy(F.col("roc_auc").desc(), F.col("model").asc()).first()["model"]
    model = MODEL_CLASSES[best].load(f"{version}/{MODEL_FOLDERS[best]}")
    return best, model, churn_model.Preparation.from_frame(spark.read.parquet(f"{version}/preparation"))


def feature_importance(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Importances of the random forest's inputs, ranked."""
    _, model, prep = _load_or_train(spark, data_dir, out_root, "Random Forest")
    pairs = churn_model.importances(model, prep)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def churn_reports(spark: SparkSession, data_dir: str, out_root: str | None = None, cleaned: DataFrame | None = None,
                  values: DataFrame | None = None) -> dict[str, DataFrame]:
    """Churn report tables by name, scored with the best published model.

    A caller that has the cleaned lines or the value report already can pass them on.
    """
    features = materialize(_features(spark, data_dir, cleaned))
    _, model, prep = _load_or_train(spark, data_dir, out_root, features=features)
    bands = materialize(churn_model.risk_scores(model, features, prep))
    profiles = churn.risk_profiles(bands, features)
    version = current_version(spark, out_root or output_root(spark, data_dir), "churn_models")
    return {
        "churn_risk_list": bands.orderBy(F.col("churn_probability").desc(), "customer_id"),
        "high_risk_customers": churn.high_risk_customers(profiles),
        "integrated_customer_view": churn.integrated_customer_view(profiles, _report(spark, data_dir) if values is None else values),
        "model_comparison": spark.read.option("header", True).csv(f"{version}/model_comparison"),
    }


def churn_risk_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Score every customer with the chosen model and publish the risk list,
    the high-risk list and the integrated customer view as CSV."""
    root, run_id = out_root or output_root(spark, data_dir), new_run_id()
    reports = churn_reports(spark, data_dir, out_root)
    publish_parquet(reports["churn_risk_list"], root, "churn_risk_scores", run_id)
    for name in ("churn_risk_list", "high_risk_customers", "integrated_customer_view"):
        publish_csv(reports[name], root, name, run_id)
    return reports["churn_risk_list"]
