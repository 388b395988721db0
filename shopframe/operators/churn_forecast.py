"""A forecast of who will buy nothing in the coming 90 days, as a real probability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.churn import risk_category
from shopframe.operators.churn_model import Preparation, fit_preparation, probability_of_churn, stratified_split, transform

#: Skewed amounts and counts, which enter the model as logarithms.
LOGGED = ("frequency", "monetary", "avg_order_value", "total_quantity", "unique_products", "order_value_std", "min_order_value",
          "max_order_value", "order_value_range", "avg_items_per_order", "avg_days_between_orders")


def _evened(features: DataFrame) -> DataFrame:
    return features.withColumns({c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in LOGGED})


@dataclass
class Forecast:
    """A fitted model with its encoding and scaling, and the line that turns its log odds into calibrated ones."""

    model: LogisticRegressionModel
    preparation: Preparation
    slope: float
    shift: float

    def log_odds(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(transform(_evened(features), self.preparation))
        p = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), probability_of_churn(scored)))
        return scored.withColumn("log_odds", F.log(p / (1 - p)))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-(F.col("log_odds") * self.slope + self.shift)))

    def risk_list(self, features: DataFrame) -> DataFrame:
        """``customer_id``, ``recency_days``, ``monetary``, ``churn_probability`` and ``risk_category`` of each customer."""
        raw = features.select("customer_id", F.col("recency_days").alias("days"), F.col("monetary").alias("revenue"))
        p = self.log_odds(features).select("customer_id", self.probability().alias("churn_probability"))
        return raw.join(p, "customer_id").select("customer_id", F.col("days").cast("int").alias("recency_days"), F.col("revenue").alias("monetary"),
                                                 "churn_probability", risk_category(F.col("churn_probability")).alias("risk_category"))

    def save(self, folder: str) -> None:
        spark = SparkSession.active()
        self.model.save(f"{folder}/model")
        self.preparation.to_frame(spark).write.parquet(f"{folder}/preparation")
        spark.createDataFrame([(self.slope, self.shift)], "slope double, shift double").write.parquet(f"{folder}/calibration")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Forecast:
        line = spark.read.parquet(f"{folder}/calibration").first()
        return Forecast(LogisticRegressionModel.load(f"{folder}/model"),
                        Preparation.from_frame(spark.read.parquet(f"{folder}/preparation")), line.slope, line.shift)


def fit_forecast(examples: DataFrame) -> Forecast:
    """Learn from customers with known outcome (``is_churned``), seven tenths for the model and the rest to calibrate it.

    Classes keep their natural weights, so that scores are probabilities. The calibration
    fits the outcome of the held-out customers to the model's log odds; a
    held-out part with a single outcome, or too small to tell, leaves them as they are.
    """
    split = stratified_split(examples)
    train = split.where(~F.col("is_test"))
    preparation = fit_preparation(_evened(train))
    labelled = transform(_evened(train), preparation).withColumn("label", F.col("is_churned").cast("double"))
    found = Forecast(LogisticRegression(regParam=0.02, maxIter=200, standardization=False).fit(labelled), preparation, 1.0, 0.0)
    held = found.log_odds(split.where("is_test")).select("log_odds", F.col("is_churned").cast("double").alias("label"))
    outcomes = {r.label: r["count"] for r in held.groupBy("label").count().collect()}
    if min(outcomes.get(0.0, 0), outcomes.get(1.0, 0)) >= 20:
        line = LogisticRegression(maxIter=100).fit(VectorAssembler(inputCols=["log_odds"], outputCol="features").transform(held))
        if line.coefficients[0] > 0:
            found.slope, found.shift = float(line.coefficients[0]), float(line.intercept)
    return found
