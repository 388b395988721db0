"""Churn classifiers on the behavioural features, trained with Spark ML.

Preparation is explicit so it can be saved and replayed on new customers:
one-hot columns for the (at most ``top_countries + 1``) country levels seen in
training, and z-scores with the training part's mean and population standard
deviation (a zero spread divides by 1). The split is stratified by label and
exact: customers are ranked by a seeded hash within their class with the
distributed rank helper, and the first 30% of each class form the test part.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions import safe_div
from shopframe.functions.ranking import global_rank, materialize
from shopframe.operators.churn import NUMERIC_FEATURES, churn_risk_bands

MODEL_NAMES = ["Logistic Regression", "Random Forest", "Gradient Boosting"]
#: Customers that one task handles in a step of a solver.
ROWS_PER_TASK = 50_000


@dataclass
class Preparation:
    """Fitted encoding and scaling: country levels and per-feature mean and spread."""
    levels: list[str]
    means: dict[str, float]
    scales: dict[str, float]

    @property
    def feature_names(self) -> list[str]:
        return NUMERIC_FEATURES + [f"country_clean_{lv}" for lv in self.levels]

    def to_frame(self, spark) -> DataFrame:
        rows = [(i, n, float(self.means[n]), float(self.scales[n]), None) for i, n in enumerate(self.feature_names)]
        rows += [(i, "level", None, None, lv) for i, lv in enumerate(self.levels)]
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double, level string")

    @staticmethod
    def from_frame(df: DataFrame) -> "Preparation":
        # Files come back in any order, and a model reads its inputs by position.
        rows = sorted(df.collect(), key=lambda r: r["position"])
        levels = [r["level"] for r in rows if r["feature"] == "level"]
        means = {r["feature"]: r["mean"] for r in rows if r["feature"] != "level"}
        scales = {r["feature"]: r["scale"] for r in rows if r["feature"] != "level"}
        return Preparation(levels, means, scales)


def stratified_split(features: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add boolean ``is_test``: the first ceil(fraction x n_class) customers of each
    class in seeded-hash order."""
    keyed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = global_rank(keyed, ["is_churned", "_h", "customer_id"], "_rank")
    counts = ranked.agg(F.count_if(F.col("is_churned") == 0).alias("_n0"),
                          F.count_if(F.col("is_churned") == 1).alias("_n1"))
    pos = F.when(F.col("is_churned") == 0, F.col("_rank")).otherwise(F.col("_rank") - F.col("_n0"))
    n_class = F.when(F.col("is_churned") == 0, F.col("_n0")).otherwise(F.col("_n1"))
    return (ranked.crossJoin(F.broadcast(counts))
            .withColumn("is_test", pos <= F.ceil(n_class * F.lit(test_fraction)))
            .drop("_h", "_rank", "_n0", "_n1"))


def fit_preparation(train: DataFrame) -> Preparation:
    """Country levels and scaling statistics from the training part (bounded results)."""
    levels = sorted(r[0] for r in train.select("country_clean").distinct().collect())
    enc = encode(train, levels)
    names = NUMERIC_FEATURES + [f"country_clean_{lv}" for lv in levels]
    stats = enc.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(names)]).first()
    means = {c: float(stats[f"m_{i}"] or 0.0) for i, c in enumerate(names)}
    scales = {c: (float(stats[f"s_{i}"]) if stats[f"s_{i}"] else 1.0) for i, c in enumerate(names)}
    return Preparation(levels, means, scales)


def encode(df: DataFrame, levels: list[str]) -> DataFrame:
    return df.withColumns({f"country_clean_{lv}": (F.col("country_clean") == F.lit(lv)).cast("double")
                           for lv in levels})


def transform(df: DataFrame, prep: Preparation) -> DataFrame:
    """Encoded, standardised ``features`` vector next to the original columns."""
    enc = encode(df, prep.levels)
    scaled = enc.withColumns({f"_z_{i}": (F.col(c).cast("double") - F.lit(prep.means[c])) / F.lit(prep.scales[c])
                              for i, c in enumerate(prep.feature_names)})
    cols = [f"_z_{i}" for i in range(len(prep.feature_names))]
    out = VectorAssembler(inputCols=cols, outputCol="features").transform(scaled)
    return out.drop(*cols)


def with_balanced_weights(train: DataFrame) -> DataFrame:
    """Weight n / (2 n_class) per row, so both classes weigh the same in total."""
    counts = train.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_churned") == 1).alias("_n1"))
    w = F.when(F.col("is_churned") == 1, F.col("_n") / (2.0 * F.col("_n1"))) \
        .otherwise(F.col("_n") / (2.0 * (F.col("_n") - F.col("_n1"))))
    return train.crossJoin(F.broadcast(counts)).withColumn("weight", w).drop("_n", "_n1")


def estimators(n_train: int, trees: int = 100, boosting_rounds: int = 100, seed: int = 42) -> dict:
    label = "label"
    return {
        "Logistic Regression": LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight",
                                                  maxIter=1000, regParam=1.0 / max(n_train, 1),
                                                  elasticNetParam=0.0, standardization=False),
        "Random Forest": RandomForestClassifier(featuresCol="features", labelCol=label, weightCol="weight",
                                                numTrees=trees, maxDepth=10, seed=seed),
        "Gradient Boosting": GBTClassifier(featuresCol="features", labelCol=label, maxIter=boosting_rounds,
                                           stepSize=0.1, maxDepth=5, seed=seed),
    }


def prepare(features: DataFrame, test_fraction: float = 0.3, seed: int = 42):
    """Split, fit the preparation on train, and return (prep, train, test) ready for Spark ML.

    Solvers run hundreds of short steps, so the customers lie in few partitions: one for
    each core, or more where a partition would hold over ``ROWS_PER_TASK``.
    """
    split = materialize(stratified_split(features, test_fraction, seed))
    cores = features.sparkSession.sparkContext.defaultParallelism
    return prepare_parts(split.coalesce(max(cores, 1 + split.count() // ROWS_PER_TASK)))


def prepare_parts(split: DataFrame):
    """``prepare`` for customers already marked by ``is_test``; the preparation learns from the others alone."""
    train_raw = split.where(~F.col("is_test"))
    prep = fit_preparation(train_raw)
    data = transform(split, prep).withColumn("label", F.col("is_churned").cast("double"))
    train = with_balanced_weights(data.where(~F.col("is_test"))).persist()
    test = data.where(F.col("is_test")).persist()
    return prep, train, test


def probability_of_churn(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def evaluate(scored: DataFrame) -> DataFrame:
    """accuracy, ROC AUC (exact, trapezoids over distinct scores) and F1 of the
    churned class for one model's scored test part (one row)."""
    from shopframe.operators.evaluation import roc_curve
    s = scored.select(F.col("is_churned").alias("actual"), F.col("prediction").cast("int").alias("predicted"),
                      probability_of_churn(scored).alias("score"))
    a, p = F.col("actual"), F.col("predicted")
    counts = s.agg(F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("correct"),
                   F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
                   F.count_if((a == 1) & (p == 0)).alias("fn"))
    auc = roc_curve(s).select("auc").limit(1)
    return counts.crossJoin(auc).select(
        safe_div("correct", "n").alias("accuracy"), F.col("auc").alias("roc_auc"),
        F.coalesce(safe_div(F.col("tp") * 2.0, F.col("tp") * 2 + F.col("fp") + F.col("fn")), F.lit(0.0)).alias("f1"))


def stratified_folds(features: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (from 0): customers dealt out in seeded-hash order, so that each label is spread evenly."""
    keyed = features.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = global_rank(keyed, ["is_churned", "_h", "customer_id"], "_rank")
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_h", "_rank")


def cross_validate(examples: DataFrame, folds: int = 5, trees: int = 100, boosting_rounds: int = 100) -> DataFrame:
    """Quality of the three classifiers on each fold, after training on the other folds.

    Encoding, scaling and class weights are learned from the training folds too.
    Returns ``model``, ``fold``, ``customers``, ``accuracy``, ``roc_auc`` and ``f1``; ``roc_auc`` is null
    where a fold has only one label. The folds are trained side by side, since each step of a
    solver is a short job. Fewer than two customers give no rows.
    """
    spark = examples.sparkSession
    dealt = materialize(stratified_folds(examples, folds))
    sizes = {r["fold"]: r["count"] for r in dealt.groupBy("fold").count().collect()}

    def test_on(fold: int) -> list[tuple]:
        n_train = sum(sizes.values()) - sizes[fold]
        # Few customers in many partitions would make the solvers' steps wait for tasks, not for work.
        _, train, test = prepare_parts(dealt.withColumn("is_test", F.col("fold") == fold).coalesce(1 + n_train // ROWS_PER_TASK))
        found = []
        for name, estimator in estimators(n_train, trees, boosting_rounds).items():
            quality = evaluate(estimator.fit(train).transform(test)).first()
            found.append((name, fold, sizes[fold], quality["accuracy"], quality["roc_auc"], quality["f1"]))
        train.unpersist()
        test.unpersist()
        return found

    with ThreadPoolExecutor(folds) as pool:
        found = pool.map(inheritable_thread_target(spark)(test_on), sorted(sizes) if len(sizes) > 1 else [])
        rows = [row for of_fold in found for row in of_fold]
    return spark.createDataFrame(rows, "model string, fold int, customers long, accuracy double, roc_auc double, f1 double")


def summarise_folds(results: DataFrame) -> DataFrame:
    """Mean quality of each model over its folds, and the spread of its ROC AUC; the best model comes first."""
    means = results.groupBy("model").agg(F.avg("accuracy").alias("mean_accuracy"), F.avg("roc_auc").alias("mean_roc_auc"),
                                         F.stddev_samp("roc_auc").alias("sd_roc_auc"), F.avg("f1").alias("mean_f1"))
    return means.orderBy(F.col("mean_roc_auc").desc(), "model")


def risk_scores(model, features: DataFrame, prep: Preparation) -> DataFrame:
    """Churn probability, actual label and risk band for every customer."""
    scored = model.transform(transform(features, prep))
    probs = scored.select("customer_id", probability_of_churn(scored).alias("score"),
                          F.col("is_churned").alias("actual"))
    return churn_risk_bands(probs)


def importances(model, prep: Preparation) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted model: a tree ensemble's importances
    (they sum to 1), or a logistic model's absolute coefficients on the
    standardised features. A vector of model size, not data."""
    if hasattr(model, "featureImportances"):
        vals = model.featureImportances.toArray()
    else:
        vals = [abs(v) for v in model.coefficients.toArray()]
    return [(n, float(v)) for n, v in zip(prep.feature_names, vals)]
