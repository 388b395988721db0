"""Property tests of the model jobs: they have no closed-form result to compare."""

from __future__ import annotations

import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.operators import churn_model, regression
from shopframe.plans import models
from tests.conftest import data_dir

FEATURES = regression.SPEND_FEATURES


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def out_root():
    return tempfile.mkdtemp(prefix="shopframe-models-")


def _ols(rows):
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy() for c in FEATURES])
    y = rows[regression.SPEND_LABEL].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return dict(zip(["intercept"] + FEATURES, beta)), y - x @ beta


@pytest.fixture(scope="module")
def full_fit(spark, mid_dir):
    rows = regression.complete_rows(spark.read.parquet(f"{mid_dir}/member_spend.parquet")).toPandas()
    coef, resid = _ols(rows)
    return coef, float(np.std(resid, ddof=1)), len(rows)


def test_spend_fit_is_least_squares_on_training_rows(spark, mid_dir):
    model, train, test = regression.fit_spend_model(spark.read.parquet(f"{mid_dir}/member_spend.parquet"))
    want, _ = _ols(train.select(*FEATURES, regression.SPEND_LABEL).toPandas())
    got = dict(regression.coefficient_table(model))
    for term, value in want.items():
        assert abs(got[term] - value) <= 1e-6 * max(1.0, abs(value)), term
    assert train.count() + test.count() == regression.complete_rows(
        spark.read.parquet(f"{mid_dir}/member_spend.parquet")).count()


def test_spend_coefficients_close_to_full_fit(spark, mid_dir, out_root):
    # Large coefficients must be within 10% of the fit on all complete rows.
    # For small ones a fixed absolute tolerance is below the sampling spread of
    # a 70% split, so they must lie within four standard errors of the
    # split-versus-full difference, se_full * sqrt(0.3 / 0.7).
    coef = dict(models.spend_regression_fit(spark, mid_dir, out_root).collect())
    rows = regression.complete_rows(spark.read.parquet(f"{mid_dir}/member_spend.parquet")).toPandas()
    want, resid = _ols(rows)
    x = np.column_stack([np.ones(len(rows))] + [rows[c].to_numpy() for c in FEATURES])
    s2 = resid @ resid / (len(rows) - x.shape[1])
    se = dict(zip(want, np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))))
    for term, value in want.items():
        if abs(value) >= 1:
            assert abs(coef[term] - value) <= 0.1 * abs(value), term
        else:
            assert abs(coef[term] - value) <= 4 * se[term] * np.sqrt(0.3 / 0.7), term


def test_regression_metrics_bounds(spark, mid_dir, full_fit):
    _, sd, n = full_fit
    row = models.regression_metrics(spark, mid_dir).first()
    assert abs(row["n_test"] - 0.3 * n) <= 0.01 * n + 1
    assert abs(row["rmse"] - sd) <= 0.1 * sd
    assert row["mae"] <= row["rmse"]


def test_residual_histogram_counts(spark, mid_dir):
    hist = models.residual_distribution(spark, mid_dir).toPandas()
    n = models.regression_metrics(spark, mid_dir).first()["n_test"]
    assert list(hist["bin"]) == list(range(20)) or sorted(hist["bin"]) == list(range(20))
    assert hist["count"].sum() == n
    assert (hist["density"].fillna(0) >= 0).all()


def test_normal_quantile_matches_python_statistics(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.075, 0.2, 0.5, 0.6, 0.924, 0.98, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(regression.normal_quantile(F.col("p"))).collect()]
    want = [statistics.NormalDist().inv_cdf(p) for p in ps]
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


def test_residual_qq_is_straight(spark, mid_dir):
    qq = models.residual_qq(spark, mid_dir).toPandas().sort_values("position")
    assert list(qq["position"]) == list(range(1, len(qq) + 1))
    assert qq["sample"].is_monotonic_increasing
    assert np.corrcoef(qq["sample"], qq["theoretical"])[0, 1] > 0.99
    assert qq["slope"].nunique() == 1


def test_churn_models_and_scoring(spark, mid_dir, out_root):
    report = models.churn_model_training(spark, mid_dir, out_root).collect()
    names = [r["model"] for r in report]
    assert sorted(names) == sorted(models.MODEL_FOLDERS)
    aucs = [r["roc_auc"] for r in report]
    assert aucs == sorted(aucs, reverse=True)
    by = {r["model"]: r for r in report}
    assert by["Random Forest"]["roc_auc"] >= 0.99 and by["Gradient Boosting"]["roc_auc"] >= 0.99
    assert by["Logistic Regression"]["roc_auc"] >= 0.95
    for r in report:
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1

    imp = models.feature_importance(spark, mid_dir, out_root).toPandas()
    assert abs(imp["importance"].sum() - 1) < 1e-6 and (imp["importance"] >= 0).all()
    top = list(imp.sort_values("rank")["feature"][:2])
    assert top[0] == "recency_days" or (top[1] == "recency_days" and top[0].startswith("purchased_last_"))

    risk = models.churn_risk_report(spark, mid_dir, out_root).toPandas()
    assert risk["customer_id"].is_unique
    assert ((risk["churn_probability"] >= 0) & (risk["churn_probability"] <= 1)).all()
    agree = ((risk["churn_probability"] > 0.5).astype(int) == risk["actual_churn"]).mean()
    assert agree >= 0.95


def test_logistic_importances_are_absolute_coefficients(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    from shopframe.operators import churn_model
    # Made-up separable rows: the first input decides the label, the second is noise.
    rows = [(Vectors.dense([float(i % 2) * 2 - 1, float(i % 7) / 7]), float(i % 2)) for i in range(200)]
    model = LogisticRegression(maxIter=50).fit(spark.createDataFrame(rows, ["features", "label"]))
    prep = churn_model.Preparation(levels=[], means={}, scales={})
    names = churn_model.NUMERIC_FEATURES[:2]
    pairs = dict(zip(names, [v for _, v in churn_model.importances(model, prep)][:2]))
    assert pairs[names[0]] > pairs[names[1]] >= 0


def test_folds_are_even_and_no_test_customer_is_learned_from(spark):
    columns = ", ".join(f"{c} double" for c in churn_model.NUMERIC_FEATURES)
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 3 == 0), "Other", *map(float, rng.normal(i % 3 == 0, 1.0, len(churn_model.NUMERIC_FEATURES)))) for i in range(203)]
    examples = spark.createDataFrame(rows, f"customer_id long, is_churned int, country_clean string, {columns}")
    dealt = churn_model.stratified_folds(examples)
    sizes = dealt.groupBy("is_churned", "fold").count().toPandas().groupby("is_churned")["count"]
    assert dealt.count() == 203 and (sizes.size() == 5).all() and (sizes.max() - sizes.min() <= 1).all()
    # Each fold's customers get a country of their own, so an encoding learned from the tested fold would show.
    marked = dealt.withColumn("country_clean", F.concat(F.lit("land "), F.col("fold").cast("string")))
    preparation, train, test = churn_model.prepare_parts(marked.withColumn("is_test", F.col("fold") == 2))
    assert preparation.levels == ["land 0", "land 1", "land 3", "land 4"] and train.count() + test.count() == 203
    results = churn_model.cross_validate(examples, trees=5, boosting_rounds=3)
    table = results.toPandas()
    assert len(table) == 15 and table.groupby("model")["customers"].sum().eq(203).all() and table["roc_auc"].between(0.6, 1).all()
    report = churn_model.summarise_folds(results).toPandas()
    assert sorted(report["model"]) == sorted(churn_model.MODEL_NAMES) and report["mean_roc_auc"].is_monotonic_decreasing
    best = table[table["model"] == report["model"][0]]["roc_auc"]
    assert np.isclose(report["mean_roc_auc"][0], best.mean()) and np.isclose(report["sd_roc_auc"][0], best.std())
    assert churn_model.cross_validate(examples.limit(1)).count() == 0
