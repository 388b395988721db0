"""Spend regression: distributions, a one-variable trend, an OLS fit with a
hold-out split, error metrics and residual diagnostics.

The model is Spark ML's ``LinearRegression`` (normal-equation solver, no
regularisation): the Gram matrix is summed on executors and only the
p x p system is solved on the driver. The train / hold-out split ranks rows by
a seeded hash of their content, so it has an exact size and is reproducible
under recomputation.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import safe_div
from shopframe.functions.histogram import equal_width_histogram
from shopframe.functions.ranking import global_rank, materialize

SPEND_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
SPEND_LABEL = "yearly_amount_spent"


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    w = (hi - lo) / F.lit(bins)
    return F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")


def joint_distribution(df: DataFrame, x: str = "time_on_app", y: str = SPEND_LABEL, bins: int = 30) -> DataFrame:
    """2-D bin counts of (x, y) plus both marginals (the other bin null)."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))

    def widened(c: str):
        lo0, hi0 = F.min(c), F.max(c)
        return (F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0), F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0))

    xl, xh = widened("_x")
    yl, yh = widened("_y")
    rng = rows.agg(xl.alias("_xl"), xh.alias("_xh"), yl.alias("_yl"), yh.alias("_yh"))
    binned = rows.crossJoin(F.broadcast(rng)).select(
        _bin(F.col("_x"), F.col("_xl"), F.col("_xh"), bins).alias("x_bin"),
        _bin(F.col("_y"), F.col("_yl"), F.col("_yh"), bins).alias("y_bin"))
    cube = binned.cube("x_bin", "y_bin").agg(F.count(F.lit(1)).cast("long").alias("count"),
                                             F.grouping_id().alias("_gid"))
    return cube.where(F.col("_gid") != 3).select("x_bin", "y_bin", "count")


def linear_trend(df: DataFrame, x: str = "length_of_membership", y: str = SPEND_LABEL) -> DataFrame:
    """n, slope, intercept and r2 of the least-squares line y = a + b x."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    agg = rows.agg(F.count(F.lit(1)).cast("long").alias("n"), F.covar_samp(xx, yy).alias("_cov"),
                   F.var_samp(xx).alias("_vx"), F.var_samp(yy).alias("_vy"), F.avg(xx).alias("_mx"),
                   F.avg(yy).alias("_my"))
    ok = F.col("_vx") > 0
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    r = safe_div(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.select("n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      F.when(ok, r * r).alias("r2"))


def complete_rows(df: DataFrame, features: list[str] = SPEND_FEATURES, label: str = SPEND_LABEL) -> DataFrame:
    cond = F.lit(True)
    for c in features + [label]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_holdout_flag(rows: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add boolean ``_test`` marking exactly round(fraction x n) hold-out rows.

    Rows are ordered by a seeded hash of their content with the distributed
    rank helper, so the split is reproducible, uniform and of exact size.
    Identical rows hash alike; which copy lands where does not change results.
    """
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]))
    ranked = global_rank(keyed, ["_h"], "_pos")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.crossJoin(F.broadcast(n))
            .withColumn("_test", F.col("_pos") <= F.round(F.col("_n") * F.lit(test_fraction)))
            .drop("_h", "_pos", "_n"))


def fit_spend_model(df: DataFrame, features: list[str] = SPEND_FEATURES, label: str = SPEND_LABEL,
                    test_fraction: float = 0.3, seed: int = 42) -> tuple[LinearRegressionModel, DataFrame, DataFrame]:
    """OLS with intercept on the training part; returns (model, train, test).

    ``test`` carries ``prediction`` next to the label.
    """
    rows = complete_rows(df, features, label)
    flagged = with_holdout_flag(rows, test_fraction, seed)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    data = assembler.transform(flagged)
    train = data.where(~F.col("_test"))
    test = data.where(F.col("_test"))
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(train)
    return model, train, model.transform(test)


def coefficient_table(model: LinearRegressionModel, features: list[str] = SPEND_FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) pairs; the model holds p + 1 numbers, not data."""
    return [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]


def residuals(test: DataFrame, label: str = SPEND_LABEL) -> DataFrame:
    return test.select((F.col(label) - F.col("prediction")).alias("residual"))


def regression_metrics(test: DataFrame, label: str = SPEND_LABEL) -> DataFrame:
    """n_test, MAE, MSE and RMSE of the predictions."""
    e = F.col(label) - F.col("prediction")
    agg = test.agg(F.count(F.lit(1)).cast("long").alias("n_test"), F.avg(F.abs(e)).alias("mae"),
                   F.avg(e * e).alias("mse"))
    return agg.withColumn("rmse", F.sqrt("mse"))


def residual_distribution(res: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of residuals plus a Gaussian kernel density estimate
    at each bin centre (Scott's bandwidth n^(-1/5) x sample std).

    The density sums each residual's kernel over the bins' centres: the frame
    of centres has ``bins`` rows and is broadcast.
    """
    hist = equal_width_histogram(res, "residual", bins)
    stats = res.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("residual").alias("_sd"))
    h = F.pow(F.col("_n").cast("double"), F.lit(-0.2)) * F.col("_sd")
    centres = hist.select("bin", ((F.col("lower") + F.col("upper")) / 2).alias("_c")).crossJoin(F.broadcast(stats))
    z = (F.col("_c") - F.col("residual")) / F.col("_h")
    dens = (res.crossJoin(F.broadcast(centres.withColumn("_h", h)))
            .groupBy("bin").agg((F.sum(F.exp(-0.5 * z * z)) /
                                 (F.first("_n") * F.first("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))
    return hist.join(dens, "bin", "left").select("bin", "lower", "upper", "count", "density")


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the standard normal
# quantile function, as published: numerator and denominator polynomials for
# the central region (a, b), the intermediate tail (c, d) and the far tail (e, f).
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def tail_depth(p: Column) -> Column:
    """How far ``p`` lies in a tail, as ``normal_quantile`` needs it."""
    return F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))


def normal_quantile(p: Column, depth: Column | None = None) -> Column:
    """Standard normal quantile of probability ``p`` in (0, 1), as a native expression.

    The polynomials repeat ``p`` and ``tail_depth(p)`` often. Where ``p`` is an
    expression, put both in columns of their own, to keep the generated code small.
    """
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_c) / _poly(_B, r_c)
    r = tail_depth(p) if depth is None else depth
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)


def residual_qq(res: DataFrame) -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben's positions, with the
    least-squares line of sample on theoretical. Positions come from a
    distributed global rank."""
    keyed = res.select(F.col("residual").alias("sample"), F.monotonically_increasing_id().alias("_id"))
    ranked = global_rank(keyed, ["sample", "_id"], "position")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    i, nn = F.col("position").cast("double"), F.col("_n").cast("double")
    m_n = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    m = (F.when(F.col("position") == F.col("_n"), m_n)
         .when(F.col("position") == 1, F.lit(1.0) - m_n)
         .otherwise((i - F.lit(0.3175)) / (nn + F.lit(0.365))))
    placed = (ranked.crossJoin(F.broadcast(n)).select("position", "sample", m.alias("_p"))
              .withColumn("_depth", tail_depth(F.col("_p"))))
    pts = materialize(placed.select("position", normal_quantile(F.col("_p"), F.col("_depth")).alias("theoretical"), "sample"))
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("slope"),
                   F.regr_intercept("sample", "theoretical").alias("intercept"))
    return pts.crossJoin(F.broadcast(line)).select(F.col("position").cast("long"), "theoretical", "sample", "slope",
                                                   "intercept")
