"""Lifetime value from two models of how customers buy: BG/NBD for purchases, Gamma-Gamma for spend.

BG/NBD: from the first purchase on, a customer buys at random at a constant rate,
and after each repeat purchase leaves for good with some probability. Rates are
gamma-distributed over customers, probabilities beta-distributed. Gamma-Gamma:
invoice values are gamma-distributed around a mean of each customer's own.

A likelihood is a sum over customers, so each step of a fit asks Spark for sums at
several nearby parameter points in one pass over counted histories. The
log-gamma terms depend on the number of purchases alone and are summed over its few distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.ranking import materialize
from shopframe.operators.clv import discount_factor


def maximise(value: Callable[[list[np.ndarray]], list[float]], start: list[float], rounds: int = 25, step: float = 1e-3) -> np.ndarray:
    """Positive parameters with the highest ``value``, by damped Newton steps on their logarithms.

    ``value`` scores many points at once. Slopes and curvature come from differences between nearby points.
    """
    at = np.log(start)
    size = len(at)
    unit = np.eye(size) * step
    damping = 1e-3
    now = value([np.exp(at)])[0]
    for _ in range(rounds):
        pairs = [(i, j) for i in range(size) for j in range(i)]
        near = [at + s * unit[i] for i in range(size) for s in (1, -1)]
        near += [at + s * unit[i] + t * unit[j] for i, j in pairs for s in (1, -1) for t in (1, -1)]
        found = np.array(value([np.exp(p) for p in near]))
        up, down = found[:2 * size:2], found[1:2 * size:2]
        slope, bend = (up - down) / (2 * step), np.diag((up - 2 * now + down) / step**2)
        for (i, j), (a, b, c, d) in zip(pairs, found[2 * size:].reshape(-1, 4)):
            bend[i, j] = bend[j, i] = (a - b - c + d) / (4 * step**2)
        powers, axes = np.linalg.eigh(-bend)
        # Several dampings are tried at once; along flat or upward-bent directions a step stays short.
        dampings = [damping * 10.0**k for k in range(-2, 5)]
        moves = [axes @ ((axes.T @ slope) / (np.abs(powers) + d * max(1.0, np.abs(powers).max()))) for d in dampings]
        moves = [m * min(1.0, 2.0 / max(np.abs(m).max(), 1e-12)) for m in moves]
        scores = value([np.exp(np.clip(at + m, -15, 15)) for m in moves])
        best = int(np.argmax(scores))
        if not scores[best] > now + 1e-9 * abs(now):
            break
        at, now, damping = np.clip(at + moves[best], -15, 15), scores[best], max(1e-9, dampings[best])
    return np.exp(at)


def _sums(rows: DataFrame, terms: list[Column]) -> list[float]:
    return [x or 0.0 for x in rows.agg(*[F.sum(F.col("customers") * t) for t in terms]).first()]


def fit_purchases(inputs: DataFrame) -> np.ndarray:
    """BG/NBD parameters (r, alpha, a, b) from each customer's ``frequency``, ``recency_days`` and ``t_days``."""
    histories = materialize(inputs.groupBy("frequency", "recency_days", "t_days").agg(F.count("*").alias("customers")))
    repeats = [tuple(r) for r in histories.groupBy("frequency").agg(F.sum("customers")).collect()]
    x = F.col("frequency")

    def value(points: list[np.ndarray]) -> list[float]:
        terms = []
        for r, alpha, a, b in points:
            alive = -(x + float(r)) * F.log(F.col("t_days") + float(alpha))
            left = F.log(float(a) / (F.lit(float(b)) + x - 1)) - (x + float(r)) * F.log(F.col("recency_days") + float(alpha))
            high = F.greatest(alive, left)
            terms.append(F.when(x == 0, alive).otherwise(high + F.log(F.exp(alive - high) + F.exp(left - high))))
        return [s + sum(n * (lgamma(r + k) - lgamma(r) + r * math.log(alpha) + lgamma(a + b) - lgamma(b) + lgamma(b + k) - lgamma(a + b + k))
                        for k, n in repeats) for s, (r, alpha, a, b) in zip(_sums(histories, terms), points)]

    return maximise(value, [1.0, 30.0, 1.0, 2.0])


def fit_spend(inputs: DataFrame) -> np.ndarray:
    """Gamma-Gamma parameters (p, q, gamma) from each customer's mean ``monetary_value`` over ``frequency`` + 1 invoices."""
    means = materialize(inputs.where("monetary_value > 0").groupBy("frequency", "monetary_value").agg(F.count("*").alias("customers")))
    invoices = [(k + 1, n) for k, n in means.groupBy("frequency").agg(F.sum("customers")).collect()]
    n, mean = F.col("frequency") + 1, F.col("monetary_value")
    logs = _sums(means, [n * F.log(mean), F.log(mean)])

    def value(points: list[np.ndarray]) -> list[float]:
        spread = _sums(means, [(n * float(p) + float(q)) * F.log(n * mean + float(g)) for p, q, g in points])
        return [p * logs[0] - logs[1] - s + sum(c * (lgamma(p * k + q) - lgamma(p * k) - lgamma(q) + q * math.log(g) + p * k * math.log(k))
                                                for k, c in invoices) for s, (p, q, g) in zip(spread, points)]

    scale = means.agg(F.avg("monetary_value")).first()[0] or 1.0
    return maximise(value, [2.0, 3.0, scale])


def _hypergeometric(a: float, b: float, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Gauss's hypergeometric series for 0 <= z < 1."""
    term, total, k = np.ones_like(z), np.ones_like(z), 0
    while np.any(np.abs(term) > 1e-13 * np.abs(total)):
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total = total + term
        k += 1
    return total


def future_purchases(x: np.ndarray, recency: np.ndarray, age: np.ndarray, parameters: np.ndarray, days: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of being active, and expected purchases in the next ``days``, given a customer's history."""
    r, alpha, a, b = parameters
    gone = np.where(x > 0, a / (b + np.maximum(x, 1) - 1) * np.exp((r + x) * np.log((alpha + age) / (alpha + recency))), 0.0)
    z = days / (alpha + age + days)
    # The series after Euler's transformation, whose terms stay small for customers with a great many purchases.
    left = (1 - z)**(a - 1) * _hypergeometric(a + b - 1 - r, a - 1, a + b + x - 1, z)
    return 1 / (1 + gone), (a + b + x - 1) / (a - 1) * (1 - left) / (1 + gone)


def probabilistic_clv(inputs: DataFrame, months: int = 12, monthly_rate: float = 0.01) -> DataFrame:
    """Chance of being active, purchases and spend per order to expect in the coming months, and lifetime value.

    ``inputs`` has every customer's ``frequency`` (repeat purchases), ``recency_days``, ``t_days`` and
    ``monetary_value``, one-time buyers included. All parameters fit all customers.
    """
    inputs = materialize(inputs)
    if inputs.isEmpty():
        return inputs.sparkSession.createDataFrame([], "customer_id long, p_active double, expected_purchases double, "
                                                       "expected_order_value double, predicted_clv double")
    buying, (p, q, g) = fit_purchases(inputs), map(float, fit_spend(inputs))

    def look_ahead(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            history = [f[c].to_numpy(float) for c in ("frequency", "recency_days", "t_days")]
            active, purchases = future_purchases(*history, buying, 30.0 * months)
            yield f.assign(p_active=active, expected_purchases=purchases)[["customer_id", "frequency", "monetary_value", "p_active", "expected_purchases"]]

    n = F.col("frequency") + 1
    ahead = inputs.mapInPandas(look_ahead, "customer_id long, frequency long, monetary_value double, p_active double, expected_purchases double")
    order = p * (n * F.col("monetary_value") + g) / (n * p + q - 1)
    return (ahead.withColumn("expected_order_value", order).select(
        "customer_id", "p_active", "expected_purchases", "expected_order_value",
        (F.col("expected_purchases") * order * discount_factor(months, monthly_rate)).alias("predicted_clv")))
