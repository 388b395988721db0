"""The purchase and spend models on simulated customers whose true parameters are known."""

from __future__ import annotations

import numpy as np
import pytest

from shopframe.operators.buying_model import fit_purchases, fit_spend, future_purchases, probabilistic_clv

INPUTS = "customer_id long, frequency long, recency_days int, t_days int, monetary_value double"


def _simulated(n, r=1.2, alpha=60.0, a=1.5, b=4.0, ahead=360, seed=5):
    """Histories by the model's own story, and each customer's purchases in the days after."""
    rng = np.random.default_rng(seed)
    rows, later = [], []
    for rate, leave, age in zip(rng.gamma(r, 1 / alpha, n), rng.beta(a, b, n), rng.integers(100, 700, n)):
        at, times = 0.0, []
        while (at := at + rng.exponential(1 / rate)) <= age + ahead:
            times.append(at)
            if rng.random() < leave:
                break
        past = [t for t in times if t <= age]
        rows.append((len(past), int(past[-1]) if past else 0, int(age)))
        later.append(len(times) - len(past))
    return rows, np.array(later)


@pytest.fixture(scope="module")
def histories():
    return _simulated(12_000)


def test_purchase_parameters_and_forecasts_match_the_simulation(spark, histories):
    rows, later = histories
    frame = spark.createDataFrame([(i, *row, 1.0) for i, row in enumerate(rows)], INPUTS)
    fitted = fit_purchases(frame)
    assert fitted[0] == pytest.approx(1.2, rel=0.15) and fitted[1] == pytest.approx(60, rel=0.15)
    assert fitted[2] / (fitted[2] + fitted[3]) == pytest.approx(1.5 / 5.5, rel=0.15)
    history = np.array(rows, float).T
    active, expected = future_purchases(*history, fitted, 360.0)
    assert np.all((active > 0) & (active <= 1))
    assert expected.sum() == pytest.approx(later.sum(), rel=0.06)
    for group in (history[0] == 0, (history[0] > 0) & (history[0] < 4), history[0] >= 4):
        assert expected[group].mean() == pytest.approx(later[group].mean(), rel=0.12)


def test_expected_purchases_equal_a_plain_integral():
    # With one history, average over the posterior of rate and leaving probability on a fine grid.
    r, alpha, a, b = parameters = np.array([0.9, 20.0, 0.7, 2.2])
    x, recency, age, days = 3, 150.0, 200.0, 90.0
    rate, leave = np.meshgrid(np.linspace(1e-5, 0.4, 3000), (np.arange(2000) + 0.5) / 2000)
    prior = rate**(r - 1) * np.exp(-alpha * rate) * leave**(a - 1) * (1 - leave)**(b - 1)
    alive = prior * rate**x * (1 - leave)**x * np.exp(-rate * age)
    gone = prior * rate**x * leave * (1 - leave)**(x - 1) * np.exp(-rate * recency)
    bought = (1 - np.exp(-rate * leave * days)) / leave
    active, expected = future_purchases(*np.array([[x], [recency], [age]]), parameters, days)
    assert active[0] == pytest.approx(alive.sum() / (alive + gone).sum(), rel=0.01)
    assert expected[0] == pytest.approx((alive * bought).sum() / (alive + gone).sum(), rel=0.01)
    assert np.isfinite(future_purchases(*np.array([[5000.0], [399.0], [400.0]]), parameters, 360.0)).all()


def test_spend_parameters_match_the_simulation(spark):
    rng = np.random.default_rng(2)
    p, q, gamma = 4.0, 3.5, 50.0
    counts = rng.geometric(0.3, 12_000)
    means = [rng.gamma(p, 1 / rate, n).mean() for n, rate in zip(counts, rng.gamma(q, 1 / gamma, 12_000))]
    frame = spark.createDataFrame([(i, int(n) - 1, 0, 100, float(m)) for i, (n, m) in enumerate(zip(counts, means))], INPUTS)
    assert fit_spend(frame) == pytest.approx([p, q, gamma], rel=0.15)


def test_lifetime_value_of_few_or_no_customers(spark):
    few = spark.createDataFrame([(1, 0, 0, 30, 20.0), (2, 2, 40, 50, 35.0), (3, 1, 10, 300, 10.0), (4, 0, 0, 0, 5.0)], INPUTS)
    found = probabilistic_clv(few).collect()
    assert len(found) == 4 and all(np.isfinite(r.predicted_clv) and r.predicted_clv >= 0 for r in found)
    assert probabilistic_clv(few.limit(0)).count() == 0
