"""Returns, retention, forecast and order-file jobs against reference SQL, plain loops and each other."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopframe.operators.retention import experiment_groups, experiment_result, survival_curve
from shopframe.operators.returns import match_returns
from shopframe.plans import forecasts, orders
from shopframe.sources.files import csv_folder_union
from shopframe.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir

T0 = dt.datetime(2011, 1, 1)


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["retail_lines"])


def test_returns_equal_a_plain_loop(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        back = rng.random() < 0.45
        rows.append((("C1" if back else "1"), rng.choice(["A", "a", "B", None]), "x", rng.randrange(1, 6) * (-1 if back else 1),
                     T0 + dt.timedelta(days=9 * rng.randrange(12)), rng.choice([1.5, 2.0, 3.25]), rng.choice([1, 1, 2, None]), "UK"))
    rows += rows[:80]
    rng.shuffle(rows)
    expected = defaultdict(lambda: [0, 0, 0, 0.0])
    open_units = Counter()
    for r in sorted((r for r in rows if r[6]), key=lambda r: (r[4], r[3] < 0, -r[5])):
        key, total, units = (r[6], r[1]), expected[r[1]], abs(r[3])
        if r[3] > 0:
            total[0] += units
            open_units[key] += units
        else:
            matched = min(units, open_units[key])
            open_units[key] -= matched
            total[1], total[2], total[3] = total[1] + matched, total[2] + units - matched, total[3] + matched * r[5]
    found = {r.stock_code: r for r in match_returns(_lines(spark, rows)).collect()}
    assert {k: [r.sold_units, r.matched_units, r.unmatched_units] for k, r in found.items()} == {k: v[:3] for k, v in expected.items()}
    assert all(found[k].refunded == pytest.approx(v[3]) and found[k].return_rate == pytest.approx(v[1] / v[0]) for k, v in expected.items())
    assert match_returns(_lines(spark, [])).count() == 0


@pytest.mark.parametrize("job, sql", [(forecasts.returns_reconciliation, forecasts.RETURNS_SQL),
                                      (forecasts.customer_survival, forecasts.CUSTOMER_SURVIVAL_SQL)])
def test_jobs_equal_their_sql(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), sql, duck_small)


def _fact(spark, rows):
    frame = spark.createDataFrame([(c, T0 + dt.timedelta(days=d)) for c, d in rows], "customer_id long, invoice_date timestamp_ntz")
    return frame.select("customer_id", "invoice_date", F.monotonically_increasing_id().cast("string").alias("invoice_no"), F.lit(5.0).alias("total_price"))


def test_survival_curve_by_hand(spark):
    # Durations: 91 lost, 101 lost, 200 open, 150 open, 0 open.
    fact = _fact(spark, [(1, 0), (2, 0), (2, 10), (3, 0), (3, 200), (4, 50), (4, 180), (5, 200)])
    found = [(r.day, r.at_risk, r.lost, r.censored, round(r.survival, 6)) for r in survival_curve(fact).orderBy("day").collect()]
    assert found == [(0, 5, 0, 1, 1.0), (91, 4, 1, 0, 0.75), (101, 3, 1, 0, 0.5), (150, 2, 0, 1, 0.5), (200, 1, 0, 1, 0.5)]


def test_experiment_splits_lapsed_customers_evenly(spark):
    rng = random.Random(4)
    rows = [(c, rng.randrange(0, 150)) for c in range(1, 160)] + [(c, 300) for c in range(1, 60)] + [(999, 209)]
    groups = experiment_groups(_fact(spark, rows)).collect()
    by_segment = defaultdict(list)
    for r in groups:
        by_segment[r.segment].append((hashlib.sha256(f"retention:{r.customer_id}".encode()).hexdigest(), r.treated))
    for members in by_segment.values():
        assert [treated for _, treated in sorted(members)] == [i % 2 == 0 for i in range(len(members))]
    assert {r.customer_id for r in groups if r.returned} == {r.customer_id for r in groups} & set(range(1, 60))
    total = experiment_result(spark.createDataFrame(groups)).where("segment = 'All'").first()
    assert total.treated + total.control == len(groups) and total.ci_low < total.lift < total.ci_high


def test_no_false_alarm_beyond_the_stated_rate(spark):
    # Made-up campaigns without any effect: the 95% interval may miss 0 in about one of twenty.
    rows = spark.range(400_000).select((F.col("id") % 400).cast("string").alias("segment"), (F.rand(1) < 0.5).alias("treated"), (F.rand(2) < 0.3).alias("returned"))
    missed = experiment_result(rows).where("segment != 'All' AND (ci_low > 0 OR ci_high < 0)").count()
    assert missed <= 36


def test_order_files_keep_their_text(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    columns = SCHEMAS["order_lines"].names[:-1]
    (folder / "b 1.csv").write_text(",".join(columns) + '\n1," a ""q"", b\\",2,"x\r\ny",é,\n,,,,,\n' + ",".join(columns) + "\n1,z,,,,\"\"\n1,z,,,,\n", newline="")
    (folder / "a.csv").write_text(",".join(reversed(columns)) + "\nend,,,,two,9\n", newline="")
    found = Counter(map(tuple, orders.union_order_files(spark, str(folder), str(tmp_path / "out")).collect()))
    assert found == Counter({("1", ' a "q", b\\', "2", "x\r\ny", "é", None, "b 1.csv"): 1, (None,) * 6 + ("b 1.csv",): 1, (*columns, "b 1.csv"): 1,
                             ("1", "z", None, None, None, None, "b 1.csv"): 2, ("9", "two", None, None, None, "end", "a.csv"): 1})
    assert csv_folder_union(spark, str(tmp_path / "out")).count() == 6


def test_forecast_and_live_scores_agree_across_restarts(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.01"), "retail_lines")
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=3)
    folder, landing = tmp_path / "data", str(tmp_path / "landing")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/retail_lines.parquet")
    out = str(tmp_path / "out")
    forecast = {r.customer_id: tuple(r) for r in forecasts.churn_forecast(spark, str(folder), out).collect()}
    assert all(0 <= r[3] <= 1 for r in forecast.values())
    files = sorted(f for f in os.listdir(folder / "retail_lines.parquet") if f.endswith(".parquet"))
    os.mkdir(landing)
    for name in files:  # each arrival is taken in by a run of its own
        os.link(folder / "retail_lines.parquet" / name, f"{landing}/{name}")
        live = forecasts.stream_churn_scoring(spark, str(folder), out, source=landing)
    live = {r.customer_id: tuple(r) for r in live.collect()}
    assert live.keys() == forecast.keys()
    for key, row in live.items():
        assert row[:2] == forecast[key][:2] and row[4] == forecast[key][4] and row[2:4] == pytest.approx(forecast[key][2:4])
