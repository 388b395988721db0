"""Churn training examples around a cut-off, on lines built for the test."""

from __future__ import annotations

import datetime as dt

from shopframe.operators.churn import examples_before_latest

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, UnitPrice double, "
         "CustomerID long, Country string")


def test_labels_come_from_the_days_after_the_cutoff(spark):
    latest = dt.datetime(2011, 6, 30, 12)
    cutoff = latest - dt.timedelta(days=90)

    def line(customer, when, price=10.0):
        return ("5000" + str(customer), "10001", "MUG", 1, when, price, customer, "France")

    early = [line(c, cutoff - dt.timedelta(days=c)) for c in (1, 2, 3)]
    # Customer 1 returns at the very cut-off, 2 at the last instant and with an outlier, 3 never; 4 is new.
    rows = [*early, line(1, cutoff), line(2, latest, 9_000.0), line(4, latest)]
    found = {r.customer_id: r for r in examples_before_latest(spark.createDataFrame(rows, LINES)).collect()}
    assert {c: r.is_churned for c, r in found.items()} == {1: 0, 2: 0, 3: 1}
    assert all(r.monetary == 10.0 and r.frequency == 1 for r in found.values())
    assert examples_before_latest(spark.createDataFrame([], LINES)).count() == 0
