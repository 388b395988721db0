"""Small hand-built inputs for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopframe.functions import whole_days
from shopframe.functions.ranking import exact_percentiles
from shopframe.operators import churn, cleaning, measures, rfm, timeseries, webshop

FACT_SCHEMA = ("invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
               "unit_price double, customer_id bigint, country string, total_price double")


def fact_rows(spark, rows):
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    return df.withColumns({"year": F.year("invoice_date"), "month": F.month("invoice_date"),
                           "year_month": F.date_format("invoice_date", "yyyy-MM")})


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_whole_days_are_elapsed_24_hour_periods(spark):
    df = spark.createDataFrame([(ts("2010-01-01 23:00:00"), ts("2010-01-02 01:00:00")),
                                (ts("2010-01-01 01:00:00"), ts("2010-01-03 00:59:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, 1]


def test_rank_scores_are_not_ntile(spark):
    rows = [(i, 10, 1, float(m)) for i, m in enumerate([5, 10, 20, 40, 80, 160, 320])]
    df = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")
    got = [r["m_score"] for r in rfm.rfm_scores(df).orderBy("monetary").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_repeated_recency_edges_do_not_fail(spark):
    rows = [(i, r, 1, float(i)) for i, r in enumerate([1] * 8 + [2, 3])]
    df = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")
    scores = [r["r_score"] for r in rfm.rfm_scores(df).collect()]
    assert all(1 <= s <= 5 for s in scores)


def test_segment_rules_over_all_score_triples(spark):
    rows = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(rows, "r_score int, f_score int, m_score int")
    counts = Counter(r["segment"] for r in rfm.rfm_segments(df).collect())
    assert counts == {"Champions": 8, "Loyal Customers": 22, "Potential Loyalists": 20, "Recent Customers": 10,
                      "Promising": 8, "Need Attention": 32, "About to Sleep": 20, "Hibernating": 2, "Lost": 3}
    one = rfm.rfm_segments(spark.createDataFrame([(1, 5, 5)], "r_score int, f_score int, m_score int")).first()
    assert one["segment"] == "About to Sleep"


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "x double")
    assert tuple(exact_percentiles(df, "x", [0.25, 0.5, 0.75]).first()) == (1.75, 3.0, 5.0)


def test_outlier_bounds_keep_the_bounds_themselves(spark):
    # Line values 1..4 then one far value: q1=2, q3=4, iqr=2, bounds [-4, 10].
    rows = [("1", "A", "X", q, ts("2010-01-04 10:00:00"), 1.0, 1, "UK") for q in (1, 2, 3, 4, 10, 11)]
    raw = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                      "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long, Country string")
    b = cleaning.outlier_bounds(cleaning.normalize_lines(raw)).first()
    assert (b["q1"], b["q3"], b["lower_bound"], b["upper_bound"]) == (2.25, 8.5, -16.5, 27.25)
    kept = cleaning.clean_transactions(raw).count()
    assert kept == 6


def test_text_is_stripped_of_unicode_space_only_at_the_ends(spark):
    rows = [("1", "A", "  RED  MUG\t\n", 1, ts("2010-01-04 10:00:00"), 1.0, 1, " Germany　")]
    raw = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                      "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long, Country string")
    row = cleaning.normalize_lines(raw).first()
    assert (row["description"], row["country"], row["day_of_week"]) == ("RED  MUG", "Germany", "Monday")


def test_validity_rules_in_order(spark):
    rows = [("1", "A", "X", 1, ts("2010-01-04 10:00:00"), 1.0, None, "UK"),     # missing customer
            ("C2", "A", "X", -1, ts("2010-01-04 10:00:00"), 1.0, 5, "UK"),     # cancelled (also negative)
            ("3", "A", "X", 0, ts("2010-01-04 10:00:00"), 1.0, 5, "UK"),       # zero quantity
            ("A4", "A", "X", 1, ts("2010-01-04 10:00:00"), -2.0, 5, "UK"),     # bad-debt adjustment
            ("5", "A", None, 1, ts("2010-01-04 10:00:00"), 1.0, 5, "UK"),      # missing description
            ("c6", "A", "X", 1, ts("2010-01-04 10:00:00"), 1.0, 5, "UK")]      # lower-case c is not a cancellation
    raw = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                      "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long, Country string")
    assert [r["InvoiceNo"] for r in cleaning.filter_valid_lines(raw).collect()] == ["c6"]
    audit = {r["rule"]: r["rows_removed"] for r in cleaning.cleaning_audit(raw).collect()}
    assert audit == {"missing_customer": 1, "cancelled": 1, "non_positive_quantity": 1, "non_positive_price": 1,
                     "missing_description": 1, "outlier": 0}


def test_cohort_index_is_days_over_30(spark):
    rows = [("1", "A", "X", 1, ts(d), 1.0, c, "UK", 1.0) for c, d in
            [(1, "2010-02-10 10:00:00"), (1, "2010-03-10 10:00:00"),
             (2, "2010-01-10 10:00:00"), (2, "2010-02-10 10:00:00"), (2, "2010-03-10 10:00:00"),
             (2, "2010-04-10 10:00:00")]]
    got = {(str(r["cohort_month"]), r["period_index"]): r["customers"]
           for r in timeseries.cohort_retention(fact_rows(spark, rows)).collect()}
    # Feb->Mar is 28 days (index 0); Jan->Feb and Jan->Mar are 31 and 59 days (both 1); Jan->Apr is 90 (3).
    assert got == {("2010-02-01", 0): 1, ("2010-01-01", 0): 1, ("2010-01-01", 1): 1, ("2010-01-01", 3): 1}
    matrix = {str(r["cohort_month"]): tuple(r)[1:] for r in
              timeseries.cohort_matrix(timeseries.cohort_retention(fact_rows(spark, rows)), 3).collect()}
    assert matrix == {"2010-01-01": (1, 1, None, 1), "2010-02-01": (1, None, None, None)}


def test_pairs_count_multiplicities(spark):
    lines = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "B"), ("2", "A"), ("3", "A"), ("3", "A")],
                                  "order_id string, product string")
    got = {(r["product_a"], r["product_b"]): r["count"] for r in webshop.product_pairs(lines).collect()}
    assert got == {("A", "B"): 2, ("A", "A"): 1}
    baskets = {r["order_id"]: list(r["products"]) for r in webshop.order_baskets(lines).collect()}
    assert baskets == {"1": ["A", "B"], "2": ["A", "B"], "3": ["A", "A"]}


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(i, p, 0) for i, p in enumerate([0.0, 0.3, 0.6, 0.8, 1.0])],
                               "customer_id long, score double, actual int")
    got = [r["risk_category"] for r in churn.churn_risk_bands(df).orderBy("customer_id").collect()]
    assert got == ["Low Risk", "Low Risk", "Medium Risk", "High Risk", "Critical Risk"]


@pytest.mark.parametrize("address,label", [("1 Main St, Dallas, TX 75001", "Dallas (TX)"),
                                           ("9 Oak St, Portland, ME 04101", "Portland (ME)"),
                                           ("9 Oak St, Portland, OR 97035", "Portland (OR)")])
def test_city_label(spark, address, label):
    df = spark.createDataFrame([(address,)], "purchase_address string")
    assert df.select(cleaning.city_label("purchase_address")).first()[0] == label


def test_churn_threshold_is_strict(spark):
    rows = [("1", "A", "X", 1, ts("2011-01-01 12:00:00"), 1.0, 1, "UK", 1.0),
            ("2", "A", "X", 1, ts("2010-10-03 12:00:00"), 1.0, 2, "UK", 1.0),   # 90 days before
            ("3", "A", "X", 1, ts("2010-10-02 12:00:00"), 1.0, 3, "UK", 1.0)]   # 91 days before
    got = {r["customer_id"]: r["is_churned"] for r in churn.churn_labels(fact_rows(spark, rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_prior_year_window_shifts_leap_day(spark):
    # Last sale on 29 February 2024: the prior-year window ends on 28 February 2023.
    rows = [(1, ts("2024-02-29 10:00:00"), "P1", "Indoor", "A1", "DE", 1, 10.0, 5.0),
            (2, ts("2023-02-28 10:00:00"), "P1", "Indoor", "A1", "DE", 1, 7.0, None),
            (3, ts("2023-03-01 10:00:00"), "P1", "Indoor", "A1", "DE", 1, 100.0, 1.0),
            (4, ts("2023-01-15 10:00:00"), "P1", "Indoor", "A1", "FR", 2, 3.0, 1.0)]
    sales = spark.createDataFrame(rows, "Sale_id long, Date_Time timestamp_ntz, Product_id string, Product_Type string, "
                                        "Account_id string, country string, quantity int, Sales_USD double, COGS double")
    got = {r["country"]: (r["ytd"], r["pytd"]) for r in measures.ytd_variance_by_country(sales, 2024).collect()}
    assert got == {"DE": (10.0, 7.0), "FR": (0.0, 3.0)}


def test_features_at_cutoff_take_the_label_from_after(spark):
    rows = [("1", "A", "X", 2, ts("2010-03-01 10:00:00"), 1.0, 1, "UK", 2.0),   # returns after the cut-off
            ("2", "A", "X", 1, ts("2010-06-15 10:00:00"), 1.0, 1, "UK", 1.0),
            ("3", "A", "X", 1, ts("2010-05-01 10:00:00"), 1.0, 2, "UK", 1.0),   # never returns
            ("4", "A", "X", 1, ts("2010-07-01 10:00:00"), 1.0, 3, "UK", 1.0)]   # only after: not a customer yet
    feats = churn.churn_features_at_cutoff(fact_rows(spark, rows), dt.datetime(2010, 6, 1), 90)
    got = {r["customer_id"]: (r["recency_days"], r["frequency"], r["is_churned"]) for r in feats.collect()}
    # 1 March 10:00 to 1 June 00:00 is 91 whole days; 1 May 10:00 to 1 June is 30.
    assert got == {1: (91, 1, 0), 2: (30, 1, 1)}
