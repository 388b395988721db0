"""CSV sources and sinks, value counts and the rank helper on small built inputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.functions.ranking import exact_percentiles, global_rank
from shopframe.operators.profiling import value_counts
from shopframe.sources.files import csv_folder_union, csv_scan, csv_sink


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_folder_union_aligns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="shopframe-csv-")
    # Two made-up monthly files with the columns in different orders, one with a quoted comma.
    _write(os.path.join(folder, "orders_01.csv"), 'Order ID,Product\n1,"Cable, USB-C"\n2,Monitor\n')
    _write(os.path.join(folder, "orders_02.csv"), "Product,Order ID\nMonitor,3\nMonitor,3\n")
    rows = sorted(tuple(r) for r in csv_folder_union(spark, folder).select("Order ID", "Product", "source_file").collect())
    assert rows == [("1", "Cable, USB-C", "orders_01.csv"), ("2", "Monitor", "orders_01.csv"),
                    ("3", "Monitor", "orders_02.csv"), ("3", "Monitor", "orders_02.csv")]


def test_csv_scan_latin1_and_sink_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="shopframe-csv-")
    # A made-up one-line export in ISO-8859-1 with accented product text.
    _write(os.path.join(folder, "in.csv"), "code,name\n1,CRÈME BRÛLÉE\n", encoding="iso-8859-1")
    schema = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("name", T.StringType())])
    df = csv_scan(spark, os.path.join(folder, "in.csv"), schema, encoding="ISO-8859-1")
    assert df.collect()[0]["name"] == "CRÈME BRÛLÉE"
    out = os.path.join(folder, "out")
    csv_sink(df.withColumn("m", F.to_date(F.lit("2011-03-15"))), out, month_cols=["m"])
    back = spark.read.option("header", True).csv(out).collect()[0]
    assert back["m"] == "2011-03" and back["name"] == "CRÈME BRÛLÉE"


def test_value_counts(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = {r["v"]: (r["count"], r["share"]) for r in value_counts(df, "v").collect()}
    assert got == {"a": (2, 0.5), "b": (1, 0.25), None: (1, 0.25)}


def test_global_rank_with_a_hot_value(spark):
    # A third of the rows share one value; ranks must still be 1..n in (value, key) order.
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    ranked = global_rank(df, ["v", "k"], "rank", buckets=16).toPandas()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    got = ranked.sort_values("rank")[["k", "v"]].itertuples(index=False, name=None)
    assert list(got) == want and list(ranked.sort_values("rank")["rank"]) == list(range(1, 3001))


def test_exact_percentiles_match_interpolation(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 4, 8, 8, 8, 100]], "x double")
    row = exact_percentiles(df, "x", [0.0, 0.25, 0.5, 0.9, 1.0], buckets=3).first()
    import numpy as np
    want = np.percentile([1, 2, 4, 8, 8, 8, 100], [0, 25, 50, 90, 100])
    assert np.allclose(list(row), want)
