"""Music store, hospital and country-indicator analyses.

These analyses are named in the domain without formulas; the definitions
here are the library's own and are stated in each docstring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import money_sum, pct, safe_div, strip_text

# ------------------------------------------------------------------ music store


def store_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, units, revenue per unit, customers and revenue per customer."""
    agg = orders.agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                     F.sum("quantity").cast("long").alias("units"),
                     F.count_distinct("customer_id").cast("long").alias("customers"))
    return agg.select("revenue", "units", safe_div("revenue", "units").alias("avg_price_per_unit"), "customers",
                      safe_div("revenue", "customers").alias("revenue_per_customer"))


def revenue_ranking(orders: DataFrame, dim: str = "city", direction: str = "top", n: int = 10) -> DataFrame:
    """Rank cities (trimmed, lower-cased), genres or countries by revenue.

    ``direction='top'`` ranks strongest first, ``'bottom'`` weakest first; ties
    by value ascending with null last.
    """
    if dim == "city":
        value = F.lower(strip_text("city"))
    else:
        value = F.col(dim if dim in ("genre", "country") else "city")
    per = orders.groupBy(value.alias("value")).agg(money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"))
    rev = F.col("revenue").desc() if direction != "bottom" else F.col("revenue").asc()
    order = [rev, F.col("value").asc_nulls_last()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value", "revenue")


# --------------------------------------------------------------------- hospital

AGE_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64)]


def gender_group(c: str = "gender") -> F.Column:
    g = F.lower(F.trim(F.col(c)))
    return (F.when(F.col(c).isNull(), F.lit("Unknown")).when(g.isin("male", "m"), F.lit("Male"))
            .when(g.isin("female", "f"), F.lit("Female")).otherwise(F.lit("Other")))


def age_group(c: str = "age") -> F.Column:
    expr = F.when(F.col(c).isNull(), F.lit("Unknown"))
    for label, lo, hi in AGE_BANDS:
        expr = expr.when(F.col(c).between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit("65+"))


def wait_time_efficiency(visits: DataFrame, target_min: int = 30) -> DataFrame:
    """Per department plus an overall row (department null): visits, mean wait,
    mean and total surgery time, wait / surgery ratio and visits within target."""
    w = F.col("wait_time_min")
    agg = visits.rollup("department").agg(
        F.count(F.lit(1)).cast("long").alias("visits"), F.avg(w).alias("avg_wait"),
        F.avg("surgery_duration_min").alias("avg_surgery"),
        F.sum("surgery_duration_min").cast("long").alias("total_surgery"),
        F.count_if(w.isNotNull() & (w <= target_min)).cast("long").alias("within_target"),
        F.count(w).alias("_waited"))
    return agg.select("department", "visits", "avg_wait", "avg_surgery", "total_surgery",
                      F.when(F.col("avg_surgery") != 0, F.col("avg_wait") / F.col("avg_surgery"))
                      .alias("wait_surgery_ratio"),
                      "within_target", pct("within_target", "_waited").alias("within_target_pct"))


def satisfaction_breakdown(visits: DataFrame) -> DataFrame:
    """Mean score and wait by department, gender group and age group, flagging
    the best and worst group of each breakdown (ties to the smallest name)."""
    base = visits.select(F.col("department").alias("department"), gender_group().alias("gender"),
                         age_group().alias("age"), "satisfaction_score", "wait_time_min")
    s = F.col("satisfaction_score")
    parts = []
    for name in ("department", "gender", "age"):
        parts.append(base.groupBy(F.col(name).alias("grp")).agg(
            F.count(s).cast("long").alias("surveyed"), F.avg(s).alias("avg_score"),
            F.avg(F.when(s.isNotNull(), F.col("wait_time_min"))).alias("avg_wait"))
            .withColumn("breakdown", F.lit(name)))
    groups = reduce(DataFrame.unionByName, parts)
    scored = F.col("surveyed") > 0
    key_best = F.when(scored, -F.col("avg_score"))
    key_worst = F.when(scored, F.col("avg_score"))
    # A handful of groups per breakdown: the windows below are tiny.
    wb = Window.partitionBy("breakdown").orderBy(key_best.asc_nulls_last(), F.col("grp").asc())
    ww = Window.partitionBy("breakdown").orderBy(key_worst.asc_nulls_last(), F.col("grp").asc())
    return groups.select("breakdown", "grp", "surveyed", "avg_score", "avg_wait",
                         ((F.row_number().over(wb) == 1) & scored).alias("is_best"),
                         ((F.row_number().over(ww) == 1) & scored).alias("is_worst"))


def wait_satisfaction_corr(visits: DataFrame) -> DataFrame:
    """Pearson correlation of wait and score per department and overall."""
    both = visits.where(F.col("wait_time_min").isNotNull() & F.col("satisfaction_score").isNotNull())
    x, y = F.col("wait_time_min").cast("double"), F.col("satisfaction_score")
    agg = both.rollup("department").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select("department", "n", F.when(ok, F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("corr"))


# ------------------------------------------------------------ country indicators

EMISSION_SOURCES = ["coal", "oil", "gas", "cement", "flaring", "other"]


def per_capita_leaders(indicators: DataFrame, year: int = 2020, min_population: int = 5_000_000,
                       top_n: int = 20) -> DataFrame:
    """Top countries by emissions per person in ``year`` among populous countries
    (aggregate rows without an iso code are left out)."""
    rows = indicators.where((F.col("year") == year) & F.col("iso_code").isNotNull()
                            & (F.col("population") > min_population) & F.col("co2_per_capita_t").isNotNull())
    order = [F.col("co2_per_capita_t").desc(), F.col("country").asc()]
    top = rows.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "iso_code",
                      "co2_per_capita_t", "co2_kt", "population", "gdp_usd")


def indicator_trend(indicators: DataFrame, countries: DataFrame, first_year: int = 2000, last_year: int = 2020,
                    base_year: int = 2000) -> DataFrame:
    """Per-capita series of ``countries`` (a small, bounded set joined by
    broadcast) with the change since the base year."""
    rows = (indicators.where(F.col("year").between(first_year, last_year))
            .join(F.broadcast(countries.select("country").distinct()), "country", "left_semi"))
    base = rows.where(F.col("year") == base_year).select("country", F.col("co2_per_capita_t").alias("_base"))
    return rows.join(base, "country", "left").select(
        "country", "year", F.col("co2_per_capita_t").alias("value"),
        (F.col("co2_per_capita_t") - F.col("_base")).alias("change_since_base"))


def share_by_source(emissions: DataFrame, year: int = 2020) -> DataFrame:
    """Total, share and rank of each emission source in ``year``."""
    row = emissions.where(F.col("year") == year).agg(
        *[F.coalesce(F.sum(s), F.lit(0.0)).alias(s) for s in EMISSION_SOURCES])
    long = row.unpivot([], EMISSION_SOURCES, "source", "total")
    # Six rows: a single-partition window is fine.
    return long.select("source", "total", safe_div("total", F.sum("total").over(Window.partitionBy())).alias("share"),
                       F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("source").asc()))
                       .cast("int").alias("rank"))
