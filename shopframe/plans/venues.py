"""Music store, hospital visit and country indicator jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import venues
from shopframe.plans._sql import strip_sql
from shopframe.sources.tables import read_table


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.store_kpis(read_table(spark, data_dir, "music_orders"))


STORE_KPIS_SQL = """SELECT sum(unit_price * quantity) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  sum(unit_price * quantity) / sum(quantity) AS avg_price_per_unit, count(DISTINCT customer_id) AS customers,
  sum(unit_price * quantity) / count(DISTINCT customer_id) AS revenue_per_customer FROM music_orders"""


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.revenue_ranking(read_table(spark, data_dir, "music_orders"), "city", "top", 10)


REVENUE_RANKING_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
  value, revenue FROM (SELECT lower({strip_sql('city')}) AS value, (sum(CAST(round(unit_price * quantity * 10000) AS BIGINT)) / 10000.0) AS revenue
  FROM music_orders GROUP BY 1) QUALIFY rank <= 10"""


def wait_time_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.wait_time_efficiency(read_table(spark, data_dir, "hospital_visits"))


WAIT_TIME_EFFICIENCY_SQL = """SELECT department, count(*) AS visits, avg(wait_time_min) AS avg_wait,
  avg(surgery_duration_min) AS avg_surgery, CAST(sum(surgery_duration_min) AS BIGINT) AS total_surgery,
  CASE WHEN avg(surgery_duration_min) = 0 THEN NULL ELSE avg(wait_time_min) / avg(surgery_duration_min) END AS wait_surgery_ratio,
  CAST(count_if(wait_time_min <= 30) AS BIGINT) AS within_target,
  CASE WHEN count(wait_time_min) = 0 THEN NULL ELSE 100.0 * count_if(wait_time_min <= 30) / count(wait_time_min) END AS within_target_pct
FROM hospital_visits GROUP BY ROLLUP (department)"""


def satisfaction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.satisfaction_breakdown(read_table(spark, data_dir, "hospital_visits"))


SATISFACTION_BREAKDOWN_SQL = """WITH b AS (SELECT department,
  CASE WHEN gender IS NULL THEN 'Unknown' WHEN lower(trim(gender)) IN ('male', 'm') THEN 'Male'
       WHEN lower(trim(gender)) IN ('female', 'f') THEN 'Female' ELSE 'Other' END AS gender,
  CASE WHEN age IS NULL THEN 'Unknown' WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
       WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64' ELSE '65+' END AS age,
  satisfaction_score AS s, wait_time_min AS w FROM hospital_visits),
g AS (SELECT 'department' AS breakdown, department AS grp, count(s) AS surveyed, avg(s) AS avg_score, avg(w) FILTER (WHERE s IS NOT NULL) AS avg_wait FROM b GROUP BY 2
  UNION ALL SELECT 'gender', gender, count(s), avg(s), avg(w) FILTER (WHERE s IS NOT NULL) FROM b GROUP BY 2
  UNION ALL SELECT 'age', age, count(s), avg(s), avg(w) FILTER (WHERE s IS NOT NULL) FROM b GROUP BY 2)
SELECT breakdown, grp, surveyed, avg_score, avg_wait,
  surveyed > 0 AND row_number() OVER (PARTITION BY breakdown ORDER BY CASE WHEN surveyed > 0 THEN -avg_score END ASC NULLS LAST, grp) = 1 AS is_best,
  surveyed > 0 AND row_number() OVER (PARTITION BY breakdown ORDER BY CASE WHEN surveyed > 0 THEN avg_score END ASC NULLS LAST, grp) = 1 AS is_worst
FROM g"""


def wait_satisfaction_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.wait_satisfaction_corr(read_table(spark, data_dir, "hospital_visits"))


WAIT_SATISFACTION_CORR_SQL = """SELECT department, count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(wait_time_min) > 0 AND stddev_samp(satisfaction_score) > 0
       THEN covar_samp(wait_time_min, satisfaction_score) / (stddev_samp(wait_time_min) * stddev_samp(satisfaction_score)) END AS corr
FROM hospital_visits WHERE wait_time_min IS NOT NULL AND satisfaction_score IS NOT NULL GROUP BY ROLLUP (department)"""


def per_capita_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.per_capita_leaders(read_table(spark, data_dir, "country_indicators"))


_LEADERS = """SELECT CAST(row_number() OVER (ORDER BY co2_per_capita_t DESC, country) AS INTEGER) AS rank, country, iso_code,
  co2_per_capita_t, co2_kt, population, gdp_usd FROM country_indicators
WHERE year = 2020 AND iso_code IS NOT NULL AND population > 5000000 AND co2_per_capita_t IS NOT NULL QUALIFY rank <= 20"""
PER_CAPITA_LEADERS_SQL = _LEADERS


def indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = read_table(spark, data_dir, "country_indicators")
    return venues.indicator_trend(ind, venues.per_capita_leaders(ind))


INDICATOR_TREND_SQL = f"""WITH leaders AS ({_LEADERS}),
rows_ AS (SELECT * FROM country_indicators WHERE year BETWEEN 2000 AND 2020 AND country IN (SELECT country FROM leaders))
SELECT r.country, r.year, r.co2_per_capita_t AS value, r.co2_per_capita_t - b.co2_per_capita_t AS change_since_base
FROM rows_ r LEFT JOIN (SELECT country, co2_per_capita_t FROM rows_ WHERE year = 2000) b USING (country)"""


def share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return venues.share_by_source(read_table(spark, data_dir, "fuel_emissions"))


SHARE_BY_SOURCE_SQL = "WITH t AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS source, coalesce(sum({s}), 0.0) AS total FROM fuel_emissions WHERE year = 2020"
    for s in venues.EMISSION_SOURCES) + """) SELECT source, total,
  CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total / sum(total) OVER () END AS share,
  CAST(row_number() OVER (ORDER BY total DESC, source) AS INTEGER) AS rank FROM t"""
