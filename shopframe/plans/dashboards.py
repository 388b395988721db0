"""House-sales dashboard and plant-sales year-to-date jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import cleaning, dashboard, measures
from shopframe.sources.tables import read_table

# --------------------------------------------------------------- house sales

HOUSE_MONTH = """SELECT id, CAST(strptime(substr(date, 1, 8), '%Y%m%d') AS DATE) AS sale_date, price, bedrooms,
  bathrooms, sqft_living, sqft_lot, view, condition, yr_built, zipcode
FROM house_sales WHERE substr(date, 1, 6) = '202107' AND yr_built BETWEEN 1900 AND 2015"""
HOUSE_SLICE = """SELECT * FROM house_month WHERE sqft_living BETWEEN 370 AND 7480
  AND sqft_lot BETWEEN 746 AND 1651359"""
_HOUSE = f"WITH house_month AS ({HOUSE_MONTH}), house_slice AS ({HOUSE_SLICE}) "


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def house_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.house_slice_filter(houses(spark, data_dir))


def house_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.house_month_filter(houses(spark, data_dir))


def house_slice_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return house_slice(spark, data_dir)


HOUSE_SLICE_FILTER_SQL = _HOUSE + "SELECT * FROM house_slice"


def price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.price_bins(house_slice(spark, data_dir))


PRICE_BINS_SQL = _HOUSE + " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, b AS bin, CAST(b * {w} AS DOUBLE) AS lower, CAST((b + 1) * {w} AS DOUBLE) AS upper, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM (SELECT unnest(range(min(bb), max(bb) + 1)) AS b FROM (SELECT CAST(floor({m} / {w}) AS BIGINT) AS bb FROM house_slice)) s
LEFT JOIN (SELECT CAST(floor({m} / {w}) AS BIGINT) AS bb, count(*) AS c FROM house_slice GROUP BY 1) h ON h.bb = s.b"""
    for m, w in dashboard.PRICE_BIN_WIDTHS.items())


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_average(house_month(spark, data_dir))


DAILY_AVERAGE_SQL = _HOUSE + """, per AS (SELECT sale_date, avg(price) AS avg_price, count(*) AS sales
FROM house_month GROUP BY sale_date) SELECT sale_date, avg_price, sales,
  sale_date = (SELECT sale_date FROM per ORDER BY avg_price DESC, sale_date LIMIT 1) AS is_peak FROM per"""

_WEEK = "CAST(floor((dayofyear(sale_date) - 1 + dayofweek(make_date(year(sale_date), 1, 1))) / 7) + 1 AS INTEGER)"


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.calendar_heatmap(house_slice(spark, data_dir))


CALENDAR_HEATMAP_SQL = _HOUSE + f"""SELECT sale_date, {_WEEK} AS week, CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday,
  CAST(day(sale_date) AS INTEGER) AS day, avg(price) AS avg_price, count(*) AS sales FROM house_slice GROUP BY sale_date"""


def category_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_heatmap(house_slice(spark, data_dir))


CATEGORY_HEATMAP_SQL = _HOUSE + """SELECT view, condition,
  CAST(CASE view WHEN 'Excellent' THEN 1 WHEN 'Good' THEN 2 WHEN 'Average' THEN 3 WHEN 'Fair' THEN 4 WHEN 'No View' THEN 5 END AS INTEGER) AS view_order,
  CAST(CASE condition WHEN 'Poor- Worn out' THEN 1 WHEN 'Fair- Badly worn' THEN 2 WHEN 'Average' THEN 3 WHEN 'Good' THEN 4 WHEN 'Very Good' THEN 5 END AS INTEGER) AS condition_order,
  avg(price) AS avg_price, count(*) AS sales FROM house_slice GROUP BY view, condition"""


def area_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.area_average(house_month(spark, data_dir))


AREA_AVERAGE_SQL = _HOUSE + """SELECT lpad(CAST(zipcode AS VARCHAR), 5, '0') AS zip, avg(price) AS avg_price,
  count(*) AS sales FROM house_month GROUP BY 1"""


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice rows in the calendar cell of the peak day of the daily averages."""
    peak = dashboard.daily_average(house_month(spark, data_dir)).where(F.col("is_peak")).select("sale_date")
    picks = dashboard.calendar_cells(peak).select("day", "week", "weekday")
    return dashboard.cross_filter(house_slice(spark, data_dir), picks)


CROSS_FILTER_SQL = _HOUSE + f""", per AS (SELECT sale_date, avg(price) AS avg_price FROM house_month GROUP BY sale_date),
peak AS (SELECT sale_date FROM per ORDER BY avg_price DESC, sale_date LIMIT 1),
cells AS (SELECT day(sale_date) AS d, {_WEEK} AS w, dayofweek(sale_date) AS wd FROM peak)
SELECT h.* FROM house_slice h WHERE EXISTS (SELECT 1 FROM cells c WHERE c.d = day(h.sale_date)
  AND c.w = CAST(floor((dayofyear(h.sale_date) - 1 + dayofweek(make_date(year(h.sale_date), 1, 1))) / 7) + 1 AS INTEGER)
  AND c.wd = dayofweek(h.sale_date))"""


# --------------------------------------------------------------- plant sales

def plant(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_sales")


_PLANT = """WITH m AS (SELECT *, CAST(Date_Time AS DATE) AS d, Sales_USD AS s, CAST(quantity AS BIGINT) AS q,
  Sales_USD - coalesce(COGS, 0) AS gp FROM plant_sales),
lim AS (SELECT CAST(max(Date_Time) AS DATE) AS last, CAST(CAST(max(Date_Time) AS DATE) - INTERVAL 12 MONTH AS DATE) AS last_py
  FROM plant_sales) """


def base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.base_measures(plant(spark, data_dir))


BASE_MEASURES_SQL = _PLANT + """SELECT Product_Type AS product_type, CAST(year(Date_Time) AS INTEGER) AS year,
  sum(s) AS sales, CAST(sum(q) AS BIGINT) AS quantity, sum(gp) AS gross_profit,
  CASE WHEN sum(s) = 0 THEN NULL ELSE sum(gp) / sum(s) END AS gp_pct FROM m GROUP BY 1, 2"""


def ytd_variance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.ytd_variance_by_country(plant(spark, data_dir))


YTD_VARIANCE_BY_COUNTRY_SQL = _PLANT + """, per AS (SELECT country,
  coalesce(sum(CAST(round(s * 10000) AS BIGINT)) FILTER (WHERE d >= DATE '2024-01-01' AND d <= last) / 10000.0, 0) AS ytd,
  coalesce(sum(CAST(round(s * 10000) AS BIGINT)) FILTER (WHERE d >= DATE '2023-01-01' AND d <= last_py) / 10000.0, 0) AS pytd
FROM m, lim WHERE (d >= DATE '2024-01-01' AND d <= last) OR (d >= DATE '2023-01-01' AND d <= last_py) GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY ytd DESC, country ASC NULLS LAST) AS INTEGER) AS rank, country, ytd, pytd,
  ytd - pytd AS variance, CASE WHEN pytd = 0 THEN NULL ELSE 100.0 * (ytd - pytd) / pytd END AS variance_pct,
  CASE WHEN ytd - pytd >= 0 THEN 'Increase' ELSE 'Decrease' END AS direction FROM per QUALIFY rank <= 10"""


def variance_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.variance_waterfall(plant(spark, data_dir))


VARIANCE_WATERFALL_SQL = _PLANT + """, w AS (SELECT *, CAST(month(d) AS INTEGER) AS month,
  (year(d) = 2024 AND d <= last) AS cyf, (year(d) = 2023 AND d <= last_py) AS pyf FROM m, lim
  WHERE (year(d) = 2024 AND d <= last) OR (year(d) = 2023 AND d <= last_py)),
g AS (SELECT month, country, Product_id AS product_id, coalesce(sum(s) FILTER (WHERE cyf), 0) AS cy,
  coalesce(sum(s) FILTER (WHERE pyf), 0) AS py, grouping(month, country, Product_id) AS gid
  FROM w GROUP BY ROLLUP (month, country, Product_id))
SELECT CAST(CASE gid WHEN 0 THEN 3 WHEN 1 THEN 2 ELSE 1 END AS INTEGER) AS level, month, country, product_id, cy, py,
  cy - py AS variance,
  CASE WHEN gid = 3 THEN sum(cy - py) FILTER (WHERE gid = 3) OVER (PARTITION BY gid ORDER BY month ROWS UNBOUNDED PRECEDING) END AS running_variance
FROM g WHERE gid IN (0, 1, 3)"""


def ytd_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.ytd_by_product_type(plant(spark, data_dir))


YTD_BY_PRODUCT_TYPE_SQL = _PLANT + """, per AS (SELECT Product_Type AS product_type, month(d) AS month,
  sum(s) FILTER (WHERE year(d) = 2024 AND d <= last) AS cy, sum(s) FILTER (WHERE year(d) = 2023 AND d <= last_py) AS py
  FROM m, lim GROUP BY 1, 2),
spine AS (SELECT DISTINCT Product_Type AS product_type, CAST(unnest(range(1, month((SELECT last FROM lim)) + 1)) AS INTEGER) AS month FROM plant_sales)
SELECT s.product_type, s.month, coalesce(p.cy, 0) AS cy, coalesce(p.py, 0) AS py,
  sum(coalesce(p.cy, 0)) OVER w AS ytd, sum(coalesce(p.py, 0)) OVER w AS pytd
FROM spine s LEFT JOIN per p ON p.product_type = s.product_type AND p.month = s.month
WINDOW w AS (PARTITION BY s.product_type ORDER BY s.month ROWS UNBOUNDED PRECEDING)"""


def account_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.account_profitability(plant(spark, data_dir))


ACCOUNT_PROFITABILITY_SQL = _PLANT + """SELECT Account_id AS account_id, sum(s) AS ytd_sales, CAST(sum(q) AS BIGINT) AS ytd_quantity,
  sum(gp) AS ytd_gross_profit, CASE WHEN sum(s) = 0 THEN NULL ELSE sum(gp) / sum(s) END AS gp_pct
FROM m, lim WHERE d >= DATE '2024-01-01' AND d <= last GROUP BY 1"""


def ytd_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.monthly_ytd(plant(spark, data_dir))


YTD_MONTHLY_SQL = _PLANT + """, per AS (SELECT date_trunc('month', d) AS ms, sum(s) AS sales, sum(q) AS quantity,
  sum(gp) AS gross_profit, coalesce(sum(s) FILTER (WHERE d <= last_py), 0) AS cs,
  coalesce(sum(q) FILTER (WHERE d <= last_py), 0) AS cq, coalesce(sum(gp) FILTER (WHERE d <= last_py), 0) AS cg
  FROM m, lim GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(ms), max(ms), INTERVAL 1 MONTH)) AS DATE) AS ms FROM per),
full_ AS (SELECT s.ms, coalesce(p.sales, 0) AS sales, coalesce(p.quantity, 0) AS quantity,
  coalesce(p.gross_profit, 0) AS gross_profit, coalesce(p.cs, 0) AS cs, coalesce(p.cq, 0) AS cq, coalesce(p.cg, 0) AS cg
  FROM spine s LEFT JOIN per p ON CAST(p.ms AS DATE) = s.ms),
y AS (SELECT *, sum(sales) OVER w AS ytd_sales, sum(quantity) OVER w AS ytd_quantity, sum(gross_profit) OVER w AS ytd_gross_profit,
  sum(cs) OVER w AS c_sales, sum(cq) OVER w AS c_quantity, sum(cg) OVER w AS c_gross_profit FROM full_
  WINDOW w AS (PARTITION BY year(ms) ORDER BY ms ROWS UNBOUNDED PRECEDING))
SELECT CAST(year(a.ms) AS INTEGER) AS year, CAST(month(a.ms) AS INTEGER) AS month, CAST(a.sales AS DOUBLE) AS sales,
  CAST(a.quantity AS BIGINT) AS quantity, CAST(a.gross_profit AS DOUBLE) AS gross_profit, CAST(a.ytd_sales AS DOUBLE) AS ytd_sales,
  CAST(a.ytd_quantity AS BIGINT) AS ytd_quantity, CAST(a.ytd_gross_profit AS DOUBLE) AS ytd_gross_profit,
  CAST(b.c_sales AS DOUBLE) AS pytd_sales, CAST(b.c_quantity AS BIGINT) AS pytd_quantity, CAST(b.c_gross_profit AS DOUBLE) AS pytd_gross_profit
FROM y a LEFT JOIN y b ON b.ms = CAST(a.ms - INTERVAL 12 MONTH AS DATE)"""
