"""Reference SQL building blocks (DuckDB dialect) shared by the job modules.

Each job module states, next to a job, a SQL text that computes the same
result over the raw tables registered as views under their own names. The
test suite runs that SQL in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from shopframe.functions import WHITESPACE_CODEPOINTS

_WS_SQL = " || ".join(f"chr({cp})" for cp in WHITESPACE_CODEPOINTS)


def strip_sql(expr: str) -> str:
    """Trim the Unicode white-space set from both ends (see shopframe.functions)."""
    return f"trim({expr}, {_WS_SQL})"


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """Assemble ``WITH a AS (...), b AS (...) final``."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {body}\n{final}"


VALID_LINES = """SELECT * FROM retail_lines
WHERE CustomerID IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
  AND Quantity > 0 AND UnitPrice > 0 AND Description IS NOT NULL"""

NORMALIZED_LINES = f"""SELECT InvoiceNo AS invoice_no, StockCode AS stock_code,
  {strip_sql('Description')} AS description, Quantity AS quantity, InvoiceDate AS invoice_date,
  UnitPrice AS unit_price, CustomerID AS customer_id, {strip_sql('Country')} AS country,
  Quantity * UnitPrice AS total_price, CAST(year(InvoiceDate) AS INTEGER) AS year,
  CAST(month(InvoiceDate) AS INTEGER) AS month, strftime(InvoiceDate, '%Y-%m') AS year_month,
  dayname(InvoiceDate) AS day_of_week
FROM valid_lines"""

LINE_BOUNDS = """SELECT q1, q3, q3 - q1 AS iqr, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
FROM (SELECT quantile_cont(total_price, 0.25) AS q1, quantile_cont(total_price, 0.75) AS q3 FROM normalized)"""

CLEAN_FACT = """SELECT n.* FROM normalized n, bounds b
WHERE n.total_price BETWEEN b.lower_bound AND b.upper_bound"""

# CTE chain producing `fact` (the cleaned transactions) from raw retail lines.
FACT_CTES = [("valid_lines", VALID_LINES), ("normalized", NORMALIZED_LINES), ("bounds", LINE_BOUNDS),
             ("fact", CLEAN_FACT)]

HOME_COUNTRY = "arg_min(country, (invoice_date, invoice_no, country))"


def whole_days_sql(start: str, end: str) -> str:
    return f"CAST(date_sub('day', {start}, {end}) AS INTEGER)"


RFM_METRICS = f"""SELECT customer_id, {whole_days_sql('max(invoice_date)', '(SELECT max(invoice_date) FROM fact) + INTERVAL 1 DAY')} AS recency,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency, CAST(sum(total_price) AS DOUBLE) AS monetary
FROM fact GROUP BY customer_id"""

RFM_SCORES = """SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
  r_score + f_score + m_score AS total_score
FROM (
  SELECT customer_id, recency, frequency, monetary,
    CAST(5 - ((recency > e[1])::INT + (recency > e[2])::INT + (recency > e[3])::INT + (recency > e[4])::INT) AS INTEGER) AS r_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((fr - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((mr - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS fr,
      row_number() OVER (ORDER BY monetary, customer_id) AS mr,
      count(*) OVER () AS n,
      (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) FROM rfm) AS e
    FROM rfm))"""

RFM_SEGMENTS = """SELECT *, CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN f_score >= 4 AND r_score >= 3 THEN 'Loyal Customers'
  WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
  WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Customers'
  WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 2 THEN 'Promising'
  WHEN r_score BETWEEN 2 AND 3 THEN 'Need Attention'
  WHEN r_score <= 2 AND f_score >= 2 THEN 'About to Sleep'
  WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
  WHEN r_score <= 1 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose Them'
  WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
  ELSE 'Lost' END AS segment
FROM scores"""

RFM_CTES = FACT_CTES + [("rfm", RFM_METRICS), ("scores", RFM_SCORES), ("segments", RFM_SEGMENTS)]

HISTORIC_CLV = f"""SELECT customer_id, CAST(sum(total_price) AS DOUBLE) AS total_revenue,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS num_orders, min(invoice_date) AS first_purchase,
  max(invoice_date) AS last_purchase, {whole_days_sql('min(invoice_date)', 'max(invoice_date)')} AS customer_lifespan_days,
  sum(total_price) / count(DISTINCT invoice_no) AS avg_order_value
FROM fact GROUP BY customer_id"""

CLV_INPUTS = f"""SELECT customer_id, CAST(count(DISTINCT invoice_no) - 1 AS BIGINT) AS frequency,
  {whole_days_sql('min(invoice_date)', 'max(invoice_date)')} AS recency_days,
  {whole_days_sql('min(invoice_date)', '(SELECT max(invoice_date) FROM fact)')} AS t_days,
  sum(total_price) / count(DISTINCT invoice_no) AS monetary_value
FROM fact GROUP BY customer_id HAVING count(DISTINCT invoice_no) >= 2"""

PREDICTED_CLV = """SELECT customer_id, purchase_rate, purchase_rate * 360 AS predicted_purchases,
  purchase_rate * 360 * monetary_value AS predicted_revenue,
  purchase_rate * 360 * monetary_value * (SELECT avg(pow(1.01, -m)) FROM range(1, 13) t(m)) AS predicted_clv
FROM (SELECT *, CASE WHEN t_days = 0 THEN 0.0 ELSE frequency / t_days END AS purchase_rate FROM clv_inputs)"""

CLV_TIERS = """SELECT customer_id, predicted_clv, CASE
  WHEN predicted_clv >= q[4] THEN 'High Value' WHEN predicted_clv >= q[3] THEN 'Medium-High Value'
  WHEN predicted_clv >= q[2] THEN 'Medium Value' WHEN predicted_clv >= q[1] THEN 'Low-Medium Value'
  ELSE 'Low Value' END AS value_segment
FROM predicted, (SELECT quantile_cont(predicted_clv, [0.25, 0.5, 0.75, 0.9]) AS q FROM predicted)"""

CLV_REPORT = """SELECT s.customer_id, s.recency, s.frequency, s.monetary, s.r_score, s.f_score, s.m_score,
  s.rfm_score, s.total_score, s.segment, t.predicted_clv, t.value_segment
FROM segments s JOIN tiers t USING (customer_id)"""

CLV_CTES = RFM_CTES + [("historic", HISTORIC_CLV), ("clv_inputs", CLV_INPUTS), ("predicted", PREDICTED_CLV),
                       ("tiers", CLV_TIERS), ("clv_report", CLV_REPORT)]

CHURN_LABELS = f"""SELECT customer_id, max(invoice_date) AS last_purchase,
  {whole_days_sql('max(invoice_date)', '(SELECT max(invoice_date) FROM fact)')} AS days_since_purchase,
  CASE WHEN {whole_days_sql('max(invoice_date)', '(SELECT max(invoice_date) FROM fact)')} > 90 THEN 1 ELSE 0 END AS is_churned
FROM fact GROUP BY customer_id"""

TOP_COUNTRIES = """SELECT country FROM (SELECT country, count(*) AS n FROM fact GROUP BY country)
ORDER BY n DESC, country LIMIT 10"""

CHURN_FEATURES = f"""SELECT a.customer_id, l.days_since_purchase AS recency_days, a.frequency, a.monetary,
  a.avg_order_value, a.customer_age_days, a.total_quantity, a.unique_products,
  coalesce(a.sd, 0.0) AS order_value_std,
  coalesce(CASE WHEN a.avg_order_value = 0 THEN NULL ELSE coalesce(a.sd, 0.0) / a.avg_order_value END, 0.0) AS order_value_cv,
  CASE WHEN a.frequency = 1 THEN 0.0 ELSE a.customer_age_days / (a.frequency - 1) END AS avg_days_between_orders,
  a.min_order_value, a.max_order_value, a.max_order_value - a.min_order_value AS order_value_range,
  a.total_quantity / a.frequency AS avg_items_per_order, a.unique_products / a.frequency AS product_diversity_ratio,
  CASE WHEN l.days_since_purchase <= 30 THEN 1 ELSE 0 END AS purchased_last_30_days,
  CASE WHEN l.days_since_purchase <= 60 THEN 1 ELSE 0 END AS purchased_last_60_days,
  CASE WHEN a.home IN (SELECT country FROM top_countries) THEN a.home ELSE 'Other' END AS country_clean,
  l.is_churned
FROM (SELECT customer_id, CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
        CAST(sum(total_price) AS DOUBLE) AS monetary, avg(total_price) AS avg_order_value,
        {whole_days_sql('min(invoice_date)', 'max(invoice_date)')} AS customer_age_days,
        CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(count(DISTINCT stock_code) AS BIGINT) AS unique_products,
        stddev_samp(total_price) AS sd, min(total_price) AS min_order_value, max(total_price) AS max_order_value,
        {HOME_COUNTRY} AS home
      FROM fact GROUP BY customer_id) a
JOIN labels l USING (customer_id)"""

STAND_IN_SCORES = """SELECT customer_id, round(recency_days / (recency_days + 15.0 * frequency + 30), 4) AS s,
  is_churned AS actual FROM features"""

RISK_BANDS = """SELECT customer_id, s AS churn_probability, actual AS actual_churn, CASE
  WHEN s <= 0.3 THEN 'Low Risk' WHEN s <= 0.6 THEN 'Medium Risk' WHEN s <= 0.8 THEN 'High Risk'
  ELSE 'Critical Risk' END AS risk_category FROM scored"""

RISK_PROFILES = """SELECT b.customer_id, b.churn_probability, b.actual_churn, b.risk_category, f.recency_days,
  f.frequency, f.monetary, f.avg_order_value, f.customer_age_days
FROM bands b JOIN features f USING (customer_id)"""

INTEGRATED_VIEW = """SELECT p.customer_id, p.churn_probability, p.risk_category, p.monetary, c.segment,
  c.value_segment, c.predicted_clv
FROM profiles p LEFT JOIN clv_report c USING (customer_id)"""

CHURN_CTES = FACT_CTES + [("labels", CHURN_LABELS), ("top_countries", TOP_COUNTRIES),
                          ("features", CHURN_FEATURES), ("scored", STAND_IN_SCORES), ("bands", RISK_BANDS),
                          ("profiles", RISK_PROFILES)]

FULL_CUSTOMER_CTES = CLV_CTES + CHURN_CTES[len(FACT_CTES):] + [("integrated", INTEGRATED_VIEW)]

# Order files: complete rows, header rows dropped, typed, enriched.
CLEAN_ORDERS = """SELECT order_id, product, TRY_CAST(quantity_ordered AS INTEGER) AS quantity_ordered,
  TRY_CAST(price_each AS DOUBLE) AS price_each, try_strptime(order_date, '%m/%d/%y %H:%M') AS order_date,
  purchase_address, source_file
FROM order_lines
WHERE order_id IS NOT NULL AND product IS NOT NULL AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL
  AND order_date IS NOT NULL AND purchase_address IS NOT NULL AND source_file IS NOT NULL
  AND NOT starts_with(order_date, 'Or')"""

CITY_LABEL = ("trim(split_part(purchase_address, ',', 2), ' ') || ' (' || "
              "split_part(split_part(purchase_address, ',', 3), ' ', 2) || ')'")

ENRICHED_ORDERS = f"""SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address,
  CAST(month(order_date) AS INTEGER) AS month, quantity_ordered * price_each AS sales,
  {CITY_LABEL} AS city, CAST(hour(order_date) AS INTEGER) AS hour, CAST(minute(order_date) AS INTEGER) AS minute
FROM clean_orders"""

ORDER_CTES = [("clean_orders", CLEAN_ORDERS), ("enriched", ENRICHED_ORDERS)]
