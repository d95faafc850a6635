"""Reference SQL (DuckDB dialect) stating what the batch operators return.

Each constant is a complete query over the raw tables registered as views
named order_feed, customer_master, product_catalog and stock_snapshot. The
test suite runs them in DuckDB and compares with the Spark operators. They
restate the rules independently: cleaning here uses a window-free join on
the first feed_seq, regex-gated casts and half-to-even rounding.
"""

from __future__ import annotations

# Timestamp and number text accepted by cleaning (same rules as the parsers).
_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(col: str) -> str:
    # Blank, tab, line feed, carriage return, form feed and vertical tab.
    return f"trim({col}, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _ts(col: str) -> str:
    s = _strip(col)
    return f"(CASE WHEN regexp_full_match({s}, '{_TS_RE}') THEN try_cast({s} AS TIMESTAMP) END)"


def _num(col: str) -> str:
    s = _strip(col)
    v = f"(CASE WHEN regexp_full_match({s}, '{_NUM_RE}') THEN try_cast({s} AS DOUBLE) END)"
    return f"(CASE WHEN abs({v}) < 'inf'::DOUBLE THEN {v} END)"


def _cents_sum(col: str) -> str:
    return f"CAST(sum(CAST(round_even({col} * 100, 0) AS BIGINT)) AS BIGINT) / 100.0"


def _round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


# Parsed view of every feed row (no rows dropped).
TYPED_FEED_CTE = f"""
typed_feed AS (
  SELECT order_id, customer_id, product_id,
         {_ts('order_date')} AS order_date,
         {_num('quantity')} AS quantity,
         status, selling_price,
         {_num('unit_price')} AS unit_price,
         coalesce({_num('discount_pct')}, 0.0) AS discount_pct,
         revenue, region_hint, ingested_at, feed_seq
  FROM order_feed
)"""

# Keep-first by smallest feed_seq per order_id (NULL ids one group), then validate.
CLEAN_ORDERS_CTE = f"""
first_seq AS (
  SELECT order_id, min(feed_seq) AS feed_seq FROM order_feed GROUP BY order_id
),
kept AS (
  SELECT DISTINCT f.* FROM order_feed f
  JOIN first_seq s ON f.order_id IS NOT DISTINCT FROM s.order_id AND f.feed_seq = s.feed_seq
),
clean_orders AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, status, selling_price,
         unit_price, discount_pct,
         {_round2('quantity * unit_price * (1 - discount_pct)')} AS revenue,
         region_hint, ingested_at, feed_seq
  FROM (
    SELECT order_id, customer_id, product_id,
           {_ts('order_date')} AS order_date,
           {_num('quantity')} AS quantity,
           status, selling_price,
           {_num('unit_price')} AS unit_price,
           coalesce({_num('discount_pct')}, 0.0) AS discount_pct,
           region_hint, ingested_at, feed_seq
    FROM kept
  ) t
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
),
completed AS (
  SELECT * FROM clean_orders WHERE status = 'Completed'
)"""

CLEAN_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT * FROM clean_orders
"""

TYPED_ORDER_SCAN_SQL = f"""
SELECT order_id, customer_id, product_id,
       {_ts('order_date')} AS order_date,
       {_num('quantity')} AS quantity,
       status, selling_price,
       {_num('unit_price')} AS unit_price,
       {_num('discount_pct')} AS discount_pct,
       revenue, region_hint, ingested_at, feed_seq
FROM order_feed
"""

COERCE_DATES_SQL = f"""
SELECT feed_seq, order_id, order_date AS order_date_text, {_ts('order_date')} AS order_date
FROM order_feed
"""

COERCE_NUMERICS_SQL = f"""
SELECT feed_seq, order_id,
       {_num('quantity')} AS quantity,
       {_num('unit_price')} AS unit_price,
       coalesce({_num('discount_pct')}, 0.0) AS discount_pct
FROM order_feed
"""

DEDUP_KEEP_FIRST_SQL = """
WITH first_seq AS (
  SELECT order_id, min(feed_seq) AS feed_seq FROM order_feed GROUP BY order_id
)
SELECT DISTINCT f.* FROM order_feed f
JOIN first_seq s ON f.order_id IS NOT DISTINCT FROM s.order_id AND f.feed_seq = s.feed_seq
"""

DROP_MISSING_KEYS_SQL = f"""
SELECT * FROM (
  SELECT feed_seq, order_id, customer_id, product_id, {_ts('order_date')} AS order_date
  FROM order_feed
) t
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
"""

FILTER_POSITIVE_SQL = f"""
SELECT * FROM (
  SELECT feed_seq, order_id, {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price
  FROM order_feed
) t
WHERE quantity > 0 AND unit_price > 0
"""

DERIVE_REVENUE_SQL = f"""
WITH {TYPED_FEED_CTE}
SELECT feed_seq, order_id, quantity, unit_price, discount_pct,
       {_round2('quantity * unit_price * (1 - discount_pct)')} AS revenue
FROM typed_feed
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, region, segment, {_ts('signup_date')} AS signup_date
FROM customer_master
"""

# Every feed row that cleaning leaves out, with the first reason that applies.
ORDER_REJECTS_SQL = f"""
WITH first_seq AS (
  SELECT order_id, min(feed_seq) AS first_seq FROM order_feed GROUP BY order_id
),
numbered AS (
  SELECT f.*, s.first_seq IS NOT NULL AS is_first,
         row_number() OVER (PARTITION BY f.order_id, f.feed_seq) AS copy_no
  FROM order_feed f
  LEFT JOIN first_seq s ON f.order_id IS NOT DISTINCT FROM s.order_id AND f.feed_seq = s.first_seq
),
judged AS (
  SELECT feed_seq, order_id, order_date AS raw_date, quantity AS raw_quantity, unit_price AS raw_price,
    CASE
      WHEN NOT (is_first AND copy_no = 1) THEN 'duplicate'
      WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
      WHEN {_ts('order_date')} IS NULL THEN 'bad_date'
      WHEN NOT coalesce({_num('quantity')} > 0, false) THEN 'bad_quantity'
      WHEN NOT coalesce({_num('unit_price')} > 0, false) THEN 'bad_price'
    END AS reason
  FROM numbered
)
SELECT feed_seq, order_id, reason, raw_date AS order_date, raw_quantity AS quantity, raw_price AS unit_price
FROM judged WHERE reason IS NOT NULL
"""

ORPHAN_ORDERS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT o.order_id, o.customer_id, o.product_id, o.status, o.revenue,
  CASE WHEN p.product_id IS NULL AND c.customer_id IS NULL THEN 'both'
       WHEN p.product_id IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM clean_orders o
LEFT JOIN (SELECT DISTINCT product_id FROM product_catalog) p ON o.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT customer_id FROM customer_master) c ON o.customer_id = c.customer_id
WHERE p.product_id IS NULL OR c.customer_id IS NULL
"""

_MONTHLY_CTE = f"""
{CLEAN_ORDERS_CTE},
monthly AS (
  SELECT strftime(order_date, '%Y-%m') AS month,
         {_cents_sum('revenue')} AS revenue,
         CAST(sum(quantity) AS DOUBLE) AS units,
         count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers
  FROM completed GROUP BY 1
),
monthly_growth AS (
  SELECT *, lag(month) OVER (ORDER BY month) AS prev_month,
         lag(revenue) OVER (ORDER BY month) AS prev_revenue
  FROM monthly
),
monthly_kpis AS (
  SELECT month, revenue, units, orders, customers,
         {_round2('revenue / orders')} AS avg_order_value,
         CASE WHEN prev_revenue IS NOT NULL AND prev_revenue <> 0
              THEN {_round2('(revenue - prev_revenue) / prev_revenue * 100')} END AS mom_growth_pct,
         prev_month
  FROM monthly_growth
)"""

MONTHLY_KPIS_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT month, revenue, units, orders, customers, avg_order_value, mom_growth_pct FROM monthly_kpis
ORDER BY month
"""

MOM_GROWTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT month, revenue, prev_month, mom_growth_pct FROM monthly_kpis ORDER BY month
"""

PEAK_MONTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT month, revenue FROM monthly_kpis ORDER BY revenue DESC, month ASC LIMIT 1
"""

LATEST_MONTH_SQL = f"""
WITH {_MONTHLY_CTE}
SELECT month, revenue, orders, mom_growth_pct FROM monthly_kpis ORDER BY month DESC LIMIT 1
"""

_PRODUCT_SALES_CTE = f"""
{CLEAN_ORDERS_CTE},
product_sales AS (
  SELECT product_id, {_cents_sum('revenue')} AS revenue, CAST(sum(quantity) AS DOUBLE) AS units
  FROM completed GROUP BY product_id
),
ranked_products AS (
  SELECT p.product_id, p.product_name, p.category, s.revenue, s.units
  FROM product_sales s JOIN product_catalog p ON s.product_id = p.product_id
)"""

TOP_PRODUCTS_SQL = f"""
WITH {_PRODUCT_SALES_CTE}
SELECT product_name, category, revenue, units FROM ranked_products
ORDER BY revenue DESC, product_id ASC LIMIT 10
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {_PRODUCT_SALES_CTE}
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC) AS rank
  FROM ranked_products
) t WHERE rank <= 5
"""

_SEGMENTS_CTE = f"""
{CLEAN_ORDERS_CTE},
customer_segments AS (
  SELECT c.segment, count(DISTINCT c.customer_id) AS customers,
         coalesce(CAST(sum(CAST(round_even(o.revenue * 100, 0) AS BIGINT)) AS BIGINT), 0) / 100.0 AS revenue
  FROM customer_master c
  LEFT JOIN completed o ON c.customer_id = o.customer_id
  GROUP BY c.segment
)"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {_SEGMENTS_CTE}
SELECT segment, customers, revenue FROM customer_segments ORDER BY revenue DESC, segment
"""

REVENUE_MIX_SQL = f"""
WITH {_SEGMENTS_CTE}
SELECT segment, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share
FROM customer_segments
"""

CUSTOMER_REVENUE_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
per_customer AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS DOUBLE) AS units,
         {_cents_sum('revenue')} AS revenue, min(order_date) AS first_order, max(order_date) AS last_order
  FROM completed GROUP BY customer_id
)
SELECT c.customer_id, c.segment, c.region,
       coalesce(p.orders, 0) AS orders, coalesce(p.units, 0.0) AS units, coalesce(p.revenue, 0.0) AS revenue,
       p.first_order, p.last_order
FROM customer_master c LEFT JOIN per_customer p ON c.customer_id = p.customer_id
"""

_RISK_CTE = """
inventory_risk AS (
  SELECT product_id, product_name, current_stock, reorder_point, lead_time_days,
         CASE WHEN current_stock <= reorder_point THEN 'At Risk' ELSE 'Healthy' END AS risk_status,
         current_stock - reorder_point AS margin
  FROM stock_snapshot
)"""

INVENTORY_RISK_SQL = f"""
WITH {_RISK_CTE}
SELECT product_name, current_stock, reorder_point, lead_time_days, risk_status FROM inventory_risk
ORDER BY margin ASC NULLS FIRST, product_id
"""

AT_RISK_INVENTORY_SQL = f"""
WITH {_RISK_CTE}
SELECT product_name, current_stock, reorder_point, lead_time_days, risk_status FROM inventory_risk
WHERE risk_status = 'At Risk' ORDER BY margin ASC, product_id LIMIT 20
"""

INVENTORY_RISK_BY_CATEGORY_SQL = f"""
WITH {_RISK_CTE}
SELECT p.category, count(*) AS items,
       count(*) FILTER (WHERE r.risk_status = 'At Risk') AS at_risk,
       count(*) FILTER (WHERE r.risk_status = 'Healthy') AS healthy
FROM inventory_risk r LEFT JOIN product_catalog p ON r.product_id = p.product_id
GROUP BY p.category
"""

HEADLINE_METRICS_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
totals AS (
  SELECT coalesce(CAST(sum(CASE WHEN status = 'Completed' THEN CAST(round_even(revenue * 100, 0) AS BIGINT) END) AS BIGINT), 0) / 100.0 AS revenue,
         count(DISTINCT CASE WHEN status = 'Completed' THEN order_id END) AS orders,
         count(DISTINCT CASE WHEN status = 'Completed' THEN customer_id END) AS customers
  FROM clean_orders
)
SELECT revenue, orders, customers,
       CASE WHEN orders = 0 THEN 0.0 ELSE revenue / orders END AS avg_order_value
FROM totals
"""

DATA_QUALITY_SUMMARY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT (SELECT count(*) FROM customer_master) AS customers,
       (SELECT count(*) FROM product_catalog) AS products,
       (SELECT count(*) FROM clean_orders) AS orders,
       (SELECT count(*) FROM stock_snapshot) AS inventory_items
"""

CATEGORY_MONTHLY_KPIS_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
monthly AS (
  SELECT p.category, strftime(o.order_date, '%Y-%m') AS month,
         {_cents_sum('o.revenue')} AS revenue,
         CAST(sum(o.quantity) AS DOUBLE) AS units,
         count(DISTINCT o.order_id) AS orders,
         count(DISTINCT o.customer_id) AS customers
  FROM completed o JOIN product_catalog p ON o.product_id = p.product_id
  GROUP BY 1, 2
),
grown AS (
  SELECT *, lag(revenue) OVER (PARTITION BY category ORDER BY month) AS prev_revenue FROM monthly
)
SELECT category, month, revenue, units, orders, customers,
       {_round2('revenue / orders')} AS avg_order_value,
       CASE WHEN prev_revenue IS NOT NULL AND prev_revenue <> 0
            THEN {_round2('(revenue - prev_revenue) / prev_revenue * 100')} END AS mom_growth_pct
FROM grown
"""

REGION_MONTHLY_KPIS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT c.region, strftime(o.order_date, '%Y-%m') AS month,
       {_cents_sum('o.revenue')} AS revenue,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.customer_id) AS customers,
       {_round2(f"({_cents_sum('o.revenue')}) / count(DISTINCT o.order_id)")} AS avg_order_value
FROM completed o LEFT JOIN customer_master c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

_DAILY_CTE = f"""
{CLEAN_ORDERS_CTE},
daily_revenue AS (
  SELECT CAST(order_date AS DATE) AS date, {_cents_sum('revenue')} AS revenue
  FROM completed GROUP BY 1
),
daily_series AS (
  SELECT CAST(d.date AS DATE) AS date, coalesce(r.revenue, 0.0) AS revenue
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM daily_revenue) d
  LEFT JOIN daily_revenue r ON CAST(d.date AS DATE) = r.date
),
lag_features AS (
  SELECT date, revenue,
         lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
         lag(revenue, 14) OVER w AS lag_14, lag(revenue, 28) OVER w AS lag_28,
         CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(dayofyear(date) AS INTEGER) AS dayofyear,
         row_number() OVER w AS rn, count(*) OVER () AS n
  FROM daily_series WINDOW w AS (ORDER BY date)
),
split_rows AS (
  SELECT date, revenue, lag_1, lag_7, lag_14, lag_28, dow, dayofyear,
         CASE WHEN rn - 28 <= floor(0.8 * (n - 28)) THEN 'train' ELSE 'test' END AS split
  FROM lag_features WHERE rn > 28 AND n >= 60
)"""

DAILY_REVENUE_SQL = f"""
WITH {_DAILY_CTE}
SELECT date, revenue FROM daily_revenue ORDER BY date
"""

DAILY_SERIES_SQL = f"""
WITH {_DAILY_CTE}
SELECT date, revenue FROM daily_series ORDER BY date
"""

LAG_CALENDAR_FEATURES_SQL = f"""
WITH {_DAILY_CTE}
SELECT date, revenue, lag_1, lag_7, lag_14, lag_28, dow, dayofyear FROM lag_features ORDER BY date
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_DAILY_CTE}
SELECT * FROM split_rows ORDER BY date
"""

SEASONAL_NAIVE_METRICS_SQL = f"""
WITH {_DAILY_CTE},
test AS (SELECT revenue, revenue - lag_7 AS e FROM split_rows WHERE split = 'test'),
stats AS (
  SELECT count(*) AS test_rows, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
         sum(e * e) AS sse, sum((revenue - (SELECT avg(revenue) FROM test)) ^ 2) AS sst,
         max(abs(e)) AS max_err
  FROM test
)
SELECT test_rows, mae, rmse,
       CASE WHEN sst = 0 THEN (CASE WHEN max_err = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM stats
"""

_KEYED_DAILY_TEMPLATE = """
{clean},
keyed_daily AS (
  SELECT {key_expr} AS series_key, CAST(o.order_date AS DATE) AS date,
         {revenue} AS revenue{units}
  FROM completed o {join}
  GROUP BY 1, 2
),
spans AS (SELECT series_key, min(date) AS lo, max(date) AS hi FROM keyed_daily GROUP BY series_key),
spine AS (
  SELECT series_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
),
keyed_series AS (
  SELECT s.series_key, s.date, coalesce(d.revenue, 0.0) AS revenue{units_out}
  FROM spine s LEFT JOIN keyed_daily d
    ON s.series_key IS NOT DISTINCT FROM d.series_key AND s.date = d.date
),
keyed_features AS (
  SELECT series_key, date, revenue,
         lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
         lag(revenue, 14) OVER w AS lag_14, lag(revenue, 28) OVER w AS lag_28,
         CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(dayofyear(date) AS INTEGER) AS dayofyear,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY series_key) AS n
  FROM keyed_series WINDOW w AS (PARTITION BY series_key ORDER BY date)
)"""


def _keyed_cte(key: str) -> str:
    if key == "category":
        return _KEYED_DAILY_TEMPLATE.format(
            clean=CLEAN_ORDERS_CTE,
            key_expr="p.category",
            revenue=_cents_sum("o.revenue"),
            units="",
            units_out="",
            join="JOIN product_catalog p ON o.product_id = p.product_id",
        )
    return _KEYED_DAILY_TEMPLATE.format(
        clean=CLEAN_ORDERS_CTE,
        key_expr="o.product_id",
        revenue=_cents_sum("o.revenue"),
        units=", CAST(sum(o.quantity) AS DOUBLE) AS units",
        units_out=", coalesce(d.units, 0.0) AS units",
        join="",
    )


_SPLIT_EXPR = """CASE WHEN n < 60 OR rn <= 28 THEN NULL
            WHEN rn - 28 <= floor(0.8 * (n - 28)) THEN 'train' ELSE 'test' END"""

CATEGORY_DAILY_SERIES_SQL = f"""
WITH {_keyed_cte('category')}
SELECT series_key AS category, date, revenue FROM keyed_series
"""

PRODUCT_DAILY_SERIES_SQL = f"""
WITH {_keyed_cte('product_id')}
SELECT series_key AS product_id, date, revenue, units FROM keyed_series
"""

CATEGORY_LAG_FEATURES_SQL = f"""
WITH {_keyed_cte('category')}
SELECT series_key AS category, date, revenue, lag_1, lag_7, lag_14, lag_28, dow, dayofyear,
       {_SPLIT_EXPR} AS split
FROM keyed_features
"""

PRODUCT_LAG_FEATURES_SQL = f"""
WITH {_keyed_cte('product_id')}
SELECT series_key AS product_id, date, revenue, lag_1, lag_7, lag_14, lag_28, dow, dayofyear,
       {_SPLIT_EXPR} AS split
FROM keyed_features
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT order_id, order_date, product_id, quantity, unit_price, discount_pct, status, revenue
FROM clean_orders WHERE customer_id = 10000001 ORDER BY order_date, order_id
"""

ORDERS_IN_DATE_RANGE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT * FROM clean_orders
WHERE order_date >= TIMESTAMP '2025-03-01 00:00:00' AND order_date < TIMESTAMP '2025-04-01 00:00:00'
"""

PUBLISHED_MONTHS_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS row_count FROM clean_orders GROUP BY 1
"""

RUN_ETL_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT 'customers' AS table_name, count(*) AS row_count FROM customer_master
UNION ALL SELECT 'products', count(*) FROM product_catalog
UNION ALL SELECT 'orders', count(*) FROM clean_orders
UNION ALL SELECT 'inventory', count(*) FROM stock_snapshot
"""

STREAM_DAILY_REVENUE_SQL = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT CAST(order_date AS DATE) AS date, {_cents_sum('revenue')} AS revenue, count(*) AS orders
FROM completed GROUP BY 1
"""

STATUS_MIX_MONTHLY_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
per_status AS (
  SELECT strftime(order_date, '%Y-%m') AS month, status, count(*) AS orders, {_cents_sum('revenue')} AS revenue
  FROM clean_orders GROUP BY 1, 2
)
SELECT month, status, orders, revenue, orders / sum(orders) OVER (PARTITION BY month) AS order_share
FROM per_status
"""

CATEGORY_REVENUE_MIX_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
per_category AS (
  SELECT p.category, strftime(o.order_date, '%Y-%m') AS month,
         CAST(sum(CAST(round_even(o.revenue * 100, 0) AS BIGINT)) AS BIGINT) AS cents
  FROM completed o JOIN product_catalog p ON o.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT category, month, cents / 100.0 AS revenue,
       CASE WHEN sum(cents) OVER (PARTITION BY month) <> 0 THEN cents / sum(cents) OVER (PARTITION BY month) END AS share
FROM per_category
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
per_buyer AS (
  SELECT customer_id, strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS n
  FROM completed GROUP BY 1, 2
)
SELECT b.month, c.segment, count(*) AS buyers, count(*) FILTER (WHERE b.n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE b.n >= 2)) / count(*) AS repeat_rate
FROM per_buyer b LEFT JOIN customer_master c ON b.customer_id = c.customer_id
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
cohorts AS (
  SELECT customer_id, strftime({_ts('signup_date')}, '%Y-%m') AS cohort_month FROM customer_master
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
buyers AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS order_month FROM completed),
active AS (
  SELECT c.cohort_month, b.order_month, count(*) AS active_customers
  FROM buyers b JOIN cohorts c ON b.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT cohort_month, order_month, months_since_signup, cohort_size, active_customers,
       CASE WHEN coalesce(months_since_signup, 0) >= 0 THEN active_customers / cohort_size END AS retention
FROM (
  SELECT a.*, s.cohort_size,
         datediff('month', strptime(a.cohort_month, '%Y-%m'), strptime(a.order_month, '%Y-%m')) AS months_since_signup
  FROM active a JOIN sizes s ON a.cohort_month IS NOT DISTINCT FROM s.cohort_month
)
"""

ORDER_CORRECTIONS_SQL = f"""
WITH {TYPED_FEED_CTE},
{CLEAN_ORDERS_CTE},
resent AS (
  SELECT order_id, count(DISTINCT feed_seq) AS records, min(feed_seq) AS first_seq, max(feed_seq) AS last_seq
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT feed_seq) > 1
),
records AS (SELECT DISTINCT * FROM typed_feed)
SELECT r.order_id, r.records, f.status AS first_status, l.status AS last_status,
       coalesce(c.revenue, 0.0) AS published_revenue,
       CASE WHEN l.customer_id IS NOT NULL AND l.product_id IS NOT NULL AND l.order_date IS NOT NULL
                 AND l.quantity > 0 AND l.unit_price > 0 AND l.status = 'Completed'
            THEN {_round2('l.quantity * l.unit_price * (1 - l.discount_pct)')} ELSE 0.0 END AS corrected_revenue
FROM resent r
JOIN records f ON f.order_id = r.order_id AND f.feed_seq = r.first_seq
JOIN records l ON l.order_id = r.order_id AND l.feed_seq = r.last_seq
LEFT JOIN completed c ON c.order_id = r.order_id
"""

FEED_QUALITY_ALERTS_SQL = f"""
WITH rejects AS ({ORDER_REJECTS_SQL}),
days AS (SELECT CAST(ingested_at AS DATE) AS day, count(*) AS records FROM order_feed GROUP BY 1),
delivered AS (SELECT DISTINCT feed_seq, CAST(ingested_at AS DATE) AS day FROM order_feed),
bad AS (SELECT day, reason, count(*) AS failed FROM rejects JOIN delivered USING (feed_seq) GROUP BY 1, 2),
shares AS (
  SELECT d.day, r.reason, d.records, coalesce(b.failed, 0) AS failed
  FROM days d
  CROSS JOIN (VALUES ('duplicate'), ('missing_key'), ('bad_date'), ('bad_quantity'), ('bad_price')) r(reason)
  LEFT JOIN bad b ON b.day = d.day AND b.reason = r.reason
),
usual AS (
  SELECT s.day, s.reason, sum(p.failed) / sum(p.records) AS usual_share
  FROM shares s JOIN shares p ON p.reason = s.reason AND p.day BETWEEN s.day - 28 AND s.day - 1
  GROUP BY 1, 2
)
SELECT s.day, s.reason, s.records, s.failed, s.failed / s.records AS failed_share, u.usual_share,
       coalesce(s.failed / s.records > u.usual_share + 3 * sqrt(u.usual_share * (1 - u.usual_share) / s.records), false) AS alert
FROM shares s LEFT JOIN usual u ON u.day = s.day AND u.reason = s.reason
"""

REORDER_PLAN_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
recent AS (
  SELECT product_id, sum(quantity) AS units_28d FROM completed
  WHERE CAST(order_date AS DATE) > (SELECT max(CAST(order_date AS DATE)) - 28 FROM completed)
  GROUP BY product_id
),
plan AS (
  SELECT s.*, coalesce(r.units_28d, 0.0) AS units_28d, coalesce(r.units_28d, 0.0) * lead_time_days / 28 AS lead_demand
  FROM stock_snapshot s LEFT JOIN recent r ON r.product_id = s.product_id
)
SELECT product_id, current_stock, reorder_point, lead_time_days, units_28d, lead_demand,
       CASE WHEN units_28d <> 0 THEN current_stock * 28 / units_28d END AS days_of_cover,
       lead_demand > current_stock AS runs_out,
       CASE WHEN current_stock - lead_demand > reorder_point THEN 0
            ELSE CAST(floor(reorder_point - (current_stock - lead_demand)) + 1 AS BIGINT) END AS order_units
FROM plan
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
buyers AS (
  SELECT DISTINCT customer_id, product_id FROM completed WHERE product_id IN (SELECT product_id FROM product_catalog)
),
sizes AS (SELECT product_id, count(*) AS n FROM buyers GROUP BY product_id),
common AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_customers
  FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
scored AS (
  SELECT c.*, common_customers / CAST(s.n + o.n - common_customers AS DOUBLE) AS similarity
  FROM common c JOIN sizes s USING (product_id) JOIN sizes o ON o.product_id = c.other_product_id
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank,
       other_product_id, common_customers, similarity
FROM scored QUALIFY rank <= 5
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
together AS ({BOUGHT_TOGETHER_SQL}),
bought AS (SELECT DISTINCT customer_id, product_id FROM completed),
offers AS (
  SELECT b.customer_id, t.other_product_id AS product_id, max(t.similarity) AS score,
         first(t.product_id ORDER BY t.similarity DESC, t.product_id) AS because_product_id
  FROM bought b JOIN together t USING (product_id)
  WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.product_id = t.other_product_id)
  GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank,
       product_id, because_product_id, score
FROM offers QUALIFY rank <= 5
"""

SALES_CUBE_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
lines AS (
  SELECT strftime(order_date, '%Y-%m') AS month, region, segment, category, o.order_id, o.customer_id, o.revenue, quantity
  FROM completed o LEFT JOIN customer_master c ON c.customer_id = o.customer_id
  LEFT JOIN product_catalog p ON p.product_id = o.product_id
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(category) = 0 THEN 'category' END),
       month, region, segment, category, {_cents_sum('revenue')}, sum(quantity),
       count(DISTINCT order_id), count(DISTINCT customer_id)
FROM lines GROUP BY CUBE (month, region, segment, category) HAVING count(*) > 0
"""

PROFIT_BRIDGE_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
amounts AS (
  SELECT o.product_id, strftime(order_date, '%Y-%m') AS month, o.revenue,
         {_round2('quantity * p.selling_price')} AS listed, {_round2('quantity * unit_price')} AS charged,
         {_round2('quantity * p.cost')} AS cost
  FROM completed o JOIN product_catalog p ON p.product_id = o.product_id
),
monthly AS (
  SELECT product_id, month, {_cents_sum('listed')} AS listed, {_cents_sum('charged')} AS charged,
         {_cents_sum('revenue')} AS revenue, {_cents_sum('cost')} AS cost,
         count(*) FILTER (WHERE revenue < cost) AS orders_below_cost
  FROM amounts GROUP BY product_id, month
)
SELECT product_id, month, listed, charged - listed, charged - revenue, revenue, cost, revenue - cost,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END, orders_below_cost
FROM monthly
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH {CLEAN_ORDERS_CTE},
months AS (
  SELECT date_trunc('month', order_date) AS month, {_cents_sum('revenue')} AS final FROM completed GROUP BY 1
),
reports AS (
  SELECT month, final, CAST(unnest(generate_series(month + INTERVAL 1 MONTH, (
    SELECT date_trunc('month', max(greatest(order_date, ingested_at))) + INTERVAL 1 MONTH FROM completed
  ), INTERVAL 1 MONTH)) AS DATE) AS report_date
  FROM months
),
known AS (
  SELECT r.month, r.report_date, any_value(final) AS final, coalesce({_cents_sum('revenue')}, 0) AS revenue,
         count(order_id) AS orders
  FROM reports r LEFT JOIN completed o ON date_trunc('month', o.order_date) = r.month AND o.ingested_at < r.report_date
  GROUP BY r.month, r.report_date
)
SELECT strftime(month, '%Y-%m'), report_date, revenue, orders,
       revenue - lag(revenue) OVER (PARTITION BY month ORDER BY report_date),
       CASE WHEN final <> 0 THEN revenue / final END
FROM known
"""
