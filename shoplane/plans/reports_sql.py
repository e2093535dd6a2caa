"""Reference SQL (DuckDB dialect) for the reports, repairs and site analytics."""

from __future__ import annotations

from shoplane.plans.sales_sql import _int, with_facts

_REV = "sum(quantity * total_price)"

CATEGORY_PERFORMANCE_SQL = with_facts(
    """,
per AS (
  SELECT c.category, count(DISTINCT f.order_id)::BIGINT AS total_orders,
         sum(f.quantity)::BIGINT AS total_quantity, sum(f.quantity * f.total_price)::DOUBLE AS total_revenue
  FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id GROUP BY 1
)
SELECT *, CASE WHEN sum(total_revenue) OVER () <> 0 THEN total_revenue / sum(total_revenue) OVER () END
       AS revenue_share FROM per
"""
)

CATEGORY_MONTHLY_GROWTH_SQL = with_facts(
    f""",
per AS (
  SELECT c.category, date_trunc('month', f.order_created_date)::DATE AS month, {_REV}::DOUBLE AS revenue
  FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id
  WHERE f.order_created_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.month, a.revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM per a LEFT JOIN per b
  ON a.category IS NOT DISTINCT FROM b.category AND b.month = a.month - INTERVAL 1 MONTH
"""
)

DAILY_AVERAGES_SQL = with_facts(
    """,
d AS (
  SELECT order_created_date, count(DISTINCT order_id) AS n, coalesce(sum(quantity * total_price), 0) AS r
  FROM facts WHERE order_created_date IS NOT NULL GROUP BY 1
)
SELECT count(*)::BIGINT AS n_days, avg(n)::DOUBLE AS avg_orders, avg(r)::DOUBLE AS avg_revenue FROM d
"""
)

DAILY_SALES_TOTALS_SQL = with_facts(
    f"""
SELECT order_created_date, count(DISTINCT order_id)::BIGINT AS n_orders, sum(quantity)::BIGINT AS n_units,
       {_REV}::DOUBLE AS revenue
FROM facts GROUP BY 1
"""
)

PRODUCT_LEADERBOARD_SQL = with_facts(
    f""",
p AS (
  SELECT product_id, sum(quantity)::BIGINT AS total_quantity, {_REV}::DOUBLE AS total_revenue
  FROM facts GROUP BY 1
)
SELECT * FROM (
  SELECT 'units' AS metric,
         (row_number() OVER (ORDER BY total_quantity DESC, product_id))::INT AS rank,
         product_id, total_quantity, total_revenue FROM p
  UNION ALL
  SELECT 'revenue', (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id))::INT,
         product_id, total_quantity, total_revenue FROM p
) WHERE rank <= 10
"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_facts(
    """,
p AS (
  SELECT c.category, f.product_id, sum(f.quantity)::BIGINT AS total_quantity
  FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id GROUP BY 1, 2
)
SELECT category, rank, product_id, total_quantity FROM (
  SELECT *, (row_number() OVER (PARTITION BY category ORDER BY total_quantity DESC, product_id))::INT AS rank
  FROM p
) WHERE rank <= 3
"""
)

LATE_ROWS_SUMMARY_SQL = with_facts(
    """
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landing_date, count(*)::BIGINT AS n_late_lines,
       min(order_created_date) AS oldest_order_date,
       count(DISTINCT date_trunc('month', order_created_date))::BIGINT AS n_months
FROM facts
WHERE order_created_date IS NOT NULL
  AND date_diff('day', order_created_date, (landed_at AT TIME ZONE 'UTC')::DATE) > 1
GROUP BY 1
"""
)

PRICE_SENSITIVITY_SQL = with_facts(
    """
SELECT product_id, count(DISTINCT total_price)::BIGINT AS n_price_points, count(*)::BIGINT AS n_lines,
       regr_slope(ln(quantity), ln(total_price)) AS elasticity
FROM facts WHERE quantity > 0 AND total_price > 0
GROUP BY 1 HAVING count(DISTINCT total_price) >= 2
"""
)

PRICE_CHANGE_IMPACT_SQL = with_facts(
    f""",
m AS (
  SELECT product_id, date_trunc('month', order_created_date)::DATE AS month,
         avg(total_price)::DOUBLE AS avg_price, {_REV}::DOUBLE AS revenue
  FROM facts WHERE order_created_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.product_id, a.month, a.avg_price, a.revenue,
       a.avg_price - b.avg_price AS price_change, a.revenue - b.revenue AS revenue_change
FROM m a LEFT JOIN m b ON a.product_id = b.product_id AND b.month = a.month - INTERVAL 1 MONTH
"""
)

CUSTOMER_ORDER_FREQUENCY_SQL = with_facts(
    """,
c AS (
  SELECT TRY_CAST(replace(trim(customer_id), '_', '') AS BIGINT) AS cid, order_id, order_created_date
  FROM facts WHERE regexp_full_match(trim(coalesce(customer_id, '')), '[+-]?[0-9]+(_[0-9]+)*')
),
per AS (
  SELECT cid AS customer_id, count(DISTINCT order_id)::BIGINT AS n_orders,
         min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date
  FROM c WHERE cid IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN n_orders > 1 THEN date_diff('day', first_order_date, last_order_date) / (n_orders - 1) END
          AS avg_gap_days,
       CASE WHEN n_orders = 1 THEN 'one_time' WHEN n_orders >= 4 THEN 'loyal' ELSE 'churn_risk' END AS segment
FROM per WHERE n_orders > 0
"""
)

SALES_ANOMALIES_SQL = with_facts(
    """,
days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS order_date),
rev AS (SELECT order_created_date AS order_date, sum(quantity * total_price) AS r FROM facts GROUP BY 1),
d AS (SELECT days.order_date, coalesce(rev.r, 0)::DOUBLE AS revenue FROM days LEFT JOIN rev USING (order_date)),
s AS (
  SELECT a.order_date, a.revenue,
         (SELECT avg(b.revenue) FROM d b WHERE b.order_date IN
            (SELECT a.order_date - INTERVAL (7 * k) DAY FROM range(1, 9) t(k))) AS expected,
         (SELECT stddev_samp(b.revenue) FROM d b WHERE b.order_date IN
            (SELECT a.order_date - INTERVAL (7 * k) DAY FROM range(1, 9) t(k))) AS stddev
  FROM d a
)
SELECT order_date, revenue, expected, stddev,
       coalesce(stddev IS NOT NULL AND abs(revenue - expected) > 3 * stddev, false) AS is_anomaly
FROM s
"""
)

CONVERT_PRICE_BY_DATE_SQL = with_facts(
    """
SELECT order_created_date, order_id, product_id, product_name, quantity,
       CASE WHEN order_created_date IN (DATE '2024-12-10', DATE '2024-12-11')
            THEN total_price * 0.1771155684 ELSE total_price END AS total_price
FROM facts
"""
)

CONVERT_PRICE_BY_ID_SQL = with_facts(
    """
SELECT order_created_date, order_id, product_id, product_name, quantity,
       CASE WHEN order_id IN (5000000011, 5000000050)
            THEN total_price * 0.1771155684 ELSE total_price END AS total_price
FROM facts
"""
)

_EFFECTIVE_RATE = """
daily AS (
  SELECT rate_date, arg_max(rate, fetched_at) AS rate FROM fx_rates
  WHERE base_ccy = 'BRL' AND quote_ccy = 'USD' AND rate IS NOT NULL GROUP BY 1
),
eff AS (
  SELECT d.order_created_date AS day,
         (SELECT rate FROM daily WHERE rate_date <= d.order_created_date ORDER BY rate_date DESC LIMIT 1) AS rate
  FROM (SELECT DISTINCT order_created_date FROM facts WHERE order_created_date IS NOT NULL) d
)"""

CONVERT_PRICE_BY_RATE_TABLE_SQL = with_facts(
    f""",{_EFFECTIVE_RATE}
SELECT order_created_date, order_id, product_id, product_name, quantity,
       CASE WHEN order_created_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
            THEN total_price * eff.rate ELSE total_price END AS total_price
FROM facts LEFT JOIN eff ON facts.order_created_date = eff.day
"""
)

_FIX_PAIRS = f""",{_EFFECTIVE_RATE},
fixes AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fix_id) AS rn FROM price_fixes) WHERE rn = 1),
sel_dates AS (SELECT DISTINCT fix_id, requested_at, rate, unnest(order_dates) AS d FROM fixes WHERE scope = 'dates'),
sel_ids AS (SELECT DISTINCT fix_id, requested_at, rate, unnest(order_ids) AS o FROM fixes WHERE scope = 'orders'),
rows AS (SELECT row_number() OVER () AS rid, * FROM facts),
pairs AS (
  SELECT r.*, s.fix_id, s.requested_at, s.rate AS fix_rate FROM rows r JOIN sel_dates s ON r.order_created_date = s.d
  UNION ALL
  SELECT r.*, s.fix_id, s.requested_at, s.rate FROM rows r JOIN sel_ids s ON r.order_id = s.o
),
steps AS (
  SELECT p.*, coalesce(p.fix_rate, eff.rate, 1) AS factor FROM pairs p LEFT JOIN eff ON p.order_created_date = eff.day
),
audit AS (
  SELECT *, total_price * coalesce(product(factor) OVER (PARTITION BY rid ORDER BY requested_at, fix_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS old_price,
            total_price * product(factor) OVER (PARTITION BY rid ORDER BY requested_at, fix_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_price,
            row_number() OVER (PARTITION BY rid ORDER BY requested_at DESC, fix_id DESC) AS from_last
  FROM steps
)"""

AUDIT_PRICE_FIXES_SQL = with_facts(
    _FIX_PAIRS
    + """
SELECT fix_id, order_id, product_id, order_created_date, quantity, old_price, new_price FROM audit
"""
)

APPLY_PRICE_FIXES_SQL = with_facts(
    _FIX_PAIRS
    + """
SELECT r.order_created_date, r.order_id, r.product_id, r.product_name, r.quantity,
       CASE WHEN a.rid IS NULL THEN r.total_price ELSE a.new_price END AS total_price
FROM rows r LEFT JOIN (SELECT * FROM audit WHERE from_last = 1) a ON r.rid = a.rid
"""
)

DAILY_CONVERSION_RATE_SQL = """
WITH s AS (
  SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS event_date, session_id,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS bought
  FROM web_events GROUP BY 1, 2
)
SELECT event_date, count(*)::BIGINT AS sessions, sum(bought)::BIGINT AS purchase_sessions,
       sum(bought) / count(*) AS conversion_rate
FROM s GROUP BY 1
"""

USER_CATEGORY_AFFINITY_SQL = with_facts(
    """,
ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM web_events
                 WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')) WHERE rn = 1
),
per AS (
  SELECT e.user_id, c.category, count(*)::BIGINT AS n_events
  FROM ev e LEFT JOIN final_catalog c ON e.product_id = c.id GROUP BY 1, 2
)
SELECT user_id, category, n_events, n_events / sum(n_events) OVER (PARTITION BY user_id) AS share FROM per
"""
)

SALES_BASELINE_SQL = """
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM web_events
                 WHERE event_name = 'purchase'
                   AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                   AND event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn = 1
),
hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR)) AS h
),
per AS (
  SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AS h, sum(value) AS r FROM ev GROUP BY 1
),
filled AS (SELECT hours.h, coalesce(per.r, 0)::DOUBLE AS revenue FROM hours LEFT JOIN per USING (h))
SELECT isodow(h)::INT AS weekday, hour(h)::INT AS hour, avg(revenue) AS expected, stddev_samp(revenue) AS stddev
FROM filled GROUP BY 1, 2
"""

ROUTE_DELIVERY_SLA_SQL = """
WITH promise(service, days) AS (VALUES ('express', 6), ('standard', 8), ('bulky', 11)),
parcels AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
judged AS (
  SELECT s.*, CASE WHEN p.days IS NOT NULL THEN
         coalesce(s.status = 'delivered' AND s.delivered_at <= s.ordered_at + p.days * INTERVAL 24 HOURS, false)::BIGINT END AS on_time
  FROM parcels s LEFT JOIN promise p ON s.service = p.service
)
SELECT warehouse, dest_region, service, count(*)::BIGINT AS n_parcels, sum(on_time)::BIGINT AS n_on_time,
       sum(on_time) / count(*) AS on_time_share
FROM judged GROUP BY 1, 2, 3
"""

CARRIER_DELIVERY_PERFORMANCE_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id) AS rn FROM shipments) WHERE rn = 1
),
d AS (
  SELECT *, CASE WHEN status = 'delivered' AND delivered_at IS NOT NULL
                 THEN (epoch_us(delivered_at) - epoch_us(ordered_at)) / 86400000000.0 END AS days
  FROM p
)
SELECT carrier, service, count(*)::BIGINT AS n_parcels,
       count(days) / count(*) AS delivered_share,
       count(*) FILTER (WHERE status = 'lost') / count(*) AS lost_share,
       avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM d GROUP BY carrier, service
"""


ORDER_FULFILMENT_SQL = with_facts(
    """,
o AS (
  SELECT order_id, count(*) AS n_lines, sum(quantity * total_price) AS order_value
  FROM facts WHERE order_id IS NOT NULL GROUP BY 1
),
p AS (
  SELECT order_id, count(*) AS n_parcels, count(*) FILTER (WHERE status = 'delivered') AS n_delivered,
         count(*) FILTER (WHERE status = 'lost') AS n_lost
  FROM (SELECT DISTINCT ON (shipment_id) * FROM shipments) GROUP BY 1
),
j AS (
  SELECT coalesce(o.order_id, p.order_id) AS order_id, coalesce(n_lines, 0) AS n_lines, order_value,
         coalesce(n_parcels, 0) AS n_parcels, coalesce(n_delivered, 0) AS n_delivered, coalesce(n_lost, 0) AS n_lost
  FROM o FULL JOIN p ON o.order_id = p.order_id
)
SELECT *, CASE WHEN n_lines = 0 THEN 'no_order' WHEN n_parcels = 0 THEN 'not_shipped' WHEN n_lost > 0 THEN 'lost'
               WHEN n_delivered = n_parcels THEN 'delivered' ELSE 'open' END AS state
FROM j
"""
)

CUSTOMER_RETENTION_SQL = with_facts(
    f""",
c AS (
  SELECT DISTINCT {_int('customer_id')} AS customer, date_trunc('month', order_created_date)::DATE AS month
  FROM facts WHERE order_created_date IS NOT NULL AND {_int('customer_id')} IS NOT NULL
),
f AS (SELECT customer, min(month) AS cohort_month FROM c GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT s.cohort_month, date_diff('month', s.cohort_month, c.month)::INT AS months_since, s.cohort_size,
       count(*) AS n_active, count(*) / s.cohort_size AS retention
FROM c JOIN f ON c.customer = f.customer JOIN s ON f.cohort_month = s.cohort_month GROUP BY 1, 2, 3
"""
)

ABANDONED_CARTS_SQL = with_facts(
    """,
a AS (
  SELECT user_id, product_id, max(event_ts) AS last_added_at FROM web_events
  WHERE event_name = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.user_id, a.product_id, a.last_added_at,
       (SELECT max(value) FROM web_events e WHERE e.event_name = 'add_to_cart' AND e.user_id = a.user_id
          AND e.product_id = a.product_id AND e.event_ts = a.last_added_at) AS price_added,
       c.name AS product_name, c.price AS price_now
FROM a LEFT JOIN final_catalog c ON a.product_id = c.id
WHERE NOT EXISTS (SELECT 1 FROM web_events e WHERE e.event_name = 'purchase' AND e.user_id = a.user_id
                    AND e.product_id = a.product_id AND e.event_ts >= a.last_added_at)
"""
)

RESTATED_MONTHLY_REVENUE_SQL = with_facts(
    _FIX_PAIRS
    + """
SELECT c.category, date_trunc('month', r.order_created_date)::DATE AS month, count(a.rid) AS n_repaired_lines,
       sum(r.quantity * r.total_price) AS reported_revenue,
       sum(r.quantity * CASE WHEN a.rid IS NULL THEN r.total_price ELSE a.new_price END) AS restated_revenue
FROM rows r LEFT JOIN (SELECT * FROM audit WHERE from_last = 1) a ON r.rid = a.rid
LEFT JOIN final_catalog c ON r.product_id = c.id GROUP BY 1, 2
"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_facts(
    """,
held AS (SELECT DISTINCT order_id, product_id FROM facts WHERE order_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS n_together, any_value(ca.n) AS n_orders_a,
       any_value(cb.n) AS n_orders_b, count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY ALL
"""
)
