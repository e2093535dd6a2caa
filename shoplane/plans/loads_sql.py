"""Reference SQL (DuckDB dialect) for the loads, repairs and exports."""

from __future__ import annotations

from shoplane.plans.reports_sql import (
    _EFFECTIVE_RATE,
    APPLY_PRICE_FIXES_SQL,
    AUDIT_PRICE_FIXES_SQL,
    CONVERT_PRICE_BY_DATE_SQL,
    CONVERT_PRICE_BY_ID_SQL,
    CONVERT_PRICE_BY_RATE_TABLE_SQL,
)
from shoplane.plans.sales_sql import ENRICH_WITH_CATEGORY_SQL, ORDER_FACTS_SQL, ORDERS_PER_DATE_SQL, with_facts

INGEST_ORDERS_BATCH_SQL = ORDER_FACTS_SQL

EXPORT_ORDER_INFORMATION_SQL = with_facts(
    "SELECT order_created_date, order_id, product_name, quantity, total_price FROM facts"
)

EXPORT_DUAL_CURRENCY_SQL = with_facts(
    f""",{_EFFECTIVE_RATE}
SELECT order_created_date, order_id, product_name, quantity, total_price AS total_price_br,
       total_price * eff.rate AS total_price_us
FROM facts LEFT JOIN eff ON facts.order_created_date = eff.day
"""
)

EXPORT_KPI_SUMMARY_SQL = with_facts(
    """,
day AS (
  SELECT order_created_date, count(DISTINCT order_id)::BIGINT AS n, sum(quantity * total_price)::DOUBLE AS r
  FROM facts GROUP BY 1 ORDER BY n DESC, order_created_date ASC NULLS FIRST LIMIT 1
),
prod AS (
  SELECT product_id, sum(quantity)::BIGINT AS q, sum(quantity * total_price)::DOUBLE AS r
  FROM facts GROUP BY 1 ORDER BY q DESC, product_id LIMIT 1
),
cat AS (
  SELECT c.category, sum(f.quantity)::BIGINT AS q, sum(f.quantity * f.total_price)::DOUBLE AS r
  FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id
  GROUP BY 1 ORDER BY q DESC, category ASC NULLS FIRST LIMIT 3
)
SELECT 'busiest_order_date' AS kpi, 1 AS rank, coalesce(strftime(order_created_date, '%Y-%m-%d'), '') AS item,
       n AS amount, r AS revenue FROM day
UNION ALL SELECT 'top_product', 1, product_id::VARCHAR, q, r FROM prod
UNION ALL SELECT 'top_categories', (row_number() OVER (ORDER BY q DESC, category ASC NULLS FIRST))::INT,
       coalesce(category, ''), q, r FROM cat
"""
)

CATEGORY_SALES_AT_PURCHASE_SQL = with_facts(
    """
SELECT landed_category AS category, count(DISTINCT order_id)::BIGINT AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(quantity * total_price)::DOUBLE AS total_revenue
FROM facts GROUP BY 1
"""
)

RECOVER_UNKNOWN_PRODUCT_ORDERS_SQL = with_facts(
    """,
first AS (SELECT id, min(uploaded_at) AS at FROM accepted_rows GROUP BY 1)
SELECT l.src_file, l.line_no, f.at AS recovered_at, l.odate AS order_created_date, l.oid AS order_id, l.pid AS product_id,
       v.name AS product_name, l.qty AS quantity, v.price AS total_price
FROM classified l JOIN first f ON l.pid = f.id AND f.at > l.landed_at
JOIN versions v ON v.id = f.id AND v.v_from = f.at AND (v.v_to IS NULL OR v.v_to > v.v_from)
WHERE l.reject_reason = 'unknown_product' AND (l.id_blank OR l.oid IS NOT NULL) AND (l.date_blank OR l.odate IS NOT NULL)
"""
)

REVERT_PRICE_FIXES_SQL = APPLY_PRICE_FIXES_SQL.replace(
    "FROM price_fixes", "FROM (SELECT * FROM price_fixes WHERE requested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')"
)

RETRACT_CATALOG_UPLOAD_SQL = with_facts(
    """,
wrong AS (
  SELECT upload_file, uploaded_at FROM accepted_uploads WHERE uploaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  ORDER BY uploaded_at, upload_file LIMIT 1
),
others AS (
  SELECT r.id, r.name, r.price, r.uploaded_at AS v_from,
         lead(r.uploaded_at) OVER (PARTITION BY r.id ORDER BY r.uploaded_at, r.upload_file) AS v_to
  FROM accepted_rows r ANTI JOIN wrong w ON r.upload_file = w.upload_file AND r.uploaded_at = w.uploaded_at
)
SELECT f.src_file, f.line_no, f.order_id, f.product_id, f.product_name AS old_name, v.name AS new_name,
       f.total_price AS old_price, v.price AS new_price, v.id IS NULL AS withdrawn
FROM facts f LEFT JOIN others v
  ON f.product_id = v.id AND v.v_from <= f.landed_at AND (v.v_to IS NULL OR f.landed_at < v.v_to)
WHERE v.id IS NULL OR f.product_name IS DISTINCT FROM v.name OR f.total_price IS DISTINCT FROM v.price
"""
)

MAINTAIN_ORDER_COUNTS_SQL = ORDERS_PER_DATE_SQL

MAINTAIN_PRODUCT_TOTALS_SQL = f"""
SELECT product_id, date_trunc('month', order_created_date)::DATE AS month, count(DISTINCT order_id)::BIGINT AS n_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(quantity * total_price)::DOUBLE AS total_revenue
FROM ({APPLY_PRICE_FIXES_SQL}) GROUP BY ALL
"""

__all__ = [
    "MAINTAIN_PRODUCT_TOTALS_SQL",
    "REVERT_PRICE_FIXES_SQL",
    "RECOVER_UNKNOWN_PRODUCT_ORDERS_SQL",
    "CATEGORY_SALES_AT_PURCHASE_SQL",
    "APPLY_PRICE_FIXES_SQL",
    "AUDIT_PRICE_FIXES_SQL",
    "CONVERT_PRICE_BY_DATE_SQL",
    "CONVERT_PRICE_BY_ID_SQL",
    "CONVERT_PRICE_BY_RATE_TABLE_SQL",
    "ENRICH_WITH_CATEGORY_SQL",
    "EXPORT_DUAL_CURRENCY_SQL",
    "EXPORT_KPI_SUMMARY_SQL",
    "EXPORT_ORDER_INFORMATION_SQL",
    "INGEST_ORDERS_BATCH_SQL",
]
