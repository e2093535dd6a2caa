"""Reference SQL (DuckDB dialect) for the sales queries, used as test oracles.

Each constant computes, over the raw tables registered as views under their
own names, what the matching query in ``shoplane.plans`` returns. They share
one derivation of the fact rows from ``raw_orders`` and
``catalog_uploads``, written independently of the DataFrame code.
"""

from __future__ import annotations

from shoplane.functions.parsing import _ASCII_OF_OTHER_DIGITS, _OTHER_DIGITS

_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _int(col: str) -> str:
    t = f"translate({_trim(col)}, '{_OTHER_DIGITS}', '{_ASCII_OF_OTHER_DIGITS}')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(_[0-9]+)*') "
        f"THEN TRY_CAST(replace({t}, '_', '') AS BIGINT) END)"
    )


def _blank(col: str) -> str:
    return f"({col} IS NULL OR {_trim(col)} = '')"


def _unquoted(col: str) -> str:
    return f"regexp_replace({col}, '^''+|''+$', '', 'g')"


def _date(col: str) -> str:
    t = _unquoted(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST({t} AS DATE) END)"
    )


# Accepted catalog uploads, the per-id version intervals, the final catalog,
# the distinct raw lines with their reject reason, and the fact rows.
CLASSIFIED_LINES_CTE = f"""
accepted_uploads AS (
  SELECT upload_file, uploaded_at FROM catalog_uploads GROUP BY upload_file, uploaded_at
  HAVING count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) = count(DISTINCT id)
),
accepted_rows AS (
  SELECT c.* FROM catalog_uploads c
  JOIN accepted_uploads a ON c.upload_file = a.upload_file AND c.uploaded_at = a.uploaded_at
),
versions AS (
  SELECT id, name, category, price, uploaded_at AS v_from,
         lead(uploaded_at) OVER (PARTITION BY id ORDER BY uploaded_at, upload_file) AS v_to
  FROM accepted_rows
),
final_catalog AS (
  SELECT id, name, category, price FROM versions WHERE v_to IS NULL
),
lines AS (
  SELECT src_file, line_no, any_value(landed_at) AS landed_at, any_value(id) AS id,
         any_value(product_id) AS product_id, any_value(quantity) AS quantity,
         any_value(created_date) AS created_date, any_value(customer_id) AS customer_id,
         count(*) AS n_copies
  FROM raw_orders GROUP BY src_file, line_no
),
parsed AS (
  SELECT *, {_int('product_id')} AS pid, {_int('quantity')} AS qty, {_int('id')} AS oid,
         {_blank('id')} AS id_blank, {_date('created_date')} AS odate,
         {_blank(_unquoted('created_date'))} AS date_blank
  FROM lines
),
classified AS (
  SELECT p.*, v.id AS vid, v.name AS product_name, v.price AS total_price, v.category AS landed_category,
    CASE WHEN p.pid IS NULL THEN 'invalid_product_id'
         WHEN p.qty IS NULL THEN 'invalid_quantity'
         WHEN v.id IS NULL THEN 'unknown_product'
         WHEN NOT p.id_blank AND p.oid IS NULL THEN 'invalid_order_id'
         WHEN NOT p.date_blank AND p.odate IS NULL THEN 'invalid_date' END AS reject_reason
  FROM parsed p LEFT JOIN versions v
    ON p.qty IS NOT NULL AND p.pid = v.id AND v.v_from <= p.landed_at
       AND (v.v_to IS NULL OR p.landed_at < v.v_to)
),
facts AS (
  SELECT odate AS order_created_date, oid AS order_id, pid AS product_id, product_name,
         qty AS quantity, total_price, src_file, line_no, landed_at, customer_id, landed_category
  FROM classified WHERE reject_reason IS NULL
)"""


def with_facts(select: str) -> str:
    return f"WITH {CLASSIFIED_LINES_CTE}\n{select}"


ORDER_FACTS_SQL = with_facts(
    "SELECT order_created_date, order_id, product_id, product_name, quantity, total_price FROM facts"
)

FILTER_VALID_ORDERS_SQL = f"""
SELECT src_file, line_no, id, {_int('product_id')} AS product_id, {_int('quantity')} AS quantity, created_date
FROM raw_orders
WHERE {_int('product_id')} IS NOT NULL AND {_int('quantity')} IS NOT NULL
"""

ENRICH_ORDERS_SQL = with_facts(
    f"""
SELECT r.src_file, r.line_no, {_int('r.product_id')} AS product_id, {_int('r.quantity')} AS quantity,
       v.name AS product_name, v.price AS total_price
FROM raw_orders r JOIN versions v
  ON {_int('r.product_id')} = v.id AND v.v_from <= r.landed_at AND (v.v_to IS NULL OR r.landed_at < v.v_to)
WHERE {_int('r.quantity')} IS NOT NULL
"""
)

ENRICH_WITH_CATEGORY_SQL = with_facts(
    "SELECT order_created_date, order_id, product_id, product_name, quantity, total_price, "
    "landed_category AS category FROM facts"
)

QUARANTINE_REJECTED_ORDERS_SQL = with_facts(
    "SELECT src_file, line_no, landed_at, id, product_id, quantity, created_date, reject_reason "
    "FROM classified WHERE reject_reason IS NOT NULL"
)

INGEST_RUN_SUMMARY_SQL = with_facts(
    """
SELECT src_file, min(landed_at) AS landed_at, sum(n_copies)::BIGINT AS n_delivered,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS n_accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS n_rejected,
       ceil(count(*) FILTER (WHERE reject_reason IS NULL) / 10000.0)::BIGINT AS n_chunks
FROM classified GROUP BY src_file
"""
)

MERGE_PRODUCTS_SQL = with_facts("SELECT id, name, category, price FROM final_catalog")

VALIDATE_CATALOG_UPLOADS_SQL = """
WITH per_id AS (
  SELECT upload_file, uploaded_at, id, count(*) AS n FROM catalog_uploads GROUP BY ALL
)
SELECT upload_file, uploaded_at, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS n_null_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1)::BIGINT AS n_repeated_ids,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0) = 0
         AND count(*) FILTER (WHERE id IS NOT NULL AND n > 1) = 0 AS accepted,
       CASE WHEN coalesce(sum(n) FILTER (WHERE id IS NULL), 0) > 0 THEN 'null_id'
            WHEN count(*) FILTER (WHERE id IS NOT NULL AND n > 1) > 0 THEN 'duplicate_id' END AS reason
FROM per_id GROUP BY upload_file, uploaded_at
"""

CATALOG_AS_OF_SQL = with_facts(
    """
SELECT id, name, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, upload_file DESC) AS rn
  FROM accepted_rows WHERE uploaded_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
) WHERE rn = 1
"""
)

PRODUCT_PRICE_HISTORY_SQL = with_facts(
    """
SELECT id AS product_id, uploaded_at AS valid_from,
       lead(uploaded_at) OVER (PARTITION BY id ORDER BY uploaded_at, upload_file) AS valid_to, price
FROM (
  SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
  FROM accepted_rows WINDOW w AS (PARTITION BY id ORDER BY uploaded_at, upload_file)
) WHERE rn = 1 OR prev_price IS DISTINCT FROM price
"""
)

CATALOG_UPLOAD_CHANGES_SQL = with_facts(
    """
SELECT upload_file, uploaded_at,
  count(*) FILTER (WHERE rn = 1)::BIGINT AS n_inserted,
  count(*) FILTER (WHERE rn > 1)::BIGINT AS n_updated,
  count(*) FILTER (WHERE rn > 1 AND prev_price IS DISTINCT FROM price)::BIGINT AS n_price_changes,
  count(*) FILTER (WHERE rn > 1 AND prev_category IS DISTINCT FROM category)::BIGINT AS n_category_changes,
  count(*) FILTER (WHERE name IS NULL OR category IS NULL OR price IS NULL)::BIGINT AS n_nulled
FROM (
  SELECT *, lag(price) OVER w AS prev_price, lag(category) OVER w AS prev_category,
         row_number() OVER w AS rn
  FROM accepted_rows WINDOW w AS (PARTITION BY id ORDER BY uploaded_at, upload_file)
) GROUP BY upload_file, uploaded_at
"""
)

UNSOLD_PRODUCTS_SQL = with_facts(
    "SELECT * FROM final_catalog WHERE id NOT IN (SELECT product_id FROM facts)"
)

UNKNOWN_PRODUCTS_SEEN_SQL = with_facts(
    """
SELECT pid AS product_id, count(*)::BIGINT AS n_lines, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at,
       pid IN (SELECT id FROM final_catalog) AS in_final_catalog
FROM classified WHERE reject_reason = 'unknown_product' GROUP BY pid
"""
)

ORDERS_PER_DATE_SQL = with_facts(
    "SELECT order_created_date, count(DISTINCT order_id)::BIGINT AS total_orders FROM facts GROUP BY 1"
)

BUSIEST_ORDER_DATE_SQL = with_facts(
    """
SELECT order_created_date, count(DISTINCT order_id)::BIGINT AS total_orders FROM facts GROUP BY 1
ORDER BY total_orders DESC, order_created_date ASC NULLS FIRST LIMIT 1
"""
)

UNITS_PER_PRODUCT_SQL = with_facts(
    "SELECT product_id, sum(quantity)::BIGINT AS total_quantity FROM facts GROUP BY 1"
)

REVENUE_PER_PRODUCT_SQL = with_facts(
    """
SELECT product_id, count(DISTINCT order_id)::BIGINT AS n_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * total_price)::DOUBLE AS total_revenue
FROM facts GROUP BY 1
"""
)

TOP_PRODUCT_SQL = with_facts(
    """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity FROM facts GROUP BY 1
ORDER BY total_quantity DESC, product_id ASC NULLS FIRST LIMIT 1
"""
)

TOP_PRODUCT_WITH_REVENUE_SQL = with_facts(
    """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * total_price)::DOUBLE AS total_revenue
FROM facts GROUP BY 1 ORDER BY total_quantity DESC, product_id ASC NULLS FIRST LIMIT 1
"""
)

UNITS_PER_CATEGORY_SQL = with_facts(
    """
SELECT c.category, sum(f.quantity)::BIGINT AS total_quantity
FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id GROUP BY 1
"""
)

TOP_CATEGORIES_SQL = with_facts(
    """
SELECT c.category, sum(f.quantity)::BIGINT AS total_quantity
FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id GROUP BY 1
ORDER BY total_quantity DESC, category ASC NULLS FIRST LIMIT 3
"""
)

TOP_CATEGORIES_RECENT_SQL = with_facts(
    """
SELECT c.category, sum(f.quantity)::BIGINT AS total_quantity
FROM facts f LEFT JOIN final_catalog c ON f.product_id = c.id
WHERE f.order_created_date >= DATE '2025-09-30'
GROUP BY 1 ORDER BY total_quantity DESC, category ASC NULLS FIRST LIMIT 3
"""
)
