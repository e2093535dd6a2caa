"""Every deterministic query against its reference SQL, over the dirty tables.

The ``odd`` folder holds the tables with extra nulls, repeated rows and
repeated keys; ``sf0.001`` is the smallest regular folder.
"""

import pytest

from conftest import duck_over
from helpers import assert_same_rows
from shoplane.plans import loads, loads_sql, reports, reports_sql, sales, sales_sql

PAIRS = {
    "merge_products": (sales.merge_products, sales_sql.MERGE_PRODUCTS_SQL),
    "validate_catalog_uploads": (sales.validate_catalog_uploads, sales_sql.VALIDATE_CATALOG_UPLOADS_SQL),
    "catalog_as_of": (sales.catalog_as_of, sales_sql.CATALOG_AS_OF_SQL),
    "product_price_history": (sales.product_price_history, sales_sql.PRODUCT_PRICE_HISTORY_SQL),
    "catalog_upload_changes": (sales.catalog_upload_changes, sales_sql.CATALOG_UPLOAD_CHANGES_SQL),
    "unsold_products": (sales.unsold_products, sales_sql.UNSOLD_PRODUCTS_SQL),
    "filter_valid_orders": (sales.filter_valid_orders, sales_sql.FILTER_VALID_ORDERS_SQL),
    "enrich_orders": (sales.enrich_orders, sales_sql.ENRICH_ORDERS_SQL),
    "quarantine_rejected_orders": (sales.quarantine_rejected_orders, sales_sql.QUARANTINE_REJECTED_ORDERS_SQL),
    "ingest_run_summary": (sales.ingest_run_summary, sales_sql.INGEST_RUN_SUMMARY_SQL),
    "unknown_products_seen": (sales.unknown_products_seen, sales_sql.UNKNOWN_PRODUCTS_SEEN_SQL),
    "busiest_order_date": (sales.busiest_order_date, sales_sql.BUSIEST_ORDER_DATE_SQL),
    "top_product": (sales.top_product, sales_sql.TOP_PRODUCT_SQL),
    "top_product_with_revenue": (sales.top_product_with_revenue, sales_sql.TOP_PRODUCT_WITH_REVENUE_SQL),
    "top_categories": (sales.top_categories, sales_sql.TOP_CATEGORIES_SQL),
    "top_categories_recent": (sales.top_categories_recent, sales_sql.TOP_CATEGORIES_RECENT_SQL),
    "orders_per_date": (sales.orders_per_date, sales_sql.ORDERS_PER_DATE_SQL),
    "units_per_product": (sales.units_per_product, sales_sql.UNITS_PER_PRODUCT_SQL),
    "revenue_per_product": (sales.revenue_per_product, sales_sql.REVENUE_PER_PRODUCT_SQL),
    "units_per_category": (sales.units_per_category, sales_sql.UNITS_PER_CATEGORY_SQL),
    "category_performance": (reports.category_performance, reports_sql.CATEGORY_PERFORMANCE_SQL),
    "products_bought_together": (reports.products_bought_together, reports_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "category_monthly_growth": (reports.category_monthly_growth, reports_sql.CATEGORY_MONTHLY_GROWTH_SQL),
    "daily_averages": (reports.daily_averages, reports_sql.DAILY_AVERAGES_SQL),
    "daily_sales_totals": (reports.daily_sales_totals, reports_sql.DAILY_SALES_TOTALS_SQL),
    "product_leaderboard": (reports.product_leaderboard, reports_sql.PRODUCT_LEADERBOARD_SQL),
    "top_products_per_category": (reports.top_products_per_category, reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "late_rows_summary": (reports.late_rows_summary, reports_sql.LATE_ROWS_SUMMARY_SQL),
    "price_sensitivity": (reports.price_sensitivity, reports_sql.PRICE_SENSITIVITY_SQL),
    "price_change_impact": (reports.price_change_impact, reports_sql.PRICE_CHANGE_IMPACT_SQL),
    "customer_order_frequency": (reports.customer_order_frequency, reports_sql.CUSTOMER_ORDER_FREQUENCY_SQL),
    "sales_anomalies": (reports.sales_anomalies, reports_sql.SALES_ANOMALIES_SQL),
    "convert_price_by_date": (reports.convert_price_by_date, reports_sql.CONVERT_PRICE_BY_DATE_SQL),
    "convert_price_by_id": (reports.convert_price_by_id, reports_sql.CONVERT_PRICE_BY_ID_SQL),
    "convert_price_by_rate_table": (reports.convert_price_by_rate_table, reports_sql.CONVERT_PRICE_BY_RATE_TABLE_SQL),
    "apply_price_fixes": (reports.apply_price_fixes, reports_sql.APPLY_PRICE_FIXES_SQL),
    "audit_price_fixes": (reports.audit_price_fixes, reports_sql.AUDIT_PRICE_FIXES_SQL),
    "daily_conversion_rate": (reports.daily_conversion_rate, reports_sql.DAILY_CONVERSION_RATE_SQL),
    "user_category_affinity": (reports.user_category_affinity, reports_sql.USER_CATEGORY_AFFINITY_SQL),
    "sales_baseline": (reports.sales_baseline, reports_sql.SALES_BASELINE_SQL),
    "route_delivery_sla": (reports.route_delivery_sla, reports_sql.ROUTE_DELIVERY_SLA_SQL),
    "order_fulfilment": (reports.order_fulfilment, reports_sql.ORDER_FULFILMENT_SQL),
    "customer_retention": (reports.customer_retention, reports_sql.CUSTOMER_RETENTION_SQL),
    "abandoned_carts": (reports.abandoned_carts, reports_sql.ABANDONED_CARTS_SQL),
    "restated_monthly_revenue": (reports.restated_monthly_revenue, reports_sql.RESTATED_MONTHLY_REVENUE_SQL),
    "carrier_delivery_performance": (reports.carrier_delivery_performance, reports_sql.CARRIER_DELIVERY_PERFORMANCE_SQL),
}

JOB_PAIRS = {
    "merge_products_job": (loads.merge_products, sales_sql.MERGE_PRODUCTS_SQL),
    "ingest_orders_batch": (loads.ingest_orders_batch, loads_sql.INGEST_ORDERS_BATCH_SQL),
    "enrich_with_category": (loads.enrich_with_category, loads_sql.ENRICH_WITH_CATEGORY_SQL),
    "apply_price_fixes_job": (loads.apply_price_fixes, loads_sql.APPLY_PRICE_FIXES_SQL),
    "audit_price_fixes_job": (loads.audit_price_fixes, loads_sql.AUDIT_PRICE_FIXES_SQL),
    "maintain_product_totals": (loads.maintain_product_totals, loads_sql.MAINTAIN_PRODUCT_TOTALS_SQL),
    "maintain_order_counts": (loads.maintain_order_counts, loads_sql.MAINTAIN_ORDER_COUNTS_SQL),
    "retract_catalog_upload": (loads.retract_catalog_upload, loads_sql.RETRACT_CATALOG_UPLOAD_SQL),
    "revert_price_fixes": (loads.revert_price_fixes, loads_sql.REVERT_PRICE_FIXES_SQL),
    "convert_price_by_id_job": (loads.convert_price_by_id, loads_sql.CONVERT_PRICE_BY_ID_SQL),
    "convert_price_by_rate_table_job": (loads.convert_price_by_rate_table, loads_sql.CONVERT_PRICE_BY_RATE_TABLE_SQL),
    "recover_unknown_product_orders": (loads.recover_unknown_product_orders, loads_sql.RECOVER_UNKNOWN_PRODUCT_ORDERS_SQL),
    "export_order_information": (loads.export_order_information, loads_sql.EXPORT_ORDER_INFORMATION_SQL),
    "export_dual_currency": (loads.export_dual_currency, loads_sql.EXPORT_DUAL_CURRENCY_SQL),
    "export_kpi_summary": (loads.export_kpi_summary, loads_sql.EXPORT_KPI_SUMMARY_SQL),
    "category_sales_at_purchase": (loads.category_sales_at_purchase, loads_sql.CATEGORY_SALES_AT_PURCHASE_SQL),
}


@pytest.fixture(scope="module")
def odd(data_root):
    folder = str(data_root / "odd")
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql_on_dirty_tables(spark, odd, name):
    folder, con = odd
    fn, sql = PAIRS[name]
    assert_same_rows(fn(spark, folder).collect(), con.sql(sql).fetchall())


@pytest.mark.parametrize("name", sorted(JOB_PAIRS))
def test_job_matches_sql_on_smallest_tables(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    fn, sql = JOB_PAIRS[name]
    assert_same_rows(fn(spark, folder).collect(), duck_over(folder).sql(sql).fetchall())


def test_approximate_counts_within_bound(spark, data_root):
    folder = str(data_root / "odd")
    exact = {r[0]: r[1] for r in sales.orders_per_date(spark, folder).collect()}
    approx = {r[0]: r[1] for r in sales.orders_per_date_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= -(-n * 12 // 1000)


def test_daily_active_users_within_bound(spark, data_root):
    folder = str(data_root / "odd")
    con = duck_over(folder)
    exact = dict(con.sql(
        "SELECT (event_ts AT TIME ZONE 'UTC')::DATE, count(DISTINCT user_id) FROM web_events GROUP BY 1"
    ).fetchall())
    approx = {r[0]: r[1] for r in reports.daily_active_users_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= -(-n * 2 // 100)
