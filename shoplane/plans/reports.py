"""Reports, repairs and site analytics over a folder of shop tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions.money import MONEY_DECIMAL, line_revenue
from shoplane.functions.time import month_start, utc_date
from shoplane.operators import baskets, catalog, ingest, kpis, logistics, repairs, reports, web
from shoplane.operators.joins import lookup_join
from shoplane.plans.sales import facts
from shoplane.sources import tables

# Calendar of the order history (used where days without orders count as 0).
HISTORY_START = dt.date(2024, 1, 1)
HISTORY_END = dt.date(2025, 12, 31)
# Order dates and ids of the two original fixed-rate repair requests.
REPAIR_DATES = [dt.date(2024, 12, 10), dt.date(2024, 12, 11)]
REPAIR_ORDER_IDS = [5000000011, 5000000050]
# Order-date range repaired with looked-up daily rates.
RATE_TABLE_START = dt.date(2024, 12, 1)
RATE_TABLE_END = dt.date(2024, 12, 31)
# The year of hourly purchases that live sales alerts compare against.
BASELINE_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASELINE_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.catalog_uploads(spark, tables_dir)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = reports.per_product_order(facts(spark, tables_dir))
    with_cat = catalog.with_final_category(per, _uploads(spark, tables_dir))
    return reports.category_performance(with_cat)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(facts(spark, tables_dir))


def category_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = facts(spark, tables_dir).where(F.col("order_created_date").isNotNull())
    per = f.groupBy("product_id", month_start("order_created_date").alias("month")).agg(
        F.sum(line_revenue().cast(MONEY_DECIMAL)).alias("revenue_dec")
    )
    with_cat = catalog.with_final_category(per, _uploads(spark, tables_dir))
    return reports.category_monthly_growth(with_cat)


def daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_averages(facts(spark, tables_dir))


def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales_totals(facts(spark, tables_dir))


def product_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_leaderboard(facts(spark, tables_dir), 10)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = kpis.units_per_product(facts(spark, tables_dir))
    with_cat = catalog.with_final_category(per, _uploads(spark, tables_dir))
    return reports.top_products_per_category(with_cat, 3)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.raw_orders(spark, tables_dir)
    return ingest.accepted_lines(ingest.classify_lines(raw, _uploads(spark, tables_dir)))


def late_rows_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_rows_summary(_accepted(spark, tables_dir), utc_date("landed_at"))


def price_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_sensitivity(facts(spark, tables_dir))


def price_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_change_impact(facts(spark, tables_dir))


def customer_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_order_frequency(_accepted(spark, tables_dir))


def sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_anomalies(facts(spark, tables_dir), HISTORY_START, HISTORY_END, 8, 3.0)


def convert_price_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.convert_price_by_date(
        facts(spark, tables_dir), REPAIR_DATES, repairs.DEFAULT_BRL_USD_RATE
    )


def convert_price_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.convert_price_by_id(
        facts(spark, tables_dir), REPAIR_ORDER_IDS, repairs.DEFAULT_BRL_USD_RATE
    )


def convert_price_by_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.convert_price_by_rate_table(
        facts(spark, tables_dir), tables.fx_rates(spark, tables_dir), RATE_TABLE_START, RATE_TABLE_END
    )


def apply_price_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.apply_price_fixes(
        facts(spark, tables_dir), tables.price_fixes(spark, tables_dir), tables.fx_rates(spark, tables_dir)
    )


def audit_price_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.audit_price_fixes(
        facts(spark, tables_dir), tables.price_fixes(spark, tables_dir), tables.fx_rates(spark, tables_dir)
    )


def daily_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.daily_conversion_rate(tables.web_events(spark, tables_dir))


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.daily_active_users_approx(tables.web_events(spark, tables_dir))


def user_category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = web.item_events(tables.web_events(spark, tables_dir)).select("user_id", "product_id")
    with_cat = catalog.with_final_category(items, _uploads(spark, tables_dir))
    return web.user_category_affinity(with_cat)


def sales_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.sales_baseline(tables.web_events(spark, tables_dir), BASELINE_START, BASELINE_END)


def carrier_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.carrier_delivery_performance(tables.shipments(spark, tables_dir))


def route_delivery_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of parcels delivered within the promised days per route and service."""
    return logistics.route_delivery_sla(tables.shipments(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest date, top product and top three categories as five KPI rows."""
    f = facts(spark, tables_dir)
    uploads = _uploads(spark, tables_dir)
    day = kpis.busiest_order_date(f, 1)
    day_rev = f.groupBy("order_created_date").agg(
        F.sum(line_revenue().cast(MONEY_DECIMAL)).cast("double").alias("revenue")
    )
    day_row = day.join(day_rev, day.order_created_date.eqNullSafe(day_rev.order_created_date), "left").select(
        F.lit("busiest_order_date").alias("kpi"),
        F.lit(1).alias("rank"),
        F.coalesce(F.date_format(day.order_created_date, "yyyy-MM-dd"), F.lit("")).alias("item"),
        F.col("total_orders").alias("amount"),
        "revenue",
    )
    prod = kpis.top_product_with_revenue(f, 1).select(
        F.lit("top_product").alias("kpi"),
        F.lit(1).alias("rank"),
        F.col("product_id").cast("string").alias("item"),
        F.col("total_quantity").alias("amount"),
        F.col("total_revenue").alias("revenue"),
    )
    per_product = catalog.with_final_category(kpis.product_totals(f), uploads)
    per_cat = per_product.groupBy("category").agg(
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.sum("_revenue_dec").cast("double").alias("revenue"),
    )
    top3 = per_cat.orderBy(F.desc("total_quantity"), F.asc_nulls_first("category")).limit(3)
    cats = top3.select(
        F.lit("top_categories").alias("kpi"),
        F.row_number()
        .over(Window.orderBy(F.desc("total_quantity"), F.asc_nulls_first("category")))
        .alias("rank"),
        F.coalesce(F.col("category"), F.lit("")).alias("item"),
        F.col("total_quantity").alias("amount"),
        "revenue",
    )
    out = day_row.unionByName(prod).unionByName(cats)
    return out.select(
        "kpi", F.col("rank").cast("int"), "item", F.col("amount").cast("long"), F.col("revenue").cast("double")
    )


def order_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders next to their parcels: never shipped, lost, open, delivered, or parcels without an order."""
    return logistics.order_fulfilment(facts(spark, tables_dir), tables.shipments(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_retention(_accepted(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in carts, with the price when added and the catalog's name and price now."""
    uploads = _uploads(spark, tables_dir)
    now = catalog.merge_products(uploads).select(
        F.col("id").alias("_id"), F.col("name").alias("product_name"), F.col("price").alias("price_now")
    )
    carts = web.abandoned_carts(tables.web_events(spark, tables_dir))
    return lookup_join(carts, now, "product_id", "_id", broadcast=catalog.catalog_fits_broadcast(uploads)).drop("_id")


def restated_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category as first reported, and after all price repairs."""
    per = repairs.revenue_before_and_after(
        facts(spark, tables_dir), tables.price_fixes(spark, tables_dir), tables.fx_rates(spark, tables_dir)
    )
    return catalog.with_final_category(per, _uploads(spark, tables_dir)).groupBy("category", "month").agg(
        F.sum("n_repaired_lines").alias("n_repaired_lines"),
        F.sum("reported").cast("double").alias("reported_revenue"),
        F.sum("restated").cast("double").alias("restated_revenue"),
    )
