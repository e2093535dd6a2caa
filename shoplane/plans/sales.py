"""Sales questions answered from the raw order feed and the catalog history.

The fact rows are derived lazily from ``raw_orders`` and
``catalog_uploads`` (validation, as-of enrichment), so every query reads
the whole feed and Catalyst prunes each scan to the columns it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import catalog, ingest, kpis
from shoplane.sources import tables

# As-of date of the "recent months" category report.
RECENT_AS_OF = dt.date(2025, 12, 31)


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.raw_orders(spark, tables_dir)
    uploads = tables.catalog_uploads(spark, tables_dir)
    return ingest.order_facts(raw, uploads)


def delivered_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows in which a line delivered twice counts twice: enough to count distinct orders."""
    raw = tables.raw_orders(spark, tables_dir)
    uploads = tables.catalog_uploads(spark, tables_dir)
    return ingest.order_facts(raw, uploads, lines_of=ingest.repeated_lines)


def _product_categories(spark: SparkSession, tables_dir: str, fact_rows: DataFrame) -> DataFrame:
    uploads = tables.catalog_uploads(spark, tables_dir)
    return catalog.with_final_category(kpis.product_totals(fact_rows), uploads)


def busiest_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.busiest_order_date(delivered_facts(spark, tables_dir), 1)


def top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_product(facts(spark, tables_dir), 1)


def top_product_with_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.top_product_with_revenue(facts(spark, tables_dir), 1)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_product = _product_categories(spark, tables_dir, facts(spark, tables_dir))
    return kpis.top_categories(per_product, 3)


def top_categories_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    recent = kpis.filter_recent_months(facts(spark, tables_dir), RECENT_AS_OF, 3)
    per_product = _product_categories(spark, tables_dir, recent)
    return kpis.top_categories(per_product, 3)


def orders_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.orders_per_date(delivered_facts(spark, tables_dir))


def orders_per_date_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.orders_per_date_approx(delivered_facts(spark, tables_dir))


def units_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.units_per_product(facts(spark, tables_dir))


def revenue_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.revenue_per_product(facts(spark, tables_dir))


def units_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_product = _product_categories(spark, tables_dir, facts(spark, tables_dir))
    return kpis.units_per_category(per_product)


def filter_valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.filter_valid_orders(tables.raw_orders(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.enrich_orders(
        tables.raw_orders(spark, tables_dir), tables.catalog_uploads(spark, tables_dir)
    )


def enrich_with_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows plus the category as of landing."""
    raw = tables.raw_orders(spark, tables_dir)
    uploads = tables.catalog_uploads(spark, tables_dir)
    accepted = ingest.accepted_lines(ingest.classify_lines(raw, uploads))
    return accepted.select(*ingest.FACT_COLUMNS, "category")


def quarantine_rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.raw_orders(spark, tables_dir)
    uploads = tables.catalog_uploads(spark, tables_dir)
    return ingest.quarantine(ingest.classify_lines(raw, uploads))


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.raw_orders(spark, tables_dir)
    uploads = tables.catalog_uploads(spark, tables_dir)
    return ingest.run_summary(ingest.classify_lines(raw, uploads))


def merge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.merge_products(tables.catalog_uploads(spark, tables_dir))


def validate_catalog_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.validate_uploads(tables.catalog_uploads(spark, tables_dir))


# Moment at which the point-in-time catalog report is taken.
CATALOG_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def catalog_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_at(tables.catalog_uploads(spark, tables_dir), CATALOG_AS_OF)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_price_history(tables.catalog_uploads(spark, tables_dir))


def catalog_upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_upload_changes(tables.catalog_uploads(spark, tables_dir))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final-catalog products that no accepted order line names."""
    sold = facts(spark, tables_dir).select(F.col("product_id").alias("id")).distinct()
    final = merge_products(spark, tables_dir)
    return final.join(sold, "id", "left_anti")


def unknown_products_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that orders named before (or without) any catalog listing."""
    raw = tables.raw_orders(spark, tables_dir)
    uploads = tables.catalog_uploads(spark, tables_dir)
    unknown = ingest.classify_lines(raw, uploads).where(F.col("reject_reason") == "unknown_product")
    per_product = unknown.groupBy(F.col("product_id_value").alias("product_id")).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    final_ids = catalog.merge_products(uploads).select(F.col("id").alias("_id"), F.lit(True).alias("_in"))
    joined = per_product.join(final_ids, per_product.product_id == final_ids._id, "left")
    return joined.select(
        "product_id",
        "n_lines",
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_final_catalog"),
    )
