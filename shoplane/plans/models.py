"""Model-backed queries over a folder of shop tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.models import clusters, delivery, demand, forecast, recommend
from shoplane.operators import catalog, ingest, web
from shoplane.plans import reports
from shoplane.plans.sales import facts
from shoplane.sources import tables

# Shipments ordered before this instant train the delivery model; later ones are estimated.
DELIVERY_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
FORECAST_TRAIN = (dt.date(2024, 1, 1), dt.date(2025, 6, 30))
DEMAND_AS_OF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
FORECAST_DAYS = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))


def user_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters.cluster_users(reports.user_category_affinity(spark, tables_dir), k=5)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best products of the current catalog for each user."""
    items = web.item_events(tables.web_events(spark, tables_dir))
    listed = catalog.merge_products(tables.catalog_uploads(spark, tables_dir)).select(F.col("id").alias("product_id"))
    return recommend.recommend_products(items.join(listed, "product_id", "left_semi"), k=10)


def delivery_date_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.estimate_delivery(tables.shipments(spark, tables_dir), DELIVERY_CUTOFF)


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_daily_revenue(facts(spark, tables_dir), *FORECAST_TRAIN, *FORECAST_DAYS)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines expected of each product in the last quarter of 2025, forecast on its first day, and their true number."""
    judged = ingest.classify_lines(tables.raw_orders(spark, tables_dir), tables.catalog_uploads(spark, tables_dir))
    return demand.forecast_demand(ingest.accepted_lines(judged), DEMAND_AS_OF)
