"""Sales questions over the order fact table.

All take fact rows (order_created_date, order_id, product_id,
product_name, quantity, total_price). ``total_price`` is a unit price, so
revenue is quantity times total_price; NULL prices are skipped and a group
without any price has NULL revenue. Top-k answers break ties by the
ascending group key with NULL first, so they are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.money import line_revenue, money_sum

# Sketch size for approximate distinct counts: 2^18 registers give a
# relative standard error of about 0.2%.
HLL_LG_K = 18


def _revenue() -> Column:
    return money_sum(line_revenue())


def orders_per_date(facts: DataFrame) -> DataFrame:
    """Exact distinct non-null order ids per order date (NULL date is a group)."""
    return facts.groupBy("order_created_date").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders")
    )


def orders_per_date_approx(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct order ids per order date.

    Sketches merge across partitions, so each task keeps one small sketch
    per date instead of shuffling every (date, order) pair.
    """
    return facts.groupBy("order_created_date").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)), F.lit(0)
        )
        .cast("long")
        .alias("total_orders")
    )


def busiest_order_date(facts: DataFrame, k: int = 1) -> DataFrame:
    return (
        orders_per_date(facts)
        .orderBy(F.desc("total_orders"), F.asc_nulls_first("order_created_date"))
        .limit(k)
    )


def units_per_product(facts: DataFrame) -> DataFrame:
    return facts.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))


def revenue_per_product(facts: DataFrame) -> DataFrame:
    """Orders, units and revenue per product in one aggregate."""
    return facts.groupBy("product_id").agg(
        F.count_distinct("order_id").cast("long").alias("n_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        _revenue().alias("total_revenue"),
    )


def top_product(facts: DataFrame, k: int = 1) -> DataFrame:
    return (
        units_per_product(facts)
        .orderBy(F.desc("total_quantity"), F.asc_nulls_first("product_id"))
        .limit(k)
    )


def top_product_with_revenue(facts: DataFrame, k: int = 1) -> DataFrame:
    """Most units sold, with the product's revenue; ranked by units, not revenue."""
    per_product = facts.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        _revenue().alias("total_revenue"),
    )
    return per_product.orderBy(F.desc("total_quantity"), F.asc_nulls_first("product_id")).limit(k)


def product_totals(facts: DataFrame) -> DataFrame:
    """Units and revenue per product: the pre-aggregate that category
    reports join to the catalog, so the join sees one row per product
    instead of one per order line."""
    return facts.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(line_revenue().cast("decimal(38,9)")).alias("_revenue_dec"),
    )


def units_per_category(product_categories: DataFrame) -> DataFrame:
    """Units per category from per-product totals carrying ``category``."""
    return product_categories.groupBy("category").agg(
        F.sum("total_quantity").cast("long").alias("total_quantity")
    )


def top_categories(product_categories: DataFrame, k: int = 3) -> DataFrame:
    return (
        units_per_category(product_categories)
        .orderBy(F.desc("total_quantity"), F.asc_nulls_first("category"))
        .limit(k)
    )


def months_before(as_of: dt.date, months: int) -> Column:
    return F.add_months(F.lit(as_of), -months)


def filter_recent_months(facts: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``months`` calendar months."""
    return facts.where(F.col("order_created_date") >= months_before(as_of, months))
