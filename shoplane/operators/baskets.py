"""Which products customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.operators.joins import lookup_join


def products_bought_together(facts: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, and how far that exceeds chance.

    Columns: product_a (the lower id), product_b, n_together (orders with both), n_orders_a,
    n_orders_b and lift, which is 1 where the two are bought independently. Orders without
    an id don't count. The join is by order, and pairs are summed before they are shuffled.
    """
    held = facts.where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    pairs = held.select("order_id", F.col("product_id").alias("product_a")).join(held.select("order_id", F.col("product_id").alias("product_b")), "order_id")
    pairs = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_together"))
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    for side in ("a", "b"):
        own = counts.select(F.col("product_id").alias("counted"), F.col("n_orders").alias(f"n_orders_{side}"))
        pairs = lookup_join(pairs, own, f"product_{side}", "counted", ["product_a", "product_b"]).drop("counted")
    orders = held.select("order_id").distinct().agg(F.count(F.lit(1)).alias("orders"))  # one row
    lift = F.col("n_together") * F.col("orders") / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return pairs.join(F.broadcast(orders)).select("product_a", "product_b", "n_together", "n_orders_a", "n_orders_b", lift.alias("lift"))
