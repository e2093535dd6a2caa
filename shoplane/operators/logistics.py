"""Delivery performance of carriers and routes, and the parcels of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.money import line_revenue, money_sum

_MICROS_PER_DAY = 86_400_000_000.0


def carrier_delivery_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier and service: parcels, delivered and lost shares, and
    delivery-time mean, median and 90th percentile in days.

    Repeated parcel rows count once. Delivery time runs from the order to
    the delivery of delivered parcels.
    """
    parcels = shipments.dropDuplicates(["shipment_id"])
    days = F.when(
        (F.col("status") == "delivered") & F.col("delivered_at").isNotNull(),
        (F.unix_micros("delivered_at") - F.unix_micros("ordered_at")) / F.lit(_MICROS_PER_DAY),
    )
    per = parcels.groupBy("carrier", "service").agg(
        F.count(F.lit(1)).cast("long").alias("n_parcels"),
        F.count(days).cast("long").alias("n_delivered"),
        F.count(F.when(F.col("status") == "lost", True)).cast("long").alias("n_lost"),
        F.avg(days).alias("avg_days"),
        F.percentile(days, 0.5).alias("median_days"),
        F.percentile(days, 0.9).alias("p90_days"),
    )
    return per.select(
        "carrier",
        "service",
        "n_parcels",
        (F.col("n_delivered") / F.col("n_parcels")).alias("delivered_share"),
        (F.col("n_lost") / F.col("n_parcels")).alias("lost_share"),
        "avg_days",
        "median_days",
        "p90_days",
    )


PROMISED_DAYS = {"express": 6, "standard": 8, "bulky": 11}


def route_delivery_sla(shipments: DataFrame, promised_days: dict[str, int] = PROMISED_DAYS) -> DataFrame:
    """Per warehouse, destination region and service: parcels, and how many came within the promised days.

    Repeated parcel rows count once. Lost and undelivered parcels are not on
    time. A service without a promise has NULL for both.
    """
    parcels = shipments.dropDuplicates(["shipment_id"])
    promise = F.create_map(*[F.lit(x) for pair in promised_days.items() for x in pair])[F.col("service")]
    limit = promise.cast("long") * F.lit(int(_MICROS_PER_DAY))
    in_time = (F.col("status") == "delivered") & (F.unix_micros("delivered_at") - F.unix_micros("ordered_at") <= limit)
    return parcels.groupBy("warehouse", "dest_region", "service").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.sum(F.when(promise.isNotNull(), F.coalesce(in_time, F.lit(False)).cast("long"))).alias("n_on_time"),
    ).withColumn("on_time_share", F.col("n_on_time") / F.col("n_parcels"))


def order_fulfilment(facts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order id found among the order lines or the parcels: its lines, value, parcels and state.

    States: no_order (parcels without an order), not_shipped, lost (any parcel
    is), delivered (all parcels are) and open. Repeated parcel rows count once,
    and lines without an order id are left out.
    """
    orders = facts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), money_sum(line_revenue()).alias("order_value")
    )
    parcels = shipments.select("shipment_id", "order_id", "status").dropDuplicates(["shipment_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.count_if(F.col("status") == "delivered").alias("n_delivered"),
        F.count_if(F.col("status") == "lost").alias("n_lost"),
    )
    counts = ["n_lines", "n_parcels", "n_delivered", "n_lost"]
    both = orders.join(parcels, "order_id", "full").fillna(0, counts)
    state = (
        F.when(F.col("n_lines") == 0, "no_order")
        .when(F.col("n_parcels") == 0, "not_shipped")
        .when(F.col("n_lost") > 0, "lost")
        .when(F.col("n_delivered") == F.col("n_parcels"), "delivered")
        .otherwise("open")
    )
    return both.select("order_id", "n_lines", "order_value", "n_parcels", "n_delivered", "n_lost", state.alias("state"))
