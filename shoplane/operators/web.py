"""Site analytics over the interaction event feed.

The feed repeats about 1% of events (same event_id). Counts of events
drop repeats first; distinct counts of sessions or users are unaffected
by repeats and skip that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.money import MONEY_DECIMAL
from shoplane.functions.time import iso_weekday, utc_date, utc_hour, utc_hour_start

ITEM_EVENTS = ["view_item", "add_to_cart", "purchase"]
# Sketch size for distinct visitors per day: 2^16 registers, about 0.4%
# relative standard error.
DAU_LG_K = 16


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; repeated deliveries are identical copies."""
    return events.dropDuplicates(["event_id"])


def daily_conversion_rate(events: DataFrame) -> DataFrame:
    """Share of each day's sessions that include a purchase that day."""
    per_session = events.groupBy(
        utc_date("event_ts").alias("event_date"), "session_id"
    ).agg(F.max((F.col("event_name") == "purchase").cast("int")).alias("_bought"))
    per_day = per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.sum("_bought").cast("long").alias("purchase_sessions"),
    )
    return per_day.withColumn(
        "conversion_rate", (F.col("purchase_sessions") / F.col("sessions")).cast("double")
    )


def daily_active_users_approx(events: DataFrame, lg_k: int = DAU_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC day."""
    return events.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("active_users")
    )


def item_events(events: DataFrame) -> DataFrame:
    return distinct_events(events.where(F.col("event_name").isin(ITEM_EVENTS)))


def user_category_affinity(item_events_with_category: DataFrame) -> DataFrame:
    """Per user and category: item events and their share of the user's item events."""
    per = item_events_with_category.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).cast("long").alias("n_events")
    )
    total = F.sum("n_events").over(Window.partitionBy("user_id"))
    return per.withColumn("share", (F.col("n_events") / total).cast("double"))


def hours_of(spark_source: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every hour start in [start, end)."""
    spark = spark_source.sparkSession
    start_h = int(start.timestamp()) // 3600
    end_h = int(end.timestamp()) // 3600
    return spark.range(start_h, end_h).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour_start")
    )


def purchase_revenue_by_hour(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Purchase revenue per UTC hour in [start, end), 0 for hours without purchases."""
    purchases = distinct_events(
        events.where(
            (F.col("event_name") == "purchase")
            & (F.col("event_ts") >= F.lit(start))
            & (F.col("event_ts") < F.lit(end))
        )
    )
    per_hour = purchases.groupBy(utc_hour_start("event_ts").alias("hour_start")).agg(
        F.sum(F.col("value").cast(MONEY_DECIMAL)).alias("_rev")
    )
    hours = hours_of(events, start, end)
    return hours.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue")
    )


def sales_baseline(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Mean and sample deviation of hourly purchase revenue per weekday and hour."""
    hourly = purchase_revenue_by_hour(events, start, end)
    keyed = hourly.select(
        iso_weekday(utc_date("hour_start")).alias("weekday"),
        utc_hour("hour_start").alias("hour"),
        "revenue",
    )
    return keyed.groupBy("weekday", "hour").agg(
        F.avg("revenue").alias("expected"), F.stddev_samp("revenue").alias("stddev")
    )


def purchase_rates(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Mean number of purchases per weekday and hour in [start, end), hours without any included."""
    bought = (F.col("event_name") == "purchase") & (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))
    per_hour = events.where(bought).groupBy(utc_hour_start("event_ts").alias("hour_start")).agg(F.count_distinct("event_id").alias("n"))
    keyed = hours_of(events, start, end).join(per_hour, "hour_start", "left").select(
        iso_weekday(utc_date("hour_start")).alias("weekday"), utc_hour("hour_start").alias("hour"), F.coalesce("n", F.lit(0)).alias("n")
    )
    return keyed.groupBy("weekday", "hour").agg(F.avg("n").alias("expected"))


def silent_runs(purchase_hours: DataFrame, rates: DataFrame, start: dt.datetime, end: dt.datetime, limit: float) -> DataFrame:
    """Series of hours in [start, end) without a purchase, with the purchases expected in them.

    Columns: silent_since, silent_until, raised_at and expected_purchases; the last two tell when
    the expected number reached ``limit`` and are null if it didn't. The calendar bounds the rows.
    """
    hours = hours_of(purchase_hours, start, end).join(F.broadcast(purchase_hours.select("hour_start", F.lit(1).alias("sold")).distinct()), "hour_start", "left")
    hours = hours.withColumns({"weekday": iso_weekday(utc_date("hour_start")), "hour": utc_hour("hour_start")}).join(F.broadcast(rates), ["weekday", "hour"])
    run = F.count("sold").over(Window.partitionBy(F.lit(0)).orderBy("hour_start"))
    so_far = F.sum("expected").over(Window.partitionBy("run").orderBy("hour_start"))
    silent = hours.withColumn("run", run).where("sold IS NULL").withColumn("so_far", so_far)
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    reached = F.col("so_far") >= limit - 1e-9
    return silent.groupBy("run").agg(
        F.min("hour_start").alias("silent_since"),
        F.max(hour_end).alias("silent_until"),
        F.min(F.when(reached, hour_end)).alias("raised_at"),
        F.min(F.when(reached, F.col("so_far"))).alias("expected_purchases"),
    ).drop("run")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that users put in the cart and did not buy since.

    Columns: user_id, product_id, last_added_at and price_added, the highest if
    several were added at that moment. Repeated events change nothing here, so they
    need not be dropped first.
    """
    added = F.when(F.col("event_name") == "add_to_cart", F.struct("event_ts", "value"))
    bought = F.when(F.col("event_name") == "purchase", F.col("event_ts"))
    items = events.where(F.col("product_id").isNotNull() & F.col("event_name").isin("add_to_cart", "purchase"))
    last = items.groupBy("user_id", "product_id").agg(F.max(added).alias("added"), F.max(bought).alias("bought_at"))
    return last.where("added IS NOT NULL AND (bought_at IS NULL OR bought_at < added.event_ts)").select(
        "user_id", "product_id", F.col("added.event_ts").alias("last_added_at"), F.col("added.value").alias("price_added")
    )
