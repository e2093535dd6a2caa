"""Business reports over fact rows: categories, days, products, customers.

Revenue is quantity times the unit price, summed through decimals; NULL
prices are skipped. Reports that need the current category take fact rows
with a ``category`` column already attached (see
``catalog.with_final_category``), and pre-aggregate per product or per
(product, order) before that join wherever the report allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.money import MONEY_DECIMAL, line_revenue, money_sum
from shoplane.functions.parsing import parse_integer
from shoplane.functions.time import iso_weekday, month_start


def _revenue() -> Column:
    return money_sum(line_revenue())


def category_performance(lines_with_category: DataFrame) -> DataFrame:
    """Orders, units, revenue and revenue share per category.

    Input: (category, order_id, quantity, line_revenue_dec) rows, already
    pre-aggregated per (product, order) by the caller.
    """
    per_cat = lines_with_category.groupBy("category").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("revenue_dec").alias("_rev"),
    )
    total = F.sum("_rev").over(Window.partitionBy())
    return per_cat.select(
        "category",
        "total_orders",
        "total_quantity",
        F.col("_rev").cast("double").alias("total_revenue"),
        F.when(total != 0, F.col("_rev").cast("double") / total.cast("double")).alias("revenue_share"),
    )


def per_product_order(facts: DataFrame) -> DataFrame:
    """Units and revenue per (product, order): the pre-aggregate for
    distinct-order counts by category."""
    return facts.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(line_revenue().cast(MONEY_DECIMAL)).alias("revenue_dec"),
    )


def category_monthly_growth(rows: DataFrame) -> DataFrame:
    """Revenue per (category, month) and growth over the previous calendar month.

    Input: per-product, per-month revenue rows with ``category``, ``month``
    and ``revenue_dec``.
    """
    per = rows.groupBy("category", "month").agg(F.sum("revenue_dec").alias("_rev"))
    w = Window.partitionBy("category").orderBy("month")
    prev = F.lag(F.struct("month", "_rev")).over(w)
    with_prev = per.withColumn("_prev", prev)
    is_adjacent = F.col("_prev.month") == F.add_months(F.col("month"), -1)
    growth = F.when(
        is_adjacent & (F.col("_prev._rev") != 0),
        F.col("_rev").cast("double") / F.col("_prev._rev").cast("double") - F.lit(1.0),
    )
    return with_prev.select(
        "category", "month", F.col("_rev").cast("double").alias("revenue"), growth.alias("growth")
    )


def daily_sales_totals(facts: DataFrame) -> DataFrame:
    """Orders, units and revenue per order date (NULL date is one row)."""
    return facts.groupBy("order_created_date").agg(
        F.count_distinct("order_id").cast("long").alias("n_orders"),
        F.sum("quantity").cast("long").alias("n_units"),
        _revenue().alias("revenue"),
    )


def daily_averages(facts: DataFrame) -> DataFrame:
    """Mean distinct orders and mean revenue over days that have rows."""
    daily = facts.where(F.col("order_created_date").isNotNull()).groupBy("order_created_date").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.coalesce(F.sum(line_revenue().cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL)).alias("rev"),
    )
    return daily.agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.avg("n_orders").cast("double").alias("avg_orders"),
        F.avg("rev").cast("double").alias("avg_revenue"),
    )


def product_leaderboard(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by units and by revenue, each row with both totals."""
    per_product = facts.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        _revenue().alias("total_revenue"),
    )
    by_units = per_product.orderBy(F.desc("total_quantity"), F.asc("product_id")).limit(k)
    by_revenue = per_product.orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_id")).limit(k)
    units = by_units.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("product_id"))),
    ).withColumn("metric", F.lit("units"))
    revenue = by_revenue.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_id"))),
    ).withColumn("metric", F.lit("revenue"))
    cols = ["metric", F.col("rank").cast("int").alias("rank"), "product_id", "total_quantity", "total_revenue"]
    return units.select(*cols).unionByName(revenue.select(*cols))


def top_products_per_category(per_product: DataFrame, k: int = 3) -> DataFrame:
    """Best k products by units within each category.

    The rank filter lets Spark cut each category to k rows per task before
    the shuffle, so a category with many products never lands whole on one
    task.
    """
    w = Window.partitionBy("category").orderBy(F.desc("total_quantity"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "total_quantity")


def late_rows_summary(accepted: DataFrame, landing_date: Column) -> DataFrame:
    """Per landing day: late lines, their oldest order date and months touched.

    A line is late when its order date is more than one day before the UTC
    date it landed.
    """
    late = accepted.select(landing_date.alias("landing_date"), "order_created_date").where(
        F.col("order_created_date").isNotNull()
        & (F.datediff(F.col("landing_date"), F.col("order_created_date")) > 1)
    )
    return late.groupBy("landing_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_late_lines"),
        F.min("order_created_date").alias("oldest_order_date"),
        F.count_distinct(month_start("order_created_date")).cast("long").alias("n_months"),
    )


def price_sensitivity(facts: DataFrame) -> DataFrame:
    """Log-log slope of units on unit price, per product with two or more prices."""
    points = facts.where((F.col("quantity") > 0) & (F.col("total_price") > 0))
    per = points.groupBy("product_id").agg(
        F.count_distinct("total_price").cast("long").alias("n_price_points"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.regr_slope(F.ln(F.col("quantity").cast("double")), F.ln("total_price")).alias("elasticity"),
    )
    return per.where(F.col("n_price_points") >= 2)


def price_change_impact(facts: DataFrame) -> DataFrame:
    """Monthly average unit price and revenue per product, with month-over-month changes."""
    monthly = (
        facts.where(F.col("order_created_date").isNotNull())
        .withColumn("month", month_start("order_created_date"))
        .groupBy("product_id", "month")
        .agg(
            F.avg(F.col("total_price").cast(MONEY_DECIMAL)).alias("_avg"),
            F.sum(line_revenue().cast(MONEY_DECIMAL)).alias("_rev"),
        )
    )
    w = Window.partitionBy("product_id").orderBy("month")
    with_prev = monthly.withColumn("_prev", F.lag(F.struct("month", "_avg", "_rev")).over(w))
    adjacent = F.col("_prev.month") == F.add_months(F.col("month"), -1)
    return with_prev.select(
        "product_id",
        "month",
        F.col("_avg").cast("double").alias("avg_price"),
        F.col("_rev").cast("double").alias("revenue"),
        F.when(adjacent, (F.col("_avg") - F.col("_prev._avg")).cast("double")).alias("price_change"),
        F.when(adjacent, (F.col("_rev") - F.col("_prev._rev")).cast("double")).alias("revenue_change"),
    )


def customer_order_frequency(accepted: DataFrame, loyal_min: int = 4) -> DataFrame:
    """Segment customers as one_time, churn_risk or loyal by distinct orders."""
    lines = accepted.select(
        parse_integer("customer_id").alias("customer_id"), "order_id", "order_created_date"
    ).where(F.col("customer_id").isNotNull())
    per = lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("long").alias("n_orders"),
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
    ).where(F.col("n_orders") > 0)
    gap = F.when(
        F.col("n_orders") > 1,
        F.datediff("last_order_date", "first_order_date") / (F.col("n_orders") - 1),
    ).cast("double")
    segment = (
        F.when(F.col("n_orders") == 1, F.lit("one_time"))
        .when(F.col("n_orders") >= loyal_min, F.lit("loyal"))
        .otherwise(F.lit("churn_risk"))
    )
    return per.select(
        "customer_id", "n_orders", "first_order_date", "last_order_date",
        gap.alias("avg_gap_days"), segment.alias("segment"),
    )


def calendar(spark_df_source: DataFrame, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every date from start to end inclusive, as one column."""
    spark = spark_df_source.sparkSession
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def daily_revenue_filled(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue per day over [start, end], 0 for days without rows."""
    per_day = (
        facts.where(F.col("order_created_date").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("order_created_date").alias("order_date"))
        .agg(F.sum(line_revenue().cast(MONEY_DECIMAL)).alias("_rev"))
    )
    days = calendar(facts, start, end, "order_date")
    return days.join(per_day, "order_date", "left").select(
        "order_date", F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue")
    )


def sales_anomalies(
    facts: DataFrame,
    start: dt.date,
    end: dt.date,
    weeks: int = 8,
    z: float = 3.0,
) -> DataFrame:
    """Days whose revenue is more than z standard deviations from the mean of
    the same weekday over the previous ``weeks`` weeks."""
    daily = daily_revenue_filled(facts, start, end).withColumn(
        "_day_no", F.unix_date("order_date")
    )
    w = (
        Window.partitionBy(iso_weekday("order_date"))
        .orderBy("_day_no")
        .rangeBetween(-7 * weeks, -7)
    )
    scored = daily.select(
        "order_date",
        "revenue",
        F.avg("revenue").over(w).alias("expected"),
        F.stddev_samp("revenue").over(w).alias("stddev"),
    )
    flag = F.coalesce(
        F.col("stddev").isNotNull() & (F.abs(F.col("revenue") - F.col("expected")) > F.lit(z) * F.col("stddev")),
        F.lit(False),
    )
    return scored.withColumn("is_anomaly", flag)


def customer_retention(accepted: DataFrame) -> DataFrame:
    """How many customers order again in each month after their first order, by month of first order.

    A customer's months are bounded by the calendar, so one array holds them.
    """
    lines = accepted.select(
        parse_integer("customer_id").alias("customer_id"), month_start("order_created_date").alias("month")
    ).where("customer_id IS NOT NULL AND month IS NOT NULL")
    active = lines.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    per = (
        active.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return per.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "n_active", (F.col("n_active") / size).alias("retention")
    )
