"""Demand per product for the next quarter, in order lines.

A product's own quarter of last year is too few lines to repeat. The forecast takes its
pace over the last twelve months, or since its first sale if that is later, and scales all
products alike by the season and the growth of the whole shop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_demand(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """product_id, predicted_lines and actual_lines for the three months from ``as_of`` on.

    lines: accepted order lines with product_id, order_created_date and landed_at. Only those
    landed before ``as_of`` shape the forecast, and only their products have one.
    """
    day = as_of.date()
    start, end = F.lit(day), F.add_months(F.lit(day), 3)
    ordered, known = F.col("order_created_date"), F.col("landed_at") < F.lit(as_of)
    within = lambda first, last: F.count_if(known & (ordered >= F.add_months(start, first)) & (ordered < F.add_months(start, last)))
    per = lines.groupBy("product_id").agg(
        F.count_if(known).alias("known"),
        within(-12, 0).alias("year"),
        within(-12, -9).alias("season"),
        within(-9, 0).alias("recent"),
        within(-21, -12).alias("before"),
        F.min(F.when(known, ordered)).alias("first"),
        F.count_if((ordered >= start) & (ordered < end)).alias("actual_lines"),
    ).where("known > 0")
    # A product that came during the year has had less time to sell; a month at least is assumed.
    days = F.least(F.lit(365), F.greatest(F.lit(30), F.coalesce(F.datediff(start, "first"), F.lit(365))))
    per = per.withColumn("pace", F.col("year") / days)
    growth = F.when(F.sum("before") > 0, F.sum("recent") / F.sum("before")).otherwise(F.lit(1.0))
    # Without a season to go by, all keep their pace.
    total = F.when(F.sum("season") > 0, F.sum("season") * growth).otherwise(F.sum("pace") * 91)
    shop = per.agg(total.alias("total"), F.sum("pace").alias("all"))  # one row
    predicted = F.when(F.col("all") > 0, F.col("total") * F.col("pace") / F.col("all")).otherwise(F.lit(0.0))
    return per.join(F.broadcast(shop)).select("product_id", predicted.cast("double").alias("predicted_lines"), "actual_lines")
