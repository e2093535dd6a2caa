"""Daily revenue forecast from calendar features, with outlier flags."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.time import iso_weekday
from shoplane.operators.reports import daily_revenue_filled

# Scale of the robust residual spread: 1.4826 times the median absolute
# residual estimates a normal standard deviation.
MAD_SCALE = 1.4826


def _calendar_features(daily: DataFrame, origin: dt.date) -> DataFrame:
    return daily.select(
        "order_date",
        "revenue",
        iso_weekday("order_date").cast("string").alias("weekday"),
        F.month("order_date").cast("string").alias("month"),
        (F.datediff("order_date", F.lit(origin)) / F.lit(365.0)).alias("t"),
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
    )


def forecast_daily_revenue(
    facts: DataFrame,
    train_start: dt.date,
    train_end: dt.date,
    forecast_start: dt.date,
    forecast_end: dt.date,
    z: float = 3.0,
) -> DataFrame:
    """(order_date, predicted_revenue, actual_revenue, is_anomaly) for each forecast day.

    A robust (Huber) regression of log revenue on weekday, month of year
    and a linear trend, fit on the training days; a day is flagged when its
    actual revenue is more than ``z`` robust deviations from the forecast.
    """
    daily = daily_revenue_filled(facts, train_start, forecast_end)
    # One row per calendar day: kept so that every fitting pass reads it
    # instead of recomputing the daily totals from the order lines.
    feats = _calendar_features(daily, train_start).persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(F.col("order_date") <= F.lit(train_end))
    future = feats.where(F.col("order_date").between(F.lit(forecast_start), F.lit(forecast_end)))
    stages = [
        StringIndexer(inputCol="weekday", outputCol="weekday_ix", handleInvalid="keep"),
        StringIndexer(inputCol="month", outputCol="month_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["weekday_ix", "month_ix"], outputCols=["weekday_oh", "month_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["weekday_oh", "month_oh", "t"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_revenue", loss="huber", regParam=0.01, maxIter=200),
    ]
    model = Pipeline(stages=stages).fit(train)
    predicted = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    fitted = model.transform(train).select((F.col("revenue") - predicted).alias("resid"))
    mad = fitted.agg(F.percentile(F.abs("resid"), 0.5).alias("m")).first()["m"] or 0.0
    spread = MAD_SCALE * float(mad)
    scored = model.transform(future).select(
        "order_date", predicted.alias("predicted_revenue"), F.col("revenue").alias("actual_revenue")
    )
    return scored.withColumn(
        "is_anomaly", F.abs(F.col("actual_revenue") - F.col("predicted_revenue")) > F.lit(z * spread)
    )
