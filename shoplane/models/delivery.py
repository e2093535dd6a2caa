"""Delivery time regression from route, service, carrier and calendar features."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.time import iso_weekday, utc_date
from shoplane.session import kept

CATEGORICAL = ["warehouse", "dest_region", "service", "carrier", "route", "weekday", "month"]


def shipment_features(shipments: DataFrame) -> DataFrame:
    """Distinct shipments with the model's features and the label (days to deliver)."""
    rows = shipments.dropDuplicates(["shipment_id"])
    order_day = utc_date("ordered_at")
    return rows.select(
        "shipment_id",
        "order_id",
        "ordered_at",
        "delivered_at",
        "status",
        "warehouse",
        "dest_region",
        "service",
        "carrier",
        F.concat_ws(">", "warehouse", "dest_region").alias("route"),
        iso_weekday(order_day).cast("string").alias("weekday"),
        F.month(order_day).cast("string").alias("month"),
        F.col("items").cast("double").alias("items"),
        F.col("weight_kg").cast("double").alias("weight_kg"),
        F.col("weight_kg").isNull().cast("double").alias("weight_missing"),
        ((F.unix_micros("delivered_at") - F.unix_micros("ordered_at")) / F.lit(86_400_000_000.0)).alias("days"),
    )


def delivery_features() -> Pipeline:
    """Each category is one feature with its values as they are: trees split by sets of values."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=["weight_kg"], outputCols=["weight_kg_f"], strategy="median")
    assembler = VectorAssembler(inputCols=[*indexer.getOutputCols(), "items", "weight_kg_f", "weight_missing"], outputCol="features")
    return Pipeline(stages=[indexer, imputer, assembler])


def fit_delivery_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    features = delivery_features().fit(train)
    most_values = max(map(len, features.stages[0].labelsArray)) + 1  # and one for values that come later
    model = GBTRegressor(labelCol="days", featuresCol="features", maxDepth=5, maxIter=40, stepSize=0.2,
                         seed=seed, lossType="absolute", maxBins=max(32, most_values))
    return PipelineModel([*features.stages, model.fit(features.transform(train))])


def estimate_delivery(shipments: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Train on deliveries ordered before ``cutoff``; predict shipments ordered from it on.

    The estimated date is the UTC date of the order time plus the predicted
    (fractional) days.
    """
    # Every stage of the pipeline fit reads the features; keep them once.
    feats = kept(shipment_features(shipments))
    train = feats.where(
        (F.col("status") == "delivered") & F.col("delivered_at").isNotNull() & (F.col("ordered_at") < F.lit(cutoff))
    )
    todo = feats.where(F.col("ordered_at") >= F.lit(cutoff))
    model = fit_delivery_model(train)
    scored = model.transform(todo)
    predicted_days = F.col("prediction").cast("double")
    arrival = F.timestamp_micros(
        F.unix_micros("ordered_at") + (predicted_days * F.lit(86_400_000_000.0)).cast("long")
    )
    est = utc_date(arrival)
    return scored.select("shipment_id", "order_id", predicted_days.alias("predicted_days"), est.alias("estimated_date"))
