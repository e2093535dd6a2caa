"""Reading the shop's Parquet tables from a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; scans prune columns and push filters down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_orders")


def catalog_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_uploads")


def fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_rates")


def price_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_fixes")


def web_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_events")


def shipments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipments")
