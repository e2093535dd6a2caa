"""Catalog upload CSV files and the published products table.

An upload file has a header line and then ``id,name,category,price`` rows,
bound by position against the declared typed schema; a value that does not
fit its type fails the read. Text may hold line breaks, so one task reads a file. Each row gets the upload's file name relative
to the root (``upload_file``), the file's arrival time (``uploaded_at``,
its modification time) and its 1-based row number.

The products table keeps changes: each merge adds a version with the rows that differ
from the catalog before it, and the time from which each holds. A version is visible only
once it is in the version log, so readers never see a half-merged catalog. The catalog of
any moment is, per product, the latest change before it.

Taking back an upload adds a version that states the whole history anew, without it; the
version log names the upload, and versions before that one are no longer read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from shoplane.schemas import CATALOG_FILE, PRODUCTS
from shoplane.sources.fact_table import write_partitions
from shoplane.sources.order_files import relative_name

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("retracted_file", T.StringType()),
        T.StructField("retracted_at", T.TimestampType()),
    ]
)
#: A product's new attributes, the time from which they hold, and the upload that brought them.
CHANGES = T.StructType([*PRODUCTS.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("upload_file", T.StringType())])


def catalog_rows(reader: DataFrameReader | DataStreamReader, root: str, glob: str = "*.csv") -> DataFrame:
    """Rows of the upload files under ``root``, with their file's name and arrival time."""
    rows = (
        reader.schema(CATALOG_FILE)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")  # so that a quoted empty text isn't NULL
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(root)
    )
    return rows.select(
        relative_name(root, F.col("_metadata.file_path")).alias("upload_file"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        *CATALOG_FILE.fieldNames(),
    )


def read_catalog_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Rows of every catalog upload file under ``root`` (the catalog-uploads layout)."""
    rows = catalog_rows(spark.read, root, glob).withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy("upload_file", "uploaded_at").orderBy("_pos")
    return rows.select(
        "upload_file",
        "uploaded_at",
        F.row_number().over(w).cast("int").alias("row_no"),
        *CATALOG_FILE.fieldNames(),
    )


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_versions"


def _versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    from shoplane.streaming.common import read_or_empty

    log = read_or_empty(spark, _log_path(table), _LOG_SCHEMA)
    log = log if before is None else log.where(F.col("version") < before)
    restated = F.max(F.when(F.col("retracted_at").isNotNull(), F.col("version"))).over(Window.partitionBy(F.lit(1)))  # a row per version
    return log.withColumn("restated", restated).where("restated IS NULL OR version >= restated").select("version")


def retracted_uploads(spark: SparkSession, table: str) -> DataFrame:
    """upload_file and uploaded_at of the uploads that were taken back: a row for each."""
    from shoplane.streaming.common import read_or_empty

    log = read_or_empty(spark, _log_path(table), _LOG_SCHEMA).where("retracted_at IS NOT NULL")
    return log.select(F.col("retracted_file").alias("upload_file"), F.col("retracted_at").alias("uploaded_at")).distinct()


def uploads_in_force(uploads: DataFrame, table: str) -> DataFrame:
    """Catalog uploads without those that were taken back from the products table."""
    return uploads.join(F.broadcast(retracted_uploads(uploads.sparkSession, table)), ["upload_file", "uploaded_at"], "left_anti")


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    return _versions(spark, table, before).agg(F.max("version").alias("v")).first()["v"]


def read_changes(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """All changes of the catalog, with their version (optionally those before a version)."""
    from shoplane.streaming.common import read_or_empty

    schema = T.StructType([*CHANGES.fields, T.StructField("version", T.LongType())])
    rows = read_or_empty(spark, f"{table.rstrip('/')}/changes", schema)
    return rows.join(F.broadcast(_versions(spark, table, before)), "version", "left_semi")  # a row per version


_ORDER = ["version", "valid_from", "upload_file"]


def read_products(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest published catalog (optionally the newest before a version)."""
    newest = read_changes(spark, table, before).groupBy("id").agg(F.max_by(F.struct("name", "category", "price"), F.struct(*_ORDER)).alias("v"))
    return newest.select("id", "v.*")


def product_versions(spark: SparkSession, table: str) -> DataFrame:
    """When each state of each product held, for as-of joins; columns as in ``operators.catalog.catalog_versions``."""
    return read_changes(spark, table).select(
        F.col("id").alias("v_key"),
        F.col("valid_from").alias("v_from"),
        F.lead("valid_from").over(Window.partitionBy("id").orderBy(*_ORDER)).alias("v_to"),
        F.col("name").alias("product_name"),
        F.col("price").alias("product_price"),
        F.col("category").alias("product_category"),
    )


def publish_changes(changes: DataFrame, table: str, version: int, retracted: tuple[str, dt.datetime] | None = None) -> None:
    """Write the changes of one version laid out by category, then log it.

    No change holds from before those of earlier versions: what arrives late counts from
    then on. With a ``retracted`` upload, the changes are the whole history and replace
    all versions before. A NULL id makes the write fail before anything is logged.
    """
    spark = changes.sparkSession
    newest = None if retracted else read_changes(spark, table, before=version).agg(F.max("valid_from")).first()[0]
    guarded = changes.withColumns({
        "id": F.when(F.col("id").isNotNull(), F.col("id")).otherwise(F.raise_error(F.lit("product id is NULL"))),
        "valid_from": F.greatest("valid_from", F.lit(newest).cast("timestamp")),
    })
    laid_out = guarded.select(*CHANGES.fieldNames()).repartitionByRange(F.col("category")).sortWithinPartitions("category", "id")
    laid_out.write.mode("overwrite").parquet(f"{table.rstrip('/')}/changes/version={version}")
    log = spark.createDataFrame([(version, *(retracted or (None, None)))], _LOG_SCHEMA).withColumn("v", F.col("version"))
    write_partitions(log, _log_path(table), ["v"])
