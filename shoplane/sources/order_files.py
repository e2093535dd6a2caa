"""Reading landed order files (CSV with a header, or JSON lines).

Every field is read as text and bound by name, so column order is free
and extra columns are ignored; a missing required column is an error.
Each row gets the file's name relative to the landing root
(``src_file``), its 1-based position among the file's data lines
(``line_no``) and the file's arrival time (``landed_at``, the file
modification time).

Lines are counted within each input split, and the lines of the splits
before are added, so a large file is read and numbered by many tasks.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.schemas import ORDER_FILE_TEXT, RAW_ORDER_FIELDS, RAW_ORDER_LINES

REQUIRED_FIELDS = ["id", "product_id", "quantity", "created_date"]


def relative_name(root: str, path: F.Column) -> F.Column:
    """The name of a file below the folder root."""
    plain = root.rstrip("/")
    if plain.startswith("file:"):
        plain = plain[len("file:") :]
    pattern = "^.*?" + re.escape(plain).replace("\\/", "/") + "/"
    return F.regexp_replace(path, pattern, "")


#: The path and modification time of each row's file, and its split; ``number_lines`` needs them.
FILE_COLUMNS = [
    "_metadata.file_path AS _path",
    "_metadata.file_block_start AS _block",
    "_metadata.file_block_length < _metadata.file_size AS _split",
    "_metadata.file_size AS _size",
    "_metadata.file_modification_time AS _mtime",
]


def _never_split(spark: SparkSession) -> int:
    """Up to this size in bytes, Spark reads a file in one piece."""
    sizes = [re.fullmatch(r"(\d+)([kmgt]?)b?", spark.conf.get(f"spark.sql.files.{name}").lower()) for name in ("maxPartitionBytes", "openCostInBytes")]
    return min(int(size[1]) * 1024 ** " kmgt".index(size[2] or " ") if size else 0 for size in sizes)


def number_lines(df: DataFrame, root: str, largest: int | None = None) -> DataFrame:
    """Raw order lines (raw-orders layout) from rows carrying their file columns.

    ``df`` must still be partitioned as read, one input split per task,
    so that row positions within a task follow the file. ``largest`` is the size in bytes
    of the largest file, if known: where Spark reads every file in one piece, no splits are counted.
    """
    name = relative_name(root, F.col("_path"))
    if largest is not None and largest <= _never_split(df.sparkSession):
        # Lines stay grouped by file, so later steps that group by file and line need no other shuffle.
        lines = df.select(*RAW_ORDER_FIELDS, name.alias("src_file"), F.monotonically_increasing_id().alias("_pos"), F.col("_mtime").alias("landed_at"))
        line_no = F.row_number().over(Window.partitionBy("src_file").orderBy("_pos"))
        return lines.select("src_file", line_no.alias("line_no"), "landed_at", *RAW_ORDER_FIELDS)
    inside = Window.partitionBy("src_file", "_block").orderBy("_pos")
    lines = df.select(
        *RAW_ORDER_FIELDS,
        name.alias("src_file"),
        "_block",
        F.monotonically_increasing_id().alias("_pos"),
        F.col("_mtime").alias("landed_at"),
    ).withColumn("_place", F.row_number().over(inside))
    # One row per split, of files that have several. The condition on the size keeps all other files from being opened again.
    several = F.col("_split") & (F.col("_size") > _never_split(df.sparkSession))
    splits = df.where(several).groupBy(name.alias("_file"), F.col("_block").alias("_start")).agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", F.sum("_lines").over(earlier).alias("_before"))
    placed = lines.join(splits, (F.col("src_file") == F.col("_file")) & (F.col("_block") == F.col("_start")), "left")
    line_no = (F.coalesce("_before", F.lit(0)) + F.col("_place")).cast("int")
    return placed.select("src_file", line_no.alias("line_no"), "landed_at", *RAW_ORDER_FIELDS)


def _reader(spark: SparkSession, glob: str | None) -> DataFrameReader:
    """Reads all files below a folder whose names fit; without a glob, just the files named."""
    if glob is None:
        return spark.read
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob.rsplit("/", 1)[-1])


def read_order_csv(spark: SparkSession, root: str, glob: str = "**/*.csv", paths: list[str] | None = None) -> DataFrame:
    """Order lines of the CSV files under ``root``, or of some of them; each file is bound by its own header.

    A quoted field may hold line breaks. A file with such a field is read by one task, all
    others by as many as their size asks for. An empty field is NULL, quoted or not.
    """
    lines = (
        _reader(spark, None if paths else glob)
        .option("lineSep", "\n")
        .text(paths or root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"), "value", F.monotonically_increasing_id().alias("place"))
    )
    # A record that goes on in the next line leaves an odd number of quotes, or a carriage return, in this one.
    n_quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    goes_on = (n_quotes % 2 == 1) | (F.col("value").contains("\r") & F.col("value").rlike("\r(?!$)"))
    files = lines.groupBy("path").agg(
        F.min_by("value", F.when(F.col("start") == 0, F.col("place"))).alias("header"), F.max(goes_on).alias("spans"), F.max("size").alias("size")
    )
    windows = F.col("header").endswith("\r")
    layouts = files.groupBy("header", "spans", windows.alias("windows")).agg(F.collect_list("path").alias("paths"), F.max("size").alias("largest")).collect()
    if not layouts:
        return spark.createDataFrame([], RAW_ORDER_LINES)
    parts = [_read_layout(spark, x["header"], x["paths"], x["spans"], x["windows"]) for x in layouts]
    return number_lines(reduce(DataFrame.unionByName, parts), root, max(x["largest"] for x in layouts))


def _read_layout(spark: SparkSession, header: str, paths: list[str], spans: bool, windows: bool) -> DataFrame:
    """The rows, with their file columns, of CSV files that share one header."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", spans)
    if spans and not windows:
        reader = reader.option("lineSep", "\n")  # leaves line breaks inside fields as they are
    names = next(csv.reader([header or ""]), [])
    if all(names) and len({n.lower() for n in names}) == len(names) > 1 and header.count('"') % 2 == 0:
        reader = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))  # else Spark opens the files to find the names
    text = reader.csv(paths)
    missing = [c for c in REQUIRED_FIELDS if c not in text.columns]
    if missing:
        raise ValueError(f"order files lack the columns {missing}")
    fields = {c: F.nullif(F.col(c), F.lit("")) if c in text.columns else F.lit(None).cast("string") for c in RAW_ORDER_FIELDS}
    return text.select(*[value.alias(c) for c, value in fields.items()], *map(F.expr, FILE_COLUMNS))


def read_order_json(
    spark: SparkSession, root: str, glob: str = "*", paths: list[str] | None = None, largest: int | None = None
) -> DataFrame:
    """Order lines of the JSON-lines files under ``root``, or of some of them, with a declared schema.

    ``largest`` is the size of the largest file in bytes, if known.
    """
    text = _reader(spark, None if paths else glob).schema(ORDER_FILE_TEXT).json(paths or root)
    return number_lines(text.selectExpr(*RAW_ORDER_FIELDS, *FILE_COLUMNS), root, largest)


#: Which order files a stream takes.
STREAM_GLOBS = {"csv": "*.csv", "json": "*.json", "files": "*.{csv,json}"}


def arriving_files(spark: SparkSession, root: str, fmt: str, max_files_per_trigger: int, max_age: str) -> DataFrame:
    """The paths and sizes of order files as they arrive under ``root``; their contents are not read yet."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", STREAM_GLOBS[fmt])
        .option("maxFileAge", max_age)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(root)
        .select("path", "length")
    )


def read_arrived(arrived: DataFrame, root: str) -> DataFrame:
    """Order lines of the files that one trigger took, each read by its ending."""
    spark = arrived.sparkSession
    files = arrived.select("path", "length").collect()  # at most maxFilesPerTrigger
    as_json = {f["path"]: f["length"] for f in files if f["path"].endswith(".json")}
    as_csv = [f["path"] for f in files if f["path"] not in as_json]
    parts = [read_order_json(spark, root, paths=list(as_json), largest=max(as_json.values()))] if as_json else []
    parts += [read_order_csv(spark, root, paths=as_csv)] if as_csv else []
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_ORDER_LINES)
