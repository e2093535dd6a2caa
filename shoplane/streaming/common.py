"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from shoplane.operators.joins import fits_broadcast
from shoplane.session import saved

# Called after a micro-batch wrote its output and before the stream records
# its progress; a hook that raises simulates a crash at that point.
AfterWrite = Callable[[int], None]

# Files are taken whenever they arrive. By default a stream skips files that are a
# week older than the newest one it has seen, which would lose late deliveries.
ANY_AGE = "36500d"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable file or folder."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is a processing-time interval such as "5 minutes", or
    None to process what is available now and stop."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def stream_name(checkpoint: str) -> str:
    """A short name for the stream that keeps its progress in this folder."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:10]


_FILE_LOG = "label string, src_file string"


def log_files(spark: SparkSession, log: str, label: str, files: DataFrame | None = None) -> None:
    """Note in one step that a micro-batch is done, with the files that it took; noting it twice does no harm."""
    # A trigger takes a bounded number of files, so their names fit one row; the null stands for the batch itself.
    batch = F.array(F.lit(None).cast("string"))
    names = spark.range(1).select(batch.alias("names")) if files is None else files.agg(F.concat(batch, F.collect_set("src_file")).alias("names"))
    names.select(F.lit(label).alias("label"), F.explode("names").alias("src_file")).write.mode("append").parquet(log)


def done_labels(spark: SparkSession, log: str) -> DataFrame:
    """Labels of the micro-batches that are done."""
    return read_or_empty(spark, log, _FILE_LOG).where("src_file IS NULL").select("label")


def new_files(spark: SparkSession, lines: DataFrame, log: str, label: str) -> DataFrame:
    """Lines of files that no other micro-batch took, of this stream or of one with an earlier checkpoint.

    The files of this same micro-batch count as new, so a replay sees exactly the lines of
    its first attempt.
    """
    taken = read_or_empty(spark, log, _FILE_LOG).where((F.col("label") != label) & F.col("src_file").isNotNull())
    return lines.join(taken.select("src_file"), "src_file", "left_anti")


def catalog_states(spark: SparkSession, source: str, read: Callable[[], DataFrame]) -> Callable[[], dict]:
    """The catalog's states for each micro-batch, as arguments of ``ingest.classify_by_versions``.

    Every call looks at the files below ``source``. Only if they changed since the last one,
    ``read`` works out the states anew, so a micro-batch always sees the current catalog.
    """
    known: dict = {"files": None, "states": {}}

    def current() -> dict:
        found = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
        files = sorted(map(tuple, found.collect()))  # names only
        if files != known["files"]:
            versions = saved(read(), "catalog-states")
            known.update(files=files, states={"versions": versions, "broadcast": fits_broadcast(versions)})
        return known["states"]

    return current
