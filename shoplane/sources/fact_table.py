"""The order fact table on plain Parquet, with a load ledger as its commit log.

Layout under the table folder:

* ``facts/order_month=<first day>/load_id=<id>/part-*.parquet`` - fact rows;
* ``quarantine/load_id=<id>/`` - rejected lines with their reason;
* ``recovered/load_id=<id>/`` - quarantined lines that a later load took in after all;
* ``returned/load_id=<id>/`` - recovered lines that had to go back to the quarantine;
* ``run_summary/load_id=<id>/`` - per-file counts of each load;
* ``loads/load_id=<id>/`` - the ledger: one row per file a load consumed, or per
  partition of ``facts`` that it replaced.

A load writes its fact, quarantine and summary partitions first and its
ledger partition last; the ledger row is the commit. Readers see only fact
partitions of committed loads, so a load that stopped half-way is
invisible, and a rerun over the same files finds them in the ledger and
adds nothing. Every write replaces exactly the partitions it produces
(dynamic partition overwrite), so a retried write replaces its own output.

Repairs and compaction write new partitions under a load id of their own. Their
ledger rows name the partitions that these replace, so readers switch from the old
rows of all months to the new ones in one step. Replaced partitions are never read
again; ``replaced_folders`` lists them for whoever cleans up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplane.functions.time import month_start
from shoplane.schemas import FACT_COLUMNS, ORDER_FACTS

FACTS = "facts"
QUARANTINE = "quarantine"
RECOVERED = "recovered"
RETURNED = "returned"
SUMMARY = "run_summary"
LOADS = "loads"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("replaced_month", T.DateType()),
        T.StructField("replaced_load", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)

_LINE_SCHEMA = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("line_no", T.IntegerType())])

#: Stored with repaired rows only, so that a repair can be taken back.
REPAIR_FIELDS = [
    T.StructField("price_before_fixes", T.DoubleType()),
    T.StructField("price_fixes", T.ArrayType(T.StructType([T.StructField("fix_id", T.StringType()), T.StructField("factor", T.DoubleType())]))),
]


def _path(table: str, part: str) -> str:
    return f"{table.rstrip('/')}/{part}"


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_path(table, LOADS))
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def committed_loads(spark: SparkSession, table: str) -> DataFrame:
    return read_ledger(spark, table).select("load_id").distinct()


def partition_name(month: str = "order_month", load: str = "load_id") -> Column:
    """Names a partition of the facts; a filter on it reads no file."""
    return F.concat_ws("/", F.coalesce(F.col(month).cast("string"), F.lit("")), load)


def replaced_partitions(spark: SparkSession, table: str) -> list[str]:
    """Names of the partitions that later loads replaced: one per month and load that was rewritten."""
    ledger = read_ledger(spark, table).where("replaced_load IS NOT NULL")
    return [r[0] for r in ledger.select(partition_name("replaced_month", "replaced_load")).distinct().collect()]


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of the table that nobody reads any more."""
    months = [name.split("/", 1) for name in replaced_partitions(spark, table)]
    return [f"{_path(table, FACTS)}/order_month={month or '__HIVE_DEFAULT_PARTITION__'}/load_id={load}" for month, load in months]


def fact_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    fields = list(ORDER_FACTS.fields) + list(extra or [])
    return T.StructType(
        fields
        + [T.StructField("order_month", T.DateType()), T.StructField("load_id", T.StringType())]
    )


def write_facts(facts: DataFrame, table: str, slots: int | None = None) -> None:
    """Write fact rows carrying ``load_id``, partitioned by order month and load.

    Rows are range-partitioned by (month, load, product, order) before the write:
    each task writes a contiguous slice, so files are few, also when one write
    holds many loads, and clustered by product (Parquet statistics then skip
    row groups for product filters), and a month or product holding a large
    share of rows is split across tasks by the order id tiebreaker. With ``slots``, rows carry the column
    ``slot``: each slot of a month goes to one file at most.
    """
    out = facts.withColumn("order_month", month_start("order_created_date"))
    if slots is None:
        out = out.repartitionByRange("order_month", "load_id", "product_id", "order_id")
    else:
        out = out.repartition(slots, "order_month", "slot").drop("slot")
    out = out.sortWithinPartitions("order_month", "load_id", "product_id")
    write_partitions(out, _path(table, FACTS), ["order_month", "load_id"])


def in_force(rows: DataFrame, table: str) -> DataFrame:
    """Of rows with order_month and load_id, those of partitions that are committed and not replaced."""
    spark = rows.sparkSession
    if replaced := replaced_partitions(spark, table):
        rows = rows.where(~partition_name().isin(replaced))
    return rows.join(committed_loads(spark, table), "load_id", "left_semi")


def committed_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of the facts in force, as stored, and the path of their file (``file``)."""
    try:
        rows = spark.read.schema(schema).parquet(_path(table, FACTS)).select("*", F.col("_metadata.file_path").alias("file"))
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn("file", F.lit(None).cast("string"))
    return in_force(rows, table)


def read_facts(
    spark: SparkSession,
    table: str,
    extra: list[T.StructField] | None = None,
    keep_partition_columns: bool = False,
) -> DataFrame:
    """Committed fact rows of the table (six columns plus any ``extra``)."""
    cols = FACT_COLUMNS + [f.name for f in (extra or [])]
    if keep_partition_columns:
        cols = cols + ["order_month", "load_id"]
    return committed_rows(spark, table, fact_schema(extra)).select(*cols)


def month_files(spark: SparkSession, table: str) -> DataFrame:
    """order_month, n_rows and n_files of each month; reads no column."""
    return committed_rows(spark, table, fact_schema()).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file").alias("n_files")
    )


def held_months(spark: SparkSession, table: str, months: DataFrame) -> tuple[DataFrame, list]:
    """The rows of some months with every stored column, and the partitions that hold them.

    Loads that are committed later are in neither.
    """
    extras = [*stored_extras(spark, table), *REPAIR_FIELDS]
    rows = read_facts(spark, table, extra=extras, keep_partition_columns=True).where(in_months(months))
    held = rows.select("order_month", "load_id", partition_name().alias("name")).distinct().collect()
    return rows.where(partition_name().isin([r["name"] for r in held])), held


def rewrite_id(prefix: str) -> str:
    """A load id for one attempt to replace partitions; what a failed attempt wrote stays out of sight."""
    return f"{prefix}{uuid.uuid4().hex[:16]}"


def replace_partitions(rows: DataFrame, held: list, table: str, load_id: str, slots: int | None = None) -> None:
    """Put rows in the place of the partitions held, for all months at once."""
    spark = rows.sparkSession
    if held:
        write_facts(rows.drop("order_month").withColumn("load_id", F.lit(load_id)), table, slots)
    replaced = [(None, r["order_month"], r["load_id"], load_id) for r in held] or [(None, None, None, load_id)]
    write_partitions(spark.createDataFrame(replaced, LEDGER_SCHEMA).coalesce(1), _path(table, LOADS), ["load_id"])


def stored_extras(spark: SparkSession, table: str) -> list[T.StructField]:
    """Columns that the table stores beyond the six that every fact row has."""
    known = {*FACT_COLUMNS, "order_month", "load_id", *(f.name for f in REPAIR_FIELDS)}
    try:
        return [f for f in spark.read.parquet(_path(table, FACTS)).schema if f.name not in known]
    except AnalysisException:
        return []


def in_months(months: DataFrame) -> Column:
    """A filter for the months in the column order_month (null included), which prunes partitions.

    The list is bounded by the calendar.
    """
    wanted = [r["order_month"] for r in months.select("order_month").distinct().collect()]
    found = F.col("order_month").isin([m for m in wanted if m is not None])
    return found | F.col("order_month").isNull() if None in wanted else found


def read_part(spark: SparkSession, table: str, part: str, schema: T.StructType | None = None) -> DataFrame:
    """Committed rows of the quarantine or another part of the table; with a schema, a missing part is empty."""
    try:
        stored = None if schema is None else T.StructType([*schema.fields, T.StructField("load_id", T.StringType())])
        rows = (spark.read if stored is None else spark.read.schema(stored)).parquet(_path(table, part))
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return rows.join(committed_loads(spark, table), "load_id", "left_semi").drop("load_id")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines that no later load took in."""
    rejected = read_part(spark, table, QUARANTINE)
    try:
        recovered = read_part(spark, table, RECOVERED)
    except AnalysisException:
        return rejected
    returned = read_part(spark, table, RETURNED, _LINE_SCHEMA)
    moves = recovered.select("src_file", "line_no", F.lit(1).alias("n")).unionByName(returned.withColumn("n", F.lit(-1)))
    taken = moves.groupBy("src_file", "line_no").agg(F.sum("n").alias("n")).where("n > 0")
    return rejected.join(taken, ["src_file", "line_no"], "left_anti")


def commit_load(files: DataFrame, table: str) -> None:
    """Record the files of a load: the step that makes its output visible."""
    write_partitions(files.select("src_file", "load_id"), _path(table, LOADS), ["load_id"])
