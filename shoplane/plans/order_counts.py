"""Distinct orders per date, kept beside the order fact table.

Each partition of the fact table (one month of one load) is summarised once: per order
date, bitmaps of its order ids and a sketch of them. A committed partition never changes,
so after a late file, a repair or compaction only the partitions that it wrote are read.
Questions merge the summaries of the partitions in force and read no order line.

Bitmaps count exactly, also when lines of one order came with different loads. They are
small if ids are handed out in sequence, as each covers 32,768 neighbouring ids. Sketches
have a bounded size whatever the ids are; their relative standard error is about 0.2%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.operators.kpis import HLL_LG_K
from shoplane.sources import fact_table
from shoplane.streaming.common import read_or_empty

PARTITION = ["order_month", "load_id"]
_KEYS = [T.StructField("order_month", T.DateType()), T.StructField("load_id", T.StringType())]
_DATE = T.StructField("order_created_date", T.DateType())
BITMAPS = T.StructType([_DATE, T.StructField("bucket", T.LongType()), T.StructField("ids", T.BinaryType()), *_KEYS])
SKETCHES = T.StructType([_DATE, T.StructField("sketch", T.BinaryType()), *_KEYS])


def refresh_order_counts(spark: SparkSession, table: str, counts: str) -> int:
    """Summarise the partitions that are new since the last refresh; returns how many."""
    rows = fact_table.committed_rows(spark, table, fact_table.fact_schema())
    name = fact_table.partition_name()
    done = read_or_empty(spark, f"{counts}/bitmaps", BITMAPS).select(name.alias("name")).distinct()
    new = [r["name"] for r in rows.select(name.alias("name")).distinct().join(done, "name", "left_anti").collect()]  # one per month and load
    if not new:
        return 0
    rows = rows.where(name.isin(new))
    sketches = rows.groupBy(*PARTITION, "order_created_date").agg(F.hll_sketch_agg("order_id", HLL_LG_K).alias("sketch"))
    fact_table.write_partitions(sketches.select(*SKETCHES.fieldNames()), f"{counts}/sketches", PARTITION)
    bitmaps = rows.groupBy(*PARTITION, "order_created_date", F.bitmap_bucket_number("order_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("ids")
    )
    fact_table.write_partitions(bitmaps.select(*BITMAPS.fieldNames()), f"{counts}/bitmaps", PARTITION)  # last: marks them as done
    return len(new)


def orders_per_date(spark: SparkSession, table: str, counts: str) -> DataFrame:
    """Exact distinct non-null order ids per order date, as of the last refresh."""
    stored = fact_table.in_force(read_or_empty(spark, f"{counts}/bitmaps", BITMAPS), table)
    merged = stored.groupBy("order_created_date", "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    orders = F.when(F.col("bucket").isNull(), 0).otherwise(F.bitmap_count("ids"))
    return merged.groupBy("order_created_date").agg(F.sum(orders).cast("long").alias("total_orders"))


def orders_per_date_approx(spark: SparkSession, table: str, counts: str) -> DataFrame:
    """Estimated distinct order ids per order date, as of the last refresh."""
    stored = fact_table.in_force(read_or_empty(spark, f"{counts}/sketches", SKETCHES), table)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return stored.groupBy("order_created_date").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("total_orders"))
