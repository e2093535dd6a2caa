"""Streaming ingestion of the site event feed, live sales alerts and outage alerts.

Events arrive in delivery order and are at most four days late, so a
watermark of ``event_ts`` with that delay bounds the state kept to drop
repeated deliveries without ever dropping a late event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions.money import MONEY_DECIMAL
from shoplane.functions.time import iso_weekday, utc_date, utc_hour
from shoplane.operators.web import silent_runs
from shoplane.schemas import WEB_EVENTS
from shoplane.sources.fact_table import write_partitions
from shoplane.streaming.common import ANY_AGE, AfterWrite, read_or_empty, run_to_end, with_trigger

# Longest delay between an event and its delivery (4 days), plus a margin.
DEDUP_DELAY = "5 days"
#: How many tasks share the events of one date in a micro-batch.
FILES_PER_DATE = 4


def _arriving_events(spark: SparkSession, source: str, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(WEB_EVENTS)
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
        .withWatermark("event_ts", DEDUP_DELAY)
    )


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 10) -> DataFrame:
    """The event feed with repeated deliveries dropped across micro-batches."""
    return _arriving_events(spark, source, max_files_per_trigger).dropDuplicates(["event_id", "event_ts"])


def ingest_web_events_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    max_files_per_trigger: int = 10,
):
    """Write each event once, partitioned by its UTC event date.

    The events of a date go to a few tasks, so a micro-batch adds a few files to each date
    and not one from every task.
    """
    events = event_stream(spark, source, max_files_per_trigger).withColumn("event_date", utc_date("event_ts"))
    events = events.repartition("event_date", F.pmod(F.xxhash64("event_id"), F.lit(FILES_PER_DATE)))
    writer = (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        run_to_end(query)
    return query


def read_web_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*WEB_EVENTS.fieldNames())


ALERTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("expected", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ]
)


def _alerts_for(windows: DataFrame, baseline: DataFrame, z: float) -> DataFrame:
    keyed = windows.withColumn("weekday", iso_weekday(utc_date("window_start"))).withColumn(
        "hour", utc_hour("window_start")
    )
    joined = keyed.join(F.broadcast(baseline), ["weekday", "hour"], "inner")
    hit = (F.col("stddev") > 0) & (F.abs(F.col("revenue") - F.col("expected")) > F.lit(z) * F.col("stddev"))
    return joined.where(hit).select(
        "window_start",
        "revenue",
        "expected",
        F.when(F.col("revenue") > F.col("expected"), F.lit("above")).otherwise(F.lit("below")).alias("direction"),
    )


def sales_alerts_stream(
    spark: SparkSession,
    source: str,
    baseline: DataFrame,
    work: str,
    checkpoint: str,
    start: dt.datetime,
    end: dt.datetime,
    z: float = 3.0,
    trigger: str | None = None,
    after_write: AfterWrite | None = None,
    max_files_per_trigger: int = 10,
):
    """Alert on one-hour windows of purchase revenue far from the baseline.

    A window is judged once, when the watermark passes its end, so a window still
    open when the feed stops is judged after the feed goes on. Alerts are
    kept by micro-batch, and a replayed one replaces its own.
    """
    alerts_path = f"{work}/alerts"
    # The conditions stand inside the sums: as a filter below the watermark they would hold it back.
    counted = (F.col("event_name") == "purchase") & (F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end))
    hourly = (
        event_stream(spark, source, max_files_per_trigger)
        .groupBy(F.window("event_ts", "1 hour").alias("hour"))
        .agg(F.sum(F.when(counted, F.col("value").cast(MONEY_DECIMAL))).cast("double").alias("revenue"))
        .select(F.col("hour.start").alias("window_start"), "revenue")
    )

    def judge(windows: DataFrame, batch_id: int) -> None:
        alerts = _alerts_for(windows, baseline, z).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(alerts, alerts_path, ["batch_id"])
        if after_write is not None:
            after_write(batch_id)

    writer = hourly.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint)
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        run_to_end(query)
    return query


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    return read_or_empty(spark, f"{work}/alerts", ALERTS).select(*ALERTS.fieldNames())


OUTAGES = T.StructType(
    [
        T.StructField("silent_since", T.TimestampType()),
        T.StructField("raised_at", T.TimestampType()),
        T.StructField("expected_purchases", T.DoubleType()),
    ]
)
#: What is known after a micro-batch: since when there was no purchase, and the last hour with
#: events, which is judged once a later event proves it over.
_SILENCE = T.StructType(
    [
        T.StructField("silent_since", T.TimestampType()),
        T.StructField("last_hour", T.TimestampType()),
        T.StructField("last_sold", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def outage_alerts_stream(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    work: str,
    checkpoint: str,
    start: dt.datetime,
    end: dt.datetime,
    limit: float = 5.0,
    trigger: str | None = None,
    after_write: AfterWrite | None = None,
    max_files_per_trigger: int = 10,
):
    """Alert when no purchase comes for so long that ``limit`` of them were expected.

    ``rates`` are the expected purchases per weekday and hour. Other events keep the clock
    going, so an alert doesn't wait for the next purchase. An hour counts once the watermark
    has passed it, when no late purchase can break the silence any more. Each micro-batch
    judges only its new hours and leaves one row of state; a replayed one starts from the
    state before it and replaces its own output.
    """
    sold = F.max(F.col("event_name") == "purchase").alias("sold")
    hourly = _arriving_events(spark, source, max_files_per_trigger).groupBy(F.window("event_ts", "1 hour").alias("w")).agg(sold)
    hourly = hourly.select(F.col("w.start").alias("hour_start"), "sold")
    utc = lambda t: None if t is None else t.astimezone(dt.timezone.utc)

    def judge(hours: DataFrame, batch_id: int) -> None:
        before = read_or_empty(spark, f"{work}/silence", _SILENCE).where(F.col("batch_id") < batch_id)
        since, last_hour, last_sold = (before.select(F.max_by(F.struct("silent_since", "last_hour", "last_sold"), "batch_id")).first()[0]) or (None, None, False)
        since, last_hour = utc(since), utc(last_hour)
        newest = utc(hours.agg(F.max("hour_start")).first()[0])
        if newest is not None and (last_hour is None or newest > last_hour):
            known = spark.createDataFrame([(last_hour,)] if last_sold else [], "hour_start timestamp")
            first = max(start, since or last_hour or start)
            bought = hours.where("sold").select("hour_start").union(known)
            runs = silent_runs(bought, rates, first, max(first, min(newest, end)), limit).persist()
            fresh = F.lit(True) if last_hour is None else F.col("raised_at") > F.lit(last_hour)
            alerts = runs.where("raised_at IS NOT NULL").where(fresh).select(*OUTAGES.fieldNames())
            write_partitions(alerts.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{work}/outages", ["batch_id"])
            open_run = runs.where(F.col("silent_until") == F.lit(newest)).agg(F.max("silent_since")).first()[0]
            last_sold = bool(hours.where(F.col("hour_start") == F.lit(newest)).agg(F.max("sold")).first()[0])
            state = spark.createDataFrame([(open_run, newest, last_sold, batch_id)], _SILENCE)
            write_partitions(state, f"{work}/silence", ["batch_id"])
            runs.unpersist()
        if after_write is not None:
            after_write(batch_id)

    writer = hourly.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint)
    query = with_trigger(writer, trigger).start()
    if trigger is None:
        run_to_end(query)
    return query


def read_outages(spark: SparkSession, work: str) -> DataFrame:
    return read_or_empty(spark, f"{work}/outages", OUTAGES).select(*OUTAGES.fieldNames())
