"""Streaming jobs on small made-up feeds: equal to batch, safe across crashes."""

import datetime as dt
import json
import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shoplane.plans import jobs
from shoplane.schemas import CATALOG_UPLOADS, RAW_ORDER_LINES, WEB_EVENTS
from shoplane.streaming import  web_stream


class Crash(RuntimeError):
    pass


def _drop_file(spark, df, folder, name, when):
    """Write ``df`` as one Parquet file whose modification time is ``when``."""
    os.makedirs(folder, exist_ok=True)
    scratch = tempfile.mkdtemp(prefix="feed-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/out")
    part = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")][0]
    path = os.path.join(folder, name)
    shutil.copyfile(os.path.join(scratch, "out", part), path)
    os.utime(path, (when.timestamp(), when.timestamp()))


def _orders(spark, src, first_id, n, landed):
    # Made-up order lines of one landed file.
    rows = [(src, i + 1, landed, str(first_id + i), str(1 + i % 3), "1", "'2024-06-01'", None) for i in range(n)]
    return spark.createDataFrame(rows, RAW_ORDER_LINES)


@pytest.fixture
def uploads_path(spark, tmp):
    rows = [("c.csv", dt.datetime(2024, 1, 1), i, i, f"P{i}", "Cat", float(i)) for i in (1, 2, 3)]
    path = f"{tmp}/uploads"
    spark.createDataFrame(rows, CATALOG_UPLOADS).write.parquet(path)
    return path


def test_sales_alert_comes_once_after_its_window_closes(spark, tmp):
    # Made-up events: purchases in one hour, then page views that move the feed on.
    monday = dt.datetime(2025, 1, 6, 10, tzinfo=dt.timezone.utc)
    baseline = spark.createDataFrame([(1, 10, 1.0, 1.0)], "weekday int, hour int, expected double, stddev double")
    feed = [
        [(1, "purchase", 0, 100.0)],
        [(2, "purchase", 0.5 / 24, 50.0), (1, "purchase", 0, 100.0), (3, "page_view", 10, None)],
        [(4, "page_view", 20, None)],
    ]
    seen = []
    for events in feed:
        rows = [(i, 1, "s", name, monday + dt.timedelta(days=d), monday + dt.timedelta(days=d), 1, v, "web") for i, name, d, v in events]
        spark.createDataFrame(rows, WEB_EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp}/events")
        web_stream.sales_alerts_stream(
            spark, f"{tmp}/events", baseline, f"{tmp}/work", f"{tmp}/checkpoint", monday, monday + dt.timedelta(days=1)
        )
        seen.append([(r.revenue, r.direction) for r in web_stream.read_alerts(spark, f"{tmp}/work").collect()])
    assert seen == [[], [(150.0, "above")], [(150.0, "above")]]


def test_outages_are_raised_once_and_late_purchases_count(spark, tmp):
    """Made-up site: a page view each hour, purchases but for two gaps; a late purchase breaks the second gap."""
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    hour = lambda h: start + dt.timedelta(hours=h)
    gaps = [*range(50, 75), *range(120, 135)]
    events = [(h, "page_view", h) for h in range(400)] + [(h, "purchase", h) for h in range(200) if h not in gaps] + [(127, "purchase", 200)]
    rows = [(i, 1, "s", name, hour(h).replace(tzinfo=None), hour(at).replace(tzinfo=None), None, None, None) for i, (h, name, at) in enumerate(events)]
    for day in range(17):
        part = [r for r in rows if hour(24 * day).replace(tzinfo=None) <= r[5] < hour(24 * day + 24).replace(tzinfo=None)]
        _drop_file(spark, spark.createDataFrame(part, WEB_EVENTS), f"{tmp}/inbox", f"d{day:02d}.parquet", hour(24 * day + 24))
    rates = spark.range(168).selectExpr("cast(id div 24 + 1 as int) AS weekday", "cast(id % 24 as int) AS hour", "0.5D AS expected")

    def crash(batch_id):
        if batch_id == crash.at:
            raise Crash("stop after writing")

    run = lambda: web_stream.outage_alerts_stream(
        spark, f"{tmp}/inbox", rates, f"{tmp}/work", f"{tmp}/cp", start, hour(10_000), after_write=crash, max_files_per_trigger=1
    )
    for crash.at in (4, 9):
        with pytest.raises(Exception):
            run()
    crash.at = None
    run()
    got = [(r.silent_since, r.raised_at, r.expected_purchases) for r in web_stream.read_outages(spark, f"{tmp}/work").collect()]
    # The last purchase is in hour 199. Hours count 5 days later, and the events end with hour 399.
    assert sorted(got) == [(hour(a).replace(tzinfo=None), hour(a + 10).replace(tzinfo=None), 5.0) for a in (50, 200)]


def _remembered(checkpoint):
    """Files that a stream's checkpoint lists."""
    logs = [f for f in Path(f"{checkpoint}/sources/0").iterdir() if not f.name.startswith(".")]
    return {json.loads(line)["path"] for f in logs for line in f.read_text().splitlines() if line.startswith("{")}


def test_web_events_of_a_date_share_few_files(spark, tmp):
    """Made-up events: 400 page views of one day, in one micro-batch."""
    at = F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id"))
    known = {"event_id": F.col("id"), "user_id": F.col("id") % 9, "session_id": F.lit("s"), "event_name": F.lit("page_view"), "event_ts": at, "received_at": at}
    events = spark.range(400).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in WEB_EVENTS])
    events.write.parquet(f"{tmp}/inbox")
    web_stream.ingest_web_events_stream(spark, f"{tmp}/inbox", f"{tmp}/events", f"{tmp}/checkpoint")
    got = web_stream.read_web_events(spark, f"{tmp}/events")
    assert got.count() == 400
    assert len(spark.read.parquet(f"{tmp}/events").inputFiles()) <= web_stream.FILES_PER_DATE
