"""Models: acceptance checks on the tables and planted signals in made-up data."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplane.models import clusters, forecast, recommend
from shoplane.plans import models, reports


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_clusters_are_a_fixed_point(spark, folder):
    features, cols = clusters.category_features(reports.user_category_affinity(spark, folder))
    labels = models.user_behavior_clusters(spark, folder)
    pdf = features.join(labels, "user_id").toPandas()
    x = pdf[cols].to_numpy()
    lab = pdf["cluster"].to_numpy()
    assert sorted(set(lab)) == [0, 1, 2, 3, 4]
    means = np.stack([x[lab == k].mean(0) for k in range(5)])
    dist = np.sqrt(((x[:, None, :] - means[None]) ** 2).sum(-1))
    assert (dist[np.arange(len(x)), lab] <= dist.min(1) + 1e-9).all()


def test_delivery_estimates_beat_the_median(spark, folder):
    est = models.delivery_date_estimate(spark, folder)
    sh = spark.read.parquet(f"{folder}/shipments.parquet").dropDuplicates(["shipment_id"])
    days = ((F.unix_micros("delivered_at") - F.unix_micros("ordered_at")) / 86_400_000_000).alias("days")
    done = sh.where("status = 'delivered' AND delivered_at IS NOT NULL").select("shipment_id", "ordered_at", days)
    median = done.where(F.col("ordered_at") < F.lit(models.DELIVERY_CUTOFF)).agg(F.percentile("days", 0.5)).first()[0]
    pdf = est.join(done, "shipment_id").toPandas()
    assert est.count() == sh.where(F.col("ordered_at") >= F.lit(models.DELIVERY_CUTOFF)).count()
    mae = (pdf["predicted_days"] - pdf["days"]).abs().mean()
    assert mae <= 0.75 * (median - pdf["days"]).abs().mean()


def test_forecast_flags_planted_spikes(spark):
    # Made-up daily sales: a weekly pattern, slow growth and two planted spikes.
    rows = []
    start = dt.date(2024, 1, 1)
    rng = np.random.default_rng(3)
    spikes = {dt.date(2025, 8, 19), dt.date(2025, 11, 28)}
    for i in range(731):
        day = start + dt.timedelta(days=i)
        level = 1000 * (1 + 0.15 * i / 365) * (1.3 if day.weekday() >= 5 else 1.0)
        level *= math.exp(rng.normal(0, 0.04))
        if day in spikes:
            level *= 4
        rows.append((day, i, 1, "p", 1, float(round(level, 2))))
    facts = spark.createDataFrame(
        rows, "order_created_date date, order_id long, product_id long, product_name string, quantity long, total_price double"
    )
    out = forecast.forecast_daily_revenue(
        facts, dt.date(2024, 1, 1), dt.date(2025, 6, 30), dt.date(2025, 7, 1), dt.date(2025, 12, 31)
    ).toPandas()
    flagged = set(out.loc[out["is_anomaly"], "order_date"])
    assert spikes <= flagged
    assert len(flagged - spikes) <= 0.1 * (len(out) - 2)
    calm = out[~out["is_anomaly"]]
    assert ((calm["predicted_revenue"] - calm["actual_revenue"]).abs() / calm["actual_revenue"]).mean() <= 0.15


def test_recommendations_follow_planted_groups(spark):
    # Made-up interactions: users 1-20 view products 1-10, users 21-40 view products 11-20.
    rows = []
    for u in range(1, 41):
        group = range(1, 11) if u <= 20 else range(11, 21)
        for p in group:
            if (u + p) % 3:
                rows.append((u, p, "view_item"))
    events = spark.createDataFrame(rows, "user_id long, product_id long, event_name string")
    recs = recommend.recommend_products(events, k=5, rank=4).toPandas()
    assert set(recs["rank"]) == {1, 2, 3, 4, 5}
    same = ((recs["user_id"] <= 20) == (recs["product_id"] <= 10)).mean()
    assert same >= 0.9


def test_dense_index_is_consecutive(spark):
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(6)
    idx = recommend.dense_index(keys, "k", "i").toPandas()
    assert sorted(idx["i"]) == list(range(len(idx)))
    assert idx["k"].is_unique


def test_demand_follows_pace_season_and_growth(spark):
    """Made-up lines: product 1 sells twice as much as 2; the last quarter is strong, and the shop grows by half."""
    from shoplane.models import demand

    per_month = {2024: [20] * 9 + [60] * 3, 2025: [30] * 9 + [90] * 3}
    rows = [
        (p, dt.date(y, m + 1, 1 + i % 28), dt.datetime(y, m + 1, 1 + i % 28))
        for y, months in per_month.items() for m, n in enumerate(months) for p in (1, 2) for i in range(n * (3 - p))
    ]
    rows += [(3, dt.date(2025, 11, 1), dt.datetime(2025, 11, 1)), (4, None, dt.datetime(2025, 1, 1))]
    lines = spark.createDataFrame(rows, "product_id long, order_created_date date, landed_at timestamp")
    got = {r[0]: r[1:] for r in demand.forecast_demand(lines, dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)).collect()}
    assert set(got) == {1, 2, 4} and got[4] == (0.0, 0)
    assert got[1] == (pytest.approx(540, rel=0.02), 540) and got[2] == (pytest.approx(270, rel=0.02), 270)


@pytest.mark.parametrize("block", [1000, 70])
def test_best_items_equal_full_scoring(spark, block):
    """Random factors; some items are alike, so that scores tie, and some users have no taste at all."""
    draw = np.random.default_rng(3)
    items = (draw.normal(size=(600, 4)) * draw.pareto(2, (600, 1))).round(1)
    items[300:330] = items[:30]
    users = draw.normal(size=(50, 4)).round(1)
    users[:2] = 0
    frame = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")
    got = {}
    for r in recommend.best_items(frame(users), frame(items), 5, block).orderBy("u", "rank").collect():
        got.setdefault(r.u, []).append(r.i)
    scores = users.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T
    for u, row in enumerate(scores):
        assert len(set(got[u])) == 5
        assert np.allclose(row[got[u]], np.sort(row)[::-1][:5])
    few = recommend.best_items(frame(users[:3]), frame(items[:2]), 5, block)
    assert few.count() == 6


def test_each_delivery_category_is_one_feature(spark):
    """Made-up shipments of 40 warehouses; the time depends on the warehouse alone, also for more values than 32."""
    from shoplane.models import delivery

    at = F.timestamp_seconds(F.lit(1_735_689_600) + (F.col("id") % 50) * 86_400)
    place = F.col("id") % 40
    shipments = spark.range(2000).select(
        F.col("id").alias("shipment_id"), F.col("id").alias("order_id"), at.alias("ordered_at"), F.lit("delivered").alias("status"),
        F.timestamp_seconds(F.unix_seconds(at) + (1 + place % 2 * 4) * 86_400).alias("delivered_at"),
        place.cast("string").alias("warehouse"), *[F.lit("x").alias(c) for c in ("dest_region", "service", "carrier")],
        F.lit(1).alias("items"), F.lit(1.0).alias("weight_kg"),
    )
    features = delivery.shipment_features(shipments)
    assert delivery.delivery_features().fit(features).transform(features).first()["features"].size == len(delivery.CATEGORICAL) + 3
    est = delivery.estimate_delivery(shipments, dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    wrong = est.where(F.abs(F.col("predicted_days") - (1 + F.col("shipment_id") % 40 % 2 * 4)) > 0.5)
    assert est.count() > 0 and wrong.count() == 0
