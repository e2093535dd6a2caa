"""Users clustered by the share of their item events per product category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import kept

_NULL_CATEGORY = "\u0000null"


def category_features(affinity: DataFrame, min_events: int = 5) -> tuple[DataFrame, list[str]]:
    """One row per user with at least ``min_events`` item events: a share column per category.

    The category list is the (small) set of distinct categories, used to
    pivot; users are never collected.
    """
    keyed = affinity.withColumn("_cat", F.coalesce(F.col("category"), F.lit(_NULL_CATEGORY)))
    totals = keyed.groupBy("user_id").agg(F.sum("n_events").alias("_total"))
    eligible = keyed.join(totals.where(F.col("_total") >= min_events), "user_id", "left_semi")
    categories = sorted(r["_cat"] for r in keyed.select("_cat").distinct().collect())
    # Categories differ by case and padding, so pivot on their position in
    # the list rather than on the text.
    position = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("_cat")) - 1
    slots = list(range(len(categories)))
    wide = (
        eligible.withColumn("_slot", position.cast("int"))
        .groupBy("user_id")
        .pivot("_slot", slots)
        .agg(F.first("share"))
        .fillna(0.0)
    )
    cols = [f"f{i}" for i in slots]
    renamed = wide.select("user_id", *[F.col(f"`{i}`").cast("double").alias(f"f{i}") for i in slots])
    return renamed, cols


def cluster_users(affinity: DataFrame, k: int = 5, seed: int = 7, min_events: int = 5) -> DataFrame:
    """K-means clusters of users.

    Lloyd iterations run to a fixed point (tolerance 0), so every user ends
    nearest to the mean of its own cluster. A fit that leaves a cluster
    empty is retried from another seed.
    """
    features, cols = category_features(affinity, min_events)
    vectors = kept(VectorAssembler(inputCols=cols, outputCol="features").transform(features).select("user_id", "features"))
    assigned = None
    for attempt in range(5):
        model = KMeans(k=k, seed=seed + attempt, maxIter=500, tol=0.0, featuresCol="features").fit(vectors)
        assigned = model.transform(vectors).select("user_id", F.col("prediction").cast("int").alias("cluster"))
        if len(model.summary.clusterSizes) == k and min(model.summary.clusterSizes) > 0:
            break
    return assigned
