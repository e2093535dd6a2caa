"""Top products per user from implicit interaction signals (ALS).

A user's score for a product is the product of their factor vectors, which is at most that
of the vectors' lengths. So products are scored in order of length, and a user's search
ends when no shorter one can reach the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import checkpoint_root, saved

# Implicit confidence of each interaction kind.
EVENT_WEIGHTS = {"view_item": 1.0, "add_to_cart": 3.0, "purchase": 5.0}


def dense_index(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Map distinct keys to consecutive integers 0..n-1 without one-task sorting.

    Rows are numbered within each partition, and each partition's offset is
    the running total of the (few) partition sizes. The numbered keys are
    checkpointed so that both uses see the same numbering.
    """
    checkpoint_root(keys.sparkSession)
    distinct = keys.select(key).distinct()
    local = (
        distinct.withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(key)) - 1)
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_p", F.coalesce("_off", F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_p").select(
        key, (F.col("_off") + F.col("_i")).cast("int").alias(name)
    )


def interaction_strength(item_events: DataFrame) -> DataFrame:
    """Summed implicit weight per (user, product) over distinct item events."""
    weight = F.coalesce(
        *[F.when(F.col("event_name") == k, F.lit(v)) for k, v in EVENT_WEIGHTS.items()], F.lit(0.0)
    )
    return (
        item_events.where(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.sum(weight).alias("strength"))
    )


#: Products sent to the tasks at once, about, and products scored before a user's search may end.
BLOCK, STEP = 200_000, 256


def _improve(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors, lengths = shared.value
        for batch in batches:
            n = batch.num_rows
            users = batch.column("features").flatten().to_numpy().reshape(n, vectors.shape[1]).astype(float)
            ids, scores = (batch.column(c).flatten().to_numpy().reshape(n, k).copy() for c in ("ids", "scores"))
            size = np.linalg.norm(users, axis=1) * (1 + 1e-9)  # allows for rounding
            still = np.arange(n)
            for at in range(0, len(items), STEP):
                still = still[size[still] * lengths[at] >= scores[still, -1]]
                if not len(still):
                    break
                found = np.hstack([scores[still], users[still] @ vectors[at : at + STEP].T])
                named = np.hstack([ids[still], np.broadcast_to(items[at : at + STEP], (len(still), len(items[at : at + STEP])))])
                least = -np.partition(-found, k - 1, axis=1)[:, k - 1 : k]
                row, col = np.nonzero(found >= least)
                order = np.lexsort((named[row, col], -found[row, col], row))
                row, col = row[order], col[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                ids[still] = named[row[best], col[best]].reshape(-1, k)
                scores[still] = found[row[best], col[best]].reshape(-1, k)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), k).cast(pa.list_(t)) for a, t in ((ids, pa.int32()), (scores, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("features"), *lists], ["u", "features", "ids", "scores"])

    return run


def best_items(users: DataFrame, items: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """(u, rank, i, score): the k items with the highest score for each user, ties to the smaller i.

    Both sides have an id and ``features``. Items are sent out in blocks, longest first, until
    no user's search is open; a user who is done passes later blocks unchanged.
    """
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    items = items.select(F.col("id").alias("i"), "features", length.alias("length"))
    blocks = max(1, -(-items.count() // block))
    ranged = items.repartitionByRange(blocks, F.desc("length"), "i").withColumn("block", F.spark_partition_id())
    items = saved(ranged, "items-by-length")
    none = [F.array_repeat(F.lit(v).cast(t), k).alias(c) for c, v, t in (("ids", -1, "int"), ("scores", float("-inf"), "double"))]
    state = users.select(F.col("id").alias("u"), "features", *none)
    reach = length * (1 + 1e-9)
    for longest in items.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect():
        if longest["block"]:
            state = saved(state, "best-items")
            if not state.where(reach * longest["length"] >= F.element_at("scores", -1)).head(1):
                break
        part = items.where(F.col("block") == longest["block"]).orderBy(F.desc("length"), "i").toArrow()
        vectors = part["features"].combine_chunks().flatten().to_numpy().reshape(len(part), -1).astype(float)
        shared = spark.sparkContext.broadcast((part["i"].to_numpy(), vectors, part["length"].to_numpy()))
        state = state.mapInArrow(_improve(shared, k), state.schema)
    ranked = state.select("u", F.posexplode(F.arrays_zip("ids", "scores")).alias("pos", "best")).where(F.col("best.ids") >= 0)
    return ranked.select("u", (F.col("pos") + 1).cast("int").alias("rank"), F.col("best.ids").alias("i"), F.col("best.scores").alias("score"))


def recommend_products(item_events: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """(user_id, rank, product_id, score): the k best unseen-or-seen products per user."""
    strength = interaction_strength(item_events).persist(StorageLevel.MEMORY_AND_DISK)
    users = dense_index(strength, "user_id", "u")
    items = dense_index(strength, "product_id", "i")
    ratings = strength.join(users, "user_id").join(items, "product_id")
    als = ALS(
        userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    out = best_items(model.userFactors, model.itemFactors, k)
    return out.join(users, "u").join(items, "i").select("user_id", "rank", "product_id", "score")
