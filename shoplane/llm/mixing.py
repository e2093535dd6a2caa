"""Mixes sources to target weights with a low-discrepancy schedule.

``source_targets`` gives each source the words that the mix should take from it.
``mix`` schedules them: golden-ratio points fall on the sources' cumulative weights, so
at any length the mix is close to its weights. The r-th slot of a source takes the
r-th of its equal blocks of words. A source's documents lie end to end in a shuffled
order, and blocks are cut from that; a source taken more than once starts again from
its beginning. The slots are the order in which to train: any beginning of the mix has
its sources near their weights.

The order comes from hashes, so reruns agree. Null and empty texts have no words and
are never taken. Repeated rows are separate documents. A null source is a source of
its own and comes last. Other columns are ignored, except by ``mixed_documents``.
"""

from __future__ import annotations

from itertools import cycle
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shoplane.llm.storage import saved
from shoplane.llm.words import word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
#: Words in a slot, about, and slots ranked in one task.
BLOCK, CHUNK = 1024, 1 << 16
_GOLDEN = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words to take from each source: share times all words, by weight.

    Sources in order, null last, get the weights in turn. No source gives more than
    most times its size; what it can't give is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    open_sources = order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total >= most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _laid_out(docs: DataFrame, count: int) -> DataFrame:
    """Adds start: the words before each document in its source's shuffled order.

    Documents are summed up in buckets, and buckets in sources. With as many buckets as
    a bucket has documents, neither step is large for one task.
    """
    buckets = max(1, isqrt(count))
    placed = docs.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = placed["source"].eqNullSafe(sums["source"]) & (placed["bucket"] == sums["bucket"])
    return placed.join(sums, same).select(placed["*"], (F.col("base") + F.col("inside")).alias("start")).drop("bucket", "inside")


def _schedule(spark: SparkSession, takes: list[int]) -> DataFrame:
    """slot, number (of the source) and rank (of the slot among the source's)."""
    edges = np.cumsum(takes) / max(1, sum(takes))

    @F.pandas_udf(IntegerType())
    def source_at(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy().astype(np.uint64) * np.uint64(_GOLDEN)) / 2.0**64
        return pd.Series(np.minimum(np.searchsorted(edges, point, side="right"), len(edges) - 1).astype(np.int32))

    slots = spark.range(-(-sum(takes) // BLOCK)).select(F.col("id").alias("slot"), source_at("id").alias("number"))
    slots = slots.withColumn("chunk", F.floor(F.col("slot") / CHUNK))
    counts = slots.groupBy("number", "chunk").count()
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("number", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy("number", "chunk").orderBy("slot")) - 1
    return slots.withColumn("inside", inside).join(counts, ["number", "chunk"]).select("slot", "number", (F.col("base") + F.col("inside")).alias("rank"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the pieces that make up the mix.

    Documents: row_key, id, source, size, source_size, target, number (of the source) and start
    (which with number tells documents with words apart). Pieces: slot, number, start, and the
    words from_word to to_word of the document.
    """
    spark = docs.sparkSession
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), F.xxhash64(id_col, text_col).alias("draw")
        ),
        "document-sizes",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # a row per source
    sizes = {r["source"]: r["size"] for r in per_source}
    targets = source_targets(sizes)
    order = list(targets)
    takes = [round(targets[s]) for s in order]
    table = saved(
        spark.createDataFrame(
            [(s, i, sizes[s], targets[s], takes[i]) for i, s in enumerate(order)],
            "source string, number int, source_size long, target double, takes long",
        ),
        "source-targets",
    )
    slots = saved(_schedule(spark, takes), "slots") if takes else saved(_schedule(spark, [0]), "slots")
    table = table.join(slots.groupBy("number").agg(F.count("*").alias("blocks")), "number", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    laid = _laid_out(sized, sum(r["n"] for r in per_source))
    laid = saved(laid.join(F.broadcast(table), laid["source"].eqNullSafe(table["source"])).drop(table["source"]), "laid-out-documents")

    # Where each pass over a source meets a document, and the blocks that it is cut into.
    passes = laid.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(MOST_PASSES) - 1))))
    passes = passes.withColumn("low", F.col("start") + F.col("pass") * F.col("source_size"))
    passes = passes.withColumn("high", F.least(F.col("low") + F.col("size"), "takes")).where("low < high")
    per_block = F.col("takes") / F.col("blocks")
    near = F.sequence(F.greatest(F.lit(0), F.floor(F.col("low") / per_block) - 1), F.least(F.col("blocks") - 1, F.floor(F.col("high") / per_block) + 1))
    cut = passes.withColumn("rank", F.explode(near))
    cut = cut.withColumns({"a": F.greatest("low", F.floor(F.col("rank") * per_block)), "b": F.least("high", F.when(F.col("rank") == F.col("blocks") - 1, F.col("takes")).otherwise(F.floor((F.col("rank") + 1) * per_block)))})
    cut = cut.where("a < b").select("number", "start", "rank", "pass", (F.col("a") - F.col("low")).alias("from_word"), (F.col("b") - F.col("low")).alias("to_word"))
    pieces = cut.join(slots, ["number", "rank"], "left").select(F.coalesce("slot", F.lit(0)).alias("slot"), "number", "start", "pass", "from_word", "to_word")
    return laid, pieces


def taken_words(laid: DataFrame, pieces: DataFrame) -> DataFrame:
    """Adds taken, the words that the mix takes of each document, repeats counted; and turns, the first slot of each repeat."""
    each = pieces.groupBy("number", "start", "pass").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("words"), F.min("slot").alias("slot"))
    sums = each.groupBy("number", "start").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("slot")).alias("turns"))
    some = F.col("size") > 0  # documents without words share their start with others
    joined = laid.join(sums, ["number", "start"], "left")
    return joined.withColumns({
        "taken": F.when(some, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long"),
        "turns": F.when(some & F.col("turns").isNotNull(), F.col("turns")).otherwise(F.array().cast("array<long>")),
    })


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, to the nearest whole copy, in the order of the schedule.

    All columns are kept.
    """
    laid, pieces = mix(docs)
    copies = F.round(F.avg(F.col("taken") / F.col("size"))).cast("int")
    turns = taken_words(laid, pieces).where("size > 0").groupBy("draw").agg(copies.alias("copies"), F.max("turns").alias("turns"))
    turns = turns.where("copies > 0").select(F.col("draw").alias("_draw"), F.explode(F.slice("turns", F.lit(1), F.col("copies"))).alias("_turn"))
    keyed = docs.withColumn("_draw", F.xxhash64("doc_id", "text"))
    return keyed.join(turns, "_draw").sort("_turn", "_draw").select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and at which slots of the schedule it begins to."""
    mixed = taken_words(*mix(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "turns")
