"""Hard negatives: the most similar vectors of other labels, for contrastive training.

An anchor's positives are its best rows of the same label. For each positive, the hard
negatives are the best rows of other labels whose score lies in a window below the
positive's score: close enough to teach something, and not so close that the label may
be wrong.

A score is the inner product of whole numbers, floor(scale * x) for each component x.
Several candidates are scored by one multiplication, as in Kronecker substitution:
their components, made non-negative, are laid side by side in separate bit fields of
one wide number. Multiplying it by an anchor's component scores all fields at once, and
their sums never reach the next field, so the scores read back are exact.

Anchors are compared with all rows, in blocks: each task gets one group of anchors and
one block of rows, reads the rows in order of their id, and keeps the best for each
anchor. The number of blocks grows with the square root of the rows.

Rows with a null id or label, or with a vector that is null, empty or has null or
non-finite components, take no part. Only vectors with equally many components are
compared. Equal scores go by the smaller id. An anchor never finds rows of its own id;
where several rows share an anchor's id, the one with the smallest label and vector asks.
Repeated candidates are separate results. Labels are whole numbers. A score that doesn't
fit a long keeps its low 64 bits. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.runs import matrix, runs
from shoplane.llm.storage import saved
from shoplane.llm.vector_search import scaled

#: Anchors that a task handles, and anchors and rows that are multiplied at once.
ANCHORS, STEP = 8192, 1024
#: A double holds whole numbers of so many bits exactly.
EXACT_BITS = 53
_LEAST, _MOST = -(2**63), 2**63 - 1


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole vectors, with several rows packed into one."""
    low_a, low_r = anchors.min(), rows.min()
    a, r = anchors - low_a, rows - low_r
    width = int(a.shape[1] * a.max() * r.max()).bit_length() or 1
    fields = EXACT_BITS // width
    if not fields:
        return anchors.astype(np.int64) @ rows.astype(np.int64).T
    packed = np.zeros((-(-len(r) // fields), r.shape[1]))
    for field in range(fields):
        part = r[field::fields]
        packed[: len(part)] += part * 2.0 ** (width * field)
    products = (a @ packed.T).astype(np.int64)
    out = np.empty((len(a), len(r)), dtype=np.int64)
    for field in range(fields):
        part = out[:, field::fields]
        part[:] = (products[:, : part.shape[1]] >> (width * field)) & ((1 << width) - 1)
    # Taking the offsets back out: sum(a * r) = sum((a - x) * (r - y)) + y * sum(a) + x * sum(r) - n * x * y
    shift = low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :] - a.shape[1] * low_a * low_r
    return out + shift.astype(np.int64)


class Anchors:
    """Some anchors with their score windows, and the k best rows in each window so far."""

    def __init__(self, rows: pa.RecordBatch, k: int, same_label: bool) -> None:
        self.k, self.same_label = k, same_label
        self.id, self.label = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"])
        sizes = rows["least"].value_lengths().to_numpy()
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(self.owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.least, self.most = rows["least"].flatten().to_numpy(), rows["most"].flatten().to_numpy()
        self.reach = np.full(len(self.owner), _LEAST)  # the k-th score of each window
        self.found = [np.empty(0, dtype=np.int64) for _ in range(3)]  # window, id, score

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Takes rows in; all rows seen before have smaller ids, or the same."""
        score = scores(self.vectors, vectors)
        fits = (self.label[:, None] == labels[None, :]) == self.same_label
        fits &= self.id[:, None] != ids[None, :]
        mine = score[self.owner]
        window, at = np.nonzero(
            fits[self.owner] & (mine >= self.least[:, None]) & (mine <= self.most[:, None]) & (mine > self.reach[:, None])
        )
        if not len(window):
            return
        new = (window, ids[at], mine[window, at])
        window, ids, score = (np.concatenate(pair) for pair in zip(self.found, new, strict=True))
        order = np.lexsort((ids, ~score, window))  # ~x sorts downwards and can't overflow
        window, ids, score = window[order], ids[order], score[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        self.reach[window[rank == self.k - 1]] = score[rank == self.k - 1]
        self.found = [x[rank < self.k] for x in (window, ids, score)]

    def results(self) -> pa.RecordBatch:
        window, ids, score = self.found
        columns = [self.id[self.owner[window]], self.place[window], ids, score]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "place", "id", "score"])


def _search(k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, asked = None, [], []
        for (size, part, asks), rows in runs(batches, "size", "part", "asks"):
            if now != (size, part):
                yield from (some.results() for some in asked)
                now, waiting, asked = (size, part), [], []
            if asks == 0:  # anchors come before the rows
                waiting.append(rows)
                continue
            if waiting:
                together = pa.Table.from_batches(waiting).combine_chunks()
                windows = max(1, together["least"].combine_chunks().value_lengths().to_numpy().max())
                asked = [Anchors(b, k, same_label) for b in together.to_batches(max_chunksize=max(1, STEP // int(windows)))]
                waiting = []
            for at in range(0, rows.num_rows if asked else 0, STEP):
                part_rows = rows.slice(at, STEP)
                seen = part_rows["id"].to_numpy(), part_rows["label"].to_numpy(), matrix(part_rows["vector"])
                for some in asked:
                    some.see(*seen)
        yield from (some.results() for some in asked)

    return run


def best_in_windows(rows: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """anchor, place, rank, id and score: for each score window of each anchor, its k best rows.

    rows: id, label, vector. asked: those and the arrays least and most, the bounds of the
    windows; place counts them from 0.
    """
    blocks = max(1, round(math.sqrt(rows.count()) / 32))
    groups = max(1, -(-asked.count() // ANCHORS))
    own = F.pmod(F.xxhash64("id"), F.lit(2**31 - 1))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("array<long>")
    anchors = asked.select("*", F.lit(0).alias("asks"), (own % groups).alias("g"), everywhere(blocks).alias("b"))
    others = rows.select("*", none.alias("least"), none.alias("most"), F.lit(1).alias("asks"), everywhere(groups).alias("g"), (own % blocks).alias("b"))
    dealt = anchors.unionByName(others).withColumns({"size": F.size("vector"), "part": F.col("g") * blocks + F.col("b")}).drop("g", "b")
    found = (
        dealt.repartition(blocks * groups, "size", "part")
        .sortWithinPartitions("size", "part", "asks", "id")
        .mapInArrow(_search(k, same_label), "anchor long, place long, id long, score long")
    )
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    asked: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Every row where asked is true is an anchor. The window is in percent of the
    positive's score, bounds included; a negative score leaves it empty.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        scaled(F.col(vector_col), scale).alias("vector"),
        F.coalesce(asked, F.lit(False)).alias("asked"),
    ).where("id is not null and label is not null and vector is not null")
    rows = saved(rows, "scaled-vectors")
    anchors = rows.where("asked").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = rows.drop("asked")
    every = anchors.withColumns({"least": F.array(F.lit(_LEAST)), "most": F.array(F.lit(_MOST))})
    found = best_in_windows(rows, every, positives, True).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives")
    )
    # least = ceil(score * from / 100) and most = floor(score * to / 100), in whole numbers
    bounds = {
        "least": F.transform("positives.positive_score", lambda s: -F.floor(-s.cast("decimal(38,0)") * window[0] / 100).cast("long")),
        "most": F.transform("positives.positive_score", lambda s: F.floor(s.cast("decimal(38,0)") * window[1] / 100).cast("long")),
    }
    found = saved(found.withColumns(bounds), "positives")
    again = anchors.join(found.select(F.col("anchor").alias("id"), "least", "most"), "id")
    pairs = found.select("anchor", F.posexplode("positives").alias("place", "positive"))
    return (
        best_in_windows(rows, again, negatives, False)
        .join(pairs, ["anchor", "place"])
        .select(
            F.col("anchor").alias("anchor_id"),
            "positive.positive_id",
            "rank",
            F.col("id").alias("negative_id"),
            "positive.positive_score",
            F.col("score").alias("negative_score"),
        )
    )
