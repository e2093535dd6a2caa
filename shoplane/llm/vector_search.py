"""Exact nearest vectors by inner product, with a vector-approximation file.

Components are scaled to whole numbers, so scores are exact. The approximation of a
vector is the cell of each component, in one byte. A scan of the cells alone bounds
every score from both sides; exact vectors are then read in the order of their upper
bound, until no unread vector can reach the k-th best score found so far.

Queries are handled in groups of about ``QUERIES``, so what is sent to the tasks has a
fixed size however many queries there are. Each task keeps k results per query.

Vectors that are null, or have null or non-finite components, take no part. Only
vectors with equally many components are compared. Ties go to the smaller id. A query
never finds rows of its own id. A repeated query row asks once; repeated candidates
are separate results. A null id takes no part. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.session import scratch_path

QUERIES = 2048
CELLS = 256
#: Vectors scanned at once, and exact vectors read for a query before its bound is drawn tighter.
ROWS, STEP = 1024, 16


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector can't take part."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


class Best:
    """The k best results of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query = np.empty(0, dtype=np.int64)
        self.id = np.empty(0, dtype=np.int64)
        self.score = np.empty(0)
        self.least = np.full(queries, -np.inf)  # the k-th score, or -inf

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        keep = rank < self.k
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        self.query, self.id, self.score = query[keep], ids[keep], score[keep]


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: float, width: float, best: Best) -> None:
    """Adds the block's results to best. A cell c holds the components from low + c * width on, width wide."""
    cells = ((vectors - low) // width).astype(np.uint8)
    middle = queries @ (cells * width + low).T
    over = (width - 1) * np.maximum(queries, 0).sum(axis=1)
    under = (width - 1) * np.minimum(queries, 0).sum(axis=1)
    upper = middle + over[:, None]
    upper[own[:, None] == ids[None, :]] = -np.inf
    if len(ids) > best.k:
        certain = np.where(upper == -np.inf, -np.inf, middle + under[:, None])
        floor = -np.partition(-certain, best.k - 1, axis=1)[:, best.k - 1]
    else:
        floor = np.full(len(queries), -np.inf)
    query, at = np.nonzero((upper >= np.maximum(floor, best.least)[:, None]) & (upper > -np.inf))
    order = np.lexsort((-upper[query, at], query))
    query, at = query[order], at[order]
    while len(query):
        turn = np.arange(len(query)) - np.searchsorted(query, query) < STEP
        q, v = query[turn], at[turn]
        best.add(q, ids[v], np.einsum("ij,ij->i", queries[q], vectors[v]))
        query, at = query[~turn], at[~turn]
        hope = upper[query, at] >= best.least[query]
        query, at = query[hope], at[hope]


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size, low, width = shared.value
        best = {n: Best(len(own), k) for n, (own, _, _) in by_size.items()}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for n, (own, _, queries) in by_size.items():
                rows = batch.filter(pa.array(sizes == n))
                for at in range(0, rows.num_rows, ROWS):
                    part = rows.slice(at, ROWS)
                    vectors = part.column("vector").flatten().to_numpy().reshape(-1, n)
                    search_block(queries, own, vectors, part.column("id").to_numpy(), low, width, best[n])
        for n, (own, number, _) in by_size.items():
            found = best[n]
            yield pa.RecordBatch.from_arrays(
                [pa.array(number[found.query]), pa.array(own[found.query]), pa.array(found.id), pa.array(found.score.astype(np.int64))],
                ["query", "query_id", "vec_id", "score"],
            )

    return run


def nearest(vectors: DataFrame, asked: Column, k: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows for every row where asked is true.

    The score is the inner product of the vectors, each component x taken as floor(scale * x).
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("vector"), asked.alias("asked"))
    rows = rows.where("id is not null and vector is not null")
    low, high, count = rows.agg(
        F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count_if(F.coalesce("asked", F.lit(False)))
    ).first()
    folder = scratch_path(spark, "nearest")
    groups = -(-count // QUERIES)
    queries = rows.where("asked").select("id", "vector").distinct()
    for group in range(max(1, groups)):
        some = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(max(1, groups))) == group).toArrow()
        sizes = some["vector"].combine_chunks().value_lengths().to_numpy() if some.num_rows else np.empty(0, int)
        by_size = {}
        for n in np.unique(sizes):
            own = some.filter(pa.array(sizes == n))
            matrix = own["vector"].combine_chunks().flatten().to_numpy().reshape(-1, n)
            by_size[int(n)] = (own["id"].to_numpy(), np.flatnonzero(sizes == n), matrix)
        width = float(max(1, -(-(high - low + 1) // CELLS))) if count else 1.0
        shared = spark.sparkContext.broadcast((by_size, low, width))
        found = rows.select("id", "vector").mapInArrow(_search(shared, k), "query long, query_id long, vec_id long, score long")
        place = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, among all."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
