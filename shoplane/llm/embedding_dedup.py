"""Near-duplicate vectors by cosine, found through an inverted multi-index.

Unit vectors are cut in two halves, each with a codebook of its own. A vector's cell is
the pair of its nearest codewords, so two books of K codewords give K * K cells. Two
vectors are compared if one visits the other's cell. How far a neighbour's half has to
move to get another codeword is the half's distance to the border between the two; a
multi-sequence traversal walks both lists of codewords from the nearest on and visits
every cell whose two distances, squared and added, are within ``reach``. The reach is set
so that the share ``RECALL`` of neighbours right at the similarity limit, in any direction,
lies in a visited cell; closer neighbours are missed even less. Every pair found is
verified with its exact cosine.

The codebooks are fitted on about ``SAMPLE`` vectors; all vectors are indexed and compared.
The number of cells grows with the square root of the vectors. Equal vectors are one entry
with a count. A cell with more than ``BLOCK`` entries is split into blocks, and each task
holds the entries of one block and reads the visitors one batch after the other. A task
returns counts and chains of links, never all pairs; ``components.connected`` joins them.

Vectors that are null, empty or zero, or have null or non-finite components, link with
nothing, and so do rows without an id. Only vectors with equally many components are
compared. Repeated rows are copies that link with each other. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.components import chains, connected, merge
from shoplane.llm.runs import matrix, runs
from shoplane.llm.storage import saved

COSINE = 0.95
RECALL = 0.999
SAMPLE = 32768
BLOCK = 8192
#: Vectors that are compared with a block at once.
STEP = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def squared_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points * points).sum(axis=1)[:, None] - 2 * points @ words.T + (words * words).sum(axis=1)[None, :])


def codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """The centres of k-means clusters."""
    words = np.unique(points[:: max(1, len(points) // size)][:size], axis=0)
    for _ in range(rounds):
        nearest = squared_distances(points, words).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return np.unique(words, axis=0)


class Grid:
    """Two codebooks, and how far around a vector cells are visited."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float) -> None:
        half = sample.shape[1] // 2
        self.books = [codebook(sample[:, :half], size), codebook(sample[:, half:], size)]
        # Neighbours at the limit: each vector turned by that angle in a random direction.
        some = sample[:4096]
        away = np.random.default_rng(0).normal(size=some.shape)
        away -= (away * some).sum(axis=1, keepdims=True) * some
        away /= np.maximum(np.sqrt((away * away).sum(axis=1, keepdims=True)), 1e-300)
        near = cosine * some + math.sqrt(1 - cosine * cosine) * away
        rows = np.arange(len(some))
        moved = [own[rows, theirs.argmin(axis=1)] for own, theirs in zip(self.borders(some), self.borders(near), strict=True)]
        self.reach = float(np.quantile(moved[0] + moved[1], RECALL, method="higher"))

    def borders(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For both halves, the squared distance of each vector to the region of each codeword; 0 for its own."""
        found = []
        half = vectors.shape[1] // 2
        for points, words in zip((vectors[:, :half], vectors[:, half:]), self.books, strict=True):
            far = squared_distances(points, words)
            own = far.argmin(axis=1)
            apart = 4 * squared_distances(words, words)[own]
            gap = far - far[np.arange(len(far)), own][:, None]
            found.append(np.where(apart > 0, gap * gap / np.where(apart > 0, apart, 1), 0))
        return found

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's cell; then pairs of a vector and a cell to visit, sorted by vector.

        Visits go to cells of higher numbers only, so a pair of vectors meets once.
        """
        first, second = self.borders(vectors)
        width = second.shape[1]
        cell = first.argmin(axis=1) * width + second.argmin(axis=1)
        order = [np.argsort(x, axis=1, kind="stable") for x in (first, second)]
        first, second = (np.take_along_axis(x, o, axis=1) for x, o in zip((first, second), order, strict=True))
        who, where = [], []
        for step in range(first.shape[1]):
            row, other = np.nonzero(first[:, step, None] + second <= self.reach)
            if not len(row):
                break
            who.append(row)
            where.append(order[0][row, step] * width + order[1][row, other])
        who, where = np.concatenate(who), np.concatenate(where)
        later = where > cell[who]
        who, where = who[later], where[later]
        at = np.argsort(who, kind="stable")
        return cell, who[at], where[at]


def fit(vectors: DataFrame, count: int, cosine: float) -> dict[int, Grid]:
    """A grid for each length of vectors in the sample."""
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count))) < SAMPLE).select("id", "vector").sort("id").toArrow()
    lengths = drawn["vector"].combine_chunks().value_lengths().to_numpy() if drawn.num_rows else np.empty(0, dtype=int)
    size = max(1, round(count**0.25))
    parts = {int(n): matrix(drawn.filter(pa.array(lengths == n))["vector"].combine_chunks()) for n in np.unique(lengths)}
    return {n: Grid(unit(part), size, cosine) for n, part in parts.items()}


def _place(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (size,), rows in runs(batches, "size"):
            for at in range(0, rows.num_rows, 4096):
                part = rows.slice(at, 4096)
                vectors = unit(matrix(part["vector"]))
                grid = shared.value.get(size)
                # A length that the sample lacks is rare, and has one cell.
                cell, who, where = grid.visits(vectors) if grid else (np.zeros(len(vectors), dtype=int), *np.empty((2, 0), dtype=int))
                starts = np.searchsorted(who, np.arange(len(vectors) + 1)).astype(np.int32)
                ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * size)
                columns = {
                    "size": part["size"], "id": part["id"], "copies": part["copies"],
                    "vector": pa.ListArray.from_arrays(ends, pa.array(vectors.ravel())),
                    "cell": pa.array(cell.astype(np.int64)),
                    "visits": pa.ListArray.from_arrays(pa.array(starts), pa.array(where.astype(np.int64))),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


class Block:
    """The entries of one block of a cell, and what links with them."""

    def __init__(self, pieces: list[pa.RecordBatch], cosine: float) -> None:
        rows = pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
        self.cosine = cosine
        self.id, self.copies, self.vectors = rows["id"].to_numpy(), rows["copies"].to_numpy(), matrix(rows["vector"])
        self.links = np.zeros(len(self.id), dtype=np.int64)
        self.parent = np.arange(len(self.id))
        for at in range(0, len(self.id), STEP):
            close = np.triu(self.vectors[at : at + STEP] @ self.vectors[at:].T >= cosine, 1)
            self.links[at : at + STEP] += close @ self.copies[at:]
            self.links[at:] += self.copies[at : at + STEP] @ close
            a, b = np.nonzero(close)
            self.parent = merge(self.parent, a + at, b + at)

    def meet(self, visitors: pa.RecordBatch) -> pa.RecordBatch:
        """The links of some visitors with the block: their number, and one entry for each visitor."""
        ids, copies = visitors["id"].to_numpy(), visitors["copies"].to_numpy()
        close = matrix(visitors["vector"]) @ self.vectors.T >= self.cosine
        self.links += copies @ close
        who, entry = np.nonzero(close)
        same = who[1:] == who[:-1]
        self.parent = merge(self.parent, entry[:-1][same], entry[1:][same])
        first = np.concatenate([[True], ~same])[: len(who)]
        return _links(ids[who[first]], (close @ self.copies)[who[first]], self.id[entry[first]])

    def results(self) -> Iterator[pa.RecordBatch]:
        linked = self.links > 0
        yield _links(self.id[linked], self.links[linked], self.id[linked])
        a, b = chains(self.parent)
        yield _links(self.id[a], np.zeros(len(a), dtype=np.int64), self.id[b])


def _links(ids: np.ndarray, count: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(count), pa.array(others)], ["id", "links", "other"])


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, block = None, [], None
        for (*place, visits), rows in runs(batches, "size", "cell", "block", "visits"):
            if place != now:
                if waiting:
                    block = Block(waiting, cosine)
                if block:
                    yield from block.results()
                now, waiting, block = place, [], None
            if not visits:  # entries come before visitors
                waiting.append(rows)
                continue
            if waiting:
                block, waiting = Block(waiting, cosine), []
            for at in range(0, rows.num_rows if block else 0, STEP):
                yield block.meet(rows.slice(at, STEP))
        if waiting:
            block = Block(waiting, cosine)
        if block:
            yield from block.results()

    return run


def linked_entries(entries: DataFrame, cosine: float) -> DataFrame:
    """id, links and other: parts of each entry's number of links, and links that connect all groups.

    entries: size, id, copies and vector, each vector once.
    """
    grids = fit(entries, entries.count(), cosine)
    shared = entries.sparkSession.sparkContext.broadcast(grids)
    schema = "size int, id long, copies long, vector array<double>, cell long, visits array<long>"
    placed = saved(entries.mapInArrow(_place(shared), schema), "indexed-vectors")
    # At most one row for BLOCK vectors.
    crowded = placed.groupBy("size", "cell").count().where(F.col("count") > BLOCK)
    crowded = F.broadcast(crowded.select("size", "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = placed.select("size", "cell", "id", "copies", "vector", F.lit(False).alias("visits"))
    guests = placed.select("size", F.explode("visits").alias("cell"), "id", "copies", "vector", F.lit(True).alias("visits"))
    both = own.union(guests).join(crowded, ["size", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    # An entry has one block and visits the later ones of its cell; a visitor from elsewhere visits them all.
    first = F.when(F.col("visits"), F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = both.withColumn("first", first).withColumn("block", F.explode(F.sequence("first", F.col("blocks") - 1)))
    dealt = dealt.withColumn("visits", F.col("visits") | (F.col("block") > F.col("first"))).drop("first", "blocks")
    sorted_rows = dealt.repartition("size", "cell", "block").sortWithinPartitions("size", "cell", "block", "visits")
    return saved(sorted_rows.mapInArrow(_compare(cosine), "id long, links long, other long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every row's id, n_links (other vectors linked with it), component_id (the smallest id of its group) and kept.

    kept marks the row that gives its group the name.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(F.col("id").isNotNull() & sound, F.col("vector")))
    groups = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    groups = saved(groups, "distinct-vectors")
    links = linked_entries(groups.select(F.size("vector").alias("size"), F.col("first").alias("id"), "copies", "vector"), cosine)
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    roots = connected(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "first")
    groups = groups.join(counts, "first", "left").join(roots, "first", "left")
    named = groups.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "first").alias("root"))
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("root", "id"), F.lit(False)).alias("kept"),
    )


def distinct_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of the embeddings table's near duplicates."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
