"""Packs documents into training sequences of several permitted lengths.

Documents are placed largest first, each into the open sequence that it fits best. Where
none has room, a new one is opened in the size that is expected to cost least per
token, judging by what the documents still to come would put into it. At the end
every sequence shrinks to the smallest permitted length that holds its contents.

A document longer than the longest sequence is cut into full sequences and a rest, so
no token is lost. Documents are dealt to tasks in equal numbers, ``DOCUMENTS`` each, and
every task packs its own; what stays empty at the end of a task is a few sequences.

Null and empty texts have no tokens and no place. Repeated rows are packed each. A null
id is kept. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.storage import saved
from shoplane.llm.words import word_count

CAPACITIES = (512, 1024, 2048, 4096, 8192)
DOCUMENTS = 50_000


def _expected(room: int, sizes: list[int], count: Counter, size: int) -> int:
    """Tokens in a new sequence with this room after its first piece, filled with the largest pieces that fit."""
    used = Counter({size: 1})
    filled = size
    at = bisect_right(sizes, room) - 1
    while at >= 0:
        n = min(count[sizes[at]] - used[sizes[at]], room // sizes[at])
        room -= n * sizes[at]
        filled += n * sizes[at]
        at = min(at, bisect_right(sizes, room)) - 1
    return filled


def pack_sizes(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES, costs: Sequence[float] | None = None) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The sequence and offset of each piece, and the capacity of each sequence.

    No piece may be larger than the largest capacity. costs: of a sequence of each
    capacity; by default its length.
    """
    capacities = sorted(capacities)
    cost = dict(zip(capacities, costs or capacities, strict=True))
    order = np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable")
    count = Counter(int(s) for s in sizes)
    left = sorted(count)
    rooms: list[int] = []  # rooms of open sequences, each once, in order
    by_room: dict[int, list[int]] = defaultdict(list)
    filled: list[int] = []
    room_of: list[int] = []
    place, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for i in order.tolist():
        size = int(sizes[i])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            to = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            fits = capacities[bisect_left(capacities, size) :]
            room = min(fits, key=lambda c: cost[c] / _expected(c - size, left, count, size))
            to = len(filled)
            filled.append(0)
            room_of.append(room)
        place[i], offset[i] = to, filled[to]
        filled[to] += size
        if room > size:
            if not by_room[room - size]:
                insort(rooms, room - size)
            by_room[room - size].append(to)
        count[size] -= 1
        if not count[size]:
            left.pop()  # pieces come largest first
    return place, offset, [capacities[bisect_left(capacities, n)] for n in filled]


def _pack(capacities: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        sizes = table["n_tokens"].to_numpy()
        place, offset, capacity = pack_sizes(sizes, capacities)
        first = TaskContext.get().partitionId() << 32
        added = {"sequence_id": place + first, "capacity": np.array(capacity)[place], "offset": offset}
        for name, values in added.items():
            table = table.append_column(name, pa.array(values, pa.int64()))
        yield from table.to_batches(max_chunksize=10_000)

    return run


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where every piece of every document goes: id, from_token, n_tokens, sequence_id, capacity, offset.

    Tokens are words here, as the texts are not yet encoded.
    """
    longest = max(capacities)
    sized = saved(docs.select(id_col, word_count(text_col).alias("size")).where("size > 0"), "token-counts")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    pieces = sized.withColumn("from_token", starts).select(id_col, "from_token", F.least(F.lit(longest).cast("long"), F.col("size") - F.col("from_token")).alias("n_tokens"))
    tasks = -(-sized.count() // DOCUMENTS)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, from_token long, n_tokens long, sequence_id long, capacity long, offset long"
    return pieces.repartition(max(1, tasks)).mapInArrow(_pack(capacities), schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence that each document goes to."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
