"""Finds near duplicates: SimHash fingerprints that differ in a few bits.

``fingerprints`` gives each document a 64-bit SimHash of its word shingles, and
``near_duplicates`` links fingerprints at ``distance`` differing bits or fewer and
names each linked group by its smallest document id.

Links are found without comparing all pairs:

1. Equal fingerprints are one row from here on.
2. Fingerprints are dealt to buckets. The 64 bits are cut into ``distance + 2``
   blocks; two fingerprints that differ in ``distance`` bits agree in two blocks at
   least, so each fingerprint goes to the bucket of each pair of blocks.
3. In a bucket, a pivot distance table holds the Hamming distance of every
   fingerprint to many reference fingerprints. By the triangle inequality two
   fingerprints within ``distance`` differ by no more than that in every column, so
   the largest difference of two rows rules a pair out; only what is left is
   compared. A large bucket is first cut finer, by its other bits in the same way.
4. A bucket gives one chain of links per group, never all its pairs, and the
   links are joined to groups by ``components.connected``.

Null and empty texts, and those without words, have the fingerprint zero and link
like any other. Repeated rows are kept. A null id takes no part in naming a group;
a group of null ids only has a null name. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import words as W
from shoplane.llm.components import chains, connected, merge
from shoplane.llm.storage import saved

SHINGLE = 4
DISTANCE = 4
SEED = 42
PIVOTS = 24
#: Fingerprints that are compared by one table; larger buckets are cut finer.
BUCKET = 2048


def simhash(hashes: np.ndarray) -> int:
    """Bit i is 1 if it is set in over half the hashes."""
    if not len(hashes):
        return 0
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def _fingerprint(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for part in W.pieces(batch, "text"):
                words = W.split_words(part.column("text"), lower=True)
                prints = []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    size = max(1, min(shingle, b - a))
                    joined = b" ".join(words.data[words.starts[a] : words.ends[b - 1]].split()) if b > a else b""
                    length = words.ends[a:b] - words.starts[a:b] + 1
                    start = np.cumsum(length) - length
                    end = (start + length - 1)[size - 1 :].tolist()
                    runs = [digest(joined[s:e], SEED) for s, e in zip(start.tolist(), end, strict=False)]
                    prints.append(simhash(np.array(runs, dtype=np.uint64)))
                out = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id"), out], ["id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """id and fingerprint (a long with the 64 bits) of each document.

    A-Z count as a-z, and a word is a run of characters other than ASCII white
    space. Each shingle of neighbouring words, joined by spaces, counts as often as
    it occurs. A text with fewer words is one shingle.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_fingerprint(shingle), f"id {kind}, fingerprint long")


def block_masks(distance: int, bits: list[int]) -> np.ndarray:
    """Cuts the bits into distance + 2 blocks and gives a mask for each pair of blocks."""
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(bits, distance + 2)]
    return np.array([x | y for x, y in combinations(blocks, 2)], dtype=np.uint64)


def _pivots() -> np.ndarray:
    """The reference fingerprints: fixed, so that every task has the same."""
    return W.mix(np.arange(1, PIVOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def compare(values: np.ndarray, parent: np.ndarray, at: np.ndarray, distance: int) -> np.ndarray:
    """Joins all of values[at] that are within the distance, by their pivot distance table."""
    own = values[at]
    table = np.bitwise_count(own[:, None] ^ _pivots()[None, :]).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    at, own, table = at[order], own[order], table[order]
    for row in range(0, len(own), 256):
        some = table[row : row + 256]
        end = int(np.searchsorted(table[:, 0], some[-1, 0] + distance, side="right"))
        near = np.ones((len(some), end - row), dtype=bool)
        for column in range(4):
            near &= np.abs(some[:, column, None] - table[None, row:end, column]) <= distance
        i, j = np.nonzero(np.triu(near, 1))
        i, j = i + row, j + row
        left = (np.abs(table[i] - table[j]) <= distance).all(axis=1)
        i, j = i[left], j[left]
        close = np.bitwise_count(own[i] ^ own[j]) <= distance
        parent = merge(parent, at[i[close]], at[j[close]])
    return parent


def bucket_links(values: np.ndarray, distance: int, agreed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of values that connect all which are linked; all values agree in the bits of the mask agreed."""
    parent, everyone = np.arange(len(values)), np.arange(len(values))
    if len(values) <= BUCKET:
        parent = compare(values, parent, everyone, distance)
    else:
        for mask in block_masks(distance, [i for i in range(64) if not agreed >> i & 1]):
            key = values & mask
            order = np.argsort(key, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
                if len(group) > 1:
                    parent = compare(values, parent, group, distance)
    a, b = chains(parent)
    return values[a], values[b]


def _bucket_links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = block_masks(distance, list(range(64)))
        for rows in W.whole_groups(batches, "bucket"):
            keys, which = rows["bucket"].to_numpy(), rows["mask"].to_numpy()
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            size = np.diff(edges)
            first = edges[:-1][size == 2]
            close = np.bitwise_count(values[first] ^ values[first + 1]) <= distance
            found = [(values[first[close]], values[first[close] + 1])]
            for a, n in zip(edges[:-1][size > 2], size[size > 2], strict=True):
                found.append(bucket_links(values[a : a + n], distance, int(masks[which[a]])))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def linked_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """node and root for every fingerprint with a link to another one. prints: one column fingerprint."""
    masks = [int(m) for m in block_masks(distance, list(range(64))).view(np.int64)]
    mask = F.posexplode(F.array(*map(F.lit, masks)))
    dealt = prints.distinct().select("fingerprint", mask.alias("mask", "bits"))
    dealt = dealt.select(F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("bucket"), "mask", "fingerprint")
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(distance), "a long, b long")
    return connected(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Every document's id, fingerprint (16 hex digits) and component_id, the smallest id of its group."""
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = linked_fingerprints(prints.select("fingerprint"), distance).withColumnRenamed("node", "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("component_id"))
    named = smallest.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = saved(
        named.select("fingerprint", "root").join(named.groupBy("root").agg(F.min("component_id").alias("component_id")), "root").drop("root"),
        "group-names",
    )
    return prints.join(names, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays, with all its columns."""
    keyed = docs.withColumn("_row", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = near_duplicates(keyed, "_row", text_col, shingle, distance)
    return keyed.join(groups.where("_row = component_id").select("_row").distinct(), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
