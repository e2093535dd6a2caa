"""Removes passages that occur more than once in a corpus.

A *window* is a run of ``width`` words of one document. Every word covered by a
window that also starts somewhere else (in any document, the same one included)
is removed. Windows are judged on the input, not on what is left.

The repeats are found with suffix trees that are partitioned by prefix:

1. The trees' prefixes are runs of ``PREFIX`` words. Every suffix goes to the one
   with the smallest hash among those in its first ``width`` words. Suffixes that
   start with the same window get the same prefix, and neighbours mostly share
   one, so a document becomes a few *segments* (neighbouring suffixes with one
   prefix at one place) instead of one row per word.
2. Prefixes that occur once have no repeat below them and are dropped. Where all
   segments of a prefix are copies of one another, all their windows repeat.
3. For the others, one copy of each different segment is sent, with its words,
   to the group of its prefix. Each group builds its subtree down to depth
   ``width`` by doubling the depth from level to level; a node at that depth with
   two suffixes or more is a repeat.
4. A *crowded* prefix has more than ``GROUP`` different segments, too many for one
   task. It is lengthened to whole windows, where each subtree is a single node:
   the windows are only counted, so a passage that all documents share takes no
   more memory than any other.

Null and empty texts have no words. Repeated rows are copies of one another, so
their windows repeat. A null or repeated id is kept as it is: rows are told apart
by a hash of id and text. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import words as W
from shoplane.llm.storage import saved

WIDTH = 35
PREFIX = 12
GROUP = 20_000
#: Bytes of text that a task works on at once.
SLICE = 1 << 19


def _smallest_at(values: np.ndarray, span: int) -> np.ndarray:
    """Where the first smallest of each span neighbouring values is."""
    have, low, at = 1, values, np.arange(len(values), dtype=np.int64)
    while have < span:
        step = min(have, span - have)
        later = low[step:] < low[:-step]
        at = np.where(later, at[step:], at[:-step])
        low = np.where(later, low[step:], low[:-step])
        have += step
    return at


def segments(words: W.Words, hashes: np.ndarray, width: int, prefix: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring suffixes with one prefix: its hash, owner text, first suffix and size."""
    empty = {k: np.empty(0, dtype=np.int64) for k in ("prefix", "owner", "start", "size")}
    if len(hashes) < width:
        return empty
    runs = W.hash_runs(hashes, prefix)
    at = np.flatnonzero(W.within_text(words, width))
    if not len(at):
        return empty
    anchor = _smallest_at(runs, width - prefix + 1)[at]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return {
        "prefix": runs[anchor[first]].view(np.int64),
        "owner": np.searchsorted(words.first, at[first], side="right") - 1,
        "start": at[first],
        "size": np.diff(np.append(first, len(at))),
    }


def _find_segments(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.pieces(batch, "text", SLICE):
                words = W.split_words(part.column("text"))
                hashes = W.hash_words(words)
                found = segments(words, hashes, width, PREFIX)
                if len(found["start"]):
                    end = found["start"] + found["size"] + width - 1
                    copy = W.hash_spans(hashes, found["start"], end) ^ W.mix(found["size"].astype(np.uint64))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found["prefix"]),
                            pa.array(copy.view(np.int64)),
                            part.column("row_key").take(pa.array(found["owner"])),
                            pa.array((found["start"] - words.first[found["owner"]]).astype(np.int32)),
                            pa.array(found["size"].astype(np.int32)),
                        ],
                        ["prefix", "segment", "row_key", "start", "size"],
                    )

    return run


def _cut_segments(width: int):
    """Cuts the wanted segments out of their texts; those of crowded prefixes become a row per window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.pieces(batch, "text", SLICE):
                words = W.split_words(part.column("text"))
                wanted = part.column("wanted")
                owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
                flat = wanted.flatten()
                want = {f.name: flat.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(flat.type)}
                start, crowded = words.first[owner] + want["start"], want["crowded"].astype(bool)
                if not crowded.all():
                    own = {k: v[~crowded] for k, v in want.items()}
                    first = start[~crowded]
                    spans = zip(words.starts[first].tolist(), words.ends[first + own["size"] + width - 2].tolist(), strict=True)
                    texts = [words.data[a:b] for a, b in spans]
                    yield _cut(own, np.zeros(len(first), dtype=np.int32), own["size"], text=pa.array(texts, pa.binary()))
                if crowded.any():
                    size = want["size"][crowded]
                    own = {k: np.repeat(v[crowded], size) for k, v in want.items()}
                    skip = np.arange(len(own["size"])) - np.repeat(np.cumsum(size) - size, size)
                    windows = W.hash_runs(W.hash_words(words), width)[np.repeat(start[crowded], size) + skip]
                    yield _cut(own, skip, np.ones(len(skip)), window=pa.array(windows.view(np.int64)))

    return run


def _cut(own: dict[str, np.ndarray], skip: np.ndarray, size: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
    columns |= {k: pa.array(own[k]) for k in ("prefix", "segment", "copies")}
    columns |= {"skip": pa.array(skip.astype(np.int32)), "size": pa.array(size.astype(np.int32))}
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(skip), f.type)) for f in _CUT], schema=_CUT)


#: Rows have either a text or, for a crowded prefix, the hash of a window.
_CUT = pa.schema(
    [
        ("prefix", pa.int64()),
        ("window", pa.int64()),
        ("segment", pa.int64()),
        ("skip", pa.int32()),
        ("size", pa.int32()),
        ("copies", pa.int64()),
        ("text", pa.binary()),
    ]
)


def subtree_repeats(texts: pa.Array, sizes: np.ndarray, copies: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes share their first width words with another: (row, place in the row).

    The subtree is built level by level: ``node`` numbers, for every suffix, the
    tree node at the present depth, and two nodes one depth apart name the node
    at twice the depth. texts[i] holds sizes[i] suffixes and occurs copies[i] times.
    """
    words = W.split_words(texts)
    node = np.unique(W.hash_words(words), return_inverse=True)[1].astype(np.int64)
    depth = 1
    while depth < width:
        step = min(depth, width - depth)
        node = np.unique(node[:-step] * (len(words.starts) + 1) + node[step:], return_inverse=True)[1]
        depth += step
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    node = node[words.first[row] + place]
    seen = np.bincount(node, weights=copies[row])
    found = seen[node] > 1
    return row[found], place[found]


def _grow_subtrees(width: int):
    def repeats(rows: pa.Table) -> pa.RecordBatch:
        sizes = rows["size"].to_numpy().astype(np.int64)
        row, place = subtree_repeats(rows["text"].combine_chunks(), sizes, rows["copies"].to_numpy(), width)
        new = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(place) != 1)])[: len(row)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        skip = rows["skip"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [
                rows["segment"].combine_chunks().take(pa.array(row[first])),
                pa.array((skip[row[first]] + place[first]).astype(np.int32)),
                pa.array((skip[row[first]] + place[last] + 1).astype(np.int32)),
            ],
            ["segment", "low", "high"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.whole_groups(batches, "prefix"):
            yield repeats(rows)

    return run


def _drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.pieces(batch, "text", SLICE):
            words = W.split_words(part.column("text"))
            spans = part.column("spans")
            depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
            if len(flat := spans.flatten()):
                filled = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
                shift = np.repeat(words.first[:-1], filled)
                np.add.at(depth, shift + flat.field("low").to_numpy(), 1)
                np.add.at(depth, shift + flat.field("high").to_numpy(), -1)
            keep = np.cumsum(depth[:-1]) == 0
            total = words.count()
            kept_first = np.concatenate([[0], np.cumsum(keep)])[words.first]
            starts, ends = words.starts[keep].tolist(), words.ends[keep].tolist()
            kept = [words.data[a:b] for a, b in zip(starts, ends, strict=True)]
            texts = [b" ".join(kept[a:b]).decode() for a, b in zip(kept_first[:-1], kept_first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array(total), pa.array(total - np.diff(kept_first))],
                ["id", "text", "n_words", "n_removed"],
            )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Every document without its repeated passages: id, text, n_words, n_removed.

    The kept words are joined by one space.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = keyed.select("row_key", "text").mapInArrow(
        _find_segments(width), "prefix long, segment long, row_key long, start int, size int"
    )
    prefixes = (
        found.groupBy("prefix")
        .agg(F.count("*").alias("copies"), (F.min("segment") != F.max("segment")).alias("mixed"))
        .where("copies > 1")
        .drop("copies")
    )
    # Saved, so that the join deals out both sides itself and can split a frequent prefix.
    prefixes = saved(prefixes, "repeated-prefixes")
    shared = saved(found.join(prefixes, "prefix"), "shared-segments")

    different = shared.where("mixed").groupBy("prefix", "segment", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "start")).alias("at")
    )
    crowded = different.groupBy("prefix").count().where(F.col("count") > GROUP).select("prefix", F.lit(True).alias("crowded"))
    crowded = saved(crowded, "crowded-prefixes")
    wanted = (
        different.join(crowded, "prefix", "left")
        .groupBy(F.col("at.row_key").alias("row_key"))
        .agg(
            F.collect_list(
                F.struct(
                    "prefix", "segment", F.col("at.start").alias("start"), "size", "copies",
                    F.coalesce("crowded", F.lit(False)).alias("crowded"),
                )
            ).alias("wanted")
        )
    )
    cut = keyed.join(wanted, "row_key").mapInArrow(
        _cut_segments(width), "prefix long, window long, segment long, skip int, size int, copies long, text binary"
    )
    cut = saved(cut, "cut-segments")
    grown = (
        cut.where("window is null")
        .drop("window")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(_grow_subtrees(width), "segment long, low int, high int")
    )
    windows = cut.where("window is not null").select("prefix", "window", "segment", "skip", "copies")
    # Saved like the prefixes: a frequent window can be split in the join.
    frequent = saved(
        windows.groupBy("prefix", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n"), "repeated-windows"
    )
    counted = windows.join(frequent, ["prefix", "window"]).select("segment", F.col("skip").alias("low"), (F.col("skip") + 1).alias("high"))
    nodes = grown.union(counted).distinct()
    partly = shared.where("mixed").join(nodes, "segment").select(
        "row_key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + width - 1).alias("high")
    )
    wholly = shared.where("not mixed").select("row_key", F.col("start").alias("low"), (F.col("start") + F.col("size") + width - 1).alias("high"))
    spans = partly.union(wholly).groupBy("row_key").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return (
        keyed.join(spans, "row_key", "left")
        .mapInArrow(_drop_repeats, f"id {kind}, text string, n_words long, n_removed long")
        .withColumnRenamed("id", id_col)
    )


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 repeated words are gone: counts and the text's SHA-256."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
