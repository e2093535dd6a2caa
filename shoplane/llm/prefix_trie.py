"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

A node at depth d is a distinct sequence of first d turns; its members are the
conversations that start with it. A serving cache that keeps the text of each node once
saves it for all members but one.

1. A turn becomes a code, 16 bytes of a digest of its role and text, and a conversation
   the list of its codes. Equal conversations become one entry with a count.
2. Entries are dealt to shards by ranges of their codes, so neighbours share a shard.
3. A shard numbers its codes in order and builds a ternary search tree: the turns that
   can follow a node form a binary search tree of their own. Inserting the median entry
   first keeps those balanced. Nodes are made after the nodes above them, so one walk
   backwards, without recursion, adds up members, leaves and savings.
4. Only nodes on the path where one shard ends and the next begins lie in several
   shards. Each shard knows the entries next to it and counts such a node, or a leaf,
   once; so the parts are merged by plain sums.

Turns are taken by turn number (null first), equal numbers in an order given by role and
text; repeated rows are repeated turns. A null role or text is empty. A null conv_id is
left out. Without conversations there are no nodes. One conversation's codes have to fit
in a task. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.runs import runs
from shoplane.llm.storage import saved
from shoplane.llm.words import whole_groups
from shoplane.operators.joins import lookup_join

#: Turns in a shard, about.
SHARD = 50_000
_NODES = (
    "path binary, above binary, parent_conv_id long, conv_id long, depth long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class TernaryTree:
    """Sequences of codes. Node 0 is the empty sequence; lower, equal and higher lead on, 0 to nowhere."""

    def __init__(self) -> None:
        self.code, self.lower, self.equal, self.higher, self.above = [-1], [0], [0], [0], [0]

    def insert(self, codes: list[int]) -> int:
        """The node of the whole sequence, made if it is new."""
        code, lower, equal, higher = self.code, self.lower, self.equal, self.higher
        node = 0
        for wanted in codes:
            links, at = equal, node
            while (below := links[at]) and code[below] != wanted:
                links, at = (lower if wanted < code[below] else higher), below
            if not below:
                below = links[at] = len(code)
                for part, value in ((code, wanted), (lower, 0), (equal, 0), (higher, 0), (self.above, node)):
                    part.append(value)
            node = below
        return node


def medians(n: int) -> Iterator[int]:
    """All places from 0 to n - 1, each range by its middle first."""
    waiting = [(0, n)]
    while waiting:
        a, b = waiting.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            waiting += [(middle + 1, b), (a, middle)]


def shared_length(a: list | None, b: list | None) -> int:
    """How many first items are the same; -1 if there is no such list."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def shard_nodes(entries: pa.Table) -> pa.RecordBatch:
    """The nodes of one shard, whose entries are in order. path and above are set for those that other shards may have."""
    entries = entries.combine_chunks()
    flat = entries["codes"].combine_chunks().flatten().dictionary_encode()
    order = pa.compute.sort_indices(flat.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    codes = rank[flat.indices.to_numpy()] if len(flat) else np.empty(0, dtype=np.int64)
    chars_of = dict(zip(codes.tolist(), entries["chars"].combine_chunks().flatten().to_pylist(), strict=True))
    stops = np.cumsum(entries["codes"].combine_chunks().value_lengths().to_numpy())
    codes, stops = codes.tolist(), [0, *stops.tolist()]
    own = lambda i: codes[stops[i] : stops[i + 1]]

    tree, last = TernaryTree(), entries.num_rows - 1
    end = {i: tree.insert(own(i)) for i in medians(entries.num_rows)}
    size = len(tree.code)
    depth, members, smallest = [0] * size, [0] * size, [None] * size
    children, leaves, saved_chars, ends = [0] * size, [0] * size, [0] * size, [None] * size
    for i, (count, conv, digest) in enumerate(zip(*(entries[c].to_pylist() for c in ("members", "conv_id", "ends")), strict=True)):
        members[end[i]], smallest[end[i]], ends[end[i]] = count, conv, digest

    # Paths that the neighbouring shards have too; those of the shard before are counted there.
    first_codes, last_codes = entries["codes"][0].as_py(), entries["codes"][last].as_py()
    before = shared_length(entries["before"][0].as_py(), first_codes)
    after = shared_length(last_codes, entries["after"][0].as_py())
    path: list[bytes | None] = [None] * size
    counted_before = set()
    for names, length in ((first_codes, before), (last_codes, after)):
        node, digest = 0, hashlib.sha256()
        path[0] = digest.digest()
        for i, number in enumerate(own(0 if names is first_codes else last)[: max(0, length)]):
            node = tree.equal[node]
            while tree.code[node] != number:
                node = tree.lower[node] if number < tree.code[node] else tree.higher[node]
            digest.update(names[i])
            path[node] = digest.digest()
            if names is first_codes:
                counted_before.add(node)

    for node in range(1, size):
        depth[node] = depth[tree.above[node]] + 1
    goes_on = end[last] if after == len(last_codes) else None  # has children in the next shard only
    for node in range(size - 1, -1, -1):
        if not children[node] and node != goes_on and not tree.equal[node]:
            leaves[node] = 1
        if node == 0:
            break
        up, new = tree.above[node], node not in counted_before
        saved_chars[node] += (members[node] - new) * chars_of[tree.code[node]]
        members[up] += members[node]
        smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
        children[up] += new
        leaves[up] += leaves[node]
        saved_chars[up] += saved_chars[node]

    known = [node > 0 and path[up] is None for node, up in enumerate(tree.above)]
    columns = [
        pa.array(path, pa.binary()),
        pa.array([None if inside or not node else path[up] for node, (up, inside) in enumerate(zip(tree.above, known, strict=True))], pa.binary()),
        pa.array([smallest[up] if inside else None for up, inside in zip(tree.above, known, strict=True)], pa.int64()),
        *(pa.array(x, pa.int64()) for x in (smallest, depth, members, children, leaves, saved_chars)),
        pa.array(ends, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _NODES.split(",")])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "shard"):
        shards = group["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield shard_nodes(group.slice(a, b - a))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests the sorted ids of each entry as they come, so that any number of them fits."""
    now, digest, count, first = None, None, 0, None
    done = lambda: pa.RecordBatch.from_pydict({"entry": [now], "members": [count], "conv_id": [first], "ends": [digest.hexdigest()]})
    for (entry,), rows in runs(batches, "entry"):
        ids = rows["conv_id"].to_numpy()
        if entry != now:
            if now is not None:
                yield done()
            now, digest, count, first = entry, hashlib.sha256(), 0, int(ids[0])
        digest.update((("," if count else "") + ",".join(map(str, ids.tolist()))).encode())
        count += len(ids)
    if now is not None:
        yield done()


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth, parent_conv_id (the parent's), n_convs,
    n_children, n_leaves (nodes without children below it, or itself), saved_tokens and ends_sha256.

    turns: conv_id, turn, role and text. ids: the conv_id of all conversations, if some have no turn.
    saved_tokens sums, over the node and all below it, the characters of its last text times its
    members but one. ends_sha256 digests the members that end there, their ids in order, joined by commas.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32))
    coded = turns.where("conv_id is not null").select("conv_id", F.struct("turn", code.alias("code"), F.length(text).cast("long").alias("chars")).alias("turn"))
    convs = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if ids is not None:
        convs = ids.where("conv_id is not null").select("conv_id").distinct().join(convs, "conv_id", "left")
    none = F.array().cast("array<binary>"), F.array().cast("array<long>")
    convs = convs.select("conv_id", F.coalesce("turns.code", none[0]).alias("codes"), F.coalesce("turns.chars", none[1]).alias("chars"))
    path = F.sha2(F.to_binary(F.concat_ws("", F.transform("codes", F.hex)), F.lit("hex")), 256)
    convs = saved(convs.withColumn("entry", path), "coded-conversations")

    ends = convs.select("entry", "conv_id").repartition("entry").sortWithinPartitions("entry", "conv_id")
    ends = ends.mapInArrow(_ends, "entry string, members long, conv_id long, ends string")
    # The smallest member of an entry stands for all of them, so this join has one row on either side.
    entries = convs.select("conv_id", "codes", "chars").join(ends, "conv_id")
    shards = max(1, -(-(convs.agg(F.sum(F.size("codes") + 1)).first()[0] or 0) // SHARD))
    entries = saved(entries.repartitionByRange(shards, "codes").withColumn("shard", F.spark_partition_id()), "trie-shards")
    # One row for each shard.
    edges = entries.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    order = Window.partitionBy(F.lit(0)).orderBy("shard")
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    whole = entries.join(F.broadcast(edges), "shard").repartition(shards, "shard").sortWithinPartitions("shard", "codes")
    nodes = saved(whole.mapInArrow(_nodes, _NODES), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    lowest = [F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("ends_sha256").alias("ends_sha256"), F.max("above").alias("above")]
    border = saved(nodes.where("path is not null").groupBy("path").agg(*lowest, *sums), "border-nodes")
    parents = border.select(F.hex("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    columns = ["above", "parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("path is null").select(*columns).union(border.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    every = lookup_join(every.withColumn("above", F.hex("above")), parents, "above", "parent_path", ["conv_id", "depth"])
    return every.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
