"""Hard negatives, near-duplicate vectors and the conversation trie against plain versions, on made-up rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplane.llm import embedding_dedup, hard_negatives, prefix_trie

ODD_VECTORS = [
    (9000, None, 1), (9100, [float("nan")] * 6, 1), (9200, [None] * 6, 1), (9300, [], 1), (None, [0.1] * 6, 1), (9400, [0.5, 0.5], 1), (9500, [0.1] * 6, None),
]
VECTOR_COLUMNS = "vec_id long, embedding array<float>, label int"


def test_packed_scores_are_exact():
    draw = np.random.default_rng(1)
    for low, high in ((-3, 3), (-300, 20), (5, 9), (0, 1), (-(2**20), 2**20), (-(2**28), 2**28)):
        a, b = draw.integers(low, high, (7, 9)), draw.integers(low, high, (11, 9))
        assert (hard_negatives.scores(a.astype(float), b.astype(float)) == a @ b.T).all()


def plain_negatives(rows, scale=256):
    found = []
    whole = {i: np.floor(np.array(v) * scale).astype(int) for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    for a in (i for i in whole if i % 50 == 0):
        scored = sorted((-int(whole[a] @ whole[i]), i) for i in whole if i != a)
        for less, p in [(s, i) for s, i in scored if label[i] == label[a]][:5]:
            fits = [(i, -s) for s, i in scored if label[i] != label[a] and 30 * -less <= 100 * -s <= 90 * -less]
            found += [(a, p, rank + 1, i, -less, s) for rank, (i, s) in enumerate(fits[:10])]
    return sorted(found)


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 0.3, (4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(0, 0.2, 6)).astype(np.float32).tolist(), int(draw.integers(0, 4))) for i in range(1200)]
    rows += [(2000 + i, rows[i][1], rows[i][2]) for i in range(60)]  # ties
    frame = spark.createDataFrame(rows + ODD_VECTORS, VECTOR_COLUMNS).withColumn("score", F.lit("x"))
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)  # several groups of anchors
    asked = F.col("vec_id") % 50 == 0
    got = hard_negatives.hard_negatives(frame.where("vec_id != 9400"), asked)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(frame.limit(0), asked).count() == 0


def plain_groups(vectors, cosine):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= cosine
    group = np.arange(len(unit))
    while True:
        lower = np.array([group[row].min() for row in close])
        if (lower == group).all():
            return close.sum(axis=1) - 1, group
        group = lower


@pytest.mark.parametrize("block", [8192, 40])
def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch, block):
    draw = np.random.default_rng(3)
    plain = draw.normal(size=(1500, 16))
    hot = plain[0] + draw.normal(0, 0.03, (300, 16))  # one large group of near copies
    chain = np.array([np.cos(a / 4) * plain[1] / np.linalg.norm(plain[1]) + np.sin(a / 4) * np.eye(16)[3] for a in range(9)])
    vectors = np.concatenate([plain, hot, chain, np.repeat(plain[2:3], 50, axis=0), 3 * plain[4:9]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    frame = spark.createDataFrame(rows + ODD_VECTORS + [(9600, [0.0] * 6, 1)], "vec_id long, embedding array<double>, label int").withColumn("links", F.lit(1))
    got = {r[0]: tuple(r[1:]) for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    links, group = plain_groups(vectors, 0.95)
    right = np.mean([got[i] == (links[i], group[i], group[i] == i) for i in range(len(vectors))])
    assert right >= 0.98 and sum(got[i][0] for i in range(len(vectors))) >= 0.99 * links.sum()
    assert all(got[i] == (0, i, True) for i in (9000, 9100, 9200, 9300, 9400, 9500, 9600)) and got[None] == (0, None, False)
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [50_000, 30, 4])
def test_trie_matches_all_prefixes(spark, monkeypatch, shard):
    """Made-up turns of few different texts, so that conversations share many beginnings."""
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    draw = np.random.default_rng(4)
    said = [("user", "é"), ("user", "bb"), ("assistant", ""), ("", "long " * 50)]
    conversations = {c: tuple(said[i] for i in draw.integers(0, 1 + c % 4, draw.integers(0, 7))) for c in range(200)}
    conversations |= {c: (said[1],) * 40 for c in range(300, 340)}  # copies of one long conversation
    rows = [(c, t, r or None, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id long, turn long, role string, text string").withColumn("depth", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    key = lambda r: tuple(-1 if x is None else x for x in r)
    got = sorted(map(tuple, prefix_trie.prefix_trie(frame, ids).collect()), key=key)
    assert got == sorted(plain_trie(conversations), key=key)
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
