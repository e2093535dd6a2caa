"""Words of whole texts, cut and hashed with array arithmetic.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are handled as UTF-8, so a word never
splits a character. All functions work on one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """The words of a batch of texts, in order, in one byte buffer."""

    data: bytes
    starts: np.ndarray  # first byte of each word in data
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each text; one entry more than texts

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < size."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < size:
        size = max(size, 1 << 16)
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        have = _POWERS[base] = (pair[0], pair[1])
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Cut every text into words; a null text has none. lower: A-Z become a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    data = b"\n" + b"\n".join(texts.to_pylist()) + b"\n"
    if lower:
        data = data.lower()
    space = _SPACE[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    text_starts = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_spans(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, base: int = _WORD_BASE) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair, from one running sum of weighted values."""
    power, inverse = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[: len(values) + 1][starts])


def hash_words(words: Words, block: int = 1 << 15) -> np.ndarray:
    """A 64-bit hash of each word, so many words at a time, as the arrays hold 8 bytes for each byte."""
    data = np.frombuffer(words.data, dtype=np.uint8)
    hashes = np.empty(len(words.starts), dtype=np.uint64)
    for at in range(0, len(hashes), block):
        starts, ends = words.starts[at : at + block], words.ends[at : at + block]
        values = data[starts[0] : ends[-1]].astype(np.uint64) + np.uint64(1)
        hashes[at : at + block] = hash_spans(values, starts - starts[0], ends - starts[0], _BYTE_BASE)
    return hashes


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of width consecutive words; runs may cross texts."""
    if len(hashes) < width:
        return np.empty(0, dtype=np.uint64)
    return hash_spans(hashes, slice(0, len(hashes) - width + 1), slice(width, None))


def within_text(words: Words, width: int) -> np.ndarray:
    """Which runs of width words, numbered as in hash_runs, lie in one text."""
    total = len(words.starts)
    if total < width:
        return np.empty(0, dtype=bool)
    owner = np.repeat(np.arange(len(words.first) - 1), words.count())
    return owner[width - 1 :] == owner[: total - width + 1]


def pieces(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about limit bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(sizes)]])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by a key without nulls."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if held and (cut or last != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """The number of words in each text; 0 for null."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    counts = [split_words(part.column("text")).count() for part in pieces(batch, "text")]
    return pa.array(np.concatenate(counts) if counts else np.empty(0, dtype=np.int64), pa.int64())
