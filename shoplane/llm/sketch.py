"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Sketches of
any two documents hold the same share of their shingles, so they estimate how much of
one is contained in the other even if one is far longer, and the union of two
sketches is the sketch of both documents together.

A short text may have no hash below the threshold. Its sketch is then its smallest hash,
a *stand-in* that tells it from other texts. Lying above the threshold marks it as such:
it gives way when the sketch is merged with one that has hashes below.

A fingerprint is the sorted hashes in hexadecimal, 16 digits each. Only texts without
words, null ones included, have an empty fingerprint. Two empty fingerprints are alike
(1), and an empty one is unlike any other (0).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shoplane.llm import words as W

SHINGLE = 5
FRACTION = 0.25


def _limit(fraction: float) -> np.uint64:
    return np.uint64(int(fraction * 2**64) - 1)


def sketch(texts: pa.Array, shingle: int = SHINGLE, fraction: float = FRACTION) -> list[str]:
    """The fingerprint of each text. A text of fewer words than a shingle is one shingle."""
    words = W.split_words(texts)
    hashes = W.hash_words(words)
    runs = W.hash_runs(hashes, shingle)
    whole = W.hash_spans(hashes, words.first[:-1], words.first[1:])
    limit = _limit(fraction)
    out = []
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        own = runs[a : b - shingle + 1] if b - a >= shingle else whole[i : i + (b > a)]
        low = own[own <= limit]
        if len(own) and not len(low):
            low = own.min(keepdims=True)
        out.append(np.unique(low).astype(">u8").tobytes().hex())
    return out


def _hashes(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint or ""), dtype=">u8")


def contained(a: str | None, b: str | None) -> float:
    """The share of the smaller document's shingles that the other has too."""
    if a == b:
        return 1.0
    x, y = _hashes(a), _hashes(b)
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y)) if len(x) and len(y) else 0.0


def merged(a: str, b: str, fraction: float = FRACTION) -> str:
    """The fingerprint of two documents together, both sketched with this fraction."""
    both = np.union1d(_hashes(a), _hashes(b))
    low = both[both <= _limit(fraction)]
    return (low if len(low) else both[:1]).astype(">u8").tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([f for part in W.pieces(batch, "text") for f in sketch(part.column("text"))], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([contained(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())
