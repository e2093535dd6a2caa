"""Rows that a task reads in sorted order, cut where a key changes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The value of the columns, none of them null, and neighbouring rows that share it.

    A long run comes in several pieces, one or more for each batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for name in columns:
            values = batch.column(name).to_numpy(zero_copy_only=False)
            changed |= values[1:] != values[:-1]
        for a, b in pairwise([0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]):
            yield tuple(batch.column(name)[a].as_py() for name in columns), batch.slice(a, b - a)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
