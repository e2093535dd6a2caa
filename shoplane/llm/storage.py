"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplane.session import scratch_path


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new Parquet table.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
