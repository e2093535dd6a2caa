"""Join helpers that hold up under skewed keys.

A lookup side is broadcast only after its size has been measured; beyond
the limit the join shuffles, and the lookup side is replicated over a
fixed number of salt buckets so that one hot key (a product with a third
of all order lines, say) is split over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of a (small) DataFrame: string lengths plus 8 bytes per other field."""
    parts: list[Column] = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    row = parts[0]
    for p in parts[1:]:
        row = row + p
    total = df.agg(F.sum(row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return estimated_bytes(df) <= max_bytes


def salt_column(cols: list[str], buckets: int) -> Column:
    """A stable bucket in [0, buckets) from the row's identifying columns.

    The salt is a hash of row content, never a random number, so a retried
    task sends every row to the same bucket as before.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def replicate_over_salts(df: DataFrame, buckets: int, name: str = "_salt") -> DataFrame:
    """Copy every row once per salt bucket."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_ts: str,
    fact_row_id: list[str],
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Attach to each fact row the version valid at its timestamp.

    ``versions`` has columns ``v_key``, ``v_from`` and ``v_to`` (NULL for the
    current version) plus payload columns; intervals of one key do not
    overlap, so a fact row matches at most one version. The payload columns
    are appended to ``facts``; ``v_key`` stays, non-NULL exactly when a
    version matched.
    """
    if broadcast is None:
        broadcast = fits_broadcast(versions, max_broadcast_bytes)
    in_range = (F.col("v_from") <= F.col(fact_ts)) & (
        F.col("v_to").isNull() | (F.col(fact_ts) < F.col("v_to"))
    )
    if broadcast:
        cond = (F.col(fact_key) == F.col("v_key")) & in_range
        joined = facts.join(F.broadcast(versions), cond, how)
        return joined.drop("v_from", "v_to")
    salted_facts = facts.withColumn("_salt", salt_column(fact_row_id, salt_buckets))
    salted_versions = replicate_over_salts(versions, salt_buckets, "_vsalt")
    cond = (
        (F.col(fact_key) == F.col("v_key"))
        & (F.col("_salt") == F.col("_vsalt"))
        & in_range
    )
    joined = salted_facts.join(salted_versions, cond, how)
    return joined.drop("v_from", "v_to", "_salt", "_vsalt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    fact_row_id: list[str] | None = None,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Many-to-one equi-join of a large, possibly skewed side to a lookup table.

    The lookup side must hold at most one row per key. ``fact_row_id`` names
    the columns hashed into the salt; by default all columns of ``facts``.
    """
    if broadcast is None:
        broadcast = fits_broadcast(lookup, max_broadcast_bytes)
    if broadcast:
        return facts.join(F.broadcast(lookup), F.col(fact_key) == F.col(lookup_key), how)
    salted_facts = facts.withColumn("_salt", salt_column(fact_row_id or facts.columns, salt_buckets))
    salted_lookup = replicate_over_salts(lookup, salt_buckets, "_lsalt")
    cond = (F.col(fact_key) == F.col(lookup_key)) & (F.col("_salt") == F.col("_lsalt"))
    return salted_facts.join(salted_lookup, cond, how).drop("_salt", "_lsalt")
