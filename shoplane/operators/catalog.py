"""The product catalog: upload checks, upserts, history and point-in-time state.

An upload is the set of catalog rows sharing ``upload_file`` and
``uploaded_at``. Uploads apply in ``uploaded_at`` order, ties broken by
``upload_file``. An upload with a NULL id, or with one id on several of its
rows, is refused whole. An accepted upload overwrites name, category and
price of every id it lists (NULLs included) and inserts new ids; ids are
never removed.

Because an upsert replaces all attributes of a listed id, the catalog at a
moment t is, per id, the row of the latest accepted upload at or before t
that lists it. Every function here computes that with aggregates or
per-id windows, never with a loop over uploads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.operators.joins import DEFAULT_BROADCAST_BYTES, fits_broadcast, lookup_join

UPLOAD_KEY = ["upload_file", "uploaded_at"]
ATTRS = ["name", "category", "price"]


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def catalog_fits_broadcast(uploads: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether catalog versions or the final catalog are small enough to broadcast.

    Both hold a subset of the upload rows with the same fields, plus at most
    one more timestamp each, so measuring the upload rows (one scan, no
    validation or window) bounds their size from above.
    """
    bound = uploads.select("id", "name", "category", "price", "uploaded_at", F.lit(0).cast("long").alias("_to"))
    return fits_broadcast(bound, max_bytes)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload with its id checks and whether it may be merged.

    Columns: upload_file, uploaded_at, n_rows, n_null_ids, n_repeated_ids,
    accepted, reason (null_id, duplicate_id or NULL).
    """
    per_id = uploads.groupBy(*UPLOAD_KEY, "id").agg(F.count(F.lit(1)).alias("n"))
    per_upload = per_id.groupBy(*UPLOAD_KEY).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("n_null_ids"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("n") > 1), True))
        .cast("long")
        .alias("n_repeated_ids"),
    )
    return per_upload.select(
        *UPLOAD_KEY,
        "n_rows",
        "n_null_ids",
        "n_repeated_ids",
        ((F.col("n_null_ids") == 0) & (F.col("n_repeated_ids") == 0)).alias("accepted"),
        F.when(F.col("n_null_ids") > 0, F.lit("null_id"))
        .when(F.col("n_repeated_ids") > 0, F.lit("duplicate_id"))
        .alias("reason"),
    )


def accepted_rows(uploads: DataFrame) -> DataFrame:
    """Rows of accepted uploads only.

    The per-upload check result has one row per upload; adaptive execution
    measures it at run time and broadcasts it when it is small.
    """
    ok = validate_uploads(uploads).where("accepted").select(
        F.col("upload_file").alias("_uf"), F.col("uploaded_at").alias("_ua")
    )
    kept = uploads.join(
        ok,
        (F.col("upload_file") == F.col("_uf")) & (F.col("uploaded_at") == F.col("_ua")),
        "left_semi",
    )
    return kept


def _upload_order() -> Column:
    return F.struct(F.col("uploaded_at"), F.col("upload_file"))


def _as_timestamp(t: dt.datetime | str | Column) -> Column:
    if isinstance(t, Column):
        return t
    if isinstance(t, str):
        return F.to_timestamp(F.lit(t))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(t.timestamp() * 1_000_000)))


def catalog_at(uploads: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """The catalog after merging, in order, every accepted upload up to ``as_of``.

    ``as_of=None`` merges all uploads. Columns: id, name, category, price.
    """
    rows = accepted_rows(uploads)
    if as_of is not None:
        rows = rows.where(F.col("uploaded_at") <= _as_timestamp(as_of))
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct(*ATTRS), _upload_order()).alias("v")
    )
    return latest.select("id", "v.name", "v.category", "v.price")


def merge_products(uploads: DataFrame) -> DataFrame:
    """Final catalog: every accepted upload applied in arrival order."""
    return catalog_at(uploads, None)


def catalog_versions(uploads: DataFrame) -> DataFrame:
    """Validity intervals of each product's catalog row.

    Columns: v_key (product id), v_from, v_to (NULL for the current row),
    product_name, product_price, product_category. A lookup at time t picks
    the row with v_from <= t < v_to. Two uploads listing an id at the same
    instant leave the earlier file an empty interval, so the later file wins.
    """
    rows = accepted_rows(uploads)
    w = Window.partitionBy("id").orderBy("uploaded_at", "upload_file")
    return rows.select(
        F.col("id").alias("v_key"),
        F.col("uploaded_at").alias("v_from"),
        F.lead("uploaded_at").over(w).alias("v_to"),
        F.col("name").alias("product_name"),
        F.col("price").alias("product_price"),
        F.col("category").alias("product_category"),
    )


def product_price_history(uploads: DataFrame) -> DataFrame:
    """Price versions per product with validity intervals.

    A version starts at a product's first listing and at every later
    listing whose price differs from the previous one (NULL equals NULL).
    Columns: product_id, valid_from, valid_to, price.
    """
    rows = accepted_rows(uploads).select("id", "uploaded_at", "upload_file", "price")
    w = Window.partitionBy("id").orderBy("uploaded_at", "upload_file")
    starts = rows.withColumn("_prev", F.lag(F.struct("price")).over(w)).where(
        F.col("_prev").isNull() | _null_safe_differs(F.col("_prev.price"), F.col("price"))
    )
    w2 = Window.partitionBy("id").orderBy("uploaded_at", "upload_file")
    return starts.select(
        F.col("id").alias("product_id"),
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(w2).alias("valid_to"),
        "price",
    )


def catalog_upload_changes(uploads: DataFrame) -> DataFrame:
    """What each accepted upload changed compared with the catalog just before it.

    Columns: upload_file, uploaded_at, n_inserted, n_updated,
    n_price_changes, n_category_changes, n_nulled.
    """
    rows = accepted_rows(uploads)
    w = Window.partitionBy("id").orderBy("uploaded_at", "upload_file")
    with_prev = rows.withColumn("_prev", F.lag(F.struct("price", "category")).over(w))
    updated = F.col("_prev").isNotNull()
    return with_prev.groupBy(*UPLOAD_KEY).agg(
        F.count(F.when(~updated, True)).cast("long").alias("n_inserted"),
        F.count(F.when(updated, True)).cast("long").alias("n_updated"),
        F.count(F.when(updated & _null_safe_differs(F.col("_prev.price"), F.col("price")), True))
        .cast("long")
        .alias("n_price_changes"),
        F.count(
            F.when(updated & _null_safe_differs(F.col("_prev.category"), F.col("category")), True)
        )
        .cast("long")
        .alias("n_category_changes"),
        F.count(
            F.when(
                F.col("name").isNull() | F.col("category").isNull() | F.col("price").isNull(), True
            )
        )
        .cast("long")
        .alias("n_nulled"),
    )


def upsert(target: DataFrame, upload: DataFrame) -> DataFrame:
    """Apply one accepted upload (id, name, category, price) to a catalog.

    Listed ids take the upload's values exactly as given; others stay.
    """
    cols = ["id", *ATTRS]
    kept = target.select(*cols).join(upload.select("id"), "id", "left_anti")
    return kept.unionByName(upload.select(*cols))


def merge_into(
    target: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Apply a set of uploads, in arrival order, to an existing catalog.

    Refused uploads change nothing. Equivalent to calling ``upsert`` once per
    accepted upload, computed in one aggregate.
    """
    base = target.select(
        "id",
        F.struct(*ATTRS).alias("v"),
        F.struct(
            F.lit(None).cast("timestamp").alias("uploaded_at"),
            F.lit(None).cast("string").alias("upload_file"),
        ).alias("o"),
    )
    new = accepted_rows(uploads).select("id", F.struct(*ATTRS).alias("v"), _upload_order().alias("o"))
    latest = base.unionByName(new).groupBy("id").agg(F.max_by("v", "o").alias("v"))
    return latest.select("id", "v.name", "v.category", "v.price")


def changed_rows(target: DataFrame, uploads: DataFrame) -> DataFrame:
    """The rows by which a set of uploads changes an existing catalog, in arrival order.

    Columns: id, name, category, price, valid_from (the upload's time) and upload_file.
    Refused uploads, and rows that repeat what the catalog holds, change nothing.
    """
    none = [F.lit(None).cast("timestamp").alias("uploaded_at"), F.lit(None).cast("string").alias("upload_file")]
    rows = target.select("id", *ATTRS, *none, F.lit(False).alias("new")).unionByName(
        accepted_rows(uploads).select("id", *ATTRS, "uploaded_at", "upload_file", F.lit(True).alias("new"))
    )
    before = F.lag(F.struct(*ATTRS)).over(Window.partitionBy("id").orderBy("new", "uploaded_at", "upload_file"))
    changed = rows.withColumn("before", before).where(F.col("new") & (F.col("before").isNull() | _null_safe_differs(F.struct(*ATTRS), F.col("before"))))
    return changed.select("id", *ATTRS, F.col("uploaded_at").alias("valid_from"), "upload_file")


def states_before(uploads: DataFrame, upload_file: str, uploaded_at: dt.datetime) -> DataFrame:
    """What held before an accepted upload, for each product that it lists.

    Columns: listed_id, held_from and held_to (the time in which the upload's values hold,
    held_to NULL if they still do) and before (name, category and price that would hold
    without it; NULL if the product would be unknown). Empty for a refused upload.
    """
    w = Window.partitionBy("id").orderBy("uploaded_at", "upload_file")
    states = accepted_rows(uploads).select(
        F.col("id").alias("listed_id"),
        F.col("uploaded_at").alias("held_from"),
        F.lead("uploaded_at").over(w).alias("held_to"),
        F.lag(F.struct(*ATTRS)).over(w).alias("before"),
        "upload_file",
    )
    return states.where((F.col("upload_file") == upload_file) & (F.col("held_from") == F.lit(uploaded_at))).drop("upload_file")


def lookup_product(products: DataFrame, product_id: int) -> DataFrame:
    """Name and price of one product id: one row, or none when it is unknown."""
    return products.where(F.col("id") == F.lit(product_id)).select("id", "name", "price").limit(1)


def with_final_category(facts: DataFrame, uploads: DataFrame, **join_options) -> DataFrame:
    """Add ``category``: each product's category in the final catalog (NULL if absent)."""
    cats = merge_products(uploads).select(F.col("id").alias("_cat_id"), F.col("category"))
    if "broadcast" not in join_options:
        join_options["broadcast"] = catalog_fits_broadcast(
            uploads, join_options.get("max_broadcast_bytes", DEFAULT_BROADCAST_BYTES)
        )
    joined = lookup_join(
        facts, cats, "product_id", "_cat_id", how="left", **join_options
    )
    return joined.drop("_cat_id")
