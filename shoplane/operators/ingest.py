"""Validation and enrichment of raw order lines.

A raw order line is one data line of a landed order file, keyed by
(src_file, line_no); a file delivered twice repeats its lines and counts
once. Each distinct line is checked in this order, the first failure being
its reject reason:

1. ``invalid_product_id`` - product_id is not an integer;
2. ``invalid_quantity`` - quantity is not an integer;
3. ``unknown_product`` - the catalog as it stood when the file landed does
   not hold the product;
4. ``invalid_order_id`` - a non-blank id that is not an integer;
5. ``invalid_date`` - a non-blank date that is not a real year-month-day.

Accepted lines become fact rows carrying the product name and UNIT price
of that catalog state (NULLs kept). Blank ids and dates load as NULL and
lateness never rejects a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.parsing import (
    is_blank,
    order_date_is_blank,
    parse_integer,
    parse_order_date,
)
from shoplane.functions.time import month_start
from shoplane.operators.catalog import catalog_fits_broadcast, catalog_versions
from shoplane.operators.joins import DEFAULT_BROADCAST_BYTES, as_of_join, lookup_join
from shoplane.schemas import FACT_COLUMNS, QUARANTINE_COLUMNS

LINE_KEY = ["src_file", "line_no"]
CHUNK_ROWS = 10_000


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (src_file, line_no), with ``n_copies`` counting deliveries.

    Deliveries of a line are identical rows, so grouping by every column
    keeps one row per (src_file, line_no). This is a hash aggregate whose
    partial step drops repeats before the shuffle; no sort is needed.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def filter_valid_orders(raw: DataFrame) -> DataFrame:
    """Rows whose product_id and quantity are integers, row for row.

    Columns: src_file, line_no, id, product_id (BIGINT), quantity (BIGINT),
    created_date. Repeated rows stay repeated; nothing else is checked.
    """
    parsed = raw.select(
        "src_file",
        "line_no",
        "id",
        parse_integer("product_id").alias("product_id"),
        parse_integer("quantity").alias("quantity"),
        "created_date",
    )
    return parsed.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())


def _with_broadcast_choice(uploads: DataFrame, join_options: dict) -> dict:
    """Decide once, from the upload rows, whether catalog versions are broadcast."""
    if "broadcast" not in join_options:
        limit = join_options.get("max_broadcast_bytes", DEFAULT_BROADCAST_BYTES)
        join_options = {**join_options, "broadcast": catalog_fits_broadcast(uploads, limit)}
    return join_options


def enrich_orders(raw: DataFrame, uploads: DataFrame, **join_options) -> DataFrame:
    """Valid rows with name and unit price from the catalog as of landing.

    Rows whose product is absent from that catalog state are dropped; a
    present product with NULL name or price keeps the NULLs. No row yields
    more than one output row.
    """
    valid = raw.select(
        "src_file",
        "line_no",
        "landed_at",
        parse_integer("product_id").alias("product_id"),
        parse_integer("quantity").alias("quantity"),
    ).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    join_options = _with_broadcast_choice(uploads, join_options)
    joined = as_of_join(
        valid,
        catalog_versions(uploads),
        fact_key="product_id",
        fact_ts="landed_at",
        fact_row_id=[*LINE_KEY, "product_id"],
        how="inner",
        **join_options,
    )
    return joined.select(
        "src_file",
        "line_no",
        "product_id",
        "quantity",
        "product_name",
        F.col("product_price").alias("total_price"),
    )


def repeated_lines(raw: DataFrame) -> DataFrame:
    """All rows as delivered, for questions to which copies of a line make no difference; saves the shuffle."""
    return raw.withColumn("n_copies", F.lit(1).cast("long"))


def classify_lines(raw: DataFrame, uploads: DataFrame, **join_options) -> DataFrame:
    """Every distinct raw line judged against the catalog that the uploads made up when it landed."""
    return classify_by_versions(raw, catalog_versions(uploads), **_with_broadcast_choice(uploads, join_options))


def classify_by_versions(raw: DataFrame, versions: DataFrame, lines_of=distinct_lines, **join_options) -> DataFrame:
    """Every distinct raw line (by ``lines_of``) with its parsed values and reject reason.

    Columns: the raw columns, n_copies, order_created_date, order_id,
    product_id_value, quantity_value, product_name, total_price, category
    (all three as of landing), reject_reason (NULL when accepted).
    """
    lines = lines_of(raw)
    parsed = lines.select(
        *lines.columns,
        parse_integer("product_id").alias("product_id_value"),
        parse_integer("quantity").alias("quantity_value"),
        parse_integer("id").alias("order_id"),
        is_blank("id").alias("_id_blank"),
        parse_order_date("created_date").alias("order_created_date"),
        order_date_is_blank("created_date").alias("_date_blank"),
    )
    lookup_key = F.when(F.col("quantity_value").isNotNull(), F.col("product_id_value"))
    parsed = parsed.withColumn("_lookup_id", lookup_key)
    joined = as_of_join(
        parsed,
        versions,
        fact_key="_lookup_id",
        fact_ts="landed_at",
        fact_row_id=LINE_KEY,
        how="left",
        **join_options,
    )
    reason = (
        F.when(F.col("product_id_value").isNull(), F.lit("invalid_product_id"))
        .when(F.col("quantity_value").isNull(), F.lit("invalid_quantity"))
        .when(F.col("v_key").isNull(), F.lit("unknown_product"))
        .when(~F.col("_id_blank") & F.col("order_id").isNull(), F.lit("invalid_order_id"))
        .when(~F.col("_date_blank") & F.col("order_created_date").isNull(), F.lit("invalid_date"))
    )
    return joined.select(
        *lines.columns,
        "order_created_date",
        "order_id",
        "product_id_value",
        "quantity_value",
        "product_name",
        F.col("product_price").alias("total_price"),
        F.col("product_category").alias("category"),
        reason.alias("reject_reason"),
    )


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Accepted lines: the fact columns plus src_file, line_no, landed_at,
    customer_id (NULL when the input had none) and the category as of landing."""
    if "customer_id" not in classified.columns:
        classified = classified.withColumn("customer_id", F.lit(None).cast("string"))
    return classified.where(F.col("reject_reason").isNull()).select(
        "order_created_date",
        "order_id",
        F.col("product_id_value").alias("product_id"),
        "product_name",
        F.col("quantity_value").alias("quantity"),
        "total_price",
        "src_file",
        "line_no",
        "landed_at",
        "customer_id",
        "category",
    )


def to_facts(accepted: DataFrame) -> DataFrame:
    """The six fact columns in table order."""
    return accepted.select(*FACT_COLUMNS)


def order_facts(raw: DataFrame, uploads: DataFrame, **join_options) -> DataFrame:
    """The order fact rows that a load of ``raw`` produces.

    The customer column plays no part in the facts; dropping it before
    de-duplication keeps it out of the scan.
    """
    lines = raw.drop("customer_id") if "customer_id" in raw.columns else raw
    return to_facts(accepted_lines(classify_lines(lines, uploads, **join_options)))


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with their raw text unchanged and the reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def run_summary(classified: DataFrame) -> DataFrame:
    """Per landed file: deliveries, distinct lines, accepted, rejected, chunks.

    n_chunks is the number of staged files of at most 10,000 rows that the
    accepted lines need.
    """
    agg = classified.groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n_copies").cast("long").alias("n_delivered"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count(F.when(F.col("reject_reason").isNull(), True)).cast("long").alias("n_accepted"),
        F.count(F.when(F.col("reject_reason").isNotNull(), True)).cast("long").alias("n_rejected"),
    )
    return agg.select(
        "src_file",
        "landed_at",
        "n_delivered",
        "n_lines",
        "n_accepted",
        "n_rejected",
        F.ceil(F.col("n_accepted") / F.lit(CHUNK_ROWS)).cast("long").alias("n_chunks"),
    )


def with_order_month(facts: DataFrame) -> DataFrame:
    """Add the partition column ``order_month`` (first day of the month)."""
    return facts.withColumn("order_month", month_start("order_created_date"))


def recovered_lines(rejected: DataFrame, versions: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Lines rejected for an unknown product that the catalog has listed since.

    versions: the catalog's states, as ``catalog.catalog_versions`` gives them.

    Columns: src_file, line_no, recovered_at (when the first upload with the product
    came), the fact columns and the category, with name and price of that moment.
    Lines with an invalid order id or date stay out.
    """
    first = (
        versions
        .where("v_to IS NULL OR v_to > v_from")
        .groupBy(F.col("v_key").alias("listed_id"))
        .agg(F.min_by(F.struct("v_from", "product_name", "product_price", "product_category"), "v_from").alias("first"))
        .select("listed_id", "first.*")
    )
    lines = rejected.where(F.col("reject_reason") == "unknown_product").select(
        *LINE_KEY,
        "landed_at",
        parse_order_date("created_date").alias("order_created_date"),
        parse_integer("id").alias("order_id"),
        parse_integer("product_id").alias("product_id"),
        parse_integer("quantity").alias("quantity"),
        (is_blank("id") | parse_integer("id").isNotNull()).alias("_id_ok"),
        (order_date_is_blank("created_date") | parse_order_date("created_date").isNotNull()).alias("_date_ok"),
    )
    found = lookup_join(
        lines.where("_id_ok AND _date_ok"), first, "product_id", "listed_id", LINE_KEY, "inner", broadcast=broadcast
    )
    return found.where("v_from > landed_at").select(
        *LINE_KEY,
        F.col("v_from").alias("recovered_at"),
        "order_created_date",
        "order_id",
        "product_id",
        "product_name",
        "quantity",
        F.col("product_price").alias("total_price"),
        F.col("product_category").alias("category"),
    )
