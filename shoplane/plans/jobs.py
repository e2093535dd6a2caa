"""Jobs that write: the batch order load, and repairs and compaction of the fact table.

Each job takes its input, catalog and output locations as arguments and is
safe to rerun: all of them commit through the ledger of ``sources.fact_table``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.operators import catalog, ingest, repairs
from shoplane.operators.joins import fits_broadcast, lookup_join
from shoplane.schemas import FACT_COLUMNS, FX_RATES, PRICE_FIXES, PRODUCTS, QUARANTINE_COLUMNS, RAW_ORDER_LINES
from shoplane.session import kept, saved
from shoplane.sources import catalog_files, fact_table, order_files

CATEGORY_FIELD = [T.StructField("category", T.StringType())]
#: The order line behind a fact row, when it loaded, and whether it had to wait for its product.
LINE_FIELDS = [
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("waited", T.BooleanType()),
]


def _files_id(files: DataFrame, prefix: str) -> str | None:
    """Deterministic id of a set of file names (None for an empty set)."""
    row = files.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src_file")).alias("h")
    ).first()
    if not row["n"]:
        return None
    return f"{prefix}{row['n']}x{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def classify_from_products(lines: DataFrame, products_table: str) -> DataFrame:
    """Order lines judged against the products table as it stood when they landed."""
    versions = catalog_files.product_versions(lines.sparkSession, products_table)
    return ingest.classify_by_versions(lines, versions)


def _unseen(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Lines of files that no load of the table consumed."""
    seen = fact_table.read_ledger(spark, table).where("src_file IS NOT NULL").select("src_file").distinct()
    return raw.join(F.broadcast(seen) if fits_broadcast(seen) else seen, "src_file", "left_anti")


def load_order_lines(
    spark: SparkSession,
    raw: DataFrame,
    uploads: DataFrame | None,
    table: str,
    with_category: bool = False,
    products_table: str | None = None,
    standing_fixes: tuple[DataFrame, DataFrame] | None = None,
    with_lines: bool = False,
) -> str | None:
    """Load raw order lines (the raw-orders layout) into the fact table.

    Names and prices come from the catalog uploads, or from a products table. Files already
    in the ledger are skipped; the new files form one load. ``standing_fixes`` are price
    repairs (requests and currency rates) that also hold for rows that load after them.
    ``with_lines`` stores where each row comes from, and when it loaded (``LINE_FIELDS``).
    Returns the load id, or None when there was nothing new.
    """
    new = _unseen(spark, raw, table)
    judged = classify_from_products(new, products_table) if products_table else ingest.classify_lines(new, uploads)
    classified = kept(judged)
    try:
        files = classified.select("src_file").distinct()
        load_id = _files_id(files, "L")
        if load_id is None:
            return None
        accepted = ingest.accepted_lines(classified)
        cols = FACT_COLUMNS + (["category"] if with_category else []) + ([f.name for f in LINE_FIELDS] if with_lines else [])
        accepted = accepted.withColumns({"loaded_at": F.col("landed_at"), "waited": F.lit(False)})
        facts = accepted.select(*cols)
        if standing_fixes:
            record = {f.name: F.lit(None).cast(f.dataType) for f in fact_table.REPAIR_FIELDS}
            facts = repairs.apply_price_fixes(facts.withColumns(record), *standing_fixes)
        fact_table.write_facts(facts.withColumn("load_id", F.lit(load_id)), table)
        fact_table.write_partitions(
            ingest.quarantine(classified).withColumn("load_id", F.lit(load_id)),
            f"{table}/{fact_table.QUARANTINE}",
            ["load_id"],
        )
        fact_table.write_partitions(
            ingest.run_summary(classified).withColumn("load_id", F.lit(load_id)),
            f"{table}/{fact_table.SUMMARY}",
            ["load_id"],
        )
        fact_table.commit_load(files.withColumn("load_id", F.lit(load_id)), table)
    finally:
        classified.unpersist()
    return load_id


def recover_unknown_products(
    spark: SparkSession, table: str, uploads: DataFrame | None, products_table: str | None = None
) -> str | None:
    """Load quarantined lines whose product the catalog has listed since.

    The catalog's states come from its uploads, or from a products table. The lines join the
    fact table and leave the quarantine in one step, when the load is committed, so a stop
    before that changes nothing and a rerun takes no line twice.
    Returns the load id, or None when there was nothing to recover.
    """
    waiting = fact_table.read_quarantine(spark, table)
    if products_table:
        rows = ingest.recovered_lines(waiting, catalog_files.product_versions(spark, products_table))
    else:
        rows = ingest.recovered_lines(waiting, catalog.catalog_versions(uploads), catalog.catalog_fits_broadcast(uploads))
    rows = kept(rows)
    try:
        load_id = _files_id(rows.select(F.concat_ws(":", "src_file", "line_no").alias("src_file")), "U")
        if load_id is None:
            return None
        rows = rows.withColumn("load_id", F.lit(load_id))
        extras = [f.name for f in fact_table.stored_extras(spark, table)]
        late = rows.withColumns({"loaded_at": F.col("recovered_at"), "waited": F.lit(True)})
        fact_table.write_facts(late.select(*FACT_COLUMNS, *extras, "load_id"), table)
        fact_table.write_partitions(rows, f"{table}/{fact_table.RECOVERED}", ["load_id"])
        fact_table.commit_load(rows.select("src_file", "load_id").distinct(), table)
    finally:
        rows.unpersist()
    return load_id


def read_order_files(spark: SparkSession, orders_path: str, fmt: str) -> DataFrame:
    """Raw order lines of a folder of CSV or JSON order files, or of a Parquet table of lines ("lines")."""
    if fmt == "csv":
        return order_files.read_order_csv(spark, orders_path)
    if fmt == "json":
        return order_files.read_order_json(spark, orders_path)
    if fmt == "lines":
        return spark.read.parquet(orders_path)
    raise ValueError(f"unknown order file format {fmt!r}")


RAW_LINES = "lines"


def load_raw_lines(spark: SparkSession, orders_path: str, table: str, fmt: str = "csv") -> str | None:
    """Add the lines of new order files, as sent, to a table of raw lines; ``read_raw_lines`` reads it.

    Files loaded before are skipped. Returns the load id, or None when there was nothing new.
    """
    lines = _unseen(spark, read_order_files(spark, orders_path, fmt), table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = lines.select("src_file").distinct()
        load_id = _files_id(files, "R")
        if load_id is not None:
            fact_table.write_partitions(lines.withColumn("load_id", F.lit(load_id)), f"{table}/{RAW_LINES}", ["load_id"])
            fact_table.commit_load(files.withColumn("load_id", F.lit(load_id)), table)
        return load_id
    finally:
        lines.unpersist()


def read_raw_lines(spark: SparkSession, table: str) -> DataFrame:
    return fact_table.read_part(spark, table, RAW_LINES, RAW_ORDER_LINES)


def ingest_orders_batch(
    spark: SparkSession,
    orders_path: str,
    catalog_path: str | None,
    table: str,
    fmt: str = "csv",
    with_category: bool = False,
    products_table: str | None = None,
) -> str | None:
    """Validate, enrich and load order files into the fact table.

    ``orders_path`` is a landing folder of order files (``fmt`` "csv" or
    "json") or, with ``fmt="lines"``, a Parquet table of raw order lines.
    ``catalog_path`` is the Parquet table of catalog uploads; with a
    ``products_table``, as ``merge_catalog_files`` keeps it, it may be None.
    """
    raw = read_order_files(spark, orders_path, fmt)
    uploads = None if products_table else spark.read.parquet(catalog_path)
    return load_order_lines(spark, raw, uploads, table, with_category, products_table)


def merge_catalog_uploads(
    spark: SparkSession, uploads: DataFrame, products_table: str, version: int | None = None
) -> int:
    """Upsert catalog uploads (rows in the catalog-uploads layout) into the products table.

    Refused uploads, and those that were taken back, change nothing. Only rows that differ from the catalog are stored, each
    with the time of its upload; they become visible in one step, as a new version.
    Returns that version.
    """
    current = catalog_files.latest_version(spark, products_table)
    if version is None:
        version = 0 if current is None else current + 1
    base = catalog_files.read_products(spark, products_table, before=version)
    wanted = catalog_files.uploads_in_force(uploads, products_table)
    catalog_files.publish_changes(catalog.changed_rows(base, wanted), products_table, version)
    return version


def merge_catalog_files(spark: SparkSession, uploads_root: str, products_table: str) -> int:
    """Read catalog upload CSV files with their typed schema and merge them."""
    return merge_catalog_uploads(spark, catalog_files.read_catalog_csv(spark, uploads_root), products_table)


CORRECTIONS = "catalog_corrections"
CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("old_name", T.StringType()),
        T.StructField("new_name", T.StringType()),
        T.StructField("old_price", T.DoubleType()),
        T.StructField("new_price", T.DoubleType()),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)


def read_corrections(spark: SparkSession, table: str) -> DataFrame:
    """The order lines that changed when catalog uploads were taken back; prices are those before any repair."""
    return fact_table.read_part(spark, table, CORRECTIONS, CORRECTIONS_SCHEMA)


def retract_upload_from_products(spark: SparkSession, uploads: DataFrame, products_table: str, upload_file: str, uploaded_at: dt.datetime) -> None:
    """Make the products table what it would be without one of the uploads.

    ``uploads`` are all uploads that the table was made from: its history is stated anew
    from the others. If the same upload comes again, it is left out. A rerun changes nothing.
    """
    same = (F.col("upload_file") == upload_file) & (F.col("uploaded_at") == F.lit(uploaded_at))
    if catalog_files.retracted_uploads(spark, products_table).where(same).head(1):
        return
    rest = catalog_files.uploads_in_force(uploads, products_table).where(~same)
    history = catalog.changed_rows(spark.createDataFrame([], PRODUCTS), rest)
    version = (catalog_files.latest_version(spark, products_table) or 0) + 1
    catalog_files.publish_changes(history, products_table, version, retracted=(upload_file, uploaded_at))


def retract_upload_from_facts(
    spark: SparkSession, raw: DataFrame, uploads: DataFrame, table: str, upload_file: str, uploaded_at: dt.datetime
) -> str | None:
    """Correct the order lines that got their name and price from a catalog upload that was wrong.

    They get the state that held before the upload, and later price repairs stay in force.
    Lines whose product was unknown then move to the quarantine, with their text from ``raw``,
    the order feed. All months switch at once. The table must store its lines
    (``with_lines``). ``uploads`` hold the wrong upload and all others in force. Summaries of
    earlier loads stay as reported. Returns the load id, or None when nothing had to change.
    """
    stored = {f.name for f in fact_table.stored_extras(spark, table)}
    if not stored.issuperset(f.name for f in LINE_FIELDS):
        raise ValueError("the fact table doesn't store the order lines behind its rows")
    states = saved(catalog.states_before(uploads, upload_file, uploaded_at), "states-before-upload")
    small = fits_broadcast(states)
    price = F.when(F.col("price_fixes").isNull(), F.col("total_price")).otherwise(F.col("price_before_fixes"))
    differs = F.col("before").isNull() | ~F.col("product_name").eqNullSafe(F.col("before.name")) | ~price.eqNullSafe(F.col("before.price"))
    stale = differs | ~F.col("category").eqNullSafe(F.col("before.category")) if "category" in stored else differs

    def judged(rows: DataFrame) -> DataFrame:
        found = lookup_join(rows, states, "product_id", "listed_id", ["src_file", "line_no"], "left", broadcast=small)
        hit = (F.col("loaded_at") >= F.col("held_from")) & (F.col("held_to").isNull() | (F.col("loaded_at") < F.col("held_to")))
        return found.withColumn("stale", F.coalesce(hit & stale, F.lit(False)))

    extras = [*LINE_FIELDS, *fact_table.REPAIR_FIELDS, *(CATEGORY_FIELD if "category" in stored else [])]
    current = fact_table.read_facts(spark, table, extra=extras, keep_partition_columns=True)
    rows, held = fact_table.held_months(spark, table, judged(current).where("stale").select("order_month"))
    if not held:
        return None
    load_id = fact_table.rewrite_id("T")
    marked = judged(rows)
    changed = saved(
        marked.where(F.col("stale") & differs).select(
            "src_file", "line_no", "order_id", "product_id", F.col("product_name").alias("old_name"), F.col("before.name").alias("new_name"),
            price.alias("old_price"), F.col("before.price").alias("new_price"), F.col("before").isNull().alias("withdrawn"), "waited",
        ),
        "lines-to-correct",
    )
    withdrawn = changed.where("withdrawn")
    rejected = raw.join(withdrawn.where("NOT waited").select("src_file", "line_no"), ["src_file", "line_no"], "left_semi")
    rejected = rejected.withColumn("reject_reason", F.lit("unknown_product")).select(*QUARANTINE_COLUMNS).distinct()
    parts = {
        CORRECTIONS: changed.select(*CORRECTIONS_SCHEMA.fieldNames()),
        fact_table.QUARANTINE: rejected,
        fact_table.RETURNED: withdrawn.where("waited").select("src_file", "line_no"),
    }
    for name, part in parts.items():
        fact_table.write_partitions(part.withColumn("load_id", F.lit(load_id)), f"{table}/{name}", ["load_id"])
    new = {
        "product_name": F.col("before.name"),
        "category": F.col("before.category"),
        "total_price": F.when(F.col("price_fixes").isNull(), F.col("before.price")).otherwise(repairs.price_after("price_fixes", "before.price")),
        "price_before_fixes": F.when(F.col("price_fixes").isNotNull(), F.col("before.price")),
    }
    kept = marked.where("NOT stale OR before IS NOT NULL")
    corrected = kept.select(*[F.when(F.col("stale"), new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in rows.columns])
    fact_table.replace_partitions(corrected, held, table, load_id)
    return load_id


AUDIT = "price_fix_audit"
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_created_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("old_price", T.DoubleType()),
        T.StructField("new_price", T.DoubleType()),
    ]
)
FIX_LOG = "price_fix_log"
_FIX_LOG_SCHEMA = T.StructType([T.StructField("fix_id", T.StringType())])


def read_audit(spark: SparkSession, table: str) -> DataFrame:
    """One row per repair and fact row, with the price before and after."""
    return fact_table.read_part(spark, table, AUDIT, AUDIT_SCHEMA)


def _new_fixes(spark: SparkSession, table: str, fixes: DataFrame) -> DataFrame:
    """Requests that were neither applied nor reverted before."""
    done = fact_table.read_part(spark, table, FIX_LOG, _FIX_LOG_SCHEMA)
    return repairs.distinct_fixes(fixes).join(done, "fix_id", "left_anti")


def _publish_repair(rows: DataFrame, held: list, audit: DataFrame, fix_ids: DataFrame, table: str, load_id: str) -> None:
    """Show new prices, audit and fix log in one step; a job that stops before leaves nothing visible."""
    for part, name in ((audit, AUDIT), (fix_ids, FIX_LOG)):
        fact_table.write_partitions(part.withColumn("load_id", F.lit(load_id)), f"{table}/{name}", ["load_id"])
    fact_table.replace_partitions(rows, held, table, load_id)


def apply_price_fixes_job(spark: SparkSession, table: str, fixes: DataFrame, fx: DataFrame) -> str | None:
    """Apply every fix request not applied before, each exactly once; returns the load id, or None without new ones.

    Only months with a selected row are rewritten. The selected rows and their fixes are
    saved once; the new prices and the audit both come from them.
    """
    pending = _new_fixes(spark, table, fixes).persist()
    try:
        if not pending.head(1):
            return None
        load_id = fact_table.rewrite_id("F")
        by_date, by_id = repairs.fix_selectors(pending)
        current = fact_table.read_facts(spark, table, keep_partition_columns=True)
        dates = by_date.select(F.col("sel_date").alias("order_created_date")).distinct()
        orders = by_id.select(F.col("sel_order_id").alias("order_id")).distinct()
        hit = current.join(dates, "order_created_date", "left_semi").select("order_month").union(
            current.join(orders, "order_id", "left_semi").select("order_month")
        )
        rows, held = fact_table.held_months(spark, table, hit)
        untouched, selected = repairs.selected_rows(rows.drop("order_month", "load_id"), pending, fx)
        selected = saved(selected, "rows-to-repair")
        fixed = untouched.unionByName(repairs.repaired(selected))
        _publish_repair(fixed, held, repairs.audit_rows(selected), pending.select("fix_id"), table, load_id)
        return load_id
    finally:
        pending.unpersist()


def revert_price_fixes_job(spark: SparkSession, table: str, fix_ids: list[str]) -> str | None:
    """Undo repairs as if they had never been requested, and keep all others; returns the load id.

    Repaired rows carry their first price and each fix's factor, so any repair can be taken
    back, also one with rate 0. The audit gets a row per restored fact row. A fix that comes
    again, or comes for the first time later, has no effect. None: there was nothing to do.
    """
    extras = fact_table.REPAIR_FIELDS
    current = fact_table.read_facts(spark, table, extra=extras, keep_partition_columns=True)
    hit = current.where(repairs.selected_by(fix_ids)).select("order_month")
    rows, held = fact_table.held_months(spark, table, hit)
    unknown = spark.createDataFrame([(i,) for i in fix_ids], _FIX_LOG_SCHEMA).distinct()
    unknown = unknown.join(fact_table.read_part(spark, table, FIX_LOG, _FIX_LOG_SCHEMA), "fix_id", "left_anti").persist()
    try:
        if not held and not unknown.head(1):
            return None
        load_id = fact_table.rewrite_id("V")
        undone = F.array_join(F.filter("price_fixes", lambda f: f["fix_id"].isin(fix_ids))["fix_id"], ", ")
        changed = rows.where(repairs.selected_by(fix_ids)).withColumns({"old_price": F.col("total_price"), "undone": undone})
        changed = repairs.without_fixes(changed, fix_ids).withColumn("new_price", F.col("total_price"))
        audit = changed.withColumn("fix_id", F.concat(F.lit("reverted: "), "undone")).select(*AUDIT_SCHEMA.fieldNames())
        _publish_repair(repairs.without_fixes(rows, fix_ids), held, audit, unknown, table, load_id)
        return load_id
    finally:
        unknown.unpersist()


def _one_fix(
    spark: SparkSession, fix_id: str, rate: float | None, dates: list[dt.date] | None = None, order_ids: list[int] | None = None
) -> DataFrame:
    row = (fix_id, dt.datetime.now(), "orders" if dates is None else "dates", dates, order_ids, rate, None)
    return spark.createDataFrame([row], PRICE_FIXES)


def convert_table_by_date(
    spark: SparkSession, table: str, dates: list[dt.date], rate: float, fix_id: str
) -> None:
    """Multiply prices on the given order dates, once per fix id; rewrites only their months."""
    apply_price_fixes_job(spark, table, _one_fix(spark, fix_id, rate, dates=dates), spark.createDataFrame([], FX_RATES))


def convert_table_by_id(
    spark: SparkSession, table: str, order_ids: list[int], rate: float, fix_id: str
) -> None:
    """Multiply prices of every line of the given orders, once per fix id; rewrites the months holding them."""
    apply_price_fixes_job(spark, table, _one_fix(spark, fix_id, rate, order_ids=order_ids), spark.createDataFrame([], FX_RATES))


def convert_table_by_rate_table(
    spark: SparkSession, table: str, fx: DataFrame, start: dt.date, end: dt.date, fix_id: str
) -> None:
    """Multiply prices dated in [start, end] by each day's effective rate, once per fix id.

    Fails before writing anything when a selected row has no rate.
    """
    first = repairs.daily_rates(fx).agg(F.min("rate_date")).first()[0]
    early = F.col("order_created_date").between(start, end) & (F.lit(first is None) | (F.col("order_created_date") < F.lit(first)))
    fix = _one_fix(spark, fix_id, None, dates=[start + dt.timedelta(days=i) for i in range((end - start).days + 1)])
    if _new_fixes(spark, table, fix).head(1) and fact_table.read_facts(spark, table).where(early).head(1):
        raise ValueError("no BRL->USD rate on or before a selected order date")
    apply_price_fixes_job(spark, table, fix, fx)


ROWS_PER_FILE = 1_000_000


def compact_fact_table(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> str | None:
    """Merge the files of each month that has more than its rows need; returns the load id, or None.

    A month is laid out by product: a product's rows share a file, and one with more rows
    than a file holds gets neighbouring files.
    """
    files = fact_table.month_files(spark, table).withColumn("needed", F.ceil(F.col("n_rows") / rows_per_file).cast("int"))
    # A row per month. Were it cached, Spark would list all files of the table again after each write.
    crowded = spark.createDataFrame(files.where("n_files > needed").collect(), files.schema)
    rows, held = fact_table.held_months(spark, table, crowded)
    if not held:
        return None
    month = F.coalesce(F.col("order_month").cast("string"), F.lit(""))
    before = Window.partitionBy("month").orderBy("product_id").rowsBetween(Window.unboundedPreceding, -1)
    products = rows.groupBy(month.alias("month"), "product_id").agg(F.count(F.lit(1)).alias("n"))
    products = products.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    products = products.join(F.broadcast(crowded.select(month.alias("month"), "n_rows", "needed")), "month")

    def slot(place: Column) -> Column:
        return F.floor(place * F.col("needed") / F.col("n_rows")).cast("int")

    # Products of one file are neighbours, so a file is known by its first and last; one that needs several files stands alone.
    alone = F.when(F.col("n") > rows_per_file, F.col("n"))
    ranges = products.groupBy(F.col("month").alias("in_month"), "n_rows", "needed", slot(F.col("start")), alone.alias("spread")).agg(
        F.min("start").alias("start"), F.min("product_id").alias("first"), F.max("product_id").alias("last")
    )
    inside = (month == F.col("in_month")) & F.col("product_id").between(F.col("first"), F.col("last"))
    spread = F.coalesce(F.pmod(F.xxhash64("order_id", "quantity"), F.col("spread")), F.lit(0))
    placed = rows.join(F.broadcast(ranges), inside, "left").select(*rows.columns, F.coalesce(slot(F.col("start") + spread), F.lit(0)).alias("slot"))
    load_id = fact_table.rewrite_id("C")
    slots = crowded.agg(F.sum("needed")).first()[0]
    fact_table.replace_partitions(placed, held, table, load_id, slots)
    return load_id
