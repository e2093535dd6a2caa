"""Jobs over a folder of shop tables that write tables or files.

Each job works in a new folder under the session's checkpoint folder and
returns what it wrote, read back: the fact table after a load or a repair,
the audit table, or the exported CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.functions.money import line_revenue, money_sum
from shoplane.operators import catalog, repairs
from shoplane.plans import jobs, order_counts, product_totals, reports
from shoplane.session import scratch_path
from shoplane.sources import catalog_files, exports, fact_table, tables


def load_facts(spark: SparkSession, tables_dir: str, with_category: bool = False) -> str:
    """Load the whole raw order feed into a new fact table; returns its folder."""
    table = scratch_path(spark, "order-facts")
    jobs.ingest_orders_batch(
        spark,
        f"{tables_dir.rstrip('/')}/raw_orders.parquet",
        f"{tables_dir.rstrip('/')}/catalog_uploads.parquet",
        table,
        fmt="lines",
        with_category=with_category,
    )
    return table


def merge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every catalog upload into a new products table and read it back."""
    table = scratch_path(spark, "products")
    jobs.merge_catalog_uploads(spark, tables.catalog_uploads(spark, tables_dir), table)
    return catalog_files.read_products(spark, table)


def ingest_orders_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_table.read_facts(spark, load_facts(spark, tables_dir))


def enrich_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = load_facts(spark, tables_dir, with_category=True)
    return fact_table.read_facts(spark, table, extra=jobs.CATEGORY_FIELD)


def category_sales_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per category as it stood when each line landed.

    Reads the fact table that stores the category at purchase, so no
    catalog join is needed; later catalog changes do not move past sales.
    """
    table = load_facts(spark, tables_dir, with_category=True)
    rows = fact_table.read_facts(spark, table, extra=jobs.CATEGORY_FIELD)
    return rows.groupBy("category").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        money_sum(line_revenue()).alias("total_revenue"),
    )


def convert_price_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = load_facts(spark, tables_dir)
    jobs.convert_table_by_date(
        spark, table, reports.REPAIR_DATES, repairs.DEFAULT_BRL_USD_RATE, "brl-prices-by-date"
    )
    return fact_table.read_facts(spark, table)


def convert_price_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = load_facts(spark, tables_dir)
    jobs.convert_table_by_id(
        spark, table, reports.REPAIR_ORDER_IDS, repairs.DEFAULT_BRL_USD_RATE, "brl-prices-by-order"
    )
    return fact_table.read_facts(spark, table)


def convert_price_by_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = load_facts(spark, tables_dir)
    jobs.convert_table_by_rate_table(
        spark,
        table,
        tables.fx_rates(spark, tables_dir),
        reports.RATE_TABLE_START,
        reports.RATE_TABLE_END,
        "brl-prices-by-daily-rate",
    )
    return fact_table.read_facts(spark, table)


def _fixed_table(spark: SparkSession, tables_dir: str) -> str:
    table = load_facts(spark, tables_dir)
    jobs.apply_price_fixes_job(
        spark, table, tables.price_fixes(spark, tables_dir), tables.fx_rates(spark, tables_dir)
    )
    return table


def apply_price_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_table.read_facts(spark, _fixed_table(spark, tables_dir))


def audit_price_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.read_audit(spark, _fixed_table(spark, tables_dir))


def maintain_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per product, refreshed after each load and each price repair.

    Before each repair, the files that landed until then are loaded. Repairs made so far
    also hold for files that load later.
    """
    table, totals = scratch_path(spark, "order-facts"), scratch_path(spark, "product-totals")
    raw, uploads = tables.raw_orders(spark, tables_dir), tables.catalog_uploads(spark, tables_dir)
    fixes, fx = tables.price_fixes(spark, tables_dir), tables.fx_rates(spark, tables_dir)
    moments = [r[0] for r in fixes.select("requested_at").distinct().sort("requested_at").collect()]  # one per request
    for last, moment in zip([None, *moments], [*moments, None]):
        # What landed until the last repair is loaded, so it isn't read again.
        landed = raw if last is None else raw.where(F.col("landed_at") > F.lit(last))
        landed = landed if moment is None else landed.where(F.col("landed_at") <= F.lit(moment))
        made = fixes if moment is None else fixes.where(F.col("requested_at") < F.lit(moment))
        jobs.load_order_lines(spark, landed, uploads, table, standing_fixes=(made, fx))
        product_totals.refresh_product_totals(spark, table, totals)
        if moment is not None:
            jobs.apply_price_fixes_job(spark, table, fixes.where(F.col("requested_at") <= F.lit(moment)), fx)
            product_totals.refresh_product_totals(spark, table, totals)
    return product_totals.read_product_totals(spark, totals)


#: Files landed before this time are loaded and counted first, all others later.
COUNTED_UNTIL = "2025-01-01"


def _counted_table(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    table, counts = scratch_path(spark, "order-facts"), scratch_path(spark, "order-counts")
    raw, uploads = tables.raw_orders(spark, tables_dir), tables.catalog_uploads(spark, tables_dir)
    for landed in (raw.where(F.col("landed_at") < F.lit(COUNTED_UNTIL).cast("timestamp")), raw):
        jobs.load_order_lines(spark, landed, uploads, table)
        order_counts.refresh_order_counts(spark, table, counts)
    return table, counts


def maintain_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact orders per date from stored bitmaps, brought up to date after each load."""
    return order_counts.orders_per_date(spark, *_counted_table(spark, tables_dir))


def maintain_order_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated orders per date from stored sketches, brought up to date after each load."""
    return order_counts.orders_per_date_approx(spark, *_counted_table(spark, tables_dir))


FIRST_REVERTED = "2025-01-01"


def revert_price_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after all price repairs, and after undoing those requested from 2025 on."""
    table = _fixed_table(spark, tables_dir)
    wrong = tables.price_fixes(spark, tables_dir).where(F.col("requested_at") >= F.lit(FIRST_REVERTED).cast("timestamp"))
    jobs.revert_price_fixes_job(spark, table, [r[0] for r in wrong.select("fix_id").distinct().collect()])  # one per request
    return fact_table.read_facts(spark, table)


FIRST_RETRACTED = "2025-01-01"


def retract_catalog_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take back the first catalog upload accepted in 2025; returns the order lines that changed."""
    table, products = scratch_path(spark, "order-facts"), scratch_path(spark, "products")
    raw, uploads = tables.raw_orders(spark, tables_dir), tables.catalog_uploads(spark, tables_dir)
    jobs.merge_catalog_uploads(spark, uploads, products)
    jobs.load_order_lines(spark, raw, uploads, table, with_lines=True)
    accepted = catalog.validate_uploads(uploads).where("accepted").where(F.col("uploaded_at") >= F.lit(FIRST_RETRACTED).cast("timestamp"))
    if wrong := accepted.orderBy("uploaded_at", "upload_file").first():
        jobs.retract_upload_from_products(spark, uploads, products, wrong["upload_file"], wrong["uploaded_at"])
        jobs.retract_upload_from_facts(spark, raw, uploads, table, wrong["upload_file"], wrong["uploaded_at"])
    return jobs.read_corrections(spark, table)


EXPORT_ORDER_INFORMATION = T.StructType(
    [
        T.StructField("order_created_date", T.DateType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)

EXPORT_DUAL_CURRENCY = T.StructType(
    [
        T.StructField("order_created_date", T.DateType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_price_br", T.DoubleType()),
        T.StructField("total_price_us", T.DoubleType()),
    ]
)

EXPORT_KPI_SUMMARY = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def export_order_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated order file: date, order, product name, units, unit price."""
    facts = fact_table.read_facts(spark, load_facts(spark, tables_dir))
    out = scratch_path(spark, "export-order-information")
    exports.write_csv(facts.select(*EXPORT_ORDER_INFORMATION.fieldNames()), out)
    return exports.read_csv(spark, out, EXPORT_ORDER_INFORMATION)


def export_dual_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the unit price in BRL and converted to USD at the day's rate."""
    facts = fact_table.read_facts(spark, load_facts(spark, tables_dir))
    with_rate = repairs.with_effective_rate(facts, tables.fx_rates(spark, tables_dir))
    rows = with_rate.select(
        "order_created_date",
        "order_id",
        "product_name",
        "quantity",
        F.col("total_price").alias("total_price_br"),
        (F.col("total_price") * F.col("fx_rate")).alias("total_price_us"),
    )
    out = scratch_path(spark, "export-dual-currency")
    exports.write_csv(rows, out)
    return exports.read_csv(spark, out, EXPORT_DUAL_CURRENCY)


def export_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest date, top product and top three categories in one small CSV file."""
    out = scratch_path(spark, "export-kpi-summary")
    exports.write_csv(reports.kpi_summary(spark, tables_dir), out, single_file=True)
    return exports.read_csv(spark, out, EXPORT_KPI_SUMMARY)


def recover_unknown_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order feed, then the quarantined lines whose product the catalog lists later; returns those."""
    table = load_facts(spark, tables_dir)
    jobs.recover_unknown_products(spark, table, tables.catalog_uploads(spark, tables_dir))
    return fact_table.read_part(spark, table, fact_table.RECOVERED).drop("category")
