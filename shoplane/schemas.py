"""Column layouts of the tables the library reads and writes."""

from pyspark.sql import types as T

# Raw order lines: one row per data line of a landed order file, as read.
RAW_ORDER_FIELDS = ["id", "product_id", "quantity", "created_date", "customer_id"]

RAW_ORDER_LINES = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in RAW_ORDER_FIELDS]
)

# Order files carry these fields as text; binding is by header name.
ORDER_FILE_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in RAW_ORDER_FIELDS])

# One row per line of a catalog upload.
CATALOG_UPLOADS = T.StructType(
    [
        T.StructField("upload_file", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# A catalog CSV file: header line, then id,name,category,price.
CATALOG_FILE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

PRODUCTS = CATALOG_FILE

# The order fact table. total_price is the catalog UNIT price at landing.
FACT_COLUMNS = [
    "order_created_date",
    "order_id",
    "product_id",
    "product_name",
    "quantity",
    "total_price",
]

ORDER_FACTS = T.StructType(
    [
        T.StructField("order_created_date", T.DateType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)

# Staged chunk files written by landing and read by the loader; note that
# quantity comes third here and fifth in the fact table, so loads bind by name.
STAGED_COLUMNS = [
    "order_created_date",
    "order_id",
    "quantity",
    "product_id",
    "product_name",
    "total_price",
]

STAGED_CHUNK = T.StructType([ORDER_FACTS[c] for c in STAGED_COLUMNS])

QUARANTINE_COLUMNS = [
    "src_file",
    "line_no",
    "landed_at",
    "id",
    "product_id",
    "quantity",
    "created_date",
    "reject_reason",
]

# Reject reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = [
    "invalid_product_id",
    "invalid_quantity",
    "unknown_product",
    "invalid_order_id",
    "invalid_date",
]

FX_RATES = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("base_ccy", T.StringType()),
        T.StructField("quote_ccy", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PRICE_FIXES = T.StructType(
    [
        T.StructField("fix_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("scope", T.StringType()),
        T.StructField("order_dates", T.ArrayType(T.DateType())),
        T.StructField("order_ids", T.ArrayType(T.LongType())),
        T.StructField("rate", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("device", T.StringType()),
    ]
)

SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("dest_region", T.StringType()),
        T.StructField("dest_zip", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("items", T.IntegerType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
