"""A content-addressed archive of WARC records.

``store`` turns web pages into WARC records and writes two tables. ``payloads`` holds
the bytes of each different payload once, compressed, under their SHA-256; ``heads`` holds every
record's exact headers and that digest. ``load`` joins the two and gives every record
with its full payload back. It fails if stored bytes no longer match their digest.
``export`` writes loaded records as plain WARC files.

Of records with equal payloads of at least ``smallest`` bytes, the one with the
smallest id is a ``response`` and the others are ``revisit`` records that refer to it.

A null payload has no bytes, and a null url is empty. Repeated rows of one id and
payload are captures of equal standing: all are the response, or all revisit
another. A page with a null id never leads others; alone it is a response. Other
columns are ignored.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplane.llm.storage import saved
from shoplane.session import scratch_path

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of the bytes in upper-case base32, as WARC digests are written."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


@F.arrow_udf(BinaryType())
def packed(payload: pa.Array) -> pa.Array:
    """The payloads compressed, as they are moved and stored."""
    return pa.array([zlib.compress(x, 1) for x in payload.to_pylist()], pa.binary())


@F.arrow_udf(BinaryType())
def unpacked(payload: pa.Array) -> pa.Array:
    return pa.array([zlib.decompress(x) for x in payload.to_pylist()], pa.binary())


def _head(revisit: Column) -> tuple[Column, Column]:
    """The WARC header block of a record and the HTTP header that opens its content."""
    line = "\r\n"
    http = F.format_string(
        f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: %d{line}{line}", "length"
    )
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">{line}WARC-Date: 1970-01-01T00:00:00Z{line}WARC-Target-URI: "),
        url,
        F.lit(f"{line}WARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.when(
            revisit,
            F.concat(F.lit(f"{line}WARC-Profile: {_IDENTICAL}{line}WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">")),
        ).otherwise(""),
        F.lit(f"{line}Content-Type: application/http;msgtype=response{line}Content-Length: "),
        (F.length(http) + F.when(revisit, 0).otherwise(F.col("length"))).cast("string"),
        F.lit(line * 2),
    )
    return warc, http


def store(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", smallest: int = 0
) -> None:
    """Writes a WARC record for every page into the tables heads and payloads of a new folder.

    A page doesn't say when it was fetched, so all dates are the epoch.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(bytearray()))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("address", F.sha2("payload", 256))
    firsts = saved(rows.groupBy("address").agg(F.min("id").alias("first_id")), "first-captures")
    light = rows.select("id", "url", "address", F.octet_length("payload").alias("length"), base32_sha1(F.col("payload")).alias("sha1"))
    revisit = (F.col("length") >= smallest) & F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    warc, http = _head(revisit)
    light.join(firsts, "address").select("address", warc.alias("head"), http.alias("http_head")).write.parquet(f"{folder}/heads")

    leads = rows.select("id", "address", packed("payload").alias("packed")).join(firsts, "address").where(F.col("id").eqNullSafe(F.col("first_id")))
    leads.groupBy("address").agg(F.any_value("packed").alias("packed")).write.parquet(f"{folder}/payloads")


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: head, http_head, payload (the full one, of revisits too)."""
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("stored payload is damaged: "), F.col("address")))
    )
    records = spark.read.parquet(f"{folder}/heads").join(spark.read.parquet(f"{folder}/payloads"), "address")
    return records.withColumn("payload", unpacked("packed")).select("head", "http_head", sound.alias("payload"))


def export(records: DataFrame, folder: str) -> None:
    """Writes loaded records as WARC files; a revisit carries its headers only."""
    body = F.when(header("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("head", "http_head", body, F.lit("\r\n\r")).alias("value")).write.text(folder, lineSep="\n")


def header(name: str) -> Column:
    """The value of a header in the column head; null if it has none."""
    return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def page_in(name: str) -> Column:
    """The page id that a header names, or null."""
    return F.regexp_extract(header(name), "<urn:page:([^>]*)>", 1).try_cast("long")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every web page, reads the archive back and tells what each record holds."""
    folder = scratch_path(spark, "warc")
    store(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return load(spark, folder).select(
        page_in("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        page_in("WARC-Refers-To").alias("refers_to"),
    )
