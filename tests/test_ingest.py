"""Validation, reject reasons and enrichment of raw order lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplane.operators import ingest, kpis
from shoplane.schemas import CATALOG_UPLOADS, RAW_ORDER_LINES

LANDED = dt.datetime(2020, 3, 2, 10, 0)

# Made-up order lines: (id, product_id, quantity, created_date) and the expected reason.
LINES = [
    ("1", "1", "2", "'2020-03-01'", None),
    ("1", "1", "2", "'2020-03-01'", None),
    ("2", "2", "1", "2020-03-01", None),
    ("3", " 1 ", "+2", "'2020-03-01'", None),
    ("4", "1", "0", "'2020-03-01'", None),
    ("5", "1", "-3", "'2020-03-01'", None),
    ("6", "abc", "1", "'2020-03-01'", "invalid_product_id"),
    ("7", "1", "2.0", "'2020-03-01'", "invalid_quantity"),
    ("8", "1", "", "'2020-03-01'", "invalid_quantity"),
    ("9", "1", "1_000", "'2020-03-01'", None),
    ("10", "99", "1", "'2020-03-01'", "unknown_product"),
    ("11", "3", "1", "'2020-03-01'", None),
    ("x", "1", "1", "'2020-03-01'", "invalid_order_id"),
    ("12", "1", "1", "'2020-02-30'", "invalid_date"),
    ("13", "1", "1", "'2020-03'", "invalid_date"),
    ("", "1", "1", "", None),
    ("14", "1", "1", None, None),
    ("15", "5", "1", "2020-03-01", "unknown_product"),
]


@pytest.fixture
def uploads(spark):
    rows = [
        ("c.csv", dt.datetime(2020, 1, 1), 1, 1, "Mug", "Kitchen", 4.50),
        ("c.csv", dt.datetime(2020, 1, 1), 2, 2, 'Lamp, "XL"', "Home", 20.00),
        ("c.csv", dt.datetime(2020, 1, 1), 3, 3, None, None, None),
        # Product 5 is uploaded only after the file landed.
        ("d.csv", dt.datetime(2020, 4, 1), 1, 5, "Late", "Home", 1.00),
    ]
    return spark.createDataFrame(rows, CATALOG_UPLOADS)


@pytest.fixture
def raw(spark):
    rows = [("f.csv", i + 1, LANDED, *line[:4], None) for i, line in enumerate(LINES)]
    # The whole file is delivered a second time.
    return spark.createDataFrame(rows + rows, RAW_ORDER_LINES)


def test_reject_reasons_first_match_wins(raw, uploads):
    got = {r["line_no"]: r["reject_reason"] for r in ingest.classify_lines(raw, uploads).collect()}
    assert got == {i + 1: line[4] for i, line in enumerate(LINES)}


def test_accepted_and_rejected_account_for_every_line(raw, uploads):
    classified = ingest.classify_lines(raw, uploads)
    facts = ingest.order_facts(raw, uploads)
    rejected = ingest.quarantine(classified)
    assert facts.count() + rejected.count() == raw.select("src_file", "line_no").distinct().count()


def test_fact_values(raw, uploads):
    rows = {(r["order_id"], r["quantity"]): r for r in ingest.order_facts(raw, uploads).collect()}
    assert rows[(1, 2)]["total_price"] == 4.50
    assert rows[(3, 2)]["product_id"] == 1
    assert rows[(9, 1000)]["order_created_date"] == dt.date(2020, 3, 1)
    assert rows[(11, 1)]["product_name"] is None and rows[(11, 1)]["total_price"] is None
    assert rows[(2, 1)]["product_name"] == 'Lamp, "XL"'
    assert rows[(None, 1)]["order_created_date"] is None
    assert rows[(14, 1)]["order_created_date"] is None


def test_identical_lines_at_other_positions_both_stay(raw, uploads):
    facts = ingest.order_facts(raw, uploads)
    assert facts.where("order_id = 1").count() == 2
    assert kpis.orders_per_date(facts).where(F.col("order_created_date") == dt.date(2020, 3, 1)).first()[1] == 7


def test_enrichment_never_multiplies_rows(spark, raw):
    # A catalog whose uploads list product 1 several times.
    rows = [
        ("a.csv", dt.datetime(2020, 1, 1), 1, 1, "A", "K", 1.0),
        ("b.csv", dt.datetime(2020, 1, 1), 1, 1, "B", "K", 2.0),
        ("c.csv", dt.datetime(2020, 2, 1), 1, 1, "C", "K", 3.0),
        ("d.csv", dt.datetime(2020, 5, 1), 1, 1, "D", "K", 4.0),
    ]
    uploads = spark.createDataFrame(rows, CATALOG_UPLOADS)
    valid = ingest.filter_valid_orders(raw).where("product_id = 1")
    enriched = ingest.enrich_orders(raw, uploads)
    assert enriched.count() == valid.count()
    assert {r["product_name"] for r in enriched.collect()} == {"C"}


def test_salted_join_equals_broadcast_join(raw, uploads):
    a = ingest.order_facts(raw, uploads, broadcast=True).collect()
    b = ingest.order_facts(raw, uploads, broadcast=False, salt_buckets=4).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_run_summary(raw, uploads):
    row = ingest.run_summary(ingest.classify_lines(raw, uploads)).first()
    assert row["n_delivered"] == 2 * len(LINES)
    assert row["n_lines"] == len(LINES)
    assert row["n_accepted"] + row["n_rejected"] == row["n_lines"]
    assert row["n_chunks"] == 1
