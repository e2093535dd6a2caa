"""Catalog upserts, refusals, point-in-time state and history."""

import datetime as dt

import pytest

from shoplane.operators import catalog
from shoplane.schemas import CATALOG_UPLOADS

T0 = dt.datetime(2024, 1, 1, 9, 0)
T1 = dt.datetime(2024, 2, 1, 9, 0)
T2 = dt.datetime(2024, 3, 1, 9, 0)
T3 = dt.datetime(2024, 4, 1, 9, 0)

# Made-up catalog uploads.
ROWS = [
    ("c0.csv", T0, 1, 1, "Mug", "Kitchen", 4.50),
    ("c0.csv", T0, 2, 2, 'Lamp, "XL"', "Home", 20.00),
    ("c0.csv", T0, 3, 3, None, None, None),
    ("c1.csv", T1, 1, 1, None, "Home", 5.00),
    ("c1.csv", T1, 2, 4, "Rug", "Home", 9.00),
    ("bad-null.csv", T2, 1, None, "X", "X", 1.0),
    ("bad-null.csv", T2, 2, 2, "Lamp", "home ", 1.0),
    ("bad-dup.csv", T2, 1, 4, "Rug", "Home", 1.0),
    ("bad-dup.csv", T2, 2, 4, "Rug", "Home", 2.0),
    ("c1.csv", T3, 1, 1, None, "Home", 5.00),
    ("c1.csv", T3, 2, 4, "Rug", "Home", 9.00),
]


@pytest.fixture
def uploads(spark):
    return spark.createDataFrame(ROWS, CATALOG_UPLOADS)


def as_dict(df):
    return {r["id"]: (r["name"], r["category"], r["price"]) for r in df.collect()}


def test_merge_applies_uploads_in_order_and_refuses_bad_ones(uploads):
    final = as_dict(catalog.merge_products(uploads))
    assert final == {
        1: (None, "Home", 5.00),
        2: ('Lamp, "XL"', "Home", 20.00),
        3: (None, None, None),
        4: ("Rug", "Home", 9.00),
    }


def test_validation_reasons(uploads):
    rows = {(r["upload_file"], r["uploaded_at"]): r for r in catalog.validate_uploads(uploads).collect()}
    assert rows[("bad-null.csv", T2)]["reason"] == "null_id"
    assert rows[("bad-null.csv", T2)]["n_null_ids"] == 1
    assert rows[("bad-dup.csv", T2)]["reason"] == "duplicate_id"
    assert rows[("bad-dup.csv", T2)]["n_repeated_ids"] == 1
    assert rows[("c1.csv", T1)]["accepted"] and rows[("c1.csv", T3)]["accepted"]
    assert len(rows) == 5


def test_catalog_as_of(uploads):
    assert as_dict(catalog.catalog_at(uploads, dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc))) == {
        1: ("Mug", "Kitchen", 4.50),
        2: ('Lamp, "XL"', "Home", 20.00),
        3: (None, None, None),
    }


def test_merging_an_upload_twice_changes_nothing(spark, uploads):
    once = catalog.merge_products(uploads)
    again = catalog.merge_into(once, uploads.where("upload_file = 'c1.csv'"))
    assert as_dict(again) == as_dict(once)


def test_upsert_matches_merge(spark, uploads):
    base = catalog.catalog_at(uploads, dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc))
    step = uploads.where("upload_file = 'c1.csv' AND uploaded_at = '2024-02-01 09:00:00'")
    assert as_dict(catalog.upsert(base, step)) == as_dict(catalog.merge_into(base, step))


def test_price_history_and_changes(uploads):
    hist = {(r["product_id"], r["valid_from"]): (r["valid_to"], r["price"])
            for r in catalog.product_price_history(uploads).collect()}
    assert hist[(1, T0)] == (T1, 4.50)
    assert hist[(1, T1)] == (None, 5.00)
    assert (1, T3) not in hist
    changes = {r["upload_file"] + str(r["uploaded_at"]): r for r in catalog.catalog_upload_changes(uploads).collect()}
    first = changes["c1.csv" + str(T1)]
    assert (first["n_inserted"], first["n_updated"], first["n_price_changes"], first["n_category_changes"]) == (1, 1, 1, 1)
    again = changes["c1.csv" + str(T3)]
    assert (again["n_inserted"], again["n_updated"], again["n_price_changes"], again["n_nulled"]) == (0, 2, 0, 1)


def test_upload_rows_bound_the_size_of_catalog_versions(spark, data_root):
    from pyspark.sql import functions as F

    from shoplane.operators.joins import estimated_bytes

    uploads = spark.read.parquet(str(data_root / "odd" / "catalog_uploads.parquet"))
    bound = estimated_bytes(
        uploads.select("id", "name", "category", "price", "uploaded_at", F.lit(0).cast("long").alias("_to"))
    )
    assert estimated_bytes(catalog.catalog_versions(uploads)) <= bound
    assert estimated_bytes(catalog.merge_products(uploads)) <= bound
