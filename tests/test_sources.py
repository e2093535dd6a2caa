"""Order files in CSV and JSON, and CSV exports that read back unchanged."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from shoplane.sources import order_files

LANDED = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def _touch(path, when):
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_csv_order_files_bind_by_header_name(spark, tmp):
    root = f"{tmp}/landing"
    os.makedirs(f"{root}/inbox/2024/05/01")
    a = f"{root}/inbox/2024/05/01/a.csv"
    with open(a, "w") as fh:
        fh.write('id,product_id,quantity,created_date,customer_id\n1,10,2,\'2024-05-01\',7\n2, 11 ,1,2024-5-1,\n3,12,x,"a,b",\n')
    b = f"{root}/inbox/2024/05/01/b.csv"
    with open(b, "w") as fh:
        fh.write("quantity,created_date,product_id,id,extra\n5,'2024-05-02',13,4,zz\n")
    _touch(a, LANDED)
    _touch(b, LANDED + dt.timedelta(hours=1))
    rows = {(r["src_file"], r["line_no"]): r for r in order_files.read_order_csv(spark, f"{root}/inbox/2024/05/01/a.csv").collect()}
    assert sorted(rows) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3)] or len(rows) == 3
    first = order_files.read_order_csv(spark, root, glob="a.csv").collect()
    by_line = {r["line_no"]: r for r in first}
    assert by_line[2]["product_id"] == " 11 " and by_line[2]["customer_id"] is None
    assert by_line[3]["created_date"] == "a,b"
    assert {r["src_file"] for r in first} == {"inbox/2024/05/01/a.csv"}
    other = order_files.read_order_csv(spark, root, glob="b.csv").first()
    assert (other["id"], other["product_id"], other["quantity"]) == ("4", "13", "5")


def test_csv_line_numbers_and_landing_time(spark, tmp):
    root = f"{tmp}/landing"
    os.makedirs(root)
    path = f"{root}/orders.csv"
    with open(path, "w") as fh:
        fh.write("id,product_id,quantity,created_date\n")
        for i in range(1, 2001):
            fh.write(f"{i},{i % 7},1,'2024-05-01'\n")
    _touch(path, LANDED)
    df = order_files.read_order_csv(spark, root)
    rows = df.collect()
    assert len(rows) == 2000
    assert all(int(r["id"]) == r["line_no"] for r in rows)
    assert {r["src_file"] for r in rows} == {"orders.csv"}
    assert {r["landed_at"] for r in rows} == {LANDED.replace(tzinfo=None)}


def test_csv_missing_required_header_is_an_error(spark, tmp):
    root = f"{tmp}/landing"
    os.makedirs(root)
    with open(f"{root}/o.csv", "w") as fh:
        fh.write("id,quantity,created_date\n1,1,'2024-05-01'\n")
    with pytest.raises(ValueError):
        order_files.read_order_csv(spark, root)


def test_json_order_files(spark, tmp):
    root = f"{tmp}/landing"
    os.makedirs(f"{root}/inbox")
    path = f"{root}/inbox/o.csv"
    with open(path, "w") as fh:
        for i in range(1, 4):
            fh.write(json.dumps({"id": str(i), "product_id": "5", "quantity": "1", "unknown": 1}) + "\n")
    _touch(path, LANDED)
    rows = order_files.read_order_json(spark, root).collect()
    assert sorted((r["line_no"], r["id"], r["created_date"]) for r in rows) == [(1, "1", None), (2, "2", None), (3, "3", None)]


def test_catalog_files_merge_into_a_versioned_products_table(spark, tmp):
    from shoplane.operators import catalog
    from shoplane.plans import jobs
    from shoplane.sources import catalog_files

    root = f"{tmp}/catalog"
    os.makedirs(f"{root}/2024-01-01")
    os.makedirs(f"{root}/2024-02-01")
    first = f"{root}/2024-01-01/products_000.csv"
    with open(first, "w") as fh:
        # Made-up catalog rows.
        fh.write('id,name,category,price\n1,"Lamp, ""XL""",Home,20.0\n2,Mug,Kitchen,4.5\n3,,,\n')
    bad = f"{root}/2024-02-01/products_001.csv"
    with open(bad, "w") as fh:
        fh.write("id,name,category,price\n1,Lamp,Home,1.0\n1,Lamp,Home,2.0\n")
    _touch(first, LANDED)
    _touch(bad, LANDED + dt.timedelta(days=1))
    rows = catalog_files.read_catalog_csv(spark, root)
    got = {(r["upload_file"], r["row_no"]): r for r in rows.collect()}
    assert got[("2024-01-01/products_000.csv", 1)]["name"] == 'Lamp, "XL"'
    assert got[("2024-01-01/products_000.csv", 3)]["price"] is None
    table = f"{tmp}/products"
    assert jobs.merge_catalog_files(spark, root, table) == 0
    products = {r["id"]: tuple(r) for r in catalog_files.read_products(spark, table).collect()}
    assert products[1] == (1, 'Lamp, "XL"', "Home", 20.0)
    assert set(products) == {1, 2, 3}
    assert jobs.merge_catalog_files(spark, root, table) == 1
    again = {r["id"]: tuple(r) for r in catalog_files.read_products(spark, table).collect()}
    assert again == products
    assert catalog.lookup_product(catalog_files.read_products(spark, table), 2).count() == 1
    assert catalog.lookup_product(catalog_files.read_products(spark, table), 99).count() == 0


def test_publishing_a_null_id_fails_and_keeps_the_old_version(spark, tmp):
    from shoplane.sources import catalog_files

    table = f"{tmp}/products"
    change = lambda i, name: spark.createDataFrame([(i, name, "c", 1.0, LANDED, "u.csv")], catalog_files.CHANGES)
    catalog_files.publish_changes(change(1, "a"), table, 0)
    with pytest.raises(Exception):
        catalog_files.publish_changes(change(None, "b"), table, 1)
    assert [tuple(r) for r in catalog_files.read_products(spark, table).collect()] == [(1, "a", "c", 1.0)]


def test_lines_of_a_split_file_are_numbered_through(spark, tmp):
    with open(f"{tmp}/long.csv", "w") as fh:
        fh.write("id,product_id,quantity,created_date\n" + "".join(f"{i},1,1,'2024-05-01'\n" for i in range(1, 5001)))
    with open(f"{tmp}/short.csv", "w") as fh:
        fh.write("quantity,id,product_id,created_date\n1,1,1,'2024-05-01'\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = order_files.read_order_csv(spark, tmp)
        assert rows.count() == 5001
        assert rows.where("id != line_no").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quoted_line_breaks_and_short_records(spark, tmp_path):
    """Made-up files: notes with line breaks, one with Windows line ends, and one plain file."""
    from shoplane.plans import jobs

    (tmp_path / "in").mkdir()
    files = {
        "a.csv": 'note,id,product_id,quantity,created_date,customer_id\n"x\n\n""y"", z",1,5,1,"2024-\r\n05",7\n"u\nv",2, 6 ,1\nplain,3,5,"",2024-05-01,8\n',
        "b.csv": 'id,product_id,quantity,created_date,note\r\n4,5,1,2024-05-01,"u\r\nv"\r\n5,5,1,2024-05-02,w\r\n',
        "c.csv": "quantity,id,product_id,created_date\n1,6,5,2024-05-01\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    for loads in (1, 0):
        assert (jobs.load_raw_lines(spark, str(tmp_path / "in"), str(tmp_path / "lines")) is not None) == bool(loads)
    got = jobs.read_raw_lines(spark, str(tmp_path / "lines")).drop("landed_at").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("a.csv", 1, "1", "5", "1", "2024-\r\n05", "7"),
        ("a.csv", 2, "2", " 6 ", "1", None, None),
        ("a.csv", 3, "3", "5", None, "2024-05-01", "8"),
        ("b.csv", 1, "4", "5", "1", "2024-05-01", None),
        ("b.csv", 2, "5", "5", "1", "2024-05-02", None),
        ("c.csv", 1, "6", "5", "1", "2024-05-01", None),
    ]
