"""The batch load and the persisted repairs: reruns, crashes and partitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplane.operators import repairs
from shoplane.plans import jobs, loads
from shoplane.schemas import CATALOG_UPLOADS, FX_RATES, PRICE_FIXES, RAW_ORDER_LINES
from shoplane.sources import fact_table

LANDED = dt.datetime(2024, 3, 5, 8, 0)


def raw_rows(src, n, day, first_id):
    # Made-up order lines: order first_id + i buys product (i % 2) + 1.
    return [(src, i + 1, LANDED, str(first_id + i), str(i % 2 + 1), "2", f"'{day}'", None) for i in range(n)]


@pytest.fixture
def inputs(spark, tmp):
    raw = (
        raw_rows("a.csv", 6, "2024-01-10", 1000)
        + raw_rows("b.csv", 4, "2024-02-20", 2000)
        + raw_rows("c.csv", 3, "2024-03-01", 3000)
    )
    raw_path = f"{tmp}/raw"
    spark.createDataFrame(raw, RAW_ORDER_LINES).write.parquet(raw_path)
    cat = [("p.csv", dt.datetime(2024, 1, 1), 1, 1, "Mug", "Kitchen", 10.0),
           ("p.csv", dt.datetime(2024, 1, 1), 2, 2, "Lamp", "Home", 20.0)]
    cat_path = f"{tmp}/catalog"
    spark.createDataFrame(cat, CATALOG_UPLOADS).write.parquet(cat_path)
    return raw_path, cat_path, f"{tmp}/table"


def test_rerun_adds_nothing(spark, inputs):
    raw_path, cat_path, table = inputs
    assert jobs.ingest_orders_batch(spark, raw_path, cat_path, table, fmt="lines") is not None
    first = fact_table.read_facts(spark, table).count()
    assert first == 13
    assert jobs.ingest_orders_batch(spark, raw_path, cat_path, table, fmt="lines") is None
    assert fact_table.read_facts(spark, table).count() == first


def test_uncommitted_load_is_invisible_and_reloaded(spark, inputs):
    raw_path, cat_path, table = inputs
    raw = spark.read.parquet(raw_path)
    uploads = spark.read.parquet(cat_path)
    # A load that wrote its facts and stopped before its ledger rows.
    from shoplane.operators import ingest

    orphan = ingest.order_facts(raw.where("src_file = 'a.csv'"), uploads).withColumn("load_id", F.lit("Lorphan"))
    fact_table.write_facts(orphan, table)
    assert fact_table.read_facts(spark, table).count() == 0
    jobs.load_order_lines(spark, raw, uploads, table)
    assert fact_table.read_facts(spark, table).count() == 13


def test_month_partitions_and_quarantine(spark, inputs):
    raw_path, cat_path, table = inputs
    jobs.ingest_orders_batch(spark, raw_path, cat_path, table, fmt="lines")
    months = sorted(p for p in os.listdir(f"{table}/facts") if p.startswith("order_month="))
    assert months == ["order_month=2024-01-01", "order_month=2024-02-01", "order_month=2024-03-01"]
    summary = fact_table.read_part(spark, table, fact_table.SUMMARY)
    assert summary.agg(F.sum("n_accepted")).first()[0] == 13


def _files_of(table, month):
    root = f"{table}/facts/order_month={month}"
    return {
        os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
        for d, _, fs in os.walk(root)
        for f in fs
        if f.endswith(".parquet")
    }


def test_repair_by_date_rewrites_only_its_month(spark, inputs, tmp):
    raw_path, cat_path, table = inputs
    jobs.ingest_orders_batch(spark, raw_path, cat_path, table, fmt="lines")
    before_jan = _files_of(table, "2024-01-01")
    before_feb = _files_of(table, "2024-02-01")
    jobs.convert_table_by_date(spark, table, [dt.date(2024, 2, 20)], 0.5, "february")
    assert _files_of(table, "2024-01-01") == before_jan
    assert _files_of(table, "2024-02-01") != before_feb
    prices = {r["order_created_date"]: r["total_price"] for r in fact_table.read_facts(spark, table).collect()}
    assert prices[dt.date(2024, 2, 20)] in (5.0, 10.0)
    assert prices[dt.date(2024, 1, 10)] in (10.0, 20.0)
    assert fact_table.read_facts(spark, table).count() == 13


def test_rate_table_repair_fails_without_writing(spark, inputs, tmp):
    raw_path, cat_path, table = inputs
    jobs.ingest_orders_batch(spark, raw_path, cat_path, table, fmt="lines")
    before = sorted(map(tuple, fact_table.read_facts(spark, table).collect()))
    # Made-up rates that start after the repaired dates.
    fx = spark.createDataFrame(
        [(dt.date(2024, 2, 1), "BRL", "USD", 0.2, dt.datetime(2024, 2, 1, 18))], FX_RATES
    )
    with pytest.raises(Exception):
        jobs.convert_table_by_rate_table(spark, table, fx, dt.date(2024, 1, 1), dt.date(2024, 1, 31), "january")
    assert sorted(map(tuple, fact_table.read_facts(spark, table).collect())) == before


def test_price_fixes_apply_once_across_retries(spark, inputs):
    raw_path, cat_path, table = inputs
    jobs.ingest_orders_batch(spark, raw_path, cat_path, table, fmt="lines")
    fixes = spark.createDataFrame(
        [
            ("f1", dt.datetime(2024, 4, 1), "dates", [dt.date(2024, 1, 10)], None, 0.5, "n"),
            ("f1", dt.datetime(2024, 4, 1), "dates", [dt.date(2024, 1, 10)], None, 0.5, "n"),
            ("f2", dt.datetime(2024, 4, 2), "orders", None, [1000, 77], 0.1, "n"),
        ],
        PRICE_FIXES,
    )
    fx = spark.createDataFrame([], FX_RATES)
    assert jobs.apply_price_fixes_job(spark, table, fixes, fx) is not None
    assert jobs.apply_price_fixes_job(spark, table, fixes, fx) is None
    rows = {r["order_id"]: r["total_price"] for r in fact_table.read_facts(spark, table).collect()}
    assert rows[1000] == pytest.approx(10.0 * 0.5 * 0.1)
    assert rows[1001] == pytest.approx(20.0 * 0.5)
    assert rows[2000] == 10.0
    audit = jobs.read_audit(spark, table)
    assert audit.count() == 7
    last = audit.where("order_id = 1000 AND fix_id = 'f2'").first()
    assert last["old_price"] == pytest.approx(5.0) and last["new_price"] == pytest.approx(0.5)


def test_transform_form_of_a_repair_is_not_idempotent(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 1, "x", 1, 20.0)],
                               "order_created_date date, order_id long, product_id long, product_name string, quantity long, total_price double")
    twice = repairs.convert_price_by_id(repairs.convert_price_by_id(df, [1], 0.5), [1], 0.5)
    assert twice.first()["total_price"] == 5.0


def test_lines_of_late_listed_products_are_recovered_once(spark, inputs):
    raw_path, cat_path, table = inputs
    early = spark.read.parquet(cat_path).where("id = 1")
    jobs.load_order_lines(spark, spark.read.parquet(raw_path), early, table)
    assert fact_table.read_quarantine(spark, table).count() == 6
    assert jobs.recover_unknown_products(spark, table, early) is None
    late = [("q.csv", dt.datetime(2024, 4, 1), 1, 2, "Lamp", "Home", 25.0)]
    uploads = early.unionByName(spark.createDataFrame(late, CATALOG_UPLOADS))
    assert jobs.recover_unknown_products(spark, table, uploads) is not None
    assert jobs.recover_unknown_products(spark, table, uploads) is None
    lamps = fact_table.read_facts(spark, table).where("product_id = 2").collect()
    assert [r["total_price"] for r in lamps] == [25.0] * 6
    assert fact_table.read_facts(spark, table).count() == 13
    assert fact_table.read_quarantine(spark, table).count() == 0


def test_price_proposals_cover_whole_dates_and_single_orders(spark):
    # Made-up lines: the first day is all in BRL, the second has one order in BRL.
    day = [dt.date(2024, 5, d) for d in (1, 2)]
    lines = [(day[0], 1, 50.0, 10.0), (day[0], 2, 50.0, 10.0), (day[0], 3, None, None),
             (day[1], 4, 50.0, 10.0), (day[1], 5, 10.0, 10.0), (None, None, 50.0, 10.0)]
    rows = spark.createDataFrame(lines, "order_created_date date, order_id long, total_price double, catalog_price double")
    assert sorted(map(tuple, repairs.propose_price_fixes(rows).collect()), key=str) == sorted(
        [("dates", day[0], None, 3, 2), ("orders", None, 4, 1, 1), ("orders", None, None, 1, 1)], key=str
    )


def test_totals_upkeep_loads_each_order_line_once(spark, tmp, monkeypatch):
    """Made-up feed: a file a day for four days, and repairs requested after the first and the third."""
    day = lambda n, hour=0: dt.datetime(2024, 6, n, hour)
    raw = [(f"f{n}.csv", 1, day(n), str(n), "1", "1", "2024-06-01", None) for n in (1, 2, 3, 4)]
    fixes = [(f"fix{n}", day(n, 12), "dates", [dt.date(2024, 6, 1)], None, 0.5, None) for n in (1, 3)]
    for name, rows, schema in (("raw_orders", raw, RAW_ORDER_LINES), ("price_fixes", fixes, PRICE_FIXES), ("catalog_uploads", [], CATALOG_UPLOADS), ("fx_rates", [], FX_RATES)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp}/{name}.parquet")
    loaded = []
    monkeypatch.setattr(loads.jobs, "load_order_lines", lambda spark, lines, *_, **__: loaded.append(sorted(r.src_file for r in lines.collect())))
    monkeypatch.setattr(loads.jobs, "apply_price_fixes_job", lambda *_: None)
    monkeypatch.setattr(loads.product_totals, "refresh_product_totals", lambda *_: 0)
    loads.maintain_product_totals(spark, tmp)
    assert loaded == [["f1.csv"], ["f2.csv", "f3.csv"], ["f4.csv"]]
