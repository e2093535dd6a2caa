"""Late files, differing headers, crashes and second writers lose or double nothing."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shoplane.operators import repairs
from shoplane.plans import jobs, order_counts
from shoplane.schemas import CATALOG_UPLOADS, FX_RATES, PRICE_FIXES, RAW_ORDER_LINES
from shoplane.sources import catalog_files, fact_table, order_files

DAY = dt.datetime(2024, 1, 1)


def upload(spark, folder, name, product_id, days_old=0):
    spark.createDataFrame([(name, DAY, 1, product_id, name, "Home", 1.0)], CATALOG_UPLOADS).coalesce(1).write.mode("append").parquet(folder)
    for f in os.listdir(folder):
        path = f"{folder}/{f}"
        if f.startswith("part-") and f not in seen_files:
            seen_files.add(f)
            os.utime(path, (time.time() - days_old * 86400,) * 2)


seen_files: set[str] = set()


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,product_id,quantity,created_date\n1,5,11,'2024-01-01'\n")
    (tmp_path / "b.csv").write_text("quantity,created_date,id,product_id\n11,'2024-01-01',2,5\n")
    rows = order_files.read_order_csv(spark, str(tmp_path)).select("id", "product_id", "quantity", "src_file").collect()
    assert sorted(map(tuple, rows)) == [("1", "5", "11", "a.csv"), ("2", "5", "11", "b.csv")]


@pytest.fixture
def table(spark, tmp):
    rows = [(dt.date(2024, 1, d), d, 1, "Mug", 1, 10.0, "Kitchen", "L1") for d in (1, 2, 3)]
    facts = spark.createDataFrame(
        rows, "order_created_date date, order_id long, product_id long, product_name string, quantity long, total_price double, category string, load_id string"
    )
    fact_table.write_facts(facts, f"{tmp}/facts")
    fact_table.commit_load(spark.sql("SELECT 'a.csv' AS src_file, 'L1' AS load_id"), f"{tmp}/facts")
    return f"{tmp}/facts"


def stored(spark, table):
    frame = fact_table.read_facts(spark, table, extra=fact_table.stored_extras(spark, table))
    return {r.order_id: (r.total_price, r.category) for r in frame.collect()}


def test_repair_keeps_stored_columns_and_prunes_months(spark, table, tmp):
    jobs.convert_table_by_date(spark, table, [dt.date(2024, 1, 1)], 0.5, "fix-1")
    assert stored(spark, table) == {1: (5.0, "Kitchen"), 2: (10.0, "Kitchen"), 3: (10.0, "Kitchen")}
    months = spark.sql("SELECT DATE'2024-01-01' AS order_month")
    plan = fact_table.held_months(spark, table, months)[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [order_month" in plan or "PartitionFilters: [isnotnull(order_month" in plan


def test_repair_with_one_fix_id_applies_once(spark, table, monkeypatch):
    real = fact_table.write_partitions

    def crash(df, path, cols):
        if path.endswith(fact_table.LOADS):
            raise RuntimeError("stopped before the commit")
        real(df, path, cols)

    monkeypatch.setattr(fact_table, "write_partitions", crash)
    with pytest.raises(RuntimeError):
        jobs.convert_table_by_id(spark, table, [1], 0.5, "fix-1")
    monkeypatch.setattr(fact_table, "write_partitions", real)
    for _ in range(2):
        jobs.convert_table_by_id(spark, table, [1], 0.5, "fix-1")
        jobs.convert_table_by_date(spark, table, [dt.date(2024, 1, 2)], 0.1, "fix-2")
    assert {k: v[0] for k, v in stored(spark, table).items()} == {1: 5.0, 2: 1.0, 3: 10.0}


def test_fix_without_any_rate_keeps_the_price(spark, table):
    fixes = spark.createDataFrame([("f1", DAY, "orders", None, [1], None, None)], PRICE_FIXES)
    fixed = repairs.apply_price_fixes(fact_table.read_facts(spark, table), fixes, spark.createDataFrame([], FX_RATES))
    assert {r.total_price for r in fixed.collect()} == {10.0}


def test_rates_join_by_day(spark):
    rates = [(dt.date(2024, 1, d), "BRL", "USD", r, DAY) for d, r in ((2, 0.2), (5, 0.5))]
    facts = spark.createDataFrame([(dt.date(2024, 1, d) if d else None, d) for d in (0, 1, 2, 4, 5, 9)], "order_created_date date, order_id long")
    joined = repairs.with_effective_rate(facts, spark.createDataFrame(rates, FX_RATES))
    assert {r.order_id: r.fx_rate for r in joined.collect()} == {0: None, 1: None, 2: 0.2, 4: 0.2, 5: 0.5, 9: 0.5}
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()


def test_new_fix_after_a_crash_does_not_repeat_the_old_one(spark, table, monkeypatch):
    fx = spark.createDataFrame([], FX_RATES)
    fix = lambda name, order: (name, DAY, "orders", None, [order], 0.5, None)
    real = fact_table.write_partitions

    def crash(df, path, cols):
        if path.endswith(fact_table.LOADS):
            raise RuntimeError("stopped before the commit")
        real(df, path, cols)

    monkeypatch.setattr(fact_table, "write_partitions", crash)
    with pytest.raises(RuntimeError):
        jobs.apply_price_fixes_job(spark, table, spark.createDataFrame([fix("f1", 1)], PRICE_FIXES), fx)
    monkeypatch.setattr(fact_table, "write_partitions", real)
    jobs.apply_price_fixes_job(spark, table, spark.createDataFrame([fix("f1", 1), fix("f2", 2)], PRICE_FIXES), fx)
    assert {k: v[0] for k, v in stored(spark, table).items()} == {1: 5.0, 2: 5.0, 3: 10.0}
    assert jobs.read_audit(spark, table).count() == 2


@pytest.fixture
def two_months(spark, tmp):
    """Made-up lines in two months, one of them loaded in two parts."""
    for load, days in (("L1", [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]), ("L2", [dt.date(2024, 1, 2), None])):
        rows = [(day, i, 1, "Mug", 1, 10.0, load) for i, day in enumerate(days)]
        facts = spark.createDataFrame(rows, "order_created_date date, order_id long, product_id long, product_name string, quantity long, total_price double, load_id string")
        fact_table.write_facts(facts, f"{tmp}/facts")
        fact_table.commit_load(spark.createDataFrame([(load, load)], "src_file string, load_id string"), f"{tmp}/facts")
    return f"{tmp}/facts"


def prices(spark, table):
    return sorted(((str(r.order_created_date), r.total_price) for r in fact_table.read_facts(spark, table).collect()))


def test_all_repaired_months_switch_at_once(spark, two_months, monkeypatch):
    before = prices(spark, two_months)
    real, seen = fact_table.write_partitions, []

    def watch(df, path, cols):
        seen.append(prices(spark, two_months))
        if path.endswith(fact_table.LOADS):
            raise RuntimeError("stopped before the commit")
        real(df, path, cols)

    repair = lambda: jobs.convert_table_by_date(spark, two_months, [dt.date(2024, 1, 1), dt.date(2024, 2, 1)], 0.5, "both")
    monkeypatch.setattr(fact_table, "write_partitions", watch)
    with pytest.raises(RuntimeError):
        repair()
    assert len(seen) == 4 and all(s == before for s in seen) and prices(spark, two_months) == before
    assert jobs.read_audit(spark, two_months).count() == 0
    monkeypatch.setattr(fact_table, "write_partitions", real)
    repair()
    assert prices(spark, two_months) == [("2024-01-01", 5.0), ("2024-01-02", 10.0), ("2024-02-01", 5.0), ("None", 10.0)]
    assert jobs.read_audit(spark, two_months).count() == 2
    assert all(os.path.isdir(folder) for folder in fact_table.replaced_folders(spark, two_months))


def test_reverted_fixes_leave_the_others_in_force(spark, two_months):
    fx = spark.createDataFrame([], FX_RATES)
    fix = lambda name, hour, days, rate: (name, DAY.replace(hour=hour), "dates", days, None, rate, None)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    fixes = [fix("keep", 1, [january], 0.5), fix("zero", 2, [january, february], 0.0), fix("later", 3, [january], 3.0)]
    jobs.apply_price_fixes_job(spark, two_months, spark.createDataFrame(fixes, PRICE_FIXES), fx)
    assert prices(spark, two_months)[0] == ("2024-01-01", 0.0)
    wrong = ["zero", "never-came"]
    assert jobs.revert_price_fixes_job(spark, two_months, wrong) is not None
    expected = [("2024-01-01", 15.0), ("2024-01-02", 10.0), ("2024-02-01", 10.0), ("None", 10.0)]
    assert prices(spark, two_months) == expected
    assert jobs.read_audit(spark, two_months).where("fix_id LIKE 'reverted%'").count() == 2
    assert jobs.revert_price_fixes_job(spark, two_months, wrong) is None
    again = spark.createDataFrame([*fixes, fix("never-came", 4, [january], 9.0)], PRICE_FIXES)
    assert jobs.apply_price_fixes_job(spark, two_months, again, fx) is None
    assert prices(spark, two_months) == expected


@pytest.mark.parametrize("rows_per_file", [1_000_000, 50])
def test_compaction_keeps_rows_and_then_rests(spark, tmp, rows_per_file):
    """Made-up loads, each with files of its own; product 1 has most rows of January."""
    table = f"{tmp}/facts"
    for load in ("L1", "L2", "L3"):
        rows = spark.range(40).selectExpr(
            "CASE WHEN id < 30 THEN DATE'2024-01-05' WHEN id < 35 THEN DATE'2024-02-05' END AS order_created_date", "id AS order_id",
            "CASE WHEN id < 20 THEN 1L ELSE id % 5 END AS product_id", "'Mug' AS product_name", "1L AS quantity", "10D AS total_price", f"'{load}' AS load_id",
        )
        fact_table.write_facts(rows, table)
        fact_table.commit_load(spark.sql(f"SELECT '{load}' AS src_file, '{load}' AS load_id"), table)
    before = sorted(map(str, fact_table.read_facts(spark, table).collect()))
    assert jobs.compact_fact_table(spark, table, rows_per_file) is not None
    assert sorted(map(str, fact_table.read_facts(spark, table).collect())) == before
    assert all(r.n_files <= -(-r.n_rows // rows_per_file) for r in fact_table.month_files(spark, table).collect())
    assert jobs.compact_fact_table(spark, table, rows_per_file) is None


def test_one_write_of_many_loads_leaves_few_files(spark, tmp):
    """Made-up rows of 20 loads in one month, written by several tasks."""
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.range(2000).selectExpr(
        "DATE'2024-01-05' AS order_created_date", "id AS order_id", "id % 97 AS product_id", "'Mug' AS product_name",
        "1L AS quantity", "10D AS total_price", "concat('L', id % 20) AS load_id",
    )
    spark.conf.set(merge, False)
    try:
        fact_table.write_facts(rows, tmp)
    finally:
        spark.conf.unset(merge)
    fact_table.commit_load(rows.select(F.col("load_id").alias("src_file"), "load_id").distinct(), tmp)
    (month,) = fact_table.month_files(spark, tmp).collect()
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert month.n_rows == 2000 and 20 <= month.n_files <= 20 + slices


def test_retracted_upload_leaves_no_trace(spark, tmp, monkeypatch):
    """Made-up uploads: the second one is wrong, and the only one to list product 2 until the third."""
    at = lambda month: dt.datetime(2024, month, 1)
    uploads = spark.createDataFrame(
        [("u1", at(1), 1, 1, "Mug", "Home", 10.0), ("u2", at(3), 1, 1, "Mgu", "Home", 12.0), ("u2", at(3), 2, 2, "Cup", "Home", 5.0),
         ("u3", at(5), 1, 1, "Mgu", "Home", 12.0), ("u3", at(5), 2, 2, "Cup", "Home", 6.0)], CATALOG_UPLOADS,
    )
    lines = [(f"f{month}", n, at(month), str(10 * month + n), str(n), "1", f"'2024-0{month}-01'", None) for month in (2, 4, 6) for n in (1, 2)]
    raw = spark.createDataFrame(lines, RAW_ORDER_LINES)
    table, products = f"{tmp}/facts", f"{tmp}/products"
    jobs.merge_catalog_uploads(spark, uploads, products)
    jobs.load_order_lines(spark, raw, uploads, table, with_lines=True)
    jobs.recover_unknown_products(spark, table, uploads.where("upload_file != 'u3'"))
    jobs.convert_table_by_id(spark, table, [41], 0.5, "half")
    facts = lambda: {r.order_id: (r.product_name, r.total_price) for r in fact_table.read_facts(spark, table).collect()}
    waiting = lambda: {(r.id, r.reject_reason) for r in fact_table.read_quarantine(spark, table).collect()}
    before = {21: ("Mug", 10.0), 22: ("Cup", 5.0), 41: ("Mgu", 6.0), 42: ("Cup", 5.0), 61: ("Mgu", 12.0), 62: ("Cup", 6.0)}
    assert facts() == before and waiting() == set()

    real = fact_table.write_partitions

    def crash(df, path, cols):
        if path.endswith(fact_table.LOADS):
            raise RuntimeError("stopped before the commit")
        real(df, path, cols)

    retract = lambda: jobs.retract_upload_from_facts(spark, raw, uploads, table, "u2", at(3))
    monkeypatch.setattr(fact_table, "write_partitions", crash)
    with pytest.raises(RuntimeError):
        retract()
    assert facts() == before and waiting() == set()
    monkeypatch.setattr(fact_table, "write_partitions", real)
    assert retract() is not None and retract() is None
    assert facts() == {21: ("Mug", 10.0), 41: ("Mug", 5.0), 61: ("Mgu", 12.0), 62: ("Cup", 6.0)}
    assert waiting() == {("22", "unknown_product"), ("42", "unknown_product")}
    assert jobs.read_corrections(spark, table).count() == 3
    jobs.recover_unknown_products(spark, table, uploads.where("upload_file != 'u2'"))
    assert waiting() == set() and facts()[22] == facts()[42] == ("Cup", 6.0)

    for _ in range(2):
        jobs.retract_upload_from_products(spark, uploads, products, "u2", at(3))
        jobs.merge_catalog_uploads(spark, uploads.where("upload_file = 'u2'"), products)
    versions = catalog_files.product_versions(spark, products).collect()
    assert sorted((r.v_key, r.v_from, r.product_price) for r in versions) == [(1, at(1), 10.0), (1, at(5), 12.0), (2, at(5), 6.0)]


def test_order_counts_read_only_new_partitions(spark, two_months, tmp):
    refresh = lambda: order_counts.refresh_order_counts(spark, two_months, f"{tmp}/counts")
    exact = lambda: {str(r[0]): r[1] for r in order_counts.orders_per_date(spark, two_months, f"{tmp}/counts").collect()}
    estimate = lambda: {str(r[0]): r[1] for r in order_counts.orders_per_date_approx(spark, two_months, f"{tmp}/counts").collect()}
    assert exact() == {} and refresh() == 4 and refresh() == 0
    assert exact() == estimate() == {"2024-01-01": 1, "2024-01-02": 1, "2024-02-01": 1, "None": 1}
    late = spark.sql(
        "SELECT DATE'2024-01-01' AS order_created_date, explode(array(0L, 40000L, -7L, NULL)) AS order_id, 1L AS product_id,"
        " 'Mug' AS product_name, 1L AS quantity, 10D AS total_price, 'L3' AS load_id"
    )
    no_id = late.where("order_id IS NULL").withColumn("order_created_date", F.lit(dt.date(2024, 3, 1)))
    fact_table.write_facts(late.union(no_id), two_months)
    assert refresh() == 0, "the late load isn't committed yet"
    fact_table.commit_load(spark.sql("SELECT 'late' AS src_file, 'L3' AS load_id"), two_months)
    assert refresh() == 2
    expected = {"2024-01-01": 3, "2024-01-02": 1, "2024-02-01": 1, "2024-03-01": 0, "None": 1}
    assert exact() == estimate() == expected
    jobs.convert_table_by_date(spark, two_months, [dt.date(2024, 1, 1)], 0.5, "fix")
    assert refresh() == 1 and exact() == estimate() == expected
