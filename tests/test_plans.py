"""Physical plans: broadcast lookups, top-k operators, pruning, no Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplane.operators import ingest
from shoplane.plans import jobs, reports, sales
from shoplane.sources import fact_table, order_files


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_top_categories_plan(spark, folder):
    plan = executed(sales.top_categories(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_plans_have_no_python(spark, folder):
    for fn in (reports.category_performance, reports.sales_anomalies, reports.daily_conversion_rate,
               sales.quarantine_rejected_orders):
        plan = executed(fn(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_category_limits_groups_before_the_shuffle(spark, folder):
    plan = executed(reports.top_products_per_category(spark, folder))
    assert "WindowGroupLimit" in plan


def test_fact_reads_prune_month_partitions(spark, folder, tmp):
    table = f"{tmp}/facts"
    jobs.ingest_orders_batch(
        spark, f"{folder}/raw_orders.parquet", f"{folder}/catalog_uploads.parquet", table, fmt="lines"
    )
    rows = fact_table.read_facts(spark, table, keep_partition_columns=True).where(
        F.col("order_month") == F.lit(dt.date(2024, 12, 1))
    )
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert rows.count() > 0


def test_small_order_files_are_read_and_shuffled_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,product_id,quantity,created_date\n1,7,2,2024-01-01\n2,7,1,2024-01-02\n")
    lines = ingest.distinct_lines(order_files.read_order_csv(spark, str(tmp_path)))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and plan.count("Exchange hashpartitioning") == 1, plan
    assert sorted((r.line_no, r.id) for r in lines.collect()) == [(1, "1"), (2, "2")]
