"""Plan shape and invariants of the fact build and its reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import same
from tillflow import jobs
from tillflow.operators import reports, sales
from tillflow.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact(spark, folder):
    catalog = tables.load_product_catalog(tables.read_table(spark, folder, tables.PRODUCT_CATALOG))
    return sales.build_fact(tables.pos_rows(tables.read_table(spark, folder, tables.POS_SALES_RAW)), catalog)


def test_fact_build_runs_without_python_and_broadcasts_the_catalog(spark, sf_small):
    plan = _plan(_fact(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_fact_scan_reads_only_needed_columns(spark, sf_small):
    schemas_read = _read_schemas(_plan(reports.daily_sales_summary(_fact(spark, sf_small))))
    pos_scans = [r for r in schemas_read if "transaction_id" in r]
    assert pos_scans and all("exported_at" not in r and "export_file" not in r for r in pos_scans)


def test_fact_has_one_row_per_distinct_id(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/pos_sales_raw.parquet")
    ids = raw.where("transaction_id IS NOT NULL").select("transaction_id").distinct().count()
    fact = jobs.build_fact(spark, sf_small)
    assert fact.count() == ids == fact.select("transaction_id").distinct().count()


def test_input_order_and_partitioning_change_nothing(spark, sf_small):
    raw = tables.pos_rows(spark.read.parquet(f"{sf_small}/pos_sales_raw.parquet"))
    dim = tables.load_product_catalog(spark.read.parquet(f"{sf_small}/product_catalog.parquet"))
    shuffled = raw.repartition(13).orderBy(F.rand(3))
    assert same(sales.build_fact(raw, dim).collect(), sales.build_fact(shuffled, dim).collect())


def test_repeating_an_upsert_changes_nothing(spark, sf_small):
    raw = tables.pos_rows(spark.read.parquet(f"{sf_small}/pos_sales_raw.parquet"))
    dim = tables.load_product_catalog(spark.read.parquet(f"{sf_small}/product_catalog.parquet"))
    batch = sales.build_fact(raw.where(F.col("export_file") < "pos_2024-07-01.csv"), dim)
    once = sales.upsert_fact(spark.createDataFrame([], batch.schema), batch)
    twice = sales.upsert_fact(once, batch)
    assert same(once.collect(), twice.collect())


def test_control_totals_balance(spark, sf_small):
    row = jobs.control_totals(spark, sf_small).first()
    assert row.balanced and row.fact_revenue - row.unmatched_revenue == row.daily_revenue == row.monthly_revenue
