"""What the jobs over sales move and sort.  All sales are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from tillflow import schemas
from tillflow.operators import all_tills, baskets, quality, sales, versions
from tillflow.sinks.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark):
    at = datetime(2024, 1, 5, 10)
    rows = [(t, "S1", "A", at, q, Decimal("1.00"), f, at) for t, q, f in [("T1", 1, "a"), ("T1", 2, "b"), ("T2", 1, "a"), (None, 1, "a")]]
    return spark.createDataFrame(rows, schemas.POS_RAW)


def _fact(spark, *sold):
    rows = [(t, "S1", "P1", "A", day, datetime(day.year, day.month, day.day), q, Decimal("1.00"), Decimal(q)) for t, day, q in sold]
    return spark.createDataFrame(rows, schemas.FACT)


def test_deduplication_sorts_nothing_before_the_shuffle(spark):
    for found in (sales.fact_required_null_rows(_raw(spark)), sales.keep_latest(sales.clean_sales(_raw(spark)))):
        shuffles = _plan(found).split("Exchange hashpartitioning")
        assert len(shuffles) == 2
        assert "Sort" not in shuffles[1]


def test_ids_that_occur_once_are_dropped_before_rows_are_compared(spark):
    groups = quality.duplicate_transaction_groups(_raw(spark))
    plan = _plan(groups)
    assert 0 < plan.index("Expand") < plan.index("Window")
    assert [(r.transaction_id, r.n_rows, r.n_distinct_rows, r.n_files) for r in groups.collect()] == [("T1", 2, 2, 2)]


def test_baskets_are_paired_off_in_many_partitions(spark):
    pairs = baskets.pair_counts(spark.createDataFrame([("T1", "P1"), ("T1", "P2")], "transaction_id string, product_id string"))
    assert _plan(pairs).count("REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in pairs.collect()] == [("P1", "P2", 1)]


def test_intermediate_tables_go_when_done(spark, scratch_dir):
    with Warehouse(spark, scratch_dir).intermediate(_raw(spark)) as stored:
        assert stored.count() == 4
        files = stored.inputFiles()
    assert files and not spark.sparkContext._jvm.java.io.File(files[0].removeprefix("file:")).exists()


def test_joint_fact_shuffles_no_sales(spark):
    fact = _fact(spark, ("T1", date(2024, 1, 5), 1), ("T2", date(2024, 1, 5), 1))
    lines = _fact(spark, ("T2", date(2024, 1, 5), 3)).selectExpr("*", "cast(7 as bigint) as line_no")
    joint = all_tills.joint_fact(fact, lines)
    assert "SortMergeJoin" not in _plan(joint).split("InMemoryRelation")[0]
    assert {(r.transaction_id, r.line_no) for r in joint.collect()} == {("T1", 1), ("T2", 7)}


def test_returns_are_looked_up_without_the_ids_of_sales(spark):
    joint = _fact(spark, ("T1", date(2024, 1, 1), 1), ("T2", date(2024, 3, 1), -1)).selectExpr("*", "1L as line_no")
    found = all_tills.returns_without_sale(joint)
    assert "THEN transaction_id" in _plan(found)
    assert [(r.transaction_id, r.units, r.last_sale_ts) for r in found.collect()] == [("T2", 1, datetime(2024, 1, 1))]


def test_withdrawal_brings_versions_together_once(spark):
    found = versions.with_and_without(_raw(spark), "b")
    assert _plan(found).count("Exchange hashpartitioning") == 1
    assert {(r.transaction_id, r.old.quantity, r.new.quantity) for r in found.collect()} == {("T1", 2, 1), ("T2", 1, 1)}
