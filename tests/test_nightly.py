"""Nightly runs, incremental loading, exports and the clustered layout.

The small inputs below are made up for the test: four export files with a
correction to an older sale time, an unknown SKU corrected to a known one, a
late line, repeated ids, a null id and bad quantities and prices.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tillflow import schemas
from tillflow.operators import sales
from tillflow.operators.constraints import ConstraintViolation
from tillflow.plans import nightly
from tillflow.runs import Run
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import tables
from tests.rows import same


def _at(day: int) -> datetime:
    return datetime(2025, 1, day, 23, 0, tzinfo=timezone.utc)


def _ts(day: int, hour: int = 10) -> datetime:
    return datetime(2025, 1, day, hour, 0)


D = Decimal
POS = [
    # file 1
    ("T1", "S1", "sku-a ", _ts(1), 2, D("1.50"), "pos_2025-01-01.csv", _at(1)),
    ("T2", "S1", "SKU-X", _ts(1), 1, D("3.00"), "pos_2025-01-01.csv", _at(1)),
    ("T3", "S2", "SKU-B", _ts(1), 0, D("-1.00"), "pos_2025-01-01.csv", _at(1)),
    ("T3", "S2", "SKU-B", _ts(1, 11), 1, D("2.00"), "pos_2025-01-01.csv", _at(1)),
    (None, "S2", "SKU-B", _ts(1), None, None, "pos_2025-01-01.csv", _at(1)),
    # file 2: T2's unknown SKU corrected, T1 resent with an older time
    ("T2", "S1", "SKU-A", _ts(1, 9), 1, D("3.00"), "pos_2025-01-02.csv", _at(2)),
    ("T1", "S1", "SKU-B", _ts(1, 8), 5, D("2.00"), "pos_2025-01-02.csv", _at(2)),
    ("T4", "S1", "SKU-Y", _ts(2), 1, D("1.00"), "pos_2025-01-02.csv", _at(2)),
    # file 3: a late line for day 1 with an unknown SKU, T4 repeated
    ("T5", "S2", "SKU-Z", _ts(1, 15), 3, D("1.00"), "pos_2025-01-03.csv", _at(3)),
    ("T4", "S1", "SKU-Y", _ts(2), 1, D("1.00"), "pos_2025-01-03.csv", _at(3)),
    ("T4", "S1", "SKU-Y", _ts(2), 1, D("1.00"), "pos_2025-01-03.csv", _at(3)),
    # file 4: T5 corrected to a known SKU on day 3
    ("T5", "S2", "SKU-A", _ts(3), 3, D("1.00"), "pos_2025-01-04.csv", _at(4)),
    ("T6", "S1", "SKU-A", _ts(3), -1, D("1.50"), "pos_2025-01-04.csv", _at(4)),
]
CATALOG = [
    ("P1", "SKU-A", "Apples", "Fruit", "Acme", D("1.00")),
    ("P2", "sku-b", "Bread", "Bakery", "Bakers", D("0.50")),
]
EXPENSES = [("E1", "S1", datetime(2025, 1, 5).date(), "Rent", D("10.00"))]


@pytest.fixture
def inputs(spark):
    return nightly.Inputs(
        spark.createDataFrame(CATALOG, schemas.CATALOG),
        spark.createDataFrame(EXPENSES, schemas.EXPENSES),
        spark.createDataFrame(POS, schemas.POS_RAW),
    )


def test_restart_after_a_stop_inside_a_step_equals_uninterrupted_load(spark, inputs, scratch_dir):
    expected = sales.merge_in_load_order(inputs.pos, tables.load_product_catalog(inputs.catalog)).collect()
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")
    dim = tables.load_product_catalog(inputs.catalog)

    class Stop(Exception):
        pass

    def stop_after_fact(stage, files):
        if stage == "fact" and "pos_2025-01-03.csv" in files:
            raise Stop

    with pytest.raises(Stop):
        nightly.apply_pending(inputs, dim, warehouse, files_per_step=1, stop_hook=stop_after_fact)
    recorded = {r.export_file for r in nightly.applied_files(warehouse).collect()}
    assert recorded == {"pos_2025-01-01.csv", "pos_2025-01-02.csv"}
    nightly.apply_pending(inputs, dim, warehouse, files_per_step=1)
    nightly.apply_pending(inputs, dim, warehouse, files_per_step=1)
    fact = nightly.current_fact(warehouse).collect()
    assert same(fact, expected)
    assert nightly.applied_files(warehouse).count() == 4
    # findings of the unrecorded step are not in the log
    runs = {r.run_id for r in nightly.exception_log(warehouse).select("run_id").distinct().collect()}
    assert runs <= {r.run_id for r in nightly.applied_files(warehouse).collect()}


def test_a_bad_kept_row_fails_though_a_later_file_replaces_it(spark, inputs):
    dim = tables.load_product_catalog(inputs.catalog)
    for sku, price in ((None, D("1.00")), ("SKU-A", D("99999999.00"))):
        row = ("T1", "S1", sku, _ts(1, 23), 2_000_000, price, "pos_2025-01-01.csv", _at(1))
        pos = inputs.pos.union(spark.createDataFrame([row], schemas.POS_RAW))
        with pytest.raises(Exception, match="null required value|revenue"):
            sales.merge_in_load_order(pos, dim).collect()


def test_failing_file_stops_the_load_after_earlier_files(spark, inputs, scratch_dir):
    bad = ("T9", None, "SKU-A", _ts(3), 1, D("1.00"), "pos_2025-01-03.csv", _at(3))
    broken = nightly.Inputs(inputs.catalog, inputs.expenses, inputs.pos.union(spark.createDataFrame([bad], schemas.POS_RAW)))
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")
    with pytest.raises(nightly.BatchFailed):
        nightly.run_incremental(broken, warehouse, f"{scratch_dir}/out")
    assert {r.export_file for r in nightly.applied_files(warehouse).collect()} == {"pos_2025-01-01.csv", "pos_2025-01-02.csv"}


def test_snapshot_run_summarizes_the_newest_file(spark, inputs, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")
    row = nightly.run_snapshot(inputs, warehouse, f"{scratch_dir}/out").first()
    # newest file: one bad quantity (T6); T5 is matched, no repeats
    assert (row.invalid_quantity_rows, row.invalid_unit_price_rows, row.duplicate_transaction_rows, row.missing_product_reference_rows) == (1, 0, 0, 0)
    assert nightly.current_fact(warehouse, nightly.SNAPSHOT_FACT).count() == 2


def test_a_master_that_drops_a_sold_product_fails_before_any_write(spark, inputs, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")
    nightly.run_incremental(inputs, warehouse, f"{scratch_dir}/out")
    assert warehouse.read(nightly.CONTROL_TOTALS).first().balanced
    shorter = nightly.Inputs(inputs.catalog.where("product_id <> 'P1'"), inputs.expenses, inputs.pos)
    with pytest.raises(ConstraintViolation, match="kept sales"):
        nightly.run_incremental(shorter, warehouse, f"{scratch_dir}/out")
    assert warehouse.read(nightly.DIM_PRODUCT).count() == 2


def test_reports_that_do_not_add_up_stop_the_run(spark, inputs, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/wh")
    dim = tables.load_product_catalog(inputs.catalog)
    fact = warehouse.replace(sales.merge_in_load_order(inputs.pos, dim), nightly.FACT)
    written = nightly.refresh_reports(warehouse, fact, dim, inputs.expenses, Run())
    written[nightly.MONTHLY] = written[nightly.MONTHLY].limit(1)
    with pytest.raises(nightly.TotalsDiffer):
        nightly.check_control_totals(warehouse, fact, written)


def test_run_nightly_dispatches_on_mode(spark, inputs, scratch_dir):
    snap = nightly.run_nightly(inputs, Warehouse(spark, f"{scratch_dir}/a"), f"{scratch_dir}/out", mode="snapshot")
    assert snap.count() == 1
    inc = nightly.run_nightly(inputs, Warehouse(spark, f"{scratch_dir}/b"), f"{scratch_dir}/out", mode="incremental")
    assert inc.count() == 4
    with pytest.raises(ValueError):
        nightly.run_nightly(inputs, Warehouse(spark, f"{scratch_dir}/c"), f"{scratch_dir}/out", mode="weekly")
