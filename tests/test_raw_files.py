"""The nightly run from raw export files.  Good and damaged lines are made up
for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import same
from tillflow import schemas
from tillflow.operators.constraints import ConstraintViolation
from tillflow.plans import nightly, raw_files
from tillflow.sinks.warehouse import Warehouse

D = Decimal
HEADER = "transaction_id,store_id,sku,sale_ts,quantity,unit_price"
CATALOG = [("P1", "A", "Apples", "Fruit", "Acme", D("1.00"))]
EXPENSES = [("E1", "S1", date(2025, 1, 5), "Rent", D("10.00"))]
GOOD = {
    "pos_a.csv": [HEADER, "T1,S1,a,2025-01-01 10:00:00,1,2.00", "T2,S1,a,2025-01-01 10:00:00,1,2.00", ""],
    "pos_d.csv": [HEADER, "T2,S1,x,2025-01-01 09:00:00,3,2.00", "T2,S1,x,2025-01-01 09:00:00,3,2.00"],
}
BAD = {
    "pos_b.csv": [HEADER, "T1,S1,a,2025-01-01 11:00:00,9,2.00", "T1,S1,a,2025-01-01 11:00:00,nine,2.00"],
    "pos_c.csv": [HEADER, "T1,,a,2025-01-01 11:00:00,9,2.00"],
    "pos_e.csv": [HEADER],
}


def _run(spark, files, folder, catalog=CATALOG):
    lines = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, start=1)]
    warehouse = Warehouse(spark, f"{folder}/wh")
    status = raw_files.run_raw_files(
        spark.createDataFrame(lines, "export_file string, line_no bigint, line string"),
        spark.createDataFrame(catalog, schemas.CATALOG),
        spark.createDataFrame(EXPENSES, schemas.EXPENSES),
        warehouse,
        f"{folder}/out",
    )
    return warehouse, status


def test_bad_files_between_good_ones_change_nothing(spark, tmp_path):
    alone, _ = _run(spark, GOOD, tmp_path / "alone")
    warehouse, status = _run(spark, GOOD | BAD, tmp_path / "mixed")
    assert sorted(map(tuple, status.collect())) == [
        ("pos_a.csv", "loaded", 2, 0, 2, D("4.00")),
        ("pos_b.csv", "malformed", 2, 1, 0, D("0.00")),
        ("pos_c.csv", "unusable", 1, 0, 0, D("0.00")),
        ("pos_d.csv", "loaded", 2, 0, 1, D("6.00")),
        ("pos_e.csv", "loaded", 0, 0, 0, D("0.00")),
    ]
    fact = nightly.current_fact(warehouse).collect()
    assert {(r.transaction_id, r.product_id, r.quantity) for r in fact} == {("T1", "P1", 1), ("T2", None, 3)}
    assert same(fact, nightly.current_fact(alone).collect())
    held = spark.read.parquet(f"{warehouse.root}/{raw_files.QUARANTINE}/data").collect()
    assert {(r.export_file, r.line_no) for r in held} == {("pos_b.csv", 1), ("pos_b.csv", 2), ("pos_b.csv", 3), ("pos_c.csv", 1), ("pos_c.csv", 2)}
    assert {r.reason for r in held if r.export_file == "pos_b.csv"} == {"1 malformed line(s), the first is line 3"}
    totals = warehouse.read(nightly.CONTROL_TOTALS).first()
    assert totals.balanced and totals.fact_revenue == D("8.00") and totals.unmatched_revenue == D("6.00")
    assert nightly.exception_log(warehouse).where("issue_type = 'duplicate_transaction_id_in_export'").count() == 1


def test_a_bad_product_master_fails_before_any_write(spark, tmp_path):
    with pytest.raises(ConstraintViolation):
        _run(spark, GOOD, tmp_path, [*CATALOG, ("P2", " A ", "Again", "Fruit", "Acme", D("1.00"))])
    assert not (tmp_path / "wh").exists()
