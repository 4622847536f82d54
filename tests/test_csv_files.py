"""CSV inputs: typed loads that check every column, export files read as
numbered lines, and the newest file by modification time.  The files are
made up for the test."""

from __future__ import annotations

import os
import time
from datetime import date

import pytest


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_nightly_snapshot_from_csv_files(spark, scratch_dir):
    from tillflow.plans import nightly
    from tillflow.sinks.warehouse import Warehouse

    catalog = _write(scratch_dir, "catalog.csv", "product_id,sku,product_name,category,supplier,unit_cost\nP1,SKU-1,Apples,Fruit,Acme,1.00\n")
    expenses = _write(scratch_dir, "expenses.csv", "expense_id,store_id,expense_date,expense_type,amount\nE1,S1,2025-01-01,Rent,5.00\n")
    exports = os.path.join(scratch_dir, "exports")
    os.makedirs(exports)
    header = "transaction_id,store_id,sku,sale_ts,quantity,unit_price\n"
    old = _write(exports, "pos_2025-01-01.csv", header + "T1,S1,SKU-1,2025-01-01 10:00:00,1,2.00\n")
    new = _write(exports, "pos_2025-01-02.csv", header + "T2,S1,sku-1 ,2025-01-02 10:00:00,0,2.00\nT2,S1,SKU-9,2025-01-02 09:00:00,1,-1.00\n")
    now = time.time()
    os.utime(old, (now - 100, now - 100))
    os.utime(new, (now, now))
    inputs = nightly.Inputs.from_csv(spark, catalog, expenses, exports)
    row = nightly.run_snapshot(inputs, Warehouse(spark, os.path.join(scratch_dir, "wh")), os.path.join(scratch_dir, "out")).first()
    assert (row.invalid_quantity_rows, row.invalid_unit_price_rows, row.duplicate_transaction_rows, row.missing_product_reference_rows) == (1, 1, 1, 0)
