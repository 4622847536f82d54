"""Questions about the fact at another time, against one load for each
question.  The sales are random and made up for the test."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.rows import diff, same
from tillflow import schemas
from tillflow.operators import sales, versions
from tillflow.operators.costs import cogs_at_sale_date_cost
from tillflow.plans import corrections, nightly
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import tables

D = Decimal
CATALOG = [("P1", "A", "Apples", "Fruit", "Acme", D("1.00")), ("P2", "B", "Bread", "Bakery", "Acme", D("0.50"))]
EXPENSES = [("E1", "S1", date(2025, 1, 5), "Rent", D("10.00"))]


def _sales(seed: int):
    rng = random.Random(seed)
    rows = []
    for day in range(0, 90, 5):
        exported = datetime(2025, 1, 1, 0, tzinfo=timezone.utc) + timedelta(days=day)
        for _ in range(8):
            sold = datetime(2025, 1, 1, 12) + timedelta(days=max(day - rng.choice([0, 1, 2, 40]), 0))
            rows.append((f"T{rng.randrange(40)}", rng.choice(["S1", "S2"]), rng.choice("ABx"), sold, rng.randrange(-1, 4), D(rng.randrange(3)), f"pos_{day:02d}.csv", exported))
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    return nightly.Inputs(
        spark.createDataFrame(CATALOG, schemas.CATALOG),
        spark.createDataFrame(EXPENSES, schemas.EXPENSES),
        spark.createDataFrame(_sales(5), schemas.POS_RAW),
    )


def test_restatements_equal_one_load_per_month_close(spark, inputs):
    dim = tables.load_product_catalog(inputs.catalog)
    final = {r.transaction_id: r for r in sales.merge_in_load_order(inputs.pos, dim).collect()}
    months = sorted({r.sale_date.replace(day=1) for r in inputs.pos.selectExpr("CAST(sale_ts AS DATE) sale_date").collect()})
    expected = []
    for month in months:
        closing = (month + timedelta(days=31)).replace(day=2)
        files = inputs.pos.where(f"exported_at < TIMESTAMP '{closing} 00:00:00+00:00'")
        closed = {r.transaction_id: r for r in sales.merge_in_load_order(files, dim).collect()}
        for store in ("S1", "S2"):
            was, now = ({k: r.revenue for k, r in f.items() if r.store_id == store and r.sale_date.replace(day=1) == month} for f in (closed, final))
            if was or now:
                old, new = sum(was.values(), D(0)), sum(now.values(), D(0))
                revalued = sum(was[k] != now[k] for k in was.keys() & now.keys())
                expected.append((store, month, old, new, new - old, len(now.keys() - was.keys()), len(was.keys() - now.keys()), revalued))
    actual = versions.month_close_restatements(inputs.pos).collect()
    assert same(actual, expected), diff(actual, expected)
    assert sum(row[5] for row in expected) and sum(row[6] for row in expected) and sum(row[7] for row in expected)


def test_withdrawing_a_file_equals_a_load_without_it(spark, inputs, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    dim = tables.load_product_catalog(inputs.catalog)
    before = {r.transaction_id: r for r in sales.merge_in_load_order(inputs.pos, dim).collect()}
    for name in ("pos_40.csv", "pos_85.csv"):
        changed = {r.transaction_id: r.change for r in corrections.withdraw_file(inputs, name, warehouse).collect()}
        rest = sales.merge_in_load_order(inputs.pos.where(f"export_file <> '{name}'"), dim).collect()
        after = nightly.current_fact(warehouse).collect()
        assert same(after, rest), diff(after, rest)
        now = {r.transaction_id: r for r in rest}
        assert changed == {k: "reverted" if k in now else "removed" for k, r in before.items() if now.get(k) != r}
        assert warehouse.read(nightly.FORECAST).count() > 0


def test_withdrawing_an_unknown_file_writes_nothing(spark, inputs, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    assert corrections.withdraw_file(inputs, "pos_99.csv", warehouse).count() == 0
    assert not warehouse.exists(nightly.FORECAST) and nightly.current_fact(warehouse).isEmpty()


def test_corrected_and_missing_costs(spark):
    def sale(day, product, no):
        return (f"T{no}", "S1", product, "A", day, datetime.combine(day, datetime.min.time()), 2, D("5.00"), D("10.00"))

    fact = spark.createDataFrame([sale(date(2025, 1, d), "P1", d) for d in (1, 10, 11, 20)] + [sale(date(2025, 1, 5), "P2", 99)], schemas.FACT)
    recorded = [datetime(2024, 12, 1, tzinfo=timezone.utc), datetime(2025, 3, 1, tzinfo=timezone.utc)]
    history = [
        ("P1", date(2025, 1, 5), D("3.00"), recorded[0]),  # also holds for the sale before it
        ("P1", date(2025, 1, 11), D("70.00"), recorded[0]),  # mistyped,
        ("P1", date(2025, 1, 11), D("7.00"), recorded[1]),  # corrected,
        ("P1", date(2025, 1, 11), D("8.00"), recorded[1]),  # and entered twice
    ]
    costs = spark.createDataFrame(history, "product_id string, valid_from date, unit_cost decimal(10,2), recorded_at timestamp")
    (row,) = cogs_at_sale_date_cost(fact, spark.createDataFrame(CATALOG, schemas.CATALOG), costs).collect()
    assert (row.revenue, row.cogs, row.current_cogs) == (D(50), D(2 * (3 + 3 + 7 + 7)) + D("1.00"), D(2 * 4) + D("1.00"))
    assert (row.gross_margin, row.cogs_change) == (row.revenue - row.cogs, row.cogs - row.current_cogs)


def test_a_master_without_a_sold_product_does_not_replace_the_stored_one(spark, inputs, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    dim = warehouse.replace(tables.load_product_catalog(inputs.catalog), nightly.DIM_PRODUCT)
    fact = warehouse.replace(sales.merge_in_load_order(inputs.pos, dim), nightly.FACT)
    new = ("P3", " x ", "Xylitol", "Sweets", "Acme", D("2.00"))
    refused = corrections.reload_catalog(spark.createDataFrame([CATALOG[0], new], schemas.CATALOG), fact, warehouse)
    assert {r.product_id: (r.change, r.breaks_reference, r.n_newly_matched > 0) for r in refused.collect()} == {"P2": ("removed", True, False), "P3": ("added", False, True)}
    assert {r.product_id for r in warehouse.read(nightly.DIM_PRODUCT).collect()} == {"P1", "P2"}
    corrections.reload_catalog(spark.createDataFrame([*CATALOG, new], schemas.CATALOG), fact, warehouse)
    assert {r.product_id for r in warehouse.read(nightly.DIM_PRODUCT).collect()} == {"P1", "P2", "P3"}
