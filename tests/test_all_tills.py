"""Sales of all tills, margin changes and restated products, over small facts
made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import all_tills, margin_bridge, versions
from tillflow.plans import corrections, nightly
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import tables

D = Decimal
CATALOG = [("P1", "A", "Apples", "Fruit", "Acme", D("1.00")), ("P2", "B", "Bread", "Bakery", "Acme", D("0.50"))]
COSTS = "product_id string, valid_from date, unit_cost decimal(10,2), recorded_at timestamp"


def _sale(no, sold, quantity=1, price="2.00", product="P1", sku="A"):
    return (no, "S1", product, sku, sold.date(), sold, quantity, D(price), quantity * D(price))


def _joint(spark, single, baskets=()):
    fact = spark.createDataFrame(single, schemas.FACT)
    lines = spark.createDataFrame(list(baskets), schemas.FACT).withColumn("line_no", F.lit(2).cast("bigint"))
    return all_tills.joint_fact(fact, lines)


def test_a_return_needs_a_sale_at_any_till_within_thirty_days(spark):
    start = datetime(2025, 1, 1, 12)
    due = start + timedelta(days=60)
    single = [
        _sale("first", start),
        _sale("early", start + timedelta(days=1), -1, product="P2", sku="B"),  # its sale may lie before the data
        _sale("late", due, -2),
        _sale("same", due + timedelta(days=50), -1),
        _sale("refund", due, 1, "-2.00", product="P2", sku="B"),  # no sale
        _sale("never", due, -1, product="P2", sku="B"),
    ]
    baskets = [_sale("b", due + timedelta(days=20), 3)]
    found = {r.transaction_id: (r.units, r.refund, r.last_sale_ts) for r in all_tills.returns_without_sale(_joint(spark, single, baskets)).collect()}
    assert found == {"late": (2, D("4.00"), start), "never": (1, D("2.00"), None)}


def test_exactly_thirty_days_is_no_finding(spark):
    start = datetime(2025, 1, 1, 12)
    on_time, late = start + timedelta(days=30), start + timedelta(days=30, microseconds=1)
    joint = _joint(spark, [_sale("sold", start), _sale("on time", on_time, -1), _sale("late", late, -1)])
    assert [r.transaction_id for r in all_tills.returns_without_sale(joint).collect()] == ["late"]


def test_a_transaction_of_both_tills_counts_by_its_basket_lines(spark):
    day = datetime(2025, 1, 1)
    joint = _joint(spark, [_sale("both", day, price="9.00"), _sale("single", day)], [_sale("both", day, 2)])
    catalog, expenses = spark.createDataFrame(CATALOG, schemas.CATALOG), spark.createDataFrame([], schemas.EXPENSES)
    (row,) = all_tills.all_tills_profitability(joint, catalog, expenses).collect()
    assert (row.revenue, row.basket_revenue, row.cogs, row.expenses, row.profit) == (D(6), D(4), D(3), D(0), D(3))


def test_margin_effects_round_half_cents_away_from_zero_and_add_up(spark):
    months = [datetime(2025, 1, 5), datetime(2025, 2, 5), datetime(2025, 4, 5)]
    fact = [_sale("a", months[0], 2, "0.00"), _sale("a1", months[0], -0, "0.00"), _sale("b", months[0], 1, "5.00", "P2", "B")]
    fact += [_sale("c", months[0], 1, "0.01"), _sale("c1", months[0], 1, "0.00"), _sale("d", months[1], 2, "1.00"), _sale("e", months[2])]
    history = spark.createDataFrame([], COSTS)
    catalog = spark.createDataFrame(CATALOG, schemas.CATALOG)
    (row,) = margin_bridge.monthly_margin_bridge(spark.createDataFrame(fact, schemas.FACT), catalog, history).collect()
    # P1: 4 units for 0.01 in January, 2 for 2.00 in February: 2.00 - 2 x 0.01 / 4 = 1.995, away from zero 2.00
    assert (row.month_start, row.price_effect, row.cost_effect, row.range_effect) == (date(2025, 2, 1), D("2.00"), D(0), D("-4.50"))
    assert row.price_effect + row.cost_effect + row.volume_effect + row.range_effect == row.margin - row.previous_margin


def test_file_changes_add_up_and_a_moved_sale_leaves_its_old_month(spark):
    exported = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [
        ("T", "S1", "a", datetime(2025, 1, 1), 2, D("3.00"), "pos_1.csv", exported),
        ("T", "S2", "a", datetime(2025, 2, 1), 1, D("3.00"), "pos_2.csv", exported + timedelta(days=1)),
        ("T", "S2", "unknown", datetime(2025, 2, 1), 1, D("3.00"), "pos_3.csv", exported + timedelta(days=2)),
    ]
    dim = tables.load_product_catalog(spark.createDataFrame(CATALOG, schemas.CATALOG))
    found = versions.report_changes_by_file(spark.createDataFrame(rows, schemas.POS_RAW), dim).collect()
    assert {(r.export_file[4], r.store_id, r.n_written, r.n_overwritten, r.revenue_change, r.cogs_change) for r in found} == {
        ("1", "S1", 1, 0, D(6), D(2)),
        ("2", "S1", 0, 1, D(-6), D(-2)),
        ("2", "S2", 1, 0, D(3), D(1)),
        ("3", "S2", 0, 1, D(-3), D(-1)),
    }


def test_a_new_master_finds_products_and_a_broken_one_writes_nothing(spark, scratch_dir):
    day = datetime(2025, 1, 1)
    fact = spark.createDataFrame([_sale("a", day), _sale("x", day, product=None, sku="X"), _sale("y", day, product=None, sku="Y")], schemas.FACT)
    stored, expenses = spark.createDataFrame(CATALOG, schemas.CATALOG), spark.createDataFrame([], schemas.EXPENSES)
    new = ("P3", " x", "Xylitol", "Sweets", "Acme", D("0.25"))
    warehouse = Warehouse(spark, scratch_dir)
    with pytest.raises(Exception, match="product catalog"):
        twice = spark.createDataFrame([new, ("P4", "X ", "Xylose", "Sweets", "Acme", D("0.25"))], schemas.CATALOG)
        corrections.rematch_sales(twice, stored, fact, expenses, warehouse)
    assert nightly.current_fact(warehouse).isEmpty() and not warehouse.exists(nightly.MONTHLY)
    (row,) = corrections.rematch_sales(spark.createDataFrame([new], schemas.CATALOG), stored, fact, expenses, warehouse).collect()
    assert (row.n_newly_matched, row.old_revenue, row.new_revenue, row.old_cogs, row.new_cogs) == (1, D(2), D(4), D(1), D("1.25"))
    assert {r.transaction_id: r.product_id for r in nightly.current_fact(warehouse).collect()} == {"a": "P1", "x": "P3", "y": None}
