"""Basket facts and basket reports, over small baskets made up for the test."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import baskets, sales

D = Decimal
LINE = "transaction_id string, line_no bigint, store_id string, sku string, sale_ts timestamp_ntz, quantity int, unit_price decimal(10,2)"
CATALOG = [("P1", "A", "Apples", "Fruit", "Acme", D("1.00")), ("P2", "B", "Bread", "Bakery", "Acme", D("0.50"))]


def _line(basket, no, sku="a", hour=9, quantity=1, price="2.00"):
    return (basket, no, "S1", sku, datetime(2025, 1, 1, hour), quantity, D(price))


def _fact(spark, lines):
    return sales.build_basket_fact(spark.createDataFrame(lines, LINE), spark.createDataFrame(CATALOG, schemas.CATALOG))


def test_a_product_on_two_lines_keeps_both_and_repeats_change_nothing(spark):
    lines = [_line("T", 1), _line("T", 2), _line("T", 2, hour=8, price="9.00"), _line("T", None), _line(None, 1), _line("T", 3, "x")]
    once = sorted(_fact(spark, lines).collect())
    assert [(r.line_no, r.product_id, r.revenue) for r in once] == [(1, "P1", D("2.00")), (2, "P1", D("2.00")), (3, None, D("2.00"))]
    assert sorted(_fact(spark, lines * 3).collect()) == once


def test_pairs_of_a_basket_with_thousands_of_products_all_count(spark):
    big = [("big", f"P{i:05d}") for i in range(3000)]
    small = [(f"b{i}", f"P{j:05d}") for i in range(20) for j in range(i % 5)]
    products = spark.createDataFrame(big + small, "transaction_id string, product_id string")
    pairs = baskets.pair_counts(products)
    assert pairs.count() == 3000 * 2999 // 2
    expected = Counter()
    for i in range(20):
        expected.update(combinations([f"P{j:05d}" for j in range(i % 5)], 2))
    counted = {(r.product_a, r.product_b): r.n_both for r in pairs.where("n_both > 1").collect()}
    assert counted == {pair: n + 1 for pair, n in expected.items()}


def test_a_pair_needs_ten_baskets_without_returns(spark):
    def lines(n):
        return [x for i in range(n) for x in (_line(f"T{i}", 1, "a"), _line(f"T{i}", 2, "b"), _line(f"T{i}", 3, "a"))]

    returned = [_line("T0", 2, "b", hour=10, quantity=-1)]
    assert baskets.products_bought_together(_fact(spark, lines(10) + returned)).isEmpty()
    (row,) = baskets.products_bought_together(_fact(spark, lines(10) + [_line("alone", 1, "b")])).collect()
    assert (row.product_a, row.product_b, row.n_both, row.n_a, row.n_b) == ("P1", "P2", 10, 10, 11)
    assert abs(row.lift - 10 * 11 / (10 * 11)) < 1e-12
    assert baskets.products_bought_together(_fact(spark, [])).isEmpty()


def test_registers_keep_leading_zeros_and_odd_ids_keep_their_revenue(spark):
    fact = _fact(spark, [_line("S1-20250101-007-1", 1), _line("S1-20250101-007-1", 2, hour=11), _line("S1-20250101-007-2", 1, hour=11), _line("odd", 1)])
    rows = {(r.register, r.sale_hour): (r.n_baskets, r.revenue, r.avg_basket_value) for r in baskets.basket_value_by_register_hour(fact).collect()}
    assert rows == {("007", 11): (2, D("6.00"), 3.0), (None, 9): (1, D("2.00"), 2.0)}
    assert fact.agg(F.sum("revenue")).first()[0] == D("8.00")
