"""Table rules of the inputs and the fact, as jobs returning violating rows.

Plain Parquet enforces no NOT NULL, key or CHECK constraint, so each rule is
an explicit query; a load raises when any rule returns a row.  Only a small,
bounded sample of the violations is brought to the driver for the message.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import normalize_sku

SAMPLE_ROWS = 5


class ConstraintViolation(ValueError):
    """An input or output breaks a table rule; nothing was written."""


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def reference_violations(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``key`` is missing from ``parent``; a null key refers to nothing and is allowed."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def _repeats(key: Column, partition: Sequence[Column]) -> Column:
    """True on rows whose ``key`` is shared by another row (null keys never
    repeat).  A windowed count keeps every offending row, not only the key."""
    return key.isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(*partition)) > 1)


def _rule_rows(df: DataFrame, id_cols: Sequence[str], rules: list[tuple[str, Column]]) -> DataFrame:
    flagged = df.select(*id_cols, F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]).alias("_rules"))
    return flagged.select(*id_cols, F.explode(F.array_compact("_rules")).alias("rule"))


def catalog_constraint_violations(catalog: DataFrame) -> DataFrame:
    """One row per catalog row and broken rule: ``null_column``,
    ``duplicate_product_id``, ``duplicate_sku`` (after trimming outer spaces
    and upper-casing) and ``negative_unit_cost``."""
    cols = ["product_id", "sku", "product_name", "category", "supplier", "unit_cost"]
    sku_norm = normalize_sku("sku")
    with_norm = catalog.withColumn("_sku_norm", sku_norm)
    rules = [
        ("null_column", any_null(cols)),
        ("duplicate_product_id", _repeats(F.col("product_id"), [F.col("product_id")])),
        ("duplicate_sku", _repeats(F.col("_sku_norm"), [F.col("_sku_norm")])),
        ("negative_unit_cost", F.col("unit_cost") < 0),
    ]
    return _rule_rows(with_norm, ["product_id", "sku"], rules)


def expense_constraint_violations(expenses: DataFrame) -> DataFrame:
    """One row per ledger row and broken rule: ``null_column``,
    ``duplicate_expense_id`` and ``negative_amount``.  Double entries under
    distinct ids are allowed."""
    cols = ["expense_id", "store_id", "expense_date", "expense_type", "amount"]
    rules = [
        ("null_column", any_null(cols)),
        ("duplicate_expense_id", _repeats(F.col("expense_id"), [F.col("expense_id")])),
        ("negative_amount", F.col("amount") < 0),
    ]
    return _rule_rows(expenses, ["expense_id", "store_id"], rules)


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Raise ``ConstraintViolation`` with a few example rows if
    ``violations`` is not empty."""
    sample = violations.take(SAMPLE_ROWS)
    if sample:
        shown = "; ".join(str(r.asDict()) for r in sample)
        raise ConstraintViolation(f"{what} breaks its load rules, e.g. {shown}")
