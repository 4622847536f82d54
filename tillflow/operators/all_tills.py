"""Sales of all tills together: those that report one line per transaction
and those that report every basket line.

Expenses are booked for a whole store, so a store with both kinds of till
needs both for its profit, and goods bought at one till are returned at
another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import money_product, month_start
from tillflow.operators.joins import attach_product, bounded_broadcast
from tillflow.operators.reports import matched_sales, monthly_expenses

PROFIT = "decimal(24,2)"
RETURN_DAYS = 30


def joint_fact(fact: DataFrame, basket_fact: DataFrame) -> DataFrame:
    """Rows of both facts, one per transaction and line; ``from_basket``
    tells them apart.  A transaction in both counts by its basket lines only.

    Hardly any is in both, so only ids are shuffled to find those, and the
    sales stay where they are."""
    in_both = fact.select("transaction_id").join(basket_fact.select("transaction_id"), "transaction_id", "left_semi").persist()
    single = fact.join(bounded_broadcast(in_both), "transaction_id", "left_anti")
    return single.withColumns({"line_no": F.lit(1).cast("bigint"), "from_basket": F.lit(False)}).unionByName(
        basket_fact.withColumn("from_basket", F.lit(True))
    )


def all_tills_profitability(joint: DataFrame, dim_product: DataFrame, expenses: DataFrame) -> DataFrame:
    """Revenue, the part of it from basket lines, cost of goods, expenses and
    profit per store and month with matched sales."""
    keys = ["month_start", "store_id"]
    zero = F.lit(0).cast(schemas.SUM_MONEY)
    sold = (
        attach_product(matched_sales(joint), dim_product, "unit_cost")
        .groupBy(month_start("sale_date").alias("month_start"), "store_id")
        .agg(
            F.sum("revenue").cast(schemas.SUM_MONEY).alias("revenue"),
            F.coalesce(F.sum(F.when(F.col("from_basket"), F.col("revenue"))).cast(schemas.SUM_MONEY), zero).alias("basket_revenue"),
            F.sum(money_product("quantity", "unit_cost")).cast(schemas.SUM_MONEY).alias("cogs"),
        )
    )
    booked = monthly_expenses(expenses).select(*keys, F.col("expenses").cast(schemas.SUM_MONEY).alias("expenses"))
    with_expenses = sold.join(booked, keys, "left").withColumn("expenses", F.coalesce("expenses", zero))
    return with_expenses.withColumn("profit", (F.col("revenue") - F.col("cogs") - F.col("expenses")).cast(PROFIT))


def returns_without_sale(joint: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Returned lines whose product the store had not sold, at any till, in
    the ``days`` before.

    A line priced below 0 is a refund and no sale.  Returns from the first
    ``days`` of the data are left out, as their sales may lie before it.  The
    window runs over one product in one store; of sales, it gets only what
    tells when they were."""
    lines = matched_sales(joint)
    span = F.make_dt_interval(F.lit(days))
    earliest = lines.agg(F.min("sale_ts").cast("string")).first()[0]
    so_far = Window.partitionBy("store_id", "product_id").orderBy("sale_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_sale = (F.col("quantity") > 0) & (F.col("unit_price") >= 0)
    lines = lines.where(is_sale | (F.col("quantity") < 0))
    shown = {c: F.when(F.col("quantity") < 0, F.col(c)) for c in ("transaction_id", "line_no", "revenue")}
    return (
        lines.withColumns(shown)
        .withColumn("last_sale_ts", F.max(F.when(is_sale, F.col("sale_ts"))).over(so_far))
        .where(F.col("quantity") < 0)
        .where(F.col("last_sale_ts").isNull() | (F.col("last_sale_ts") + span < F.col("sale_ts")))
        .where(F.col("sale_ts") >= F.lit(earliest).cast("timestamp_ntz") + span)
        .select(
            "transaction_id",
            "line_no",
            "store_id",
            "product_id",
            "sale_ts",
            (-F.col("quantity")).alias("units"),
            (-F.col("revenue")).cast(schemas.LINE_MONEY).alias("refund"),
            "last_sale_ts",
        )
    )
