"""Cost of goods at the cost that was valid when each sale was made.

A product's dated costs have two time axes: the day from which a cost holds
and the moment it was recorded.  A mistyped cost is corrected by recording
another for the same day, so only the last record of a day counts.  What is
left becomes ranges of days that do not overlap and leave no gap, and every
sale falls into exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import money_product, month_start
from tillflow.operators.joins import attach_product, bounded_broadcast
from tillflow.operators.reports import matched_sales


def cost_ranges(cost_history: DataFrame) -> DataFrame:
    """``product_id``, ``sale_cost`` and the days ``[cost_from, cost_to)`` on
    which it holds; null bounds are open.  The first cost of a product also
    covers all days before it."""
    entries = Window.partitionBy("product_id", "valid_from").orderBy(F.desc("recorded_at"), F.asc("unit_cost"))
    by_day = Window.partitionBy("product_id").orderBy("valid_from")
    last_recorded = cost_history.withColumn("_n", F.row_number().over(entries)).where(F.col("_n") == 1)
    return last_recorded.select(
        "product_id",
        F.col("unit_cost").alias("sale_cost"),
        F.when(F.row_number().over(by_day) > 1, F.col("valid_from")).alias("cost_from"),
        F.lead("valid_from").over(by_day).alias("cost_to"),
    )


def with_sale_cost(fact: DataFrame, dim_product: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Sales with a known product, with the current ``unit_cost`` and the
    ``sale_cost`` of their sale date.  A product without dated costs has its
    current one.

    The history belongs to the catalog and does not grow with the sales, so
    within its checked bound it is broadcast and sales are not shuffled."""
    ranges = bounded_broadcast(cost_ranges(cost_history).withColumnRenamed("product_id", "_product"))
    in_range = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("cost_from").isNull() | (F.col("sale_date") >= F.col("cost_from")))
        & (F.col("cost_to").isNull() | (F.col("sale_date") < F.col("cost_to")))
    )
    lines = attach_product(matched_sales(fact), dim_product, "unit_cost")
    return (
        lines.join(ranges, in_range, "left")
        .withColumn("sale_cost", F.coalesce("sale_cost", "unit_cost"))
        .drop("_product", "cost_from", "cost_to")
    )


def cogs_at_sale_date_cost(fact: DataFrame, dim_product: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Revenue, cost of goods at sale-date cost and at today's cost, and gross
    margin per store and month."""
    totals = (
        with_sale_cost(fact, dim_product, cost_history)
        .groupBy(month_start("sale_date").alias("month_start"), "store_id")
        .agg(
            F.sum("revenue").cast(schemas.SUM_MONEY).alias("revenue"),
            F.sum(money_product("quantity", "sale_cost")).cast(schemas.SUM_MONEY).alias("cogs"),
            F.sum(money_product("quantity", "unit_cost")).cast(schemas.SUM_MONEY).alias("current_cogs"),
        )
    )
    return totals.select(
        "*",
        (F.col("revenue") - F.col("cogs")).cast(schemas.MONEY_CHANGE).alias("gross_margin"),
        (F.col("cogs") - F.col("current_cogs")).cast(schemas.MONEY_CHANGE).alias("cogs_change"),
    )
