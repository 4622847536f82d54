"""Why a store's gross margin changed from one month to the next.

Products sold in both months explain it by their price, their cost and the
units sold; products sold in only one of them by the range on offer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import money_product, month_start
from tillflow.operators.costs import with_sale_cost

EFFECT = "decimal(24,2)"
FIGURES = ["units", "revenue", "cost"]


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(18,0)")


def _at_earlier_rate(earlier: str) -> Column:
    """What this month's units come to at last month's amount per unit, less
    this month's amount, in cents.

    The fraction is rounded half away from zero in whole numbers, as a decimal
    quotient would already be rounded once."""
    units, before = F.col("now.units").cast("decimal(18,0)"), F.col("before.units").cast("decimal(18,0)")
    above = units * _cents(F.col(f"before.{earlier}")) - _cents(F.col(f"now.{earlier}")) * before
    whole = F.call_function("div", F.abs(above) * 2 + before, before * 2)
    return F.when(above < 0, -whole).otherwise(whole).cast("decimal(20,0)")


def monthly_margin_bridge(fact: DataFrame, dim_product: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Gross margin per store and month against the month before, and the
    effects of prices, costs, volume and range, which add up to the change.

    Costs are those of the sale date.  Store-months without sales in the month
    before are left out.  Each product-month is also counted as the month
    before of the next one, so both meet in one grouping without a join."""
    keys = ["month_start", "store_id"]
    monthly = (
        with_sale_cost(fact, dim_product, cost_history)
        .groupBy(month_start("sale_date").alias("month_start"), "store_id", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue").cast(schemas.SUM_MONEY).alias("revenue"),
            F.sum(money_product("quantity", "sale_cost")).cast(schemas.SUM_MONEY).alias("cost"),
        )
    )
    sides = F.array(
        F.struct(F.col("month_start").alias("month"), F.lit(True).alias("is_now")),
        F.struct(F.add_months("month_start", 1).alias("month"), F.lit(False).alias("is_now")),
    )
    figures = F.struct(*FIGURES)
    both = (
        monthly.withColumn("side", F.explode(sides))
        .groupBy(F.col("side.month").alias("month_start"), "store_id", "product_id")
        .agg(
            F.max(F.when(F.col("side.is_now"), figures)).alias("now"),
            F.max(F.when(~F.col("side.is_now"), figures)).alias("before"),
        )
    )

    zero = F.lit(0).cast(schemas.MONEY_CHANGE)
    margin, previous = (F.coalesce((F.col(f"{s}.revenue") - F.col(f"{s}.cost")).cast(schemas.MONEY_CHANGE), zero) for s in ("now", "before"))
    in_both = F.coalesce((F.col("now.units") > 0) & (F.col("before.units") > 0), F.lit(False))
    products = both.select(
        *keys,
        F.col("now").isNotNull().alias("is_now"),
        F.col("before").isNotNull().alias("is_before"),
        previous.alias("previous_margin"),
        margin.alias("margin"),
        F.when(in_both, -_at_earlier_rate("revenue") / 100).cast(EFFECT).alias("price_effect"),
        F.when(in_both, _at_earlier_rate("cost") / 100).cast(EFFECT).alias("cost_effect"),
        F.when(~in_both, margin - previous).cast(EFFECT).alias("range_effect"),
    )

    def total(column: str, kind=EFFECT) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    change = F.col("margin") - F.col("previous_margin")
    return (
        products.groupBy(*keys)
        .agg(
            F.max("is_now").alias("is_now"),
            F.max("is_before").alias("is_before"),
            *[total(c, schemas.MONEY_CHANGE) for c in ("previous_margin", "margin")],
            *[total(c) for c in ("price_effect", "cost_effect", "range_effect")],
        )
        .where("is_now and is_before")
        .select(
            *keys,
            "previous_margin",
            "margin",
            "price_effect",
            "cost_effect",
            (change - F.col("price_effect") - F.col("cost_effect") - F.col("range_effect")).cast(EFFECT).alias("volume_effect"),
            "range_effect",
        )
    )
