"""What a new product master changes, and whether kept sales still fit it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import money_product, month_start, normalize_sku
from tillflow.operators.joins import product_attributes, product_lookup

CATALOG_VALUES = ["sku", "product_name", "category", "supplier", "unit_cost"]


def catalog_changes(stored: DataFrame, incoming: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per product that the incoming master removes, adds or changes.

    SKUs are compared as the tills match them (case and padding ignored), all
    else exactly.  ``n_fact_rows`` counts the product's kept sales,
    ``n_newly_matched`` the kept sales without a product that its new SKU would
    match.  Removing a product that has sales would leave them pointing at
    nothing: ``breaks_reference``.

    The fact is counted per product and per unknown SKU first, so the joins see
    a few rows per product and not the sales."""

    def side(catalog: DataFrame, name: str) -> DataFrame:
        values = [normalize_sku(c).alias(c) if c == "sku" else F.col(c) for c in CATALOG_VALUES]
        return catalog.select("product_id", F.struct(*values).alias(name))

    sold = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_fact_rows"))
    unknown = (
        fact.where(F.col("product_id").isNull())
        .groupBy(F.col("sku_norm").alias("new_sku"))
        .agg(F.count(F.lit(1)).alias("n_newly_matched"))
    )
    removed = F.col("change") == "removed"
    return (
        side(stored, "old")
        .join(side(incoming, "new"), "product_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "product_id",
            F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
            F.col("old.sku").alias("old_sku"),
            F.col("new.sku").alias("new_sku"),
            F.col("old.unit_cost").alias("old_unit_cost"),
            F.col("new.unit_cost").alias("new_unit_cost"),
        )
        .join(sold, "product_id", "left")
        .join(unknown, "new_sku", "left")
        .select(
            "product_id",
            "change",
            "old_sku",
            "new_sku",
            "old_unit_cost",
            "new_unit_cost",
            F.coalesce("n_fact_rows", F.lit(0)).alias("n_fact_rows"),
            F.coalesce("n_newly_matched", F.lit(0)).alias("n_newly_matched"),
            (removed & F.col("n_fact_rows").isNotNull()).alias("breaks_reference"),
        )
    )


def rematched_sales(fact: DataFrame, incoming: DataFrame) -> DataFrame:
    """``fact`` with products of the ``incoming`` dimension for sales that had
    none.  Sales with a product keep it, whatever became of its SKU; the
    product before is in ``old_product_id``."""
    found = product_lookup(incoming).withColumnRenamed("product_id", "_found")
    return (
        fact.withColumnRenamed("product_id", "old_product_id")
        .join(found, "sku_norm", "left")
        .withColumn("product_id", F.coalesce("old_product_id", "_found"))
        .drop("_found")
    )


def restated_months(rematched: DataFrame, stored: DataFrame, current: DataFrame) -> DataFrame:
    """Revenue and cost of goods per store and month before and after the new
    master: at the ``stored`` dimension's costs and at the ``current`` ones."""
    was = F.col("old_product_id").isNotNull()
    old_costs = product_attributes(stored.withColumnRenamed("unit_cost", "old_cost"), "old_cost")
    new_costs = product_attributes(current, "unit_cost")

    def total(amount, name: str):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(schemas.SUM_MONEY).alias(name)

    return (
        rematched.join(new_costs, "product_id")
        .join(old_costs, "product_id", "left")
        .groupBy(month_start("sale_date").alias("month_start"), "store_id")
        .agg(
            F.count_if(~was).alias("n_newly_matched"),
            total(F.when(was, F.col("revenue")), "old_revenue"),
            total(F.col("revenue"), "new_revenue"),
            total(F.when(was, money_product("quantity", "old_cost")), "old_cogs"),
            total(money_product("quantity", "unit_cost"), "new_cogs"),
        )
    )
