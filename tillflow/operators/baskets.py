"""Reports over whole baskets, from the fact that keeps every basket line.

A basket is all fact rows of one transaction.  Baskets have about three
lines, but a few (wholesale orders, stock transfers) have thousands, so no
step here gathers a basket in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators.joins import brought_together
from tillflow.operators.reports import matched_sales

# Smallest number of shared baskets that makes a pair worth reporting.
MIN_BASKETS = 10

# A basket is paired off in slices of about this many products.
SLICE_PRODUCTS = 64


def basket_products(basket_fact: DataFrame) -> DataFrame:
    """The distinct products sold in each basket, returns left out."""
    return matched_sales(basket_fact).where(F.col("quantity") > 0).select("transaction_id", "product_id").distinct()


def pair_counts(products: DataFrame, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """How many baskets hold each pair of products, as ``product_a``,
    ``product_b`` (in binary order) and ``n_both``.

    ``products`` holds each basket's distinct products.  A basket's products
    are dealt over slices; each slice meets a copy of the whole basket, so a
    basket with thousands of products is paired off by many tasks, and an
    ordinary one has a single slice.  Counts are combined before the shuffle."""
    sizes = products.groupBy("transaction_id").agg(F.ceil(F.count(F.lit(1)) / slice_products).cast("int").alias("slices"))
    sized = products.join(sizes, "transaction_id")
    left = sized.select(
        "transaction_id",
        F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int").alias("slice"),
        F.col("product_id").alias("product_a"),
    )
    right = sized.select(
        "transaction_id",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("product_id").alias("product_b"),
    )
    basket_slice = ["transaction_id", "slice"]
    return (
        brought_together(left, *basket_slice)
        .join(brought_together(right, *basket_slice), basket_slice)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )


def products_bought_together(basket_fact: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Pairs of products found together in ``min_baskets`` or more baskets,
    with their lift: how much more often than if products were picked
    independently.

    A pair cannot be in more baskets than either of its products, so products
    in fewer than ``min_baskets`` baskets are dropped before pairing, which
    loses no pair."""
    products = basket_products(basket_fact)
    n_baskets = products.select("transaction_id").distinct().count()
    frequent = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    pairs = pair_counts(products.join(frequent, "product_id", "left_semi")).where(F.col("n_both") >= min_baskets)
    return (
        pairs.join(frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "n_both",
            "n_a",
            "n_b",
            (F.col("n_both").cast("double") * F.lit(float(n_baskets)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def basket_value_by_register_hour(basket_fact: DataFrame) -> DataFrame:
    """Baskets, revenue and average basket value per store, register and hour
    of day, returns and unknown products included.

    A basket's hour is that of its latest line.  The register is the third of
    the four parts of a transaction id (store, date, register, sequence);
    baskets whose id has another form share a null register, so that revenue
    over all rows stays that of the fact."""
    parts = F.split("transaction_id", "-", -1)
    baskets = basket_fact.groupBy("store_id", "transaction_id").agg(
        F.sum("revenue").alias("value"), F.max("sale_ts").alias("closed_at")
    )
    return (
        baskets.select(
            "store_id",
            F.when(F.size(parts) == 4, F.get(parts, F.lit(2))).alias("register"),
            F.hour("closed_at").alias("sale_hour"),
            "value",
        )
        .groupBy("store_id", "register", "sale_hour")
        .agg(F.count(F.lit(1)).alias("n_baskets"), F.sum("value").cast(schemas.SUM_MONEY).alias("revenue"))
        .withColumn("avg_basket_value", F.col("revenue").cast("double") / F.col("n_baskets"))
    )
