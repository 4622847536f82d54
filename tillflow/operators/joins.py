"""Joins against the product dimension.

The catalog is a dimension whose size does not grow with sales, so joining
it by broadcast avoids shuffling the (large, skewed) sales side at all: the
carrier bag alone sits on about a tenth of all till lines, and a shuffle
join would send all of those to one task.  The broadcast is used only after
the dimension's row count has been proven small; beyond the bound the join
is left to the planner (sort-merge, with AQE's skew-join splitting hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task.  A projected product row
# (id, normalized sku, cost and a few labels) is well under 200 bytes, so
# the bound keeps a broadcast below ~100 MB.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check is cheap
    even when the dimension turns out to be large."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def brought_together(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled so that those with equal ``keys`` are in one task.

    The number of partitions is the session's.  Adaptive execution, which
    would join them to about one per core, leaves them as they are, so each
    task sorts or counts a small part at a time."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def product_lookup(dim_product: DataFrame) -> DataFrame:
    """``(sku_norm, product_id)`` pairs of the product dimension, whose
    ``sku`` is already normalized."""
    return bounded_broadcast(dim_product.select(F.col("sku").alias("sku_norm"), "product_id"))


def product_attributes(dim_product: DataFrame, *cols: str) -> DataFrame:
    """``product_id`` plus the requested catalog columns, for a join on
    ``product_id``."""
    return bounded_broadcast(dim_product.select("product_id", *cols))


def resolve_products(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Left join on normalized SKU: each sale gets the catalog ``product_id``
    of its ``sku_norm``, or null if no product has it."""
    return sales.join(product_lookup(dim_product), "sku_norm", "left")


def attach_product(fact: DataFrame, dim_product: DataFrame, *cols: str) -> DataFrame:
    """Inner join of matched sales with the given current catalog columns."""
    return fact.join(product_attributes(dim_product, *cols), "product_id", "inner")
