"""Building the sales fact from POS rows: clean, deduplicate, resolve, upsert.

A batch of POS rows becomes one fact row per ``transaction_id``:

* rows without an id are dropped (no finding reports them);
* the SKU is normalized for the catalog lookup (outer spaces removed,
  upper-cased) while store and transaction ids are kept exactly;
* per id the latest ``sale_ts`` wins, a null ``sale_ts`` counting as the
  latest, ties broken by the smallest store, SKU, quantity and price
  (nulls last) so that the result does not depend on input order;
* ``revenue`` is ``quantity x unit_price`` rounded half away from zero to
  cents;
* the product is looked up by normalized SKU and stays null when unknown.

A kept row with a null required column, or a revenue beyond
``decimal(12,2)``, fails the job: the check is evaluated inside the
projection, so a failing build writes nothing.

Across batches the last *loaded* file wins per transaction, even if its
``sale_ts`` is older.  Files therefore carry a load position (``exported_at``
then file name), and the winner per id is chosen by that position first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import checked_cast, money_product, normalize_sku, require_not_null
from tillflow.operators.joins import brought_together, resolve_products

REQUIRED = ["store_id", "sku_norm", "sale_ts", "quantity", "unit_price"]
LINE_KEY = ("transaction_id", "line_no")


def latest_first() -> list[Column]:
    """Order of rows competing for one transaction id: latest ``sale_ts``
    first (null first), then smallest store, SKU, quantity, price."""
    return [
        F.desc_nulls_first("sale_ts"),
        F.asc_nulls_last("store_id"),
        F.asc_nulls_last("sku_norm"),
        F.asc_nulls_last("quantity"),
        F.asc_nulls_last("unit_price"),
    ]


def clean_sales(staging: DataFrame) -> DataFrame:
    """Rows with a transaction id, with the normalized SKU alongside the raw
    one (dropping null ids first also keeps them from forming one hot
    partition in the shuffle)."""
    return by_transaction(staging).withColumn("sku_norm", normalize_sku("sku"))


def by_transaction(rows: DataFrame) -> DataFrame:
    """Rows with a transaction id, those of one id in the same task.

    Whatever groups or orders them by that id, alone or with further columns,
    needs no other shuffle."""
    return brought_together(rows.where(F.col("transaction_id").isNotNull()), "transaction_id")


def keep_latest(cleaned: DataFrame, within: Sequence[str] = ("transaction_id",), order: Sequence[Column] = ()) -> DataFrame:
    """One row per ``within`` key: the first by ``order`` then
    ``latest_first()``.  Rows of ``clean_sales`` are not shuffled again."""
    w = Window.partitionBy(*within).orderBy(*order, *latest_first())
    return cleaned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def price_lines(kept: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Fact columns of deduplicated rows, the ``keys`` first, with required
    values and the revenue range enforced (the job fails on a violation)."""
    return kept.select(
        *keys,
        require_not_null("store_id", "store_id").alias("store_id"),
        "product_id",
        require_not_null("sku_norm", "sku").alias("sku_norm"),
        require_not_null(F.col("sale_ts").cast("date"), "sale_ts").alias("sale_date"),
        require_not_null("sale_ts", "sale_ts").alias("sale_ts"),
        require_not_null("quantity", "quantity").alias("quantity"),
        require_not_null("unit_price", "unit_price").alias("unit_price"),
        checked_cast(money_product("quantity", "unit_price"), schemas.LINE_MONEY, "revenue").alias("revenue"),
    )


def build_fact(staging: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One cleaned, product-resolved fact row per transaction of one batch."""
    kept = keep_latest(clean_sales(staging))
    return price_lines(resolve_products(kept, dim_product))


def build_basket_fact(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One fact row per basket line.

    The rules are those of ``build_fact`` with ``(transaction_id, line_no)``
    as the key, so a product rung on two lines of a basket keeps both.
    Lines without a transaction id or line number are dropped."""
    kept = keep_latest(clean_sales(lines.where(F.col("line_no").isNotNull())), within=LINE_KEY)
    return price_lines(resolve_products(kept, dim_product), LINE_KEY)


def fact_required_null_rows(staging: DataFrame) -> DataFrame:
    """Deduplicated rows that would fail the fact build because a required
    column is null, with their raw values.  Empty means the build can run."""
    kept = keep_latest(clean_sales(staging))
    return kept.where(
        F.col("store_id").isNull()
        | F.col("sku").isNull()
        | F.col("sale_ts").isNull()
        | F.col("quantity").isNull()
        | F.col("unit_price").isNull()
    ).select("transaction_id", "store_id", "sku", "sale_ts", "quantity", "unit_price", "export_file")


# -- upserts across export files ---------------------------------------------

def load_position() -> list[Column]:
    """Latest-loaded first: ``exported_at`` then file name, descending."""
    return [F.desc("exported_at"), F.desc("export_file")]


def per_file_latest(raw: DataFrame) -> DataFrame:
    """Each file's own winner per transaction id, as a one-file build would
    keep it, with required values enforced per file."""
    kept = keep_latest(clean_sales(raw), within=("transaction_id", "export_file"))
    revenue = checked_cast(money_product("quantity", "unit_price"), schemas.LINE_MONEY, "revenue")
    return kept.select(
        "transaction_id",
        require_not_null("store_id", "store_id").alias("store_id"),
        require_not_null("sku_norm", "sku").alias("sku_norm"),
        require_not_null("sale_ts", "sale_ts").alias("sale_ts"),
        require_not_null("quantity", "quantity").alias("quantity"),
        F.when(revenue.isNotNull(), require_not_null("unit_price", "unit_price")).alias("unit_price"),
        "export_file",
        "exported_at",
    )


def merge_in_load_order(raw: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The fact after applying every export file in load order, each file
    deduplicated on its own and the last-loaded file winning per id.

    Applying files one by one and overwriting on conflict gives the same
    rows as choosing, per id, the row of the latest-loaded file holding it;
    this computes the latter in one shuffle instead of one job per file."""
    per_file = per_file_latest(raw)
    winner = keep_latest(per_file, order=load_position())
    return price_lines(resolve_products(winner, dim_product))


def upsert_fact(current: DataFrame, batch_fact: DataFrame) -> DataFrame:
    """Insert new ids and overwrite every column of ids already present with
    the batch's row (the batch is already one row per id)."""
    cols = schemas.FACT_COLUMNS
    kept = current.select(*cols).join(batch_fact.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(batch_fact.select(*cols))
