"""Reading the pipeline's stored input tables and loading them with their rules.

Inputs live as Parquet tables under one folder (``<root>/<name>.parquet``).
The loaders apply the load rules of each input: the product master and the
expense ledger are checked in full and fail the load on any violation, while
POS rows are accepted as they are (nulls, repeats and defects are findings,
not load errors).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import normalize_sku
from tillflow.operators.constraints import (
    catalog_constraint_violations,
    expense_constraint_violations,
    raise_if_any,
)

PRODUCT_CATALOG = "product_catalog"
STORE_EXPENSES = "store_expenses"
POS_SALES_RAW = "pos_sales_raw"
POS_EXPORT_LINES = "pos_export_lines"
POS_BASKET_LINES = "pos_basket_lines"
COST_HISTORY = "product_cost_history"
PRODUCT_CATALOG_NEXT = "product_catalog_next"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored input table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _project(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_product_catalog(catalog: DataFrame) -> DataFrame:
    """The product dimension: the catalog with ``sku`` trimmed of outer
    spaces and upper-cased, all other columns unchanged.

    Fails (raising before anything is returned) when a column is null, a
    ``product_id`` or normalized ``sku`` repeats, or a cost is negative.
    The check is one aggregation over the catalog, which is small.
    """
    catalog = _project(catalog, schemas.CATALOG)
    raise_if_any(catalog_constraint_violations(catalog), "product catalog")
    return catalog.withColumn("sku", normalize_sku("sku"))


def load_store_expenses(expenses: DataFrame) -> DataFrame:
    """The expense ledger, values unchanged; fails on a null column, a
    repeated ``expense_id`` or a negative amount."""
    expenses = _project(expenses, schemas.EXPENSES)
    raise_if_any(expense_constraint_violations(expenses), "store expenses")
    return expenses


def pos_rows(raw: DataFrame) -> DataFrame:
    """Raw POS rows in the staging column order, plus the export file and
    its export time (all rows kept: nulls and repeats are findings)."""
    return _project(raw, schemas.POS_RAW)


def export_files(raw: DataFrame) -> DataFrame:
    """One row per export file with its export time and load position:
    files apply in ascending ``exported_at``, then file name.  The list is
    one row per file, so it stays small however many rows the files hold."""
    return raw.groupBy("export_file").agg(F.max("exported_at").alias("exported_at"))


def latest_export_name(raw: DataFrame) -> str:
    """Name of the newest export file: greatest ``exported_at``, ties to the
    greatest name.  Fails when there is no file at all."""
    newest = (
        export_files(raw)
        .orderBy(F.desc("exported_at"), F.desc("export_file"))
        .select("export_file")
        .take(1)
    )
    if not newest:
        raise FileNotFoundError("no POS export to load: the export table is empty")
    return newest[0][0]


def load_latest_export(raw: DataFrame) -> DataFrame:
    """Every row of the newest export file, unchanged (repeats and nulls
    kept) -- the nightly staging batch in snapshot mode."""
    name = latest_export_name(raw)
    return pos_rows(raw).where(F.col("export_file") == F.lit(name))
