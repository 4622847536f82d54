"""Mending a warehouse after the fact: taking back an export file, and
replacing the product master only if kept sales still fit it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import versions
from tillflow.operators.catalog_changes import catalog_changes, rematched_sales, restated_months
from tillflow.plans import nightly
from tillflow.plans.fact_store import MonthlyFact
from tillflow.runs import Run
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import tables

CATALOG_CHANGES = "catalog_changes"
RESTATED = "restated_months"
VERSIONS = "sales_versions"
WITHDRAWN = "withdrawn_sales"


def withdraw_file(inputs: nightly.Inputs, export_file: str, warehouse: Warehouse, run: Run | None = None) -> DataFrame:
    """Make fact, reports and forecast those of a load without ``export_file``
    and return the transactions that change, one row each.

    ``inputs.pos`` holds all loaded files, that one included.  If it doesn't
    hold that one, nothing is written and the result is empty."""
    run = run or Run()
    pos = tables.pos_rows(inputs.pos)
    dim, expenses = tables.load_product_catalog(inputs.catalog), tables.load_store_expenses(inputs.expenses)
    if pos.where(F.col("export_file") == F.lit(export_file)).isEmpty():
        return versions.without_file(versions.with_and_without(pos.limit(0), export_file), dim)[1]
    kept = warehouse.replace(versions.with_and_without(pos, export_file), VERSIONS)
    fact, changed = versions.without_file(kept, dim)
    changed = warehouse.replace(changed, WITHDRAWN)
    store = MonthlyFact(warehouse, nightly.FACT)
    store.rebuild(fact, from_files=True)
    nightly.refresh_reports(warehouse, store.read(), dim, expenses, run)
    return changed


def reload_catalog(incoming: DataFrame, fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the stored product dimension by the ``incoming`` master, unless
    that removes a product with sales in ``fact``; returns what changes.

    The changes are stored either way, so that a refused master can be mended.
    A master that breaks a load rule fails before the dimension is touched."""
    stored = warehouse.read(nightly.DIM_PRODUCT)
    changes = warehouse.replace(catalog_changes(stored, incoming, fact), CATALOG_CHANGES)
    if changes.where("breaks_reference").isEmpty():
        warehouse.replace(tables.load_product_catalog(incoming), nightly.DIM_PRODUCT)
    return changes


def rematch_sales(
    incoming: DataFrame, stored: DataFrame, fact: DataFrame, expenses: DataFrame, warehouse: Warehouse, run: Run | None = None
) -> DataFrame:
    """Find products of the ``incoming`` master for sales without one, write
    fact and reports anew, and return what changes per store and month.

    Products that the master drops keep their sales and their ``stored`` cost.
    A master that breaks a load rule, such as two products with one SKU, fails
    before anything is written."""
    incoming = tables.load_product_catalog(incoming)
    current = incoming.unionByName(stored.join(incoming, "product_id", "left_anti"))
    rematched = rematched_sales(fact, incoming)
    store = MonthlyFact(warehouse, nightly.FACT)
    store.rebuild(rematched.select(*schemas.FACT_COLUMNS), from_files=True)
    nightly.refresh_reports(warehouse, store.read(), current, expenses, run or Run())
    return warehouse.replace(restated_months(rematched, stored, current), RESTATED)
