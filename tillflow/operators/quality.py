"""Data-quality findings, reconciliation and profiles of POS data.

Validation rules log a finding and let the row through: a bad quantity or
price stays in the fact and the reports.  One input row can trip several
rules, and identical findings are all kept.  All findings of one run share
one ``run_id`` and ``run_ts``, fixed on the driver before any job starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillflow import schemas
from tillflow.functions.columns import file_date, normalize_sku
from tillflow.operators.joins import bounded_broadcast, product_lookup
from tillflow.operators.sales import by_transaction, clean_sales, keep_latest
from tillflow.runs import Run

INVALID_QUANTITY = "invalid_quantity"
INVALID_UNIT_PRICE = "invalid_unit_price"
DUPLICATE_ID = "duplicate_transaction_id_in_export"
MISSING_PRODUCT = "missing_product_reference"

# Detail texts logged with each finding type, as the exception log stores them.
DETAIL = {
    INVALID_QUANTITY: "quantity <= 0",
    INVALID_UNIT_PRICE: "unit_price < 0",
    DUPLICATE_ID: "transaction_id appears multiple times in the same export",
    MISSING_PRODUCT: "SKU not found in dim_product",
}

FINDING_COLUMNS = ["issue_type", "transaction_id", "store_id", "sku", "sale_ts"]


def bad_quantity() -> Column:
    return F.col("quantity").isNull() | (F.col("quantity") <= 0)


def bad_unit_price() -> Column:
    """A null or negative price; zero is a valid (free) price."""
    return F.col("unit_price").isNull() | (F.col("unit_price") < 0)


def row_findings(staging: DataFrame) -> DataFrame:
    """Quantity and price findings, one per raw row and broken rule (rows
    without an id and exact repeats included), from a single scan."""
    hits = F.array(
        F.when(bad_quantity(), F.lit(INVALID_QUANTITY)),
        F.when(bad_unit_price(), F.lit(INVALID_UNIT_PRICE)),
    )
    return (
        staging.where(bad_quantity() | bad_unit_price())
        .select(F.explode(F.array_compact(hits)).alias("issue_type"), "transaction_id", "store_id", "sku", "sale_ts")
    )


def duplicate_groups(staging: DataFrame) -> DataFrame:
    """Ids on two or more rows of the batch, with the row count and the
    separate minima of store, raw SKU and sale time (nulls ignored), which
    need not come from one row."""
    return (
        staging.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("store_id").alias("store_id"),
            F.min("sku").alias("sku"),
            F.min("sale_ts").alias("sale_ts"),
        )
        .where(F.col("n") > 1)
    )


def duplicate_findings(staging: DataFrame) -> DataFrame:
    return duplicate_groups(staging).select(F.lit(DUPLICATE_ID).alias("issue_type"), "transaction_id", "store_id", "sku", "sale_ts")


def batch_dates(staging: DataFrame) -> DataFrame:
    """Distinct sale dates of a raw batch (null times have no date)."""
    return staging.select(F.col("sale_ts").cast("date").alias("sale_date")).where(F.col("sale_date").isNotNull()).distinct()


def missing_product_findings(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Fact rows without a product whose sale date occurs in the batch,
    reported with the normalized SKU."""
    return (
        fact.where(F.col("product_id").isNull())
        .join(batch_dates(staging), "sale_date", "left_semi")
        .select(F.lit(MISSING_PRODUCT).alias("issue_type"), "transaction_id", "store_id", F.col("sku_norm").alias("sku"), "sale_ts")
    )


def with_run(findings: DataFrame, run: Run) -> DataFrame:
    """Stamp findings with the run and their detail text, in log order."""
    detail = F.create_map(*[F.lit(x) for kv in DETAIL.items() for x in kv])[F.col("issue_type")]
    return findings.select(
        F.lit(run.run_id).alias("run_id"),
        F.lit(run.run_ts).cast("timestamp").alias("run_ts"),
        *FINDING_COLUMNS,
        detail.alias("detail"),
    )


def validation_findings(staging: DataFrame, fact: DataFrame, run: Run) -> DataFrame:
    """All four rules over one batch under one run id."""
    found = (
        row_findings(staging)
        .unionByName(duplicate_findings(staging))
        .unionByName(missing_product_findings(fact, staging))
    )
    return with_run(found, run)


def validation_summary(findings: DataFrame, run: Run) -> DataFrame:
    """One row of finding counts per type for ``run``; zeros when clean (a
    global aggregate returns its row even over no input)."""
    mine = findings.where(F.col("run_id") == F.lit(run.run_id))

    def count(issue: str) -> Column:
        return F.count_if(F.col("issue_type") == F.lit(issue))

    return mine.agg(
        count(INVALID_QUANTITY).alias("invalid_quantity_rows"),
        count(INVALID_UNIT_PRICE).alias("invalid_unit_price_rows"),
        count(DUPLICATE_ID).alias("duplicate_transaction_rows"),
        count(MISSING_PRODUCT).alias("missing_product_reference_rows"),
    ).select(F.lit(run.run_id).alias("run_id"), *schemas.SUMMARY_COUNTS)


def control_totals(fact: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row reconciling fact revenue with both rollups: matched fact
    revenue must equal daily and monthly revenue exactly.  The three inputs
    are stacked as one column each and summed by a single global aggregate,
    which returns its row even when every input is empty."""
    total = schemas.TOTAL_MONEY
    none = F.lit(None).cast(total)

    def amounts(fact_rev, unmatched, daily_rev, monthly_rev) -> list[Column]:
        return [
            fact_rev.cast(total).alias("fact_revenue"),
            unmatched.cast(total).alias("unmatched_revenue"),
            daily_rev.cast(total).alias("daily_revenue"),
            monthly_rev.cast(total).alias("monthly_revenue"),
        ]

    stacked = (
        fact.select(*amounts(F.col("revenue"), F.when(F.col("product_id").isNull(), F.col("revenue")), none, none))
        .unionByName(daily.select(*amounts(none, none, F.col("total_revenue"), none)))
        .unionByName(monthly.select(*amounts(none, none, none, F.col("revenue"))))
    )
    names = ["fact_revenue", "unmatched_revenue", "daily_revenue", "monthly_revenue"]
    sums = stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(total).alias(c) for c in names])
    matched = F.col("fact_revenue") - F.col("unmatched_revenue")
    balanced = (matched == F.col("daily_revenue")) & (F.col("daily_revenue") == F.col("monthly_revenue"))
    return sums.withColumn("balanced", balanced.cast(BooleanType()))


# -- profiles and reports on raw POS data -------------------------------------

def duplicate_transaction_groups(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows: how many rows, how many distinct rows
    (over the six source columns, nulls equal), how many files, and the
    range of their sale times.

    Nearly all ids occur once.  They are dropped before rows are compared,
    so that no task holds a table of all its ids."""
    row = F.struct("transaction_id", "store_id", "sku", "sale_ts", "quantity", "unit_price")
    copies = F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))
    return (
        by_transaction(raw)
        .withColumn("_copies", copies)
        .where(F.col("_copies") > 1)
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(row).alias("n_distinct_rows"),
            F.count_distinct("export_file").alias("n_files"),
            F.min("sale_ts").alias("min_sale_ts"),
            F.max("sale_ts").alias("max_sale_ts"),
        )
    )


def unmatched_sku_report(fact: DataFrame) -> DataFrame:
    """Sales per normalized SKU that matches no product."""
    return (
        fact.where(F.col("product_id").isNull())
        .groupBy("sku_norm")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.sum("quantity").alias("total_qty"),
            F.sum("revenue").alias("total_revenue"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.count_distinct("store_id").alias("n_stores"),
        )
    )


def exceptions_by_day(findings: DataFrame) -> DataFrame:
    """Finding counts per sale date of the finding and issue type."""
    return (
        findings.withColumn("finding_date", F.col("sale_ts").cast("date"))
        .groupBy("finding_date", "issue_type")
        .agg(F.count(F.lit(1)).alias("n_findings"))
    )


def store_data_quality_score(raw: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Share of each store's raw lines with a defect: no id, a bad quantity
    or price, or a SKU that is missing or matches no product."""
    lines = raw.where(F.col("store_id").isNotNull()).withColumn("sku_norm", normalize_sku("sku"))
    looked_up = lines.join(product_lookup(dim_product), "sku_norm", "left")
    flagged = F.col("transaction_id").isNull() | bad_quantity() | bad_unit_price() | F.col("product_id").isNull()
    return (
        looked_up.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(flagged).alias("n_flagged"))
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_rows"))
    )


def export_file_profile(raw: DataFrame) -> DataFrame:
    """Per export file: rows, missing ids, distinct and repeated ids, late
    lines (sale date more than a day before the file's date) and the sale
    date range.  Aggregated per file and id first, so a file's rows are
    never gathered in one place."""
    sale_date = F.col("sale_ts").cast("date")
    late = F.datediff(file_date("export_file"), sale_date) > 1
    per_id = raw.groupBy("export_file", "transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("late"),
        F.min(sale_date).alias("lo"),
        F.max(sale_date).alias("hi"),
        F.max("exported_at").alias("exported_at"),
    )
    has_id = F.col("transaction_id").isNotNull()
    return per_id.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_ids"),
        F.count_if(has_id).alias("n_distinct_ids"),
        F.count_if(has_id & (F.col("n") > 1)).alias("n_repeated_ids"),
        F.sum("late").alias("n_late"),
        F.min("lo").alias("min_sale_date"),
        F.max("hi").alias("max_sale_date"),
    )


def late_arrival_by_sale_date(raw: DataFrame) -> DataFrame:
    """Per sale date, how many raw lines arrived in an export more than a
    day after it, and the longest delay."""
    lag = F.datediff(file_date("export_file"), F.col("sale_ts").cast("date"))
    return (
        raw.where(F.col("sale_ts").isNotNull())
        .select(F.col("sale_ts").cast("date").alias("sale_date"), lag.alias("lag_days"))
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag_days") > 1).alias("n_late"),
            F.max("lag_days").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_rows"))
    )


def cross_export_corrections(raw: DataFrame) -> DataFrame:
    """Ids resent in a later export file: the first and last file holding
    each (by export time, then name) and what the later row changed."""
    per_file = keep_latest(clean_sales(raw), within=("transaction_id", "export_file"))
    position = F.struct("exported_at", "export_file")
    chosen = F.struct("export_file", "quantity", "sale_ts")
    return (
        per_file.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min_by(chosen, position).alias("first"),
            F.max_by(chosen, position).alias("last"),
        )
        .where(F.col("n_files") > 1)
        .select(
            "transaction_id",
            "n_files",
            F.col("first.export_file").alias("first_file"),
            F.col("last.export_file").alias("last_file"),
            F.col("first.quantity").alias("first_quantity"),
            F.col("last.quantity").alias("last_quantity"),
            F.col("first.sale_ts").alias("first_sale_ts"),
            F.col("last.sale_ts").alias("last_sale_ts"),
            (F.col("first.sale_ts").cast("date") != F.col("last.sale_ts").cast("date")).alias("date_moved"),
        )
    )


def sku_match_key(c: Column) -> Column:
    """A SKU with everything but A-Z and 0-9 removed after upper-casing, so
    punctuation, spacing and hidden characters do not matter."""
    return F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")


def sku_repair_candidates(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Catalog products whose SKU has the same non-empty match key as an
    unmatched till SKU.  Both sides are reduced first: unmatched SKUs to one
    row each, the catalog to its keys (broadcast when small)."""
    unmatched = (
        fact.where(F.col("product_id").isNull())
        .groupBy("sku_norm")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
        .withColumn("key", sku_match_key(F.col("sku_norm")))
        .where(F.col("key") != "")
    )
    catalog = bounded_broadcast(
        dim_product.select("product_id", F.col("sku").alias("catalog_sku"), sku_match_key(F.col("sku")).alias("key")).where(
            F.col("key") != ""
        )
    )
    return unmatched.join(catalog, "key").select("sku_norm", "product_id", "catalog_sku", "n_transactions")


def voided_rings(raw: DataFrame) -> DataFrame:
    """Transactions rung more than once within one export file with other
    values (a voided ring and a later one): per file and id, how many rings
    and how many distinct rings, and the first and last ring by sale time
    (nulls last), which the fact build keeps and drops."""
    ring = F.struct("store_id", "sku", "sale_ts", "quantity", "unit_price")
    # a total order without nulls inside: each value after its null flag
    keys = []
    for c, empty in [("sale_ts", F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")), ("quantity", F.lit(0)), ("unit_price", F.lit(0)), ("store_id", F.lit("")), ("sku", F.lit(""))]:
        keys += [F.col(c).isNull().alias(f"{c}_missing"), F.coalesce(F.col(c), empty).alias(c)]
    order = F.struct(*keys)
    return (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy("export_file", "transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rings"),
            F.count_distinct(ring).alias("n_distinct_rings"),
            F.min_by(F.struct("sale_ts", "quantity", "unit_price"), order).alias("first"),
            F.max_by(F.struct("sale_ts", "quantity", "unit_price"), order).alias("last"),
        )
        .where(F.col("n_distinct_rings") > 1)
        .select(
            "export_file",
            "transaction_id",
            "n_rings",
            "n_distinct_rings",
            F.col("first.sale_ts").alias("first_sale_ts"),
            F.col("first.quantity").alias("first_quantity"),
            F.col("last.sale_ts").alias("last_sale_ts"),
            F.col("last.quantity").alias("last_quantity"),
        )
    )
