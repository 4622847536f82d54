"""The sales fact as it was, and as it would be without a file.

Every export file that holds a transaction brings one version of it, and the
version of the last loaded file is the one in the fact.  A version is thus
current from its own file until the next file that holds the transaction.
Questions about the fact at another time, or without some file, are answered
from these versions in one pass, without building a fact for each question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import money_product, month_start
from tillflow.operators.joins import attach_product, resolve_products
from tillflow.operators.reports import matched_sales
from tillflow.operators.sales import load_position, per_file_latest, price_lines

MICROS_PER_DAY = 86_400_000_000
VERSION_COLUMNS = ["store_id", "sku_norm", "sale_ts", "quantity", "unit_price"]


def _utc_midnight(day: Column) -> Column:
    """Microseconds since 1970 at which a date begins in UTC, whatever the session's zone."""
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def month_close_restatements(raw: DataFrame) -> DataFrame:
    """Revenue of each store and month when its books were closed, against
    what all files say now.

    A month closes with the files exported before the second day of the next
    month, 00:00 UTC.  Only a version's own month can count it, so each
    version is held against one closing time: it was in the closed fact if it
    was exported before that and the next version was not.  Grouping by
    transaction needs no shuffle beyond that of the versions."""
    in_order = Window.partitionBy("transaction_id").orderBy("exported_at", "export_file")
    month = month_start(F.col("sale_ts").cast("date"))
    versions = per_file_latest(raw).select(
        "transaction_id",
        "store_id",
        month.alias("month_start"),
        F.round(money_product("quantity", "unit_price"), 2).cast(schemas.LINE_MONEY).alias("revenue"),
        F.unix_micros("exported_at").alias("_from"),
        F.lead(F.unix_micros("exported_at")).over(in_order).alias("_to"),
    )
    closing = _utc_midnight(F.date_add(F.add_months("month_start", 1), 1))
    was_closed = (F.col("_from") < closing) & (F.col("_to").isNull() | (F.col("_to") >= closing))
    per_sale = (
        versions.where(was_closed | F.col("_to").isNull())
        .groupBy("transaction_id", "store_id", "month_start")
        .agg(
            F.max(F.when(was_closed, F.col("revenue"))).alias("closed"),
            F.max(F.when(F.col("_to").isNull(), F.col("revenue"))).alias("final"),
        )
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(schemas.SUM_MONEY)

    return (
        per_sale.groupBy("store_id", "month_start")
        .agg(
            total("closed").alias("closed_revenue"),
            total("final").alias("final_revenue"),
            F.count_if(F.col("closed").isNull()).alias("n_added"),
            F.count_if(F.col("final").isNull()).alias("n_dropped"),
            F.count_if(F.col("closed") != F.col("final")).alias("n_revalued"),
        )
        .select(
            "store_id",
            "month_start",
            "closed_revenue",
            "final_revenue",
            (F.col("final_revenue") - F.col("closed_revenue")).cast(schemas.MONEY_CHANGE).alias("change"),
            "n_added",
            "n_dropped",
            "n_revalued",
        )
    )


def report_changes_by_file(raw: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What each export file changed in revenue and cost of goods per store
    and month.

    A file adds its own version of a transaction and takes away the version
    before, in the month and store that each of them names.  Every version is
    thus counted twice: for its own file, and for the next file that holds the
    transaction."""
    in_order = Window.partitionBy("transaction_id").orderBy("exported_at", "export_file")
    versions = per_file_latest(raw).withColumn("next_file", F.lead("export_file").over(in_order))
    priced = attach_product(matched_sales(resolve_products(versions, dim_product)), dim_product, "unit_cost")
    entries = priced.select(
        F.explode(
            F.array(
                F.struct(F.col("export_file").alias("file"), F.lit(True).alias("written")),
                F.struct(F.col("next_file").alias("file"), F.lit(False).alias("written")),
            )
        ).alias("entry"),
        month_start(F.col("sale_ts").cast("date")).alias("month_start"),
        "store_id",
        F.round(money_product("quantity", "unit_price"), 2).alias("revenue"),
        money_product("quantity", "unit_cost").alias("cogs"),
    ).where(F.col("entry.file").isNotNull())
    written = F.col("entry.written")

    def change(column: str) -> Column:
        signed = F.when(written, F.col(column)).otherwise(-F.col(column))
        return F.sum(signed).cast(schemas.MONEY_CHANGE).alias(f"{column}_change")

    return entries.groupBy(F.col("entry.file").alias("export_file"), "month_start", "store_id").agg(
        F.count_if(written).alias("n_written"), F.count_if(~written).alias("n_overwritten"), change("revenue"), change("cogs")
    )


def last_two_versions(raw: DataFrame) -> DataFrame:
    """Each transaction's current version (``age`` 1) and the one it replaced (``age`` 2)."""
    newest_first = Window.partitionBy("transaction_id").orderBy(*load_position())
    return per_file_latest(raw).withColumn("age", F.row_number().over(newest_first)).where(F.col("age") <= 2)


def with_and_without(raw: DataFrame, export_file: str) -> DataFrame:
    """Each transaction's version with all files (``old``) and without
    ``export_file`` (``new``, null if no other file holds it).

    A file holds one version per transaction.  Where it holds the current one
    (``withdrawn``), the version before is valid again, or the transaction
    vanishes; elsewhere nothing changes."""
    same = F.col("export_file") == F.lit(export_file)
    row = F.struct(*VERSION_COLUMNS)
    sales = last_two_versions(raw).groupBy("transaction_id").agg(
        F.max(F.when(F.col("age") == 1, row)).alias("old"),
        F.max(F.when(F.col("age") == 2, row)).alias("earlier"),
        F.max(F.when(F.col("age") == 1, same)).alias("withdrawn"),
    )
    new = F.when(F.col("withdrawn"), F.col("earlier")).otherwise(F.col("old"))
    return sales.select("transaction_id", "withdrawn", "old", new.alias("new"))


def without_file(sales: DataFrame, dim_product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What taking back a file does, from the sales ``with_and_without`` it:
    the fact afterwards, and one row per transaction that changes."""
    kept = sales.where(F.col("new").isNotNull()).select("transaction_id", "new.*")
    fact = price_lines(resolve_products(kept, dim_product))

    def value(side: str, column: str) -> Column:
        row = F.col(side)
        if column == "sale_date":
            return row["sale_ts"].cast("date")
        if column == "revenue":
            return F.round(money_product(row["quantity"], row["unit_price"]), 2).cast(schemas.LINE_MONEY)
        return row[column]

    changed = sales.where(F.col("withdrawn") & ~F.col("old").eqNullSafe(F.col("new"))).select(
        "transaction_id",
        F.when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("reverted")).alias("change"),
        *[value(s, c).alias(f"{s}_{c}") for c in ("sale_date", "quantity", "revenue") for s in ("old", "new")],
    )
    return fact, changed
