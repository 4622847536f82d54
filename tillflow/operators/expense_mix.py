"""Store-months whose expenses are made up unlike the rest of the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import month_start, normalize_label

# Sample standard deviations above the mean distance that make an outlier.
OUTLIER_DEVIATIONS = 2


def expense_mix_outliers(expenses: DataFrame, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """The expense mix of each outlier store-month, one row per expense type
    of the ledger, with zero for a type that the store-month lacks.

    The distance of a mix from the usual one is half the sum of the absolute
    differences of shares (0: the same mix, 1: nothing in common).  A type that
    a store-month lacks differs by its whole usual share, so distances need
    only the types that are there; the full list is laid out for the outliers
    alone.  Store-months without a positive total have no mix and are left
    out."""
    amounts = (
        expenses.groupBy(
            month_start("expense_date").alias("month_start"), "store_id", normalize_label("expense_type").alias("expense_type")
        )
        .agg(F.sum("amount").alias("amount"))
    )
    by_type = amounts.groupBy("expense_type").agg(F.sum("amount").alias("type_amount"))
    ledger = by_type.agg(
        F.sum("type_amount").cast("double").alias("total"),
        F.collect_list(F.struct("expense_type", F.col("type_amount").cast("double").alias("amount"))).alias("types"),
    )
    usual = ledger.select(
        F.transform(
            "types", lambda t: F.struct(t["expense_type"].alias("expense_type"), F.try_divide(t["amount"], F.col("total")).alias("usual_share"))
        ).alias("mix")
    )
    by_type_share = usual.select(F.inline("mix"))

    months = amounts.groupBy("month_start", "store_id").agg(F.sum("amount").alias("total")).where(F.col("total") > 0)
    share = F.col("amount").cast("double") / F.col("total").cast("double")
    distances = (
        amounts.join(months, ["month_start", "store_id"])
        .join(by_type_share, "expense_type")
        .groupBy("month_start", "store_id", "total")
        .agg(
            ((F.sum(F.abs(share - F.col("usual_share")) - F.col("usual_share")) + 1) / 2).alias("mix_distance"),
            F.map_from_entries(F.collect_list(F.struct("expense_type", "amount"))).alias("amounts"),
        )
    )
    limit = distances.agg(F.avg("mix_distance") + deviations * F.stddev_samp("mix_distance")).scalar()
    none = F.lit(0).cast(schemas.SUM_MONEY)
    return (
        distances.where(F.col("mix_distance") > limit)
        .withColumn("mix", usual.scalar())
        .select("month_start", "store_id", "total", "amounts", "mix_distance", F.inline("mix"))
        .withColumn("amount", F.coalesce(F.try_element_at("amounts", F.col("expense_type")).cast(schemas.SUM_MONEY), none))
        .select("month_start", "store_id", "expense_type", "amount", share.alias("share"), "usual_share", "mix_distance")
    )
