"""Approximate and sampled summaries of POS data.

Each estimate is a single Spark aggregate whose partial state is combined
map-side (HyperLogLog++ sketches, quantile summaries, per-key counts), so a
hot key such as the carrier bag costs no more than any other and nothing
is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import month_start, normalize_sku
from tillflow.operators.reports import matched_sales

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# allowance is five standard errors.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01


def approx_distinct_transactions(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct transaction ids per store and month of sale time."""
    return (
        raw.where(F.col("transaction_id").isNotNull() & F.col("store_id").isNotNull() & F.col("sale_ts").isNotNull())
        .groupBy("store_id", month_start(F.col("sale_ts").cast("date")).alias("month_start"))
        .agg(F.approx_count_distinct("transaction_id", rsd=rsd).cast("double").alias("est_distinct_ids"))
    )


def approx_unit_price_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile price per product over matched
    fact rows with a positive quantity, with the exact line count."""
    q = F.percentile_approx(F.col("unit_price").cast("double"), [0.5, 0.9], accuracy)
    return (
        matched_sales(fact)
        .where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
        .select("product_id", "n_lines", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p90_price"))
    )


def top_skus(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent normalized SKUs on raw lines, repeats
    included.  Counting per SKU combines map-side, so the counts are exact
    at the cost of one small shuffle; only the top ``n`` rows are kept."""
    return (
        raw.where(F.col("sku").isNotNull())
        .groupBy(normalize_sku("sku").alias("sku_norm"))
        .agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
        .orderBy(F.desc("est_rows"), "sku_norm")
        .limit(n)
    )


def sampled_monthly_revenue(fact: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = None) -> DataFrame:
    """Revenue per store and month estimated from a Bernoulli sample of
    fact rows: sampled revenue divided by the sampling fraction."""
    sample = fact.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        sample.groupBy("store_id", month_start("sale_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("sample_rows"), F.sum("revenue").cast("double").alias("_sum"))
        .select("store_id", "month_start", "sample_rows", (F.col("_sum") / F.lit(fraction)).alias("est_revenue"))
    )
