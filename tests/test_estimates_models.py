"""Estimates within their stated error of the exact values, and models
scored on held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.functions.columns import month_start, normalize_sku


def test_distinct_ids_within_five_percent(spark, sf_small):
    est = jobs.approx_distinct_transactions_store_month(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/pos_sales_raw.parquet").where("transaction_id IS NOT NULL AND store_id IS NOT NULL AND sale_ts IS NOT NULL")
    exact = raw.groupBy("store_id", month_start(F.col("sale_ts").cast("date")).alias("month_start")).agg(
        F.countDistinct("transaction_id").alias("exact")
    )
    joined = exact.join(est, ["store_id", "month_start"], "full").collect()
    assert joined and all(r.exact is not None and r.est_distinct_ids is not None for r in joined)
    assert all(abs(r.est_distinct_ids - r.exact) <= 0.05 * r.exact for r in joined)


def test_price_quantile_ranks_within_one_percent(spark, sf_small):
    est = {r.product_id: r for r in jobs.approx_unit_price_quantiles(spark, sf_small).collect()}
    fact = jobs.build_fact(spark, sf_small).where("product_id IS NOT NULL AND quantity > 0")
    prices = {}
    for r in fact.select("product_id", F.col("unit_price").cast("double").alias("p")).collect():
        prices.setdefault(r.product_id, []).append(r.p)
    assert set(prices) == set(est)
    for pid, values in prices.items():
        values.sort()
        n = len(values)
        assert est[pid].n_lines == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in [(0.5, est[pid].p50_price), (0.9, est[pid].p90_price)]:
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - slack <= target <= hi + slack, (pid, q, got)


def test_top_skus_are_the_most_frequent(spark, sf_small):
    got = jobs.approx_top_skus(spark, sf_small).collect()
    raw = spark.read.parquet(f"{sf_small}/pos_sales_raw.parquet").where("sku IS NOT NULL")
    counts = {r.k: r.n for r in raw.groupBy(normalize_sku("sku").alias("k")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.est_rows - counts[r.sku_norm]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {k for k, n in counts.items() if n > twentieth + 0.002 * total}
    assert must <= {r.sku_norm for r in got}


def test_sampled_revenue_keeps_about_one_percent(spark, sf_small):
    fact = jobs.build_fact(spark, sf_small)
    est = jobs.sampled_monthly_revenue_estimate(spark, sf_small).collect()
    n = fact.count()
    sampled = sum(r.sample_rows for r in est)
    # a binomial(n, 0.01) count lies within 5 standard deviations
    assert abs(sampled - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1
    assert all(r.est_revenue == r.est_revenue for r in est)


def test_store_clusters_cover_every_selling_store(spark, sf_small):
    clusters = jobs.store_demand_clusters(spark, sf_small).collect()
    stores = {r.store_id for r in jobs.build_fact(spark, sf_small).where("product_id IS NOT NULL").select("store_id").distinct().collect()}
    assert {r.store_id for r in clusters} == stores
    assert all(r.distance_to_centre >= 0 for r in clusters)


def test_next_day_model_beats_simple_forecasts_on_held_out_days(spark, sf_small):
    scores = {r.method: r for r in jobs.next_day_demand_model(spark, sf_small).collect()}
    assert scores["gbt"].test_rows > 0 and scores["gbt"].train_rows > 0
    assert scores["gbt"].mae <= scores["training_mean"].mae
    assert scores["gbt"].mae <= scores["same_as_today"].mae
