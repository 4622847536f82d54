"""Named jobs over a folder of stored input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``product_catalog``, ``store_expenses``, ``pos_sales_raw``,
``pos_export_lines``, ``pos_basket_lines``, ``product_cost_history`` and
``product_catalog_next`` as Parquet) and returns a lazy DataFrame; nothing is
collected.  Jobs that publish a report stamp it with ``replay_run()`` so a
recomputation over equal inputs returns identical rows; the nightly
pipeline (``plans.nightly``) stamps a fresh run instead.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.operators import (
    all_tills,
    baskets,
    costs,
    estimates,
    expense_mix,
    forecast,
    incremental,
    margin_bridge,
    models,
    quality,
    reports,
    sales,
    versions,
)
from tillflow.plans import corrections, nightly, raw_files
from tillflow.plans.fact_store import MonthlyFact
from tillflow.plans.layout import store_date_range, write_clustered_expenses, write_clustered_fact
from tillflow.runs import replay_run
from tillflow.sinks.exports import PLAIN_TIMES, write_sorted_csv
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import export_files, tables
from tillflow.streaming import pos_stream


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_product_catalog(tables.read_table(spark, root, tables.PRODUCT_CATALOG))


def _expenses(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.STORE_EXPENSES)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.pos_rows(tables.read_table(spark, root, tables.POS_SALES_RAW))


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, work_folder(spark, "warehouse"))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact as written.  Writing computes every column, so a row that must fail the build fails each report."""
    return _warehouse(spark).replace(sales.build_fact(_raw(spark, root), _catalog(spark, root)), nightly.FACT)


# -- loads -------------------------------------------------------------------

def load_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _warehouse(spark).replace(_catalog(spark, root), nightly.DIM_PRODUCT)


def load_store_expenses(spark: SparkSession, root: str) -> DataFrame:
    expenses = tables.load_store_expenses(_expenses(spark, root))
    return write_clustered_expenses(expenses, _warehouse(spark)).select(*expenses.columns)


def load_latest_export(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_latest_export(tables.read_table(spark, root, tables.POS_SALES_RAW))


def load_pos_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Stores the rows of all sound export files, and a report of the rejected ones beside them."""
    warehouse = _warehouse(spark)
    lines = tables.read_table(spark, root, tables.POS_EXPORT_LINES)
    parsed = warehouse.replace(export_files.parse_lines(lines), raw_files.PARSED_LINES)
    rejected = warehouse.replace(export_files.rejected_files(parsed), "rejected_export_files")
    return warehouse.replace(export_files.sound_rows(parsed, rejected), raw_files.STAGING)


def pos_type_violations(spark: SparkSession, root: str) -> DataFrame:
    return export_files.pos_type_violations(tables.read_table(spark, root, tables.POS_EXPORT_LINES))


def catalog_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    from tillflow.operators.constraints import catalog_constraint_violations as rules

    return rules(tables.read_table(spark, root, tables.PRODUCT_CATALOG))


def expense_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    from tillflow.operators.constraints import expense_constraint_violations as rules

    return rules(_expenses(spark, root))


# -- fact --------------------------------------------------------------------

def build_fact(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


def fact_required_null_rows(spark: SparkSession, root: str) -> DataFrame:
    return sales.fact_required_null_rows(_raw(spark, root))


def incremental_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    store = MonthlyFact(_warehouse(spark), nightly.FACT)
    store.upsert(sales.merge_in_load_order(_raw(spark, root), _catalog(spark, root)))
    return store.read()


def build_basket_fact(spark: SparkSession, root: str) -> DataFrame:
    """One sales fact row per basket line, written as a table."""
    lines = tables.read_table(spark, root, tables.POS_BASKET_LINES)
    return _warehouse(spark).replace(sales.build_basket_fact(lines, _catalog(spark, root)), nightly.BASKET_FACT)


def store_sales_date_range_lookup(spark: SparkSession, root: str) -> DataFrame:
    clustered = clustered_fact_layout(spark, root)
    return store_date_range(clustered, "S000001", date(2024, 3, 1), date(2024, 3, 31)).select(*schemas.FACT_COLUMNS)


# -- reports -----------------------------------------------------------------

def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return _warehouse(spark).replace(reports.daily_sales_summary(_fact(spark, root)), nightly.DAILY)


def monthly_profitability(spark: SparkSession, root: str) -> DataFrame:
    fact, catalog = _fact(spark, root), _catalog(spark, root)
    report = reports.monthly_profitability(fact, catalog, _expenses(spark, root), replay_run())
    return _warehouse(spark).replace(report, nightly.MONTHLY)


def monthly_store_sales_cogs(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_store_sales_cogs(_fact(spark, root), _catalog(spark, root))


def monthly_store_expenses(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_expenses(_expenses(spark, root))


def expense_only_store_months(spark: SparkSession, root: str) -> DataFrame:
    return reports.expense_only_store_months(_fact(spark, root), _expenses(spark, root))


def sales_only_store_months(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_only_store_months(_fact(spark, root), _expenses(spark, root))


def daily_product_store_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_product_store_demand(_fact(spark, root))


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_store_sales(_fact(spark, root))


def weekly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_store_sales(_fact(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_sales_profile(_fact(spark, root))


def month_to_date_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_to_date_store_revenue(_fact(spark, root))


def store_month_expense_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_month_expense_breakdown(_expenses(spark, root))


def expense_double_entries(spark: SparkSession, root: str) -> DataFrame:
    return reports.expense_double_entries(_expenses(spark, root))


def store_profit_rank_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_profit_rank_monthly(monthly_profitability(spark, root))


def monthly_category_margin(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_category_margin(_fact(spark, root), _catalog(spark, root))


def supplier_monthly_cogs(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_monthly_cogs(_fact(spark, root), _catalog(spark, root))


def returns_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.returns_by_store_month(_fact(spark, root))


def below_cost_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.below_cost_sales(_fact(spark, root), _catalog(spark, root))


def unit_price_spread_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_price_spread_by_product_month(_fact(spark, root), _catalog(spark, root))


def top_products_per_store_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_per_store_month(_fact(spark, root))


def product_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_revenue_yoy(_fact(spark, root))


# -- forecasts -----------------------------------------------------------------

def demand_forecast_7d_ma(spark: SparkSession, root: str) -> DataFrame:
    return _warehouse(spark).replace(forecast.demand_forecast(_fact(spark, root), replay_run()), nightly.FORECAST)


def demand_forecast_calendar_7d(spark: SparkSession, root: str) -> DataFrame:
    return forecast.calendar_moving_average(forecast.daily_demand(_fact(spark, root)))


def forecast_backtest_error(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_backtest_error(forecast.daily_demand(_fact(spark, root)))


def sales_gaps(spark: SparkSession, root: str) -> DataFrame:
    return forecast.sales_gaps(forecast.daily_demand(_fact(spark, root)))


def exponential_smoothing_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.exponential_smoothing(forecast.daily_demand(_fact(spark, root)))


def daily_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return forecast.daily_revenue_anomalies(_fact(spark, root))


def price_elasticity_by_product(spark: SparkSession, root: str) -> DataFrame:
    return forecast.price_elasticity(_fact(spark, root))


# -- data quality ----------------------------------------------------------------

def validation_findings(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    warehouse = _warehouse(spark)
    warehouse.append(quality.validation_findings(raw, _fact(spark, root), replay_run()), nightly.EXCEPTION_LOG)
    return warehouse.read_appended(nightly.EXCEPTION_LOG, schemas.EXCEPTIONS)


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.validation_summary(validation_findings(spark, root), replay_run())


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    fact = _fact(spark, root)
    catalog = _catalog(spark, root)
    monthly = reports.monthly_profitability(fact, catalog, _expenses(spark, root), replay_run())
    return quality.control_totals(fact, reports.daily_sales_summary(fact), monthly)


def duplicate_transaction_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_transaction_groups(_raw(spark, root))


def unmatched_sku_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_sku_report(_fact(spark, root))


def exceptions_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.exceptions_by_day(validation_findings(spark, root))


def store_data_quality_score(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_data_quality_score(_raw(spark, root), _catalog(spark, root))


def export_file_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.export_file_profile(_raw(spark, root))


def late_arrival_by_sale_date(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_by_sale_date(_raw(spark, root))


def cross_export_corrections(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_export_corrections(_raw(spark, root))


def sku_repair_candidates(spark: SparkSession, root: str) -> DataFrame:
    return quality.sku_repair_candidates(_fact(spark, root), _catalog(spark, root))


# -- runs that write ---------------------------------------------------------------
#
# These jobs write tables and CSV files.  They write under a fresh folder in
# the session's checkpoint directory (``spark.checkpoint.dir``), which on a
# cluster is a shared folder every executor reaches; a local session without
# one gets a private temporary folder.

def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's outputs, inside the checkpoint directory."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tillflow-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/tillflow/{purpose}-{uuid.uuid4().hex}"


def _export(df: DataFrame, order, spark: SparkSession, file_name: str, options=None) -> DataFrame:
    folder = work_folder(spark, "exports")
    write_sorted_csv(df, order, folder, file_name, options)
    return df.orderBy(*order)


def export_monthly_profitability(spark: SparkSession, root: str) -> DataFrame:
    return _export(monthly_profitability(spark, root), nightly.MONTHLY_ORDER, spark, "monthly_profitability.csv")


def export_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _export(demand_forecast_7d_ma(spark, root), nightly.FORECAST_ORDER, spark, "demand_forecast_7d_ma.csv")


def export_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Append one run's findings over the whole POS table to an exception
    log and export the whole log, sorted, as one CSV."""
    return _export(validation_findings(spark, root), nightly.exception_order(), spark, f"{tables.POS_SALES_RAW}_exceptions.csv", PLAIN_TIMES)


def nightly_snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    folder = work_folder(spark, "nightly")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    return nightly.run_snapshot(nightly.Inputs.from_folder(spark, root), warehouse, f"{folder}/exports")


def nightly_incremental_run(spark: SparkSession, root: str) -> DataFrame:
    folder = work_folder(spark, "nightly")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    return nightly.run_incremental(nightly.Inputs.from_folder(spark, root), warehouse, f"{folder}/exports")


class _Stop(RuntimeError):
    pass


def restart_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """An incremental fact load stopped twice -- once between steps, once
    after a step's fact commit but before its record -- and restarted each
    time; returns the final fact, which equals an uninterrupted load."""
    inputs = nightly.Inputs.from_folder(spark, root)
    warehouse = Warehouse(spark, f"{work_folder(spark, 'restart')}/warehouse")
    dim = tables.load_product_catalog(inputs.catalog)
    files = incremental.files_in_load_order(tables.pos_rows(inputs.pos))
    step = max(len(files) // 4, 1)
    steps_seen = []

    def stop_at(stage: str, chunk) -> None:
        steps_seen.append(stage)
        if stage == "recorded" and steps_seen.count("recorded") == 1:
            raise _Stop("stopped between steps")
        if stage == "fact" and steps_seen.count("fact") == 3:
            raise _Stop("stopped inside a step")

    for _ in range(3):
        try:
            nightly.apply_pending(inputs, dim, warehouse, files_per_step=step, stop_hook=stop_at)
            break
        except _Stop:
            continue
    nightly.apply_pending(inputs, dim, warehouse, files_per_step=step)
    return nightly.current_fact(warehouse)


def clustered_fact_layout(spark: SparkSession, root: str) -> DataFrame:
    warehouse = Warehouse(spark, work_folder(spark, "layout"))
    return write_clustered_fact(_fact(spark, root), warehouse)


# -- the POS stream ------------------------------------------------------------------

def _stream_all(spark: SparkSession, root: str) -> pos_stream.PosStreamSink:
    """Land every export file of the POS table and stream them through."""
    folder = work_folder(spark, "stream")
    pos_stream.land_export_files(tables.read_table(spark, root, tables.POS_SALES_RAW), f"{folder}/landing")
    sink = pos_stream.PosStreamSink(Warehouse(spark, f"{folder}/warehouse"), _catalog(spark, root), f"{folder}/landing")
    pos_stream.run_available(spark, f"{folder}/landing", f"{folder}/checkpoint", sink)
    return sink


def streaming_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).fact()


def streaming_file_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).file_quality()


def streaming_exception_log(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).exception_log()


def streaming_daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).daily_product_sales()


def streaming_hourly_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).hourly_store_revenue()


def streaming_store_trading_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).trading_sessions()


def streaming_latest_store_activity(spark: SparkSession, root: str) -> DataFrame:
    return _stream_all(spark, root).latest_store_activity()


# -- estimates and models -------------------------------------------------------------

def approx_distinct_transactions_store_month(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_transactions(_raw(spark, root))


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_unit_price_quantiles(_fact(spark, root))


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    return estimates.top_skus(_raw(spark, root))


def sampled_monthly_revenue_estimate(spark: SparkSession, root: str) -> DataFrame:
    return estimates.sampled_monthly_revenue(_fact(spark, root))


def store_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.store_demand_clusters(_fact(spark, root), _catalog(spark, root))


def next_day_demand_model(spark: SparkSession, root: str) -> DataFrame:
    return models.next_day_demand(_fact(spark, root))


# -- further reports -------------------------------------------------------------------

def shrink_ratio_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.shrink_ratio_by_store_month(_fact(spark, root), _expenses(spark, root))


def voided_ring_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.voided_rings(_raw(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(build_basket_fact(spark, root))


def basket_value_by_register_hour(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_value_by_register_hour(build_basket_fact(spark, root))


def cogs_at_sale_date_cost(spark: SparkSession, root: str) -> DataFrame:
    history = tables.read_table(spark, root, tables.COST_HISTORY)
    return costs.cogs_at_sale_date_cost(_fact(spark, root), _catalog(spark, root), history)


def month_close_restatements(spark: SparkSession, root: str) -> DataFrame:
    return versions.month_close_restatements(_raw(spark, root))


def monthly_margin_bridge(spark: SparkSession, root: str) -> DataFrame:
    history = tables.read_table(spark, root, tables.COST_HISTORY)
    return margin_bridge.monthly_margin_bridge(_fact(spark, root), _catalog(spark, root), history)


def report_changes_by_export_file(spark: SparkSession, root: str) -> DataFrame:
    return versions.report_changes_by_file(_raw(spark, root), _catalog(spark, root))


def all_tills_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Both kinds of till in one fact, with the reports and exports over it."""
    fact, basket_fact, expenses = _fact(spark, root), build_basket_fact(spark, root), _expenses(spark, root)
    folder = work_folder(spark, "exports")
    return nightly.report_all_tills(fact, basket_fact, _catalog(spark, root), expenses, _warehouse(spark), folder, replay_run())


def returns_without_sale(spark: SparkSession, root: str) -> DataFrame:
    joint = all_tills.joint_fact(_fact(spark, root), build_basket_fact(spark, root))
    return all_tills.returns_without_sale(_warehouse(spark).replace(joint, nightly.JOINT_FACT))


def store_expense_mix_outliers(spark: SparkSession, root: str) -> DataFrame:
    return expense_mix.expense_mix_outliers(_expenses(spark, root))


# -- corrections and raw files ------------------------------------------------------------

def raw_files_nightly_run(spark: SparkSession, root: str) -> DataFrame:
    folder = work_folder(spark, "nightly")
    return raw_files.run_raw_files(
        tables.read_table(spark, root, tables.POS_EXPORT_LINES),
        tables.read_table(spark, root, tables.PRODUCT_CATALOG),
        _expenses(spark, root),
        Warehouse(spark, f"{folder}/warehouse"),
        f"{folder}/exports",
    )


def withdraw_export_file(spark: SparkSession, root: str, export_file: str = "pos_2025-03-15.csv") -> DataFrame:
    """Take back one export file that was loaded by mistake."""
    return corrections.withdraw_file(nightly.Inputs.from_folder(spark, root), export_file, _warehouse(spark))


def catalog_reload_check(spark: SparkSession, root: str) -> DataFrame:
    """Offer the next product master to a warehouse that holds the stored one and all sales."""
    warehouse = _warehouse(spark)
    dim = warehouse.replace(_catalog(spark, root), nightly.DIM_PRODUCT)
    fact = warehouse.replace(sales.build_fact(_raw(spark, root), dim), nightly.FACT)
    return corrections.reload_catalog(tables.read_table(spark, root, tables.PRODUCT_CATALOG_NEXT), fact, warehouse)


def rematch_sales_after_catalog_reload(spark: SparkSession, root: str) -> DataFrame:
    """Match sales of unknown products against the next product master."""
    incoming = tables.read_table(spark, root, tables.PRODUCT_CATALOG_NEXT)
    fact, expenses = _fact(spark, root), _expenses(spark, root)
    return corrections.rematch_sales(incoming, _catalog(spark, root), fact, expenses, _warehouse(spark), replay_run())
