"""The nightly run: load, build the fact, validate, report, forecast, export.

Two modes share one warehouse (a folder of versioned Parquet tables, see
``sinks.warehouse``):

* **snapshot** rebuilds the fact from the newest export file alone;
* **incremental** keeps the fact and applies every export file not yet
  applied, in load order, each validated under its own run id.

Every input is checked before anything is written: the product master and
the expense ledger must pass their load rules, the master must still hold
every product that kept sales refer to, and in snapshot mode the batch must
build (no null required column after deduplication, no revenue overflow).
Before anything is exported, the revenue of the fact must equal that of the
daily and monthly tables.  Replaced
tables become visible only when their new version is committed, so a run
that stops part-way leaves the previous versions in place.

Applied files are recorded in the ``runs`` table only after the fact that
contains them is committed and their findings are appended.  A restart
therefore re-applies at most the files of an unrecorded step; re-applying a
file changes nothing (the upsert is idempotent), and findings of a step
that was never recorded are ignored by every reader of the exception log,
which keeps only the runs that were recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillflow import schemas
from tillflow.operators import all_tills, forecast, incremental, quality, reports, sales
from tillflow.operators.constraints import raise_if_any, reference_violations
from tillflow.operators.joins import bounded_broadcast
from tillflow.plans.fact_store import MonthlyFact
from tillflow.plans.layout import write_clustered_expenses
from tillflow.runs import Run
from tillflow.sinks.exports import PLAIN_TIMES, write_sorted_csv
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import csv_files, tables

FACT = "fact_sales"
SNAPSHOT_FACT = "snapshot_fact_sales"  # apart, as a snapshot holds one export file only
BASKET_FACT = "basket_fact_sales"  # one row per basket line
JOINT_FACT = "joint_fact_sales"  # rows of all tills
ALL_TILLS = "all_tills_profitability"
DIM_PRODUCT = "dim_product"
EXCEPTION_LOG = "exception_log"
DAILY = "daily_sales_summary"
MONTHLY = "monthly_profitability"
FORECAST = "demand_forecast_7d_ma"
CONTROL_TOTALS = "control_totals"
RUNS = "runs"

RUN_RECORD = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("run_ts", TimestampType(), False),
        StructField("mode", StringType(), False),
        StructField("export_file", StringType(), False),
        StructField("recorded_at", TimestampType(), False),
    ]
)

LOG_FILE_RUN = StructType(schemas.EXCEPTIONS.fields)

MONTHLY_ORDER = ["month_start", "store_id"]
FORECAST_ORDER = ["store_id", "product_id", "as_of_date"]


def exception_order() -> list:
    """Export order of the exception log: newest run first, then issue
    type, then transaction id with nulls last."""
    return [F.desc("run_ts"), F.asc("issue_type"), F.asc_nulls_last("transaction_id")]


class BatchFailed(RuntimeError):
    """An export file whose batch cannot be built; the load stops before it."""


class TotalsDiffer(RuntimeError):
    """The reports do not add up to the revenue of the fact; nothing was exported."""


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of a run, as read from their sources."""

    catalog: DataFrame
    expenses: DataFrame
    pos: DataFrame

    @staticmethod
    def from_csv(spark: SparkSession, catalog_csv: str, expenses_csv: str, exports_folder: str) -> "Inputs":
        """Inputs from CSV files: the product master, the expense ledger and
        a folder of POS export files (export time = modification time)."""
        return Inputs(
            csv_files.read_product_catalog_csv(spark, catalog_csv),
            csv_files.read_store_expenses_csv(spark, expenses_csv),
            csv_files.read_pos_exports_with_times(spark, exports_folder),
        )

    @staticmethod
    def from_folder(spark: SparkSession, root: str) -> "Inputs":
        return Inputs(
            tables.read_table(spark, root, tables.PRODUCT_CATALOG),
            tables.read_table(spark, root, tables.STORE_EXPENSES),
            tables.read_table(spark, root, tables.POS_SALES_RAW),
        )


# -- the exception log and the run record ---------------------------------------

def exception_log(warehouse: Warehouse) -> DataFrame:
    """Every recorded run's findings (findings of unrecorded steps are left
    out).  The run list has one row per file and run; it is broadcast
    only while its size is within the broadcast bound."""
    log = warehouse.read_appended(EXCEPTION_LOG, LOG_FILE_RUN)
    recorded = warehouse.read_appended(RUNS, RUN_RECORD).select("run_id").distinct()
    return log.join(bounded_broadcast(recorded), "run_id", "left_semi").select(*schemas.EXCEPTION_COLUMNS)


def _record_runs(warehouse: Warehouse, mode: str, entries: Sequence[tuple[Run, str]]) -> None:
    now = datetime.now(timezone.utc)
    rows = [(r.run_id, r.run_ts, mode, name, now) for r, name in entries]
    warehouse.append(warehouse.spark.createDataFrame(rows, RUN_RECORD).coalesce(1), RUNS)


def applied_files(warehouse: Warehouse, mode: str = "incremental") -> DataFrame:
    return warehouse.read_appended(RUNS, RUN_RECORD).where(F.col("mode") == mode)


# -- shared steps ---------------------------------------------------------------

def check_reference_tables(inputs: Inputs, warehouse: Warehouse, fact_name: str = FACT) -> tuple[DataFrame, DataFrame]:
    """The product dimension and the expense ledger, checked in full and not yet stored.

    A master without a product that the kept fact ``fact_name`` refers to fails too: reports would lose its sales."""
    dim = tables.load_product_catalog(inputs.catalog)
    expenses = tables.load_store_expenses(inputs.expenses)
    sold = current_fact(warehouse, fact_name).select("product_id").distinct()
    raise_if_any(reference_violations(sold, dim, "product_id"), "product master lacks products with kept sales: it")
    return dim, expenses


def store_reference_tables(dim: DataFrame, expenses: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Replace the stored product dimension and expense ledger and return them as written."""
    ledger = write_clustered_expenses(expenses, warehouse)
    return warehouse.replace(dim, DIM_PRODUCT), ledger.select(*expenses.columns)


def _raise_on_failing(batch: DataFrame, what: str) -> None:
    failing = incremental.failing_files(batch).take(1)
    if failing:
        raise BatchFailed(f"{what}: export {failing[0].export_file} has {failing[0].failing_rows} row(s) that cannot be built")


def refresh_reports(warehouse: Warehouse, fact: DataFrame, dim: DataFrame, expenses: DataFrame, run: Run) -> dict[str, DataFrame]:
    """Replace the daily summary, monthly profitability and forecast tables
    from ``fact`` and return them as written."""
    return {
        DAILY: warehouse.replace(reports.daily_sales_summary(fact), DAILY),
        MONTHLY: warehouse.replace(reports.monthly_profitability(fact, dim, expenses, run), MONTHLY),
        FORECAST: warehouse.replace(forecast.demand_forecast(fact, run), FORECAST),
    }


def check_control_totals(warehouse: Warehouse, fact: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """Store the control totals of ``fact`` and its reports; fails if they do not balance."""
    totals = warehouse.replace(quality.control_totals(fact, written[DAILY], written[MONTHLY]), CONTROL_TOTALS)
    row = totals.first()
    if not row.balanced:
        raise TotalsDiffer(f"fact and reports differ in revenue: {row.asDict()}")
    return totals


def export_all(warehouse: Warehouse, written: dict[str, DataFrame], export_dir: str, batch_name: str) -> list[str]:
    """The whole exception log, monthly profitability and the forecast as
    sorted CSV files in ``export_dir`` (one folder per run)."""
    stem = batch_name.rsplit(".", 1)[0]
    return [
        write_sorted_csv(exception_log(warehouse), exception_order(), export_dir, f"{stem}_exceptions.csv", PLAIN_TIMES),
        write_sorted_csv(written[MONTHLY], MONTHLY_ORDER, export_dir, "monthly_profitability.csv"),
        write_sorted_csv(written[FORECAST], FORECAST_ORDER, export_dir, "demand_forecast_7d_ma.csv"),
    ]


# -- all tills ------------------------------------------------------------------

def report_all_tills(
    fact: DataFrame,
    basket_fact: DataFrame,
    dim: DataFrame,
    expenses: DataFrame,
    warehouse: Warehouse,
    export_dir: str,
    run: Run | None = None,
) -> DataFrame:
    """Write the joint fact of one-line and basket tills and all reports over
    it, export profitability and forecast, and return the profitability."""
    joint = warehouse.replace(all_tills.joint_fact(fact, basket_fact), JOINT_FACT)
    written = refresh_reports(warehouse, joint, dim, expenses, run or Run())
    check_control_totals(warehouse, joint, written)
    profit = warehouse.replace(all_tills.all_tills_profitability(joint, dim, expenses), ALL_TILLS)
    write_sorted_csv(profit, MONTHLY_ORDER, export_dir, f"{ALL_TILLS}.csv")
    write_sorted_csv(written[FORECAST], FORECAST_ORDER, export_dir, f"{FORECAST}.csv")
    return profit


# -- snapshot mode --------------------------------------------------------------

def run_snapshot(inputs: Inputs, warehouse: Warehouse, export_root: str, run: Run | None = None) -> DataFrame:
    """Rebuild everything from the newest export file; returns the run's
    one-row validation summary."""
    run = run or Run()
    dim = tables.load_product_catalog(inputs.catalog)
    expenses = tables.load_store_expenses(inputs.expenses)
    batch_name = tables.latest_export_name(inputs.pos)
    batch = tables.pos_rows(inputs.pos).where(F.col("export_file") == F.lit(batch_name))
    _raise_on_failing(batch, "snapshot")
    dim, expenses = store_reference_tables(dim, expenses, warehouse)

    store = MonthlyFact(warehouse, SNAPSHOT_FACT)
    store.rebuild(sales.build_fact(batch, dim))
    fact = store.read()
    findings = quality.validation_findings(batch, fact, run)
    warehouse.append(findings, EXCEPTION_LOG)
    written = refresh_reports(warehouse, fact, dim, expenses, run)
    check_control_totals(warehouse, fact, written)
    _record_runs(warehouse, "snapshot", [(run, batch_name)])
    export_all(warehouse, written, f"{export_root.rstrip('/')}/{run.run_id}", batch_name)
    return quality.validation_summary(exception_log(warehouse), run)


# -- incremental mode -----------------------------------------------------------

StopHook = Callable[[str, Sequence[str]], None]


def apply_pending(
    inputs: Inputs,
    dim: DataFrame,
    warehouse: Warehouse,
    files_per_step: int | None = None,
    stop_hook: StopHook | None = None,
) -> tuple[list[incremental.ExportFile], int | None]:
    """Apply every export file not yet recorded, in load order, in steps of
    ``files_per_step`` files (all at once by default).  Returns the files of
    the input in load order and the index of a failing file, if any; the
    files before it are applied.  ``stop_hook(stage, files)`` is called
    after each step's fact commit (``"fact"``) and after its record
    (``"recorded"``), so a caller can stop the load there."""
    spark = warehouse.spark
    pos = tables.pos_rows(inputs.pos)
    files = incremental.files_in_load_order(pos)
    done = {r.export_file for r in applied_files(warehouse).select("export_file").collect()}
    pending = [f for f in files if f.name not in done]
    names = [f.name for f in pending]
    pending_raw = pos.where(F.col("export_file").isin(names)) if names else pos.limit(0)
    with warehouse.intermediate(incremental.kept_by_file(pending_raw, dim, pending)) as kept:
        failing = incremental.first_failure(kept) if pending else None
        applicable = pending if failing is None else pending[:failing]
        store = MonthlyFact(warehouse, FACT)
        store.undo_unfinished(done)

        step = files_per_step or max(len(applicable), 1)
        for start in range(0, len(applicable), step):
            chunk = applicable[start : start + step]
            runs = [Run() for _ in chunk]
            run_table = incremental.file_runs(spark, chunk, runs, start + 1)
            chunk_raw = pos.join(run_table.select("export_file"), "export_file", "left_semi")
            chunk_kept = incremental.of_step(kept, start + 1, start + len(chunk))
            store.begin(chunk[0].name)
            before = store.read()
            store.upsert(incremental.merged_fact(chunk_kept), from_files=True)
            if stop_hook:
                stop_hook("fact", [f.name for f in chunk])
            findings = incremental.per_file_findings(chunk_raw, chunk_kept, before, run_table)
            warehouse.append(findings.select(*schemas.EXCEPTION_COLUMNS), EXCEPTION_LOG)
            _record_runs(warehouse, "incremental", list(zip(runs, [f.name for f in chunk])))
            if stop_hook:
                stop_hook("recorded", [f.name for f in chunk])
    failed = None if failing is None else files.index(pending[failing])
    return files, failed


def incremental_summary(warehouse: Warehouse) -> DataFrame:
    """One row per applied file: its run id and finding counts."""
    recorded = applied_files(warehouse).select("export_file", "run_id")
    log = warehouse.read_appended(EXCEPTION_LOG, LOG_FILE_RUN).join(bounded_broadcast(recorded), "run_id")
    return incremental.per_file_summary(log, recorded)


def load_and_report(
    inputs: Inputs,
    dim: DataFrame,
    expenses: DataFrame,
    warehouse: Warehouse,
    export_root: str,
    run: Run,
    files_per_step: int | None = None,
    stop_hook: StopHook | None = None,
) -> None:
    """Store the checked reference tables, apply pending export files, then rebuild reports and forecast once from
    the final fact and export them.  A failing file stops the run after the files before it are applied."""
    dim, expenses = store_reference_tables(dim, expenses, warehouse)
    files, failed = apply_pending(inputs, dim, warehouse, files_per_step, stop_hook)
    if failed is not None:
        raise BatchFailed(f"incremental: export {files[failed].name} cannot be built; earlier files are applied")
    fact = MonthlyFact(warehouse, FACT).read()
    written = refresh_reports(warehouse, fact, dim, expenses, run)
    check_control_totals(warehouse, fact, written)
    last = files[-1].name if files else "incremental"
    export_all(warehouse, written, f"{export_root.rstrip('/')}/{run.run_id}", last)


def run_incremental(
    inputs: Inputs,
    warehouse: Warehouse,
    export_root: str,
    files_per_step: int | None = None,
    stop_hook: StopHook | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Apply every export file not yet applied and refresh the reports; returns one row per applied file."""
    dim, expenses = check_reference_tables(inputs, warehouse)
    load_and_report(inputs, dim, expenses, warehouse, export_root, run or Run(), files_per_step, stop_hook)
    return incremental_summary(warehouse)


def run_nightly(inputs: Inputs, warehouse: Warehouse, export_root: str, mode: str = "snapshot", **options) -> DataFrame:
    """The nightly run in ``mode`` ``"snapshot"`` (rebuild from the newest
    export file) or ``"incremental"`` (apply every pending file in load
    order); returns the run's summary rows."""
    if mode == "snapshot":
        return run_snapshot(inputs, warehouse, export_root, **options)
    if mode == "incremental":
        return run_incremental(inputs, warehouse, export_root, **options)
    raise ValueError(f"unknown mode {mode!r}: use 'snapshot' or 'incremental'")


def current_fact(warehouse: Warehouse, name: str = FACT) -> DataFrame:
    """The kept sales fact of a warehouse: that of the incremental mode, or with ``SNAPSHOT_FACT`` the other one's."""
    return MonthlyFact(warehouse, name).read()
