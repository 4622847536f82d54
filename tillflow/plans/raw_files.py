"""The nightly run from the raw text of per-store export files.

Stores send their own files, so one bad file must not hold up the others.
Every file gets a status:

* ``malformed``: a line does not parse, so the file's rows cannot be trusted;
* ``unusable``: all lines parse, but a sale lacks a required value or its
  revenue is out of range, so the file has no valid batch;
* ``loaded``: applied to the kept fact, in the order of the file names.

Lines of rejected files are set aside with the reason, to be mended and sent
again under the same name.  Loaded files then go through the same steps as in
``nightly.run_incremental``, restarts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import money_product
from tillflow.operators import incremental, sales
from tillflow.plans import nightly
from tillflow.runs import Run
from tillflow.sinks.warehouse import Warehouse
from tillflow.sources import export_files

PARSED_LINES = "parsed_export_lines"
STAGING = "pos_staging"
FILE_STATUS = "export_file_status"
QUARANTINE = "quarantined_export_lines"


def file_status(lines: DataFrame, parsed: DataFrame, failing: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per export file, header-only files included: its status, line
    counts, and the deduplicated sales and revenue that it brings if loaded.

    ``failing`` lists the files of ``staging`` whose batch cannot be built."""
    files = lines.select("export_file").distinct()
    counts = parsed.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("malformed").alias("n_malformed")
    )
    usable = staging.join(failing, "export_file", "left_anti")
    kept = sales.keep_latest(sales.clean_sales(usable), within=("transaction_id", "export_file"))
    batches = kept.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(F.round(money_product("quantity", "unit_price"), 2)).cast(schemas.SUM_MONEY).alias("revenue"),
    )

    def or_zero(column: str):
        return F.coalesce(F.col(column), F.lit(0))

    return (
        files.join(counts, "export_file", "left")
        .join(failing.select("export_file", "failing_rows"), "export_file", "left")
        .join(batches, "export_file", "left")
        .select(
            "export_file",
            F.when(F.col("n_malformed") > 0, "malformed")
            .when(F.col("failing_rows") > 0, "unusable")
            .otherwise("loaded")
            .alias("status"),
            or_zero("n_lines").alias("n_lines"),
            or_zero("n_malformed").alias("n_malformed"),
            or_zero("n_transactions").alias("n_transactions"),
            or_zero("revenue").cast(schemas.SUM_MONEY).alias("revenue"),
        )
    )


def quarantined_lines(lines: DataFrame, rejected: DataFrame, failing: DataFrame) -> DataFrame:
    """All lines of rejected files, as received, with the reason."""
    reasons = rejected.select(
        "export_file",
        F.format_string("%d malformed line(s), the first is line %d", "malformed_lines", "first_malformed_line").alias("reason"),
    ).unionByName(
        failing.select(
            "export_file",
            F.format_string("%d sale(s) without a required value or with revenue out of range", "failing_rows").alias("reason"),
        )
    )
    return lines.join(reasons, "export_file").select("export_file", "line_no", "line", "reason")


def run_raw_files(
    lines: DataFrame, catalog: DataFrame, expenses: DataFrame, warehouse: Warehouse, export_root: str, run: Run | None = None
) -> DataFrame:
    """Load every sound export file of ``lines``, refresh and export the
    reports, and return one row per file with its status.

    A product master or expense ledger that breaks a load rule fails the run
    before anything is written."""
    run = run or Run()
    inputs = nightly.Inputs(catalog, expenses, lines)
    dim, ledger = nightly.check_reference_tables(inputs, warehouse)

    parsed = warehouse.replace(export_files.parse_lines(lines), PARSED_LINES)
    rejected = export_files.rejected_files(parsed)
    # all files count as exported at the same time, so that their names decide the order
    exported_at = F.lit(run.run_ts).cast("timestamp").alias("exported_at")
    staging = warehouse.replace(export_files.sound_rows(parsed, rejected).select("*", exported_at), STAGING)
    failing = warehouse.replace(incremental.failing_files(staging), "unusable_export_files")
    status = warehouse.replace(file_status(lines, parsed, failing, staging), FILE_STATUS)
    warehouse.append(quarantined_lines(lines, rejected, failing), QUARANTINE)

    loaded = nightly.Inputs(catalog, expenses, staging.join(failing, "export_file", "left_anti"))
    nightly.load_and_report(loaded, dim, ledger, warehouse, export_root, run)
    return status
