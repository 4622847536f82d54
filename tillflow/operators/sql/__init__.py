"""Reference SQL for the jobs, written for DuckDB over the same input tables
(registered as views under their names).  Tests run each statement and compare its rows with the
Spark job's.

Statements that need the product dimension or the sales fact refer to the
views ``dim`` and ``fact`` (one batch of all POS rows) or ``ifact`` (export
files upserted in load order); ``reference_sql`` prefixes every statement
with the shared definitions in ``sales_fact.sql`` and
``incremental_fact.sql``, the strictly parsed export lines
(``export_typed``) of ``export_lines.sql`` and the basket lines (``bfact``)
of ``basket_fact.sql``.
"""

from __future__ import annotations

from importlib import resources

SHARED = ["sales_fact", "incremental_fact", "export_lines", "basket_fact"]

# Jobs whose rows are, by definition, those of another job: an export
# returns the rows it writes, and a restarted load ends with the fact of an
# uninterrupted one.
SAME_ROWS_AS = {
    "export_monthly_profitability": "monthly_profitability",
    "export_demand_forecast": "demand_forecast_7d_ma",
    "export_exceptions": "validation_findings",
    "restart_incremental_load": "incremental_fact_upsert",
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, shared definitions included."""
    body = _text(SAME_ROWS_AS.get(name, name))
    joiner = " " if body.lstrip().upper().startswith("SELECT") else ",\n"
    shared = ",\n".join(_text(name) for name in SHARED)
    return f"WITH {shared}{joiner}{body}"


def available() -> list[str]:
    files = [
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[: -len(".sql")] not in SHARED
    ]
    return sorted(files + list(SAME_ROWS_AS))
