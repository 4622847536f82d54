"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sku(c: str | Column) -> Column:
    """Remove outer U+0020 spaces (tabs and other white space stay), then
    upper-case with the full Unicode mapping (``ß`` becomes ``SS``)."""
    return F.upper(F.trim(col(c)))


def normalize_label(c: str | Column) -> Column:
    """Case- and padding-insensitive form of a free-text label such as an
    expense type or category: outer spaces removed, lower-cased."""
    return F.lower(F.trim(col(c)))


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date (``trunc`` keeps the date type)."""
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date (date arithmetic only, so no session
    time zone is involved)."""
    d = col(c)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def _bounds(t: DataType) -> tuple[object, object] | None:
    if isinstance(t, DecimalType):
        limit = Decimal(10) ** (t.precision - t.scale)
        return -limit, limit
    if isinstance(t, IntegerType):
        return -(2**31) - 1, 2**31
    return None


def checked_cast(c: Column, t: DataType, what: str) -> Column:
    """Cast that fails the job when the value does not fit the target type,
    whatever the session's ANSI setting (decimals are rounded half away from
    zero to the target scale first)."""
    if isinstance(t, DecimalType):
        c = F.round(c, t.scale)
    lo, hi = _bounds(t)
    lo_lit = F.lit(lo).cast(DecimalType(38, 0)) if isinstance(lo, Decimal) else F.lit(lo)
    hi_lit = F.lit(hi).cast(DecimalType(38, 0)) if isinstance(hi, Decimal) else F.lit(hi)
    return (
        F.when((c <= lo_lit) | (c >= hi_lit), F.raise_error(F.lit(f"overflow: {what} does not fit {t.simpleString()}")))
        .otherwise(c)
        .cast(t)
    )


def money_product(qty: str | Column, price: str | Column) -> Column:
    """Exact ``quantity × price``; the integer widens to a decimal first."""
    return col(qty).cast(DecimalType(10, 0)) * col(price)


def require_not_null(c: str | Column, what: str) -> Column:
    """Return the column, failing the job on a null value."""
    c = col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null required value: {what}"))).otherwise(c)


def file_date(export_file: str | Column) -> Column:
    """The date in an export file name ``pos_YYYY-MM-DD.csv`` (or
    ``pos_<store>_YYYY-MM-DD.csv``)."""
    return F.to_date(F.regexp_extract(col(export_file), r"(\d{4}-\d{2}-\d{2})\.csv$", 1), "yyyy-MM-dd")
