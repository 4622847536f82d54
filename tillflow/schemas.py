"""Declared schemas of the pipeline's inputs and outputs.

Money is exact decimal throughout; wall-clock sale times carry no zone
(``timestamp_ntz``) while audit instants are zoned ``timestamp`` values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE = DecimalType(10, 2)
LINE_MONEY = DecimalType(12, 2)
MONTH_MONEY = DecimalType(14, 2)
SUM_MONEY = DecimalType(22, 2)
MONEY_CHANGE = DecimalType(23, 2)
TOTAL_MONEY = DecimalType(38, 2)
AVG_QTY = DecimalType(12, 3)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


CATALOG = _schema(
    ("product_id", StringType(), False),
    ("sku", StringType(), False),
    ("product_name", StringType(), False),
    ("category", StringType(), False),
    ("supplier", StringType(), False),
    ("unit_cost", PRICE, False),
)

EXPENSES = _schema(
    ("expense_id", StringType(), False),
    ("store_id", StringType(), False),
    ("expense_date", DateType(), False),
    ("expense_type", StringType(), False),
    ("amount", LINE_MONEY, False),
)

# One typed POS export row; every column may be null on load.
POS_STAGING = _schema(
    ("transaction_id", StringType(), True),
    ("store_id", StringType(), True),
    ("sku", StringType(), True),
    ("sale_ts", TimestampNTZType(), True),
    ("quantity", IntegerType(), True),
    ("unit_price", PRICE, True),
)

POS_RAW = StructType(
    POS_STAGING.fields
    + [
        StructField("export_file", StringType(), False),
        StructField("exported_at", TimestampType(), False),
    ]
)

FACT = _schema(
    ("transaction_id", StringType(), False),
    ("store_id", StringType(), False),
    ("product_id", StringType(), True),
    ("sku_norm", StringType(), False),
    ("sale_date", DateType(), False),
    ("sale_ts", TimestampNTZType(), False),
    ("quantity", IntegerType(), False),
    ("unit_price", PRICE, False),
    ("revenue", LINE_MONEY, False),
)
FACT_COLUMNS = [f.name for f in FACT.fields]

EXCEPTIONS = _schema(
    ("run_id", StringType(), False),
    ("run_ts", TimestampType(), False),
    ("issue_type", StringType(), False),
    ("transaction_id", StringType(), True),
    ("store_id", StringType(), True),
    ("sku", StringType(), True),
    ("sale_ts", TimestampNTZType(), True),
    ("detail", StringType(), True),
)
EXCEPTION_COLUMNS = [f.name for f in EXCEPTIONS.fields]

VALIDATION_SUMMARY = _schema(
    ("run_id", StringType(), False),
    ("invalid_quantity_rows", LongType(), False),
    ("invalid_unit_price_rows", LongType(), False),
    ("duplicate_transaction_rows", LongType(), False),
    ("missing_product_reference_rows", LongType(), False),
)
SUMMARY_COUNTS = [f.name for f in VALIDATION_SUMMARY.fields][1:]

CONTROL_TOTALS = _schema(
    ("fact_revenue", TOTAL_MONEY, False),
    ("unmatched_revenue", TOTAL_MONEY, False),
    ("daily_revenue", TOTAL_MONEY, False),
    ("monthly_revenue", TOTAL_MONEY, False),
    ("balanced", BooleanType(), False),
)
