"""Strict parsing of raw per-store POS export files.

Each export file arrives as text lines (``pos_export_lines``: file name, line
number, line text).  Line 1 is the header and empty lines are skipped.  A
data line must hold exactly six comma-separated fields; a field is either
enclosed in double quotes (a doubled quote inside stands for one quote) or
holds no comma or quote at all.  An unquoted empty field is null and a
quoted empty field is the empty string.

Typed values follow strict rules, and any line breaking one is malformed:

* ``quantity``: optional spaces, optional sign, digits; must fit ``int``;
* ``unit_price``: optional spaces, optional sign, digits with an optional
  fraction; rounded half away from zero to cents, its absolute value must
  stay below 10^8 (``NaN``, ``infinity`` and comma decimals are malformed);
* ``sale_ts``: ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS`` and an
  optional fraction of up to six digits, naming a real calendar time.

A file with any malformed line loads nothing.  Everything is done with
JVM-side string and cast expressions: parsing is a narrow map over lines,
and the per-file verdict is one small aggregate (one row per file) joined
back to the lines, so no file's lines are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schemas

# One CSV field: quoted (doubled quotes inside) or bare (no comma, no quote).
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = "^" + ",".join([_FIELD] * 6) + r"\z"
_INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

FIELDS = ["transaction_id", "store_id", "sku", "sale_ts", "quantity", "unit_price"]


def _field_value(i: int) -> Column:
    """Field ``i`` of a well-formed line: null when bare and empty, the inner
    text with doubled quotes undone when quoted, else the text as is."""
    raw = F.get("_fields", F.lit(i))
    quoted = raw.startswith('"')
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line (not the header, not empty) with its typed fields and
    a ``malformed`` flag; a malformed line's typed fields are null."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    # each field is matched with the comma before it, so one pass splits the line
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit("," + _FIELD), F.lit(1))
    shaped = data.withColumn("_shape_ok", F.col("line").rlike(_LINE)).withColumn("_fields", F.when(F.col("_shape_ok"), fields))
    texts = shaped.select(
        "export_file",
        "line_no",
        "line",
        "_shape_ok",
        *[_field_value(i).alias(f"_{name}") for i, name in enumerate(FIELDS)],
    )
    qty_text, price_text, ts_text = F.col("_quantity"), F.col("_unit_price"), F.col("_sale_ts")
    quantity = F.trim(qty_text).try_cast("int")
    unit_price = F.trim(price_text).try_cast(schemas.PRICE)
    sale_ts = ts_text.try_cast("timestamp_ntz")
    typed = texts.select(
        "export_file",
        "line_no",
        "line",
        F.col("_transaction_id").alias("transaction_id"),
        F.col("_store_id").alias("store_id"),
        F.col("_sku").alias("sku"),
        sale_ts.alias("sale_ts"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        (
            ~F.col("_shape_ok")
            | (qty_text.isNotNull() & (~qty_text.rlike(_INT_TEXT) | quantity.isNull()))
            | (price_text.isNotNull() & (~price_text.rlike(_DECIMAL_TEXT) | unit_price.isNull()))
            | (ts_text.isNotNull() & (~ts_text.rlike(_TIMESTAMP_TEXT) | sale_ts.isNull()))
        ).alias("malformed"),
    )
    return typed


def pos_type_violations(lines: DataFrame) -> DataFrame:
    """Raw export lines that fail to parse as a typed POS row, with their text."""
    return parse_lines(lines).where("malformed").select("export_file", "line_no", "line")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per export file of ``parse_lines`` holding a malformed line:
    how many, and the first one.  Map-side partial aggregation keeps the
    shuffle to one row per file and task."""
    return (
        parsed.where("malformed")
        .groupBy("export_file")
        .agg(F.count("*").alias("malformed_lines"), F.min("line_no").alias("first_malformed_line"))
    )


def sound_rows(parsed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Typed staging rows of the parsed files that are not ``rejected``, one
    row per data line, keyed by file and line number."""
    return parsed.join(rejected, "export_file", "left_anti").select(
        "export_file",
        "line_no",
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.POS_STAGING.fields],
    )


def load_pos_export_files(lines: DataFrame) -> DataFrame:
    """Typed staging rows of every export file without a malformed line."""
    parsed = parse_lines(lines)
    return sound_rows(parsed, rejected_files(parsed))
