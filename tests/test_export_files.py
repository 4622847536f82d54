"""Strict parsing of raw export lines: shapes, quoting, typed rules and
whole-file rejection, over small hand-written files (made up for the test)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tillflow.sources import export_files

HEADER = "transaction_id,store_id,sku,sale_ts,quantity,unit_price"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "export_file string, line_no bigint, line string")


GOOD = [
    HEADER,
    'T1,S000001," SKU-1  ",2025-06-18T12:13:34,1,4.99',
    'T2,S000001,"SKU ""X"" 12",2025-06-18 09:35:16.5, 2 ,1.005',
    ',S000001,"",2025-06-18 09:35:16.123456,,-0.5',
    'T4,S000001,"a,b",2024-02-29 00:00:00,+3,7',
    "",
]

BAD_LINES = [
    "T5,S000001,SKU,2025-06-20 10:00:00,abc,1.99",
    'T6,S000001,SKU,2025-06-20 10:00:00,2,"1,5"',
    "T7,S000001,SKU,2025-06-20 10:00:00,2,1.99,extra",
    "T8,S000001,SKU,2025-06-20 10:00:00,2",
    "T9,S000001,SKU,20/06/2025 10:00,2,1.99",
    "T10,S000001,SKU,infinity,2,1.99",
    "T11,S000001,SKU,2025-02-30 10:00:00,2,1.99",
    "T12,S000001,SKU,2025-06-20 10:00:00,2,NaN",
    "T13,S000001,SKU,2025-06-20 10:00:00,2.5,1.99",
    "T14,S000001,SKU,2025-06-20 10:00:00,3000000000,1.99",
    "T15,S000001,SKU,2025-06-20 10:00:00,2,99999999.995",
    'T16,S000001,"SKU,2025-06-20 10:00:00,2,1.99',
    "T17,S000001,SKU,2025-06-20 10:00:00.1234567,2,1.99",
    'T18,S000001,SKU,"",2,1.99',
]


def test_good_file_parses_every_data_line(spark):
    rows = export_files.load_pos_export_files(_lines(spark, {"good.csv": GOOD})).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5]
    r2, r3, r4, r5 = rows
    assert (r2.sku, r2.sale_ts, r2.quantity, r2.unit_price) == (" SKU-1  ", datetime(2025, 6, 18, 12, 13, 34), 1, Decimal("4.99"))
    assert (r3.sku, r3.sale_ts, r3.quantity, r3.unit_price) == ('SKU "X" 12', datetime(2025, 6, 18, 9, 35, 16, 500000), 2, Decimal("1.01"))
    assert (r4.transaction_id, r4.sku, r4.quantity, r4.unit_price) == (None, "", None, Decimal("-0.50"))
    assert (r5.sku, r5.quantity, r5.unit_price) == ("a,b", 3, Decimal("7.00"))


@pytest.mark.parametrize("bad", BAD_LINES)
def test_one_malformed_line_rejects_its_whole_file(spark, bad):
    lines = _lines(spark, {"good.csv": GOOD, "bad.csv": GOOD[:2] + [bad] + GOOD[2:]})
    loaded = export_files.load_pos_export_files(lines).select("export_file").distinct().collect()
    assert [r.export_file for r in loaded] == ["good.csv"]
    violations = export_files.pos_type_violations(lines).collect()
    assert [(r.export_file, r.line_no, r.line) for r in violations] == [("bad.csv", 3, bad)]


def test_header_only_and_empty_files_give_nothing(spark):
    lines = _lines(spark, {"empty.csv": [HEADER], "blank.csv": [HEADER, ""]})
    assert export_files.load_pos_export_files(lines).count() == 0
    assert export_files.pos_type_violations(lines).count() == 0
    assert export_files.rejected_files(export_files.parse_lines(lines)).count() == 0


def test_loaded_rows_are_one_per_data_line_of_clean_files(spark, sf_small):
    from tillflow import jobs

    loaded = jobs.load_pos_export_files(spark, sf_small)
    bad = jobs.pos_type_violations(spark, sf_small).select("export_file").distinct()
    raw = spark.read.parquet(f"{sf_small}/pos_export_lines.parquet")
    expected = raw.where("line_no > 1 AND line <> ''").join(bad, "export_file", "left_anti").count()
    assert loaded.count() == expected
    assert loaded.groupBy("export_file", "line_no").count().where("count > 1").count() == 0


def test_long_quoted_fields_load_and_a_trailing_carriage_return_does_not(spark):
    text = 'x""y' * 250_000
    good = f'T1,S1,"{text}",2025-06-20 10:00:00,1,1.99'
    lines = _lines(spark, {"a.csv": [HEADER, good], "b.csv": [HEADER, "T2,S1,A,2025-06-20 10:00:00,1,1.99\r"]})
    rows = export_files.load_pos_export_files(lines).collect()
    assert [(r.transaction_id, r.sku) for r in rows] == [("T1", 'x"y' * 250_000)]
