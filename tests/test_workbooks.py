"""Sharded workbook export: format, shard laws, order, empty and oversized reports."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET
import zipfile

import pytest
from pyspark.sql import functions as F
from marquee.plans import workbooks as wb
from marquee.sources import StoreTables

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def read_sheet(path: str):
    """(header cells, data rows as text, sheet XML root, styles XML) of a written workbook."""
    with zipfile.ZipFile(path) as z:
        sheet = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
        styles = z.read("xl/styles.xml").decode()
    rows = []
    for row in sheet.find("m:sheetData", NS):
        cells = []
        for c in row:
            t = c.find("m:is/m:t", NS)
            v = c.find("m:v", NS)
            cells.append(t.text if t is not None else (v.text if v is not None else None))
        rows.append((int(row.get("r")), row, cells))
    return rows, sheet, styles


def test_workbook_format(tmp_path):
    # Made-up cells, including text that looks like a formula.
    data = wb.workbook_bytes("Exercise 1", ["Film Title", "n"], [12, 7],
                             [("=SUM(A1:A2)", 1), ("b", None), (None, 3)])
    path = tmp_path / "x.xlsx"
    path.write_bytes(data)
    rows, sheet, styles = read_sheet(str(path))
    assert rows[0][2] == ["Film Title", "n"] and rows[0][1].get("ht") == "20"
    assert rows[1][2][0] == "=SUM(A1:A2)"
    assert all(c.get("t") != "str" and c.find("m:f", NS) is None for c in rows[1][1])
    assert [c.get("s") for c in rows[1][1]] == ["2", "2"]
    pane = sheet.find("m:sheetViews/m:sheetView/m:pane", NS)
    assert pane.get("topLeftCell") == "A2" and pane.get("state") == "frozen"
    assert [c.get("width") for c in sheet.find("m:cols", NS)] == ["12", "7"]
    assert "FF2F5496" in styles and "FFDCE6F1" in styles and "<b/>" in styles


def test_money_is_a_number(tmp_path):
    from decimal import Decimal
    data = wb.workbook_bytes("Exercise 10", ["title", "rental_rate"], [9, 13],
                             [("Atlas", Decimal("4.99")), ("Zed", Decimal("100.00"))])
    path = tmp_path / "m.xlsx"
    path.write_bytes(data)
    rows, _, _ = read_sheet(str(path))
    cells = rows[1][1]
    assert cells[1].get("t") is None and cells[1].find("m:v", NS).text == "4.99"
    assert rows[2][2] == ["Zed", "100.00"]


def test_column_letters():
    assert [wb.column_letter(i) for i in (1, 26, 27, 52, 703)] == ["A", "Z", "AA", "AZ", "AAA"]


def test_empty_report_gets_header_only_shard(spark, tmp_path):
    df = spark.createDataFrame([], "category string, film_count bigint")
    manifest = wb.export_report_workbooks(df, "Exercise 4", str(tmp_path)).collect()
    assert [(m.shard, m.rows) for m in manifest] == [(0, 0)]
    rows, _, _ = read_sheet(manifest[0].path)
    assert [r[2] for r in rows] == [["category", "film_count"]]


def test_oversized_cell_fails_the_label(spark, tmp_path):
    df = spark.range(2).select(F.repeat(F.lit("x"), 40_000).alias("text"))
    with pytest.raises(wb.CellTooLong, match="Exercise 9"):
        wb.export_report_workbooks(df, "Exercise 9", str(tmp_path))
    assert not os.path.exists(tmp_path / "Exercise_9")


def test_widths_over_whole_report(spark, tmp_path):
    df = spark.createDataFrame([("ab",), ("x" * 100,), (None,)], "title string")
    manifest = wb.export_report_workbooks(df, "Exercise 1", str(tmp_path), 1).collect()
    assert len(manifest) == 3
    for m in manifest:
        _, sheet, _ = read_sheet(m.path)
        assert sheet.find("m:cols/m:col", NS).get("width") == "60"


def test_text_and_whole_numbers_survive(spark, tmp_path):
    """Text that XML or the _xHHHH_ form would change, and numbers beside nulls."""
    rows = [("a\rb", 2 ** 53 + 1), ("_x0041_", None), ("plain_text", 3)]
    frame = spark.createDataFrame(rows, "title string, n long").coalesce(1)
    for folder in (str(tmp_path / "a"), f"file:{tmp_path}/b", f"file://{tmp_path}/c"):
        manifest = wb.export_report_workbooks(frame, "Exercise 1", folder).collect()
        assert [(m.shard, m.rows) for m in manifest] == [(0, 3)]
        path = "/" + manifest[0].path.removeprefix("file:").lstrip("/")
        cells = [row[2] for row in read_sheet(path)[0][1:]]
        assert cells == [["a_x000D_b", "9007199254740993"], ["_x005F_x0041_"], ["plain_text", "3"]]


def test_only_oversized_cells_are_skipped(spark, tmp_path):
    from marquee.plans.export import Report

    def broken(*_):
        raise OSError("made-up storage failure")

    with pytest.raises(OSError):
        wb.export_workbooks(spark, StoreTables(spark, str(tmp_path)), str(tmp_path), str(tmp_path),
                            reports=(Report("Exercise 1", "price_list", broken),))
