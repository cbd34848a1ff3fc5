"""The jobs over header cells, read from made-up tables and compared with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from demandgap.plans import headers, workbooks
from tests.test_workbooks import HEADER_SCHEMA, ROW_SCHEMA, UPLOAD_SCHEMA, _at

JAN, FEB, DEC = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2025, 12, 1)
BOTH = ["PLAN", "REQUEST"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Upload 2 has no month column, 3 has one in REQUEST only, 4 lacks REQUEST; 2 and 5 asked for diagnostics."""
    path = str(tmp_path_factory.mktemp("headers"))
    uploads = [(i, "w", None, "u", _at(1), _at(1), 1, ["PLAN"] if i == 4 else BOTH, i in (2, 5)) for i in (1, 2, 2, 3, 4, 5)]
    sheets = {
        (1, "PLAN"): ["SITE", "fev/26", "jan/26", "JAN-26", "dez/25"],
        (1, "REQUEST"): ["SITE", "jan/26"],
        (2, "PLAN"): ["SITE", None, "feb/26"],
        (2, "REQUEST"): ["SITE"],
        (3, "PLAN"): ["SITE", "janeiro/26"],
        (3, "REQUEST"): ["fev/26"],
        (4, "PLAN"): ["SITE"],
        (5, "PLAN"): ["jan/26", " Jan_26 ", "jan/26", ("2026-02-14", dt.date(2026, 2, 14))],
        (5, "Notas"): ["jan/26"],
    }
    cells = [(i, sheet, at, *(name if isinstance(name, tuple) else (name, None))) for (i, sheet), names in sheets.items() for at, name in enumerate(names)]
    rows = [(1, "PLAN", 1, ["NA", "1", "NA", "na"]), (1, "PLAN", 2, ["NA", "", None]), (1, "REQUEST", 1, ["null"]), (4, "PLAN", 1, ["NA"])]
    for name, data, schema in (("workbook_uploads", uploads, UPLOAD_SCHEMA), ("sheet_headers", cells, HEADER_SCHEMA), ("sheet_rows", rows, ROW_SCHEMA)):
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_uploads_without_months_are_listed(spark, folder):
    assert _rows(headers.require_month_columns(spark, folder)) == [(2,)]


def test_months_are_numbered_in_calendar_order(spark, folder):
    first = [row for row in _rows(headers.order_months(spark, folder)) if row[:2] == (1, "PLAN")]
    assert sorted(first, key=lambda row: row[4]) == [(1, "PLAN", 4, DEC, 1), (1, "PLAN", 2, JAN, 2), (1, "PLAN", 3, JAN, 3), (1, "PLAN", 1, FEB, 4)]


def test_diagnostics_show_how_each_header_is_read(spark, folder):
    assert _rows(headers.header_diagnostics(spark, folder)) == [
        (2, "PLAN", 0, "SITE", "site", False),
        (2, "PLAN", 1, "Unnamed: 1", "unnamed:/1", False),
        (2, "PLAN", 2, "feb/26", "feb/26", False),
        (2, "REQUEST", 0, "SITE", "site", False),
        (5, "PLAN", 0, "jan/26", "jan/26", True),
        (5, "PLAN", 1, " Jan_26 ", "jan/26", True),
        (5, "PLAN", 2, "jan/26.1", "jan/26.1", False),
        (5, "PLAN", 3, "2026-02-14", "fev/26", True),
    ]


def test_missing_markers_are_counted(spark, folder):
    assert _rows(workbooks.missing_marker_cells(spark, folder)) == [(1, "PLAN", "", 1), (1, "PLAN", "NA", 3), (1, "REQUEST", "null", 1)]
