"""Tables that jobs write, read back after two runs; versions and growth on worked figures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from demandgap.plans.report_tables import compare_demand_table
from demandgap.plans.versions import version_delta_of
from demandgap.plans.workbooks import compare_cycle, compare_cycle_of, latest_workbook_versions
from tests.frames import differences
from tests.test_workbooks import HEADER_SCHEMA, META, ROW_SCHEMA, UPLOAD_SCHEMA, _at, _sheet

JAN, FEB, MAR = (dt.date(2026, month, 1) for month in (1, 2, 3))
NEED = "Step1_Comparativo_Need"
SERIES = "Step1_Comparativo_Serie"


def _row(upload_id, sheet, row_no, series, *figures, brand="B"):
    return (upload_id, sheet, row_no, ["S", "N", series, brand, "M", "FC", "P", *figures])


@pytest.fixture(scope="module")
def book(spark):
    """Three made-up versions of one workbook; in the first, one series is missing and one is 0."""
    uploads = [(i, "w.xlsx", None, "u", _at(day), _at(day), 1, ["PLAN", "REQUEST"], False) for i, day in ((1, 2), (2, 4), (3, 3))]
    months = {1: ["jan/26", "fev/26"], 2: ["fev/26", "mar/26"], 3: ["jan/26"]}
    headers = [cell for i, names in months.items() for sheet in ("PLAN", "REQUEST") for cell in _sheet(i, sheet, META + names)]
    rows = [
        _row(1, "PLAN", 1, None, "5", "1"),
        _row(1, "PLAN", 2, "0", "7", "2"),
        _row(1, "PLAN", 3, "Z", "1", "1"),
        _row(1, "REQUEST", 1, None, "6", "1"),
        _row(1, "REQUEST", 2, "0", "9", "x"),
        _row(3, "PLAN", 1, "Z", "20"),
        _row(2, "PLAN", 1, "Z", "4", "8"),
        _row(2, "REQUEST", 1, "Z", "3", "3", brand=None),
    ]
    return tuple(spark.createDataFrame(*x) for x in ((uploads, UPLOAD_SCHEMA), (headers, HEADER_SCHEMA), (rows, ROW_SCHEMA)))


def test_rows_without_a_brand_are_outside_the_plan_domain(book):
    found = compare_cycle_of(*book).where("upload_id = 2").where(f"report = '{NEED}'").collect()
    assert {(tuple(r["keys"]), r.month, r.value) for r in found if r["keys"][0] == "S"} == {(("S", "N"), FEB, -4), (("S", "N"), MAR, -8), (("S", "N"), None, -12)}


def test_versions_are_compared_with_the_one_before(book):
    found = {(r.upload_id, r.previous_upload_id, r.month, r.plan_qty, r.request_qty, r.plan_delta, r.request_delta) for r in version_delta_of(*book).collect()}
    assert found == {
        (3, 1, JAN, 20, 0, 7, -15),
        (3, 1, FEB, 0, 0, -4, -1),
        (2, 3, JAN, 0, 0, -20, 0),
        (2, 3, FEB, 4, 3, 4, 3),
        (2, 3, MAR, 8, 3, 8, 3),
    }
