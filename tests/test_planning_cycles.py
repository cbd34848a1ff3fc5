"""Spelling clean-up and the follow-up of requests, on made-up figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

from demandgap.functions.spelling import plain_form
from demandgap.plans.follow_up import request_follow_up_of
from demandgap.plans.spellings import RESPELLED, write_clean_export
from tests.test_workbooks import HEADER_SCHEMA, META, ROW_SCHEMA, UPLOAD_SCHEMA, _at, _sheet

JAN, FEB, MAR = (dt.date(2026, month, 1) for month in (1, 2, 3))


def test_spellings_of_one_value_share_a_form():
    assert {plain_form(x) for x in ("REPOSIÇÃO", "reposicao ", " Reposição")} == {"REPOSICAO"}
    assert plain_form("a \t b") == "A B" and plain_form("0012") != plain_form("12") and plain_form(" ") == ""


def test_the_commonest_spelling_replaces_the_others(spark):
    sites = ["B ", "b", "B ", None, "á", "A", "", " ", "C"]
    rows = [(i, site, *["x"] * (len(RESPELLED) - 1), "kept as it is ") for i, site in enumerate(sites)]
    lines = spark.createDataFrame(rows + rows[1:2] * 5, ["entry_id", *RESPELLED, "note"])
    out = tempfile.mkdtemp(prefix="demandgap-clean-")
    cleaned = write_clean_export(lines, out)
    assert cleaned.columns == lines.columns
    assert [r.site for r in cleaned.orderBy("entry_id").collect()] == ["B ", "B ", "B ", None, "A", "A", "", "", "C"]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/replacements").collect()} == {("site", "b", "B "), ("site", "á", "A"), ("site", " ", "")}
    again = write_clean_export(cleaned, tempfile.mkdtemp(prefix="demandgap-clean-"))
    assert sorted(map(str, again.collect())) == sorted(map(str, cleaned.collect()))


def test_requests_are_followed_into_the_next_plan(spark):
    """Upload 2 replaces 1 in the January cycle; site T is next planned in March, not February."""
    months = {1: ["jan/26", "fev/26"], 2: ["jan/26", "fev/26", "mar/26"], 3: ["fev/26", "mar/26"], 4: ["mar/26"]}
    uploads = [(i, "w.xlsx", None, "u", _at(i), _at(i), 1, ["PLAN", "REQUEST"], False) for i in months]
    headers = [cell for i, names in months.items() for sheet in ("PLAN", "REQUEST") for cell in _sheet(i, sheet, META + names)]

    def row(upload_id, sheet, row_no, site, need, *figures):
        return upload_id, sheet, row_no, [site, need, "A", "B", "M", "FC", "P", *figures]

    rows = [
        row(1, "REQUEST", 1, "S", "N", "900", "900"),
        row(2, "PLAN", 1, "S", "N", "1", "2", "3"),
        row(2, "REQUEST", 1, "S", "N", "4", "5", "x"),
        row(2, "REQUEST", 2, "S", "N", "1", "1", "1"),
        row(2, "REQUEST", 3, None, None, "0", "7", "0"),
        row(2, "REQUEST", 4, "T", "N", "0", "0", "8"),
        row(3, "PLAN", 1, "S", "N", "4", "2"),
        row(3, "PLAN", 2, None, "K", "6", "6"),
        row(3, "REQUEST", 1, "T", "N", "1", "1"),
        row(4, "PLAN", 1, "T", "N", "10"),
    ]
    tables = (spark.createDataFrame(*x) for x in ((uploads, UPLOAD_SCHEMA), (headers, HEADER_SCHEMA), (rows, ROW_SCHEMA)))
    assert {tuple(r) for r in request_follow_up_of(*tables).collect()} == {
        (JAN, "S", "N", JAN, 1, 5, FEB, None, None),
        (JAN, "S", "N", FEB, 2, 6, FEB, 4, 2),
        (JAN, "S", "N", MAR, 3, 1, FEB, 2, -1),
        (JAN, None, None, JAN, 0, 0, FEB, None, None),
        (JAN, None, None, FEB, 0, 7, FEB, 0, 7),
        (JAN, None, None, MAR, 0, 0, FEB, 0, 0),
        (JAN, "T", "N", JAN, 0, 0, MAR, None, None),
        (JAN, "T", "N", FEB, 0, 0, MAR, None, None),
        (JAN, "T", "N", MAR, 0, 8, MAR, 10, -2),
        (FEB, "T", "N", FEB, 0, 1, MAR, None, None),
        (FEB, "T", "N", MAR, 0, 1, MAR, 10, -9),
    }
