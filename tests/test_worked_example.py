"""One made-up workbook and its four reports, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandgap.constants import TOTAL_LABEL
from demandgap.plans.demand import all_reports_of
from demandgap.plans.workbooks import compare_cycle_of, demand_of, scanned_rows
from tests.test_workbooks import HEADER_SCHEMA, ROW_SCHEMA, UPLOAD_SCHEMA, _at

SHEETS = {
    "PLAN": """\
SITE,PRODUCT NEED,PRODUCT SERIES,PRODUCT BRAND,PRODUCT MARKET,DEMAND TYPE,PRODUCT,jan/26,dez/25,NOTE
S1,N1,A,B1,BR,FC,P1,20,10,matched
S1,N1,A,B1,BR,FC,P1,x,5,repeated key and bad number
S1,N1,A,B1,BR,FIRM,P1,0,100,not forecast
S1,N2,,B2,EX,FC,P2,,7,null series
S2,N1,C,B1,BR,FC,P3,40,30,plan only
S2,N1,C,,BR,FC,P4,999,999,null brand is dropped
""",
    "REQUEST": """\
SITE,PRODUCT NEED,PRODUCT SERIES,PRODUCT BRAND,PRODUCT MARKET,DEMAND TYPE,PRODUCT,jan/26,dez/25,NOTE
S1,N1,A,B1,BR,FC,P1,15,18,matched
S1,N1,A,B1,BR,fc,P1,1,90,lower case is not FC
S1,N2,,B2,EX,FC,P2,,9,null series matches
S2,N2,D,B2,BR,FC,P5,2.5,1200,new combination is kept
S9,N1,A,B1,BR,FC,P1,500,500,unknown site is dropped
""",
}

REPORTS = {
    "Step1_Comparativo_Need": """\
site,product_need,dez/25,jan/26,total
S1,N1,-7,-4,-11
S1,N2,2,0,2
S2,N1,-30,-40,-70
S2,N2,1200,2.5,1202.5
TOTAL GERAL,TOTAL GERAL,1165,-41.5,1123.5
""",
    "Resumo_Request_Product_Need": """\
site,product_need,dez/25,jan/26,total
S1,N1,108,16,124
S1,N2,9,0,9
S2,N2,1200,2.5,1202.5
TOTAL GERAL,TOTAL GERAL,1317,18.5,1335.5
""",
    "Step1_Comparativo_Serie": """\
site,product_need,product_series,product_brand,product_market,dez/25,jan/26,total
S1,N1,A,B1,BR,-7,-4,-11
S1,N2,0,B2,EX,2,0,2
S2,N1,C,B1,BR,-30,-40,-70
S2,N2,D,B2,BR,1200,2.5,1202.5
TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,1165,-41.5,1123.5
""",
    "REQ x PLAN FC - Produto Mensal": """\
site,product_need,product_series,product_brand,product_market,demand_type,product,dez/25,jan/26,total
S1,N1,A,B1,BR,FC,P1,3,-5,-2
S1,N2,0,B2,EX,FC,P2,2,0,2
S2,N1,C,B1,BR,FC,P3,-30,-40,-70
S2,N2,D,B2,BR,FC,P5,1200,2.5,1202.5
TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,TOTAL GERAL,1175,-42.5,1132.5
""",
}


def _table(text: str) -> list[list[str | None]]:
    return [[cell or None for cell in line.split(",")] for line in text.splitlines()]


@pytest.fixture(scope="module")
def book(spark):
    """The workbook's sheets as the upload tables hold them."""
    headers, rows = [], []
    for sheet, text in SHEETS.items():
        first, *body = _table(text)
        headers += [(1, sheet, i, header, None) for i, header in enumerate(first)]
        rows += [(1, sheet, i, cells) for i, cells in enumerate(body, 1)]
    uploads = [(1, "w.xlsx", None, "u", _at(1), _at(1), 1, list(SHEETS), False)]
    return tuple(spark.createDataFrame(*x) for x in ((uploads, UPLOAD_SCHEMA), (headers, HEADER_SCHEMA), (rows, ROW_SCHEMA)))


def _expected(report: str) -> set:
    _, *groups = _table(REPORTS[report])
    months = (dt.date(2025, 12, 1), dt.date(2026, 1, 1), None)
    return {(tuple(group[:-3]), month, float(value)) for group in groups for month, value in zip(months, group[-3:])}


@pytest.mark.parametrize("report", REPORTS)
def test_workbook_reports(book, report):
    found = compare_cycle_of(*book).where(f"report = '{report}'").collect()
    assert {(tuple(row["keys"]), row.month, row.value) for row in found} == _expected(report)


def test_export_reports(book):
    """The same lines as an export give the same reports."""
    lines = demand_of(scanned_rows(*book)).withColumn("product", F.lit("P"))
    found = all_reports_of(lines).where("report != 'REQ x PLAN FC - Produto Mensal'").collect()
    for report in list(REPORTS)[:3]:
        n_keys = len(_table(REPORTS[report])[0]) - 3
        mine = {(tuple(key or "0" for key in row[1 : 1 + n_keys]), row.month, row.value) for row in found if row.report == report}
        assert mine == _expected(report)
    assert any(row.site == TOTAL_LABEL for row in found)
