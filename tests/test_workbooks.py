"""Reading uploaded workbooks, checked against a plain-Python reading of small made-up workbooks.

The uploads, headers and rows below are invented for the tests. They carry the awkward cases
real uploads have: a repeated delivery, sheets spelled ``Plan`` or ``REQUEST ``, two spellings of
one month, a repeated header, a date cell header, a sheet without months, short rows, blank and
marker cells, and quantities written in ways that are not numbers.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from demandgap.constants import DIMENSIONS, HEADER_OF, MISSING_MARKERS
from demandgap.plans.workbooks import (
    compare_cycle_of,
    current_versions_of,
    demand_of,
    effective_selections_of,
    scan_of,
    scanned_rows,
    unparseable_of,
)
from demandgap.operators.months import month_columns
from demandgap.operators.reports import NEED_SPEC, REQUEST_SPEC, SERIES_SPEC
from demandgap.plans.demand import report_of
from demandgap.plans.headers import (
    invalid_upload_reasons,
    metadata_columns,
    metadata_layout_mismatches,
    month_axes,
    month_header_conflicts,
    one_sided_months,
    report_key_columns,
    require_month_columns,
)
from tests.test_functions import py_quantity

UPLOAD_SCHEMA = (
    "upload_id bigint, workbook_name string, site_code string, uploaded_by string, uploaded_at timestamp, "
    "received_at timestamp, n_bytes bigint, sheet_names array<string>, show_debug boolean"
)
HEADER_SCHEMA = "upload_id bigint, sheet string, position int, header string, header_date date"
ROW_SCHEMA = "upload_id bigint, sheet string, row_no bigint, cells array<string>"


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


UPLOADS = [
    (1, "a.xlsx", "4315", "u1", _at(2), _at(2), 10, ["Capa", "PLAN", "REQUEST"], False),
    (1, "a.xlsx", "4315", "u1", _at(2), _at(3), 10, ["Capa", "PLAN", "REQUEST"], False),
    (2, "b.xlsx", None, "u2", _at(3), _at(3), 10, ["Plan", "REQUEST"], False),
    (3, "c.xlsx", None, "u2", _at(4), _at(4), 10, ["PLAN", "REQUEST "], True),
    (4, "a.xlsx", "4315", "u1", _at(5), _at(9), 10, ["PLAN", "REQUEST"], False),
    (5, "a.xlsx", "4315", "u3", _at(5), _at(6), 10, ["PLAN", "REQUEST"], False),
]

META = ["SITE", "PRODUCT NEED", "PRODUCT SERIES", "PRODUCT BRAND", "PRODUCT MARKET", "DEMAND TYPE", "PRODUCT"]


#: The months that header texts below name; the others name none.
MONTHS_OF_HEADERS = {
    "jan/26": dt.date(2026, 1, 1),
    "JAN-2026": dt.date(2026, 1, 1),
    "jan26": dt.date(2026, 1, 1),
    "fev/26": dt.date(2026, 2, 1),
    "mar/2026": dt.date(2026, 3, 1),
    "abr/26": dt.date(2026, 4, 1),
    "jul/25": dt.date(2025, 7, 1),
    "ago/25": dt.date(2025, 8, 1),
}


def _sheet(upload_id, sheet, headers):
    out = []
    for position, header in enumerate(headers):
        if isinstance(header, dt.date):
            out.append((upload_id, sheet, position, header.strftime("%d/%m/%Y"), header))
        else:
            out.append((upload_id, sheet, position, header, None))
    return out


HEADERS = (
    _sheet(1, "PLAN", META + ["jan/26", "JAN-2026", "fev/26", "fev/26", dt.date(2026, 3, 15), "janeiro/26", "Obs"])
    + _sheet(1, "REQUEST", ["PRODUCT NEED", "SITE", "PRODUCT BRAND", "PRODUCT MARKET", "DEMAND TYPE", "PRODUCT", "jan26", "mar/2026", "abr/26", None])
    + _sheet(1, "Capa", ["jan/26"])
    + _sheet(2, "PLAN", META + ["jan/26"])
    + _sheet(2, "REQUEST", META + ["jan/26"])
    + _sheet(4, "PLAN", META + ["Obs"])
    + _sheet(4, "REQUEST", META + ["jul/25", "ago/25", "SITE"])
    + _sheet(5, "PLAN", ["SITE", "SITE", "PRODUCT NEED", "jan/26"])
)

ROWS = [
    (1, "PLAN", 1, ["4315", "Need A", "S1", "B1", "MERCADO INTERNO", "FC", "001", "10", " 2.5 ", "x", "3", "1e3", "7", "nota"]),
    (1, "PLAN", 2, ["4315", "NA", None, "", "EXPORTAÇÃO", "fc", "002", "1,5", None, "+5", "#REF!", "-4"]),
    (1, "PLAN", 2, ["4315", "NA", None, "", "EXPORTAÇÃO", "fc", "002", "1,5", None, "+5", "#REF!", "-4"]),
    (1, "PLAN", 7, ["4316", "Need B"]),
    (1, "PLAN", 9, ["N/A", "null", "S2", "B2", "MERCADO INTERNO", "FIRM", "003", "inf", "1e999", "NaN", "", "0"]),
    (1, "PLAN", 10, ["4316", "Need A", "S1", "B1", "MERCADO INTERNO", "FC", "005", "4", None, "2", "1", "1"]),
    (1, "REQUEST", 1, ["Need A", "4315 ", "B1", "MERCADO INTERNO", "FC", "001", "12", "-1.5", " 1e3 "]),
    (1, "REQUEST", 3, ["Need C", "9999", "B9", "None", "FC ", "004", None, None, None]),
    (1, "REQUEST", 4, []),
    (1, "REQUEST", 5, ["Need A", "4316", "B1", "MERCADO INTERNO", "FC", "005", "2", "3", "1"]),
    (1, "Capa", 1, ["5"]),
    (2, "PLAN", 1, ["4315", "Need A", "S1", "B1", "MI", "FC", "001", "1"]),
    (4, "PLAN", 1, ["4315", "Need A", "S1", "B1", "MI", "FC", "001", "obs"]),
    (4, "REQUEST", 1, ["4315", "Need A", "S1", "B1", "MI", "FC", "001", "3", "4", "extra"]),
    (5, "PLAN", 1, ["A", "B", "Need Z", ".5"]),
]


@pytest.fixture(scope="module")
def frames(spark):
    return (
        spark.createDataFrame(UPLOADS, UPLOAD_SCHEMA),
        spark.createDataFrame(HEADERS, HEADER_SCHEMA),
        spark.createDataFrame(ROWS, ROW_SCHEMA),
    )


def _comparable_ids():
    return sorted({u[0] for u in UPLOADS if "PLAN" in u[7] and "REQUEST" in u[7]})


def _layout(upload_id, sheet):
    """Dimension positions and month columns of one sheet, read the plain way."""
    headers = sorted((h for h in HEADERS if h[0] == upload_id and h[1] == sheet), key=lambda h: h[2])
    dims = {}
    for d in DIMENSIONS:
        found = [h[2] for h in headers if h[3] == HEADER_OF[d]]
        dims[d] = found[0] if found else None
    seen, month_cols = set(), []
    for _, _, position, header, header_date in headers:
        key = ("date", header_date) if header_date is not None else ("text", header if header is not None else f"Unnamed: {position}")
        repeat = key in seen
        seen.add(key)
        month = dt.date(header_date.year, header_date.month, 1) if header_date is not None else MONTHS_OF_HEADERS.get(header)
        if month is not None and not repeat:
            month_cols.append((position, month))
    return dims, month_cols


def _cell(cells, position):
    if position is None or position >= len(cells):
        return None
    return cells[position]


def _read(text):
    return None if text is None or text in MISSING_MARKERS else text


def expected_scan():
    out = []
    for upload_id, sheet, row_no, cells in ROWS:
        if upload_id not in _comparable_ids() or sheet not in ("PLAN", "REQUEST"):
            continue
        dims, _ = _layout(upload_id, sheet)
        out.append((upload_id, sheet, row_no, *[_read(_cell(cells, dims[d])) for d in DIMENSIONS]))
    return sorted(out, key=repr)


def expected_demand():
    out = []
    for upload_id, sheet, row_no, cells in ROWS:
        if upload_id not in _comparable_ids() or sheet not in ("PLAN", "REQUEST"):
            continue
        dims, month_cols = _layout(upload_id, sheet)
        by_month = defaultdict(list)
        for position, month in month_cols:
            by_month[month].append(py_quantity(_cell(cells, position)))
        keys = [_read(_cell(cells, dims[d])) for d in DIMENSIONS]
        for month in sorted(by_month):
            values = [v for v in by_month[month] if v is not None]
            out.append((upload_id, sheet, row_no, *keys, month, sum(values) if values else None))
    return sorted(out, key=repr)


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scan(frames):
    uploads, headers, rows = frames
    assert _tuples(scan_of(scanned_rows(uploads, headers, rows))) == expected_scan()


def test_select_demand(frames):
    uploads, headers, rows = frames
    got = _tuples(demand_of(scanned_rows(uploads, headers, rows)))
    expected = expected_demand()
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:-1] == b[:-1]
        assert (a[-1] is None and b[-1] is None) or math.isclose(a[-1], b[-1])


def test_two_spellings_add_and_repeats_do_not(frames):
    uploads, headers, rows = frames
    got = {
        (r.row_no, r.month): r.qty
        for r in demand_of(scanned_rows(uploads, headers, rows)).where("upload_id = 1 AND scenario = 'PLAN'").collect()
    }
    assert got[(1, dt.date(2026, 1, 1))] == 12.5
    assert got[(1, dt.date(2026, 2, 1))] is None
    assert got[(1, dt.date(2026, 3, 1))] == 1000.0
    assert got[(7, dt.date(2026, 1, 1))] is None


def test_unparseable_cells(frames):
    uploads, headers, rows = frames
    got = sorted((r.upload_id, r.sheet, r.row_no, r.raw) for r in unparseable_of(scanned_rows(uploads, headers, rows)).collect())
    expected = []
    for upload_id, sheet, row_no, cells in ROWS:
        if upload_id not in _comparable_ids() or sheet not in ("PLAN", "REQUEST"):
            continue
        for position, _ in _layout(upload_id, sheet)[1]:
            raw = _cell(cells, position)
            if raw is not None and raw not in MISSING_MARKERS and py_quantity(raw) is None:
                expected.append((upload_id, sheet, row_no, raw))
    assert got == sorted(expected)
    assert (1, "PLAN", 1, "x") in got and (1, "PLAN", 9, "1e999") in got


def test_effective_selections(spark):
    # Made-up saved filter choices, including a tie on time and an empty list.
    choices = [
        (1, 10, "PRODUCT BRAND", ["B1"], _at(1)),
        (2, 10, "PRODUCT BRAND", ["B2"], _at(3)),
        (3, 10, "PRODUCT BRAND", None, _at(2)),
        (4, 10, "SITE", [], _at(1)),
        (6, 10, "SITE", ["4315"], _at(1)),
        (5, 11, "SITE", ["x"], _at(1)),
    ]
    df = spark.createDataFrame(choices, "choice_id bigint, upload_id bigint, dimension string, chosen array<string>, chosen_at timestamp")
    got = sorted(tuple(r) for r in effective_selections_of(df).collect())
    assert got == [(10, "PRODUCT BRAND", ["B2"], 2), (10, "SITE", ["4315"], 6), (11, "SITE", ["x"], 5)]


def test_current_versions(frames):
    uploads, _, _ = frames
    got = sorted(tuple(r) for r in current_versions_of(uploads).collect())
    assert got == [
        ("a.xlsx", 5, _at(5), 3),
        ("b.xlsx", 2, _at(3), 1),
        ("c.xlsx", 3, _at(4), 1),
    ]


CHOICE_SCHEMA = "choice_id bigint, upload_id bigint, dimension string, chosen array<string>, chosen_at timestamp"


def _cycle_rows(df):
    return sorted(((r.upload_id, r.report, tuple(r["keys"]), r.month, r.value) for r in df.collect()), key=repr)


def test_saved_selections_filter_the_cycle(spark, frames):
    uploads, headers, rows = frames
    # Made-up saved choices: upload 1 keeps site 4315 only; upload 4 chose no need at all.
    choices = spark.createDataFrame(
        [
            (1, 1, "SITE", ["4315", "not a site"], _at(6)),
            (2, 1, "SITE", ["4316"], _at(5)),
            (3, 4, "PRODUCT NEED", [], _at(6)),
            (4, 5, "PRODUCT BRAND", None, _at(6)),
        ],
        CHOICE_SCHEMA,
    )
    plain = _cycle_rows(compare_cycle_of(uploads, headers, rows))
    selected = _cycle_rows(compare_cycle_of(uploads, headers, rows, effective_selections_of(choices)))
    assert plain != selected
    by_upload = lambda found, upload_id: [r for r in found if r[0] == upload_id]
    # An upload without a non-null choice is compared exactly as without selections.
    assert by_upload(selected, 5) == by_upload(plain, 5)
    # An empty list keeps nothing: only the total rows are left, all zero.
    upload_4 = by_upload(selected, 4)
    assert upload_4 and all(set(keys) == {"TOTAL GERAL"} and value == 0 for _, _, keys, _, value in upload_4)
    # The chosen site list filters the rows; group rows keep only site 4315.
    need_rows = [r for r in by_upload(selected, 1) if r[1] == "Step1_Comparativo_Need" and r[2][0] != "TOTAL GERAL"]
    assert need_rows and {keys[0] for _, _, keys, _, _ in need_rows} == {"4315"}
    plain_sites = {r[2][0] for r in by_upload(plain, 1) if r[1] == "Step1_Comparativo_Need" and r[2][0] != "TOTAL GERAL"}
    assert plain_sites - {"4315"}


@pytest.mark.parametrize("spec", [NEED_SPEC, SERIES_SPEC, REQUEST_SPEC], ids=lambda s: s.name)
def test_cycle_report_follows_the_export_report(spark, frames, spec):
    """An upload's report equals the export's report plan run over that upload's own rows and axis."""
    uploads, headers, rows = frames
    lines = demand_of(scanned_rows(uploads, headers, rows)).where("upload_id = 1")
    axis = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    expected = sorted(
        ((*[r[k] for k in spec.keys], r.month, r.value) for r in report_of(lines, spec, axis=axis).collect()), key=repr
    )
    cycle = compare_cycle_of(uploads, headers, rows).where(F.col("upload_id") == 1).where(F.col("report") == spec.name)
    got = sorted(((*r["keys"], r.month, r.value) for r in cycle.collect()), key=repr)
    if spec is SERIES_SPEC:
        # Upload 1's REQUEST sheet has no PRODUCT SERIES column, so its series report is absent.
        assert got == []
        return
    assert len(expected) > len(axis) + 1
    assert got == expected


def test_month_columns_of_every_sheet(frames):
    _, headers, _ = frames
    got = sorted((r.upload_id, r.sheet, r.position, r.month) for r in month_columns(headers).collect())
    sheets = sorted({(h[0], h[1]) for h in HEADERS})
    expected = sorted(
        (upload_id, sheet, position, month) for upload_id, sheet in sheets for position, month in _layout(upload_id, sheet)[1]
    )
    assert got == expected
    # The repeated fev/26 at position 10 and the non-month janeiro/26 are not month columns.
    assert (1, "PLAN", 10) not in {g[:3] for g in got} and (1, "PLAN", 12) not in {g[:3] for g in got}


def test_invalid_upload_reasons(frames):
    uploads, headers, _ = frames
    got = sorted(tuple(r) for r in invalid_upload_reasons(uploads, headers).collect())
    six = ["SITE", "PRODUCT NEED", "PRODUCT SERIES", "PRODUCT BRAND", "PRODUCT MARKET", "DEMAND TYPE"]
    expected = sorted(
        [
            (1, "REQUEST lacks PRODUCT SERIES"),
            (2, "missing sheet PLAN"),
            (3, "missing sheet REQUEST"),
            *[(5, f"PLAN lacks {h}") for h in six if h not in ("SITE", "PRODUCT NEED")],
            *[(5, f"REQUEST lacks {h}") for h in six],
            # PLAN's second SITE column reads as SITE.1, which REQUEST does not have.
            (5, "REQUEST lacks SITE.1"),
        ]
    )
    assert got == expected


def test_month_axes_join_both_sheets(frames):
    uploads, headers, _ = frames
    got = sorted((r.upload_id, r.month) for r in month_axes(uploads, headers).collect())
    expected = sorted(
        {
            (upload_id, month)
            for upload_id in _comparable_ids()
            for sheet in ("PLAN", "REQUEST")
            for _, month in _layout(upload_id, sheet)[1]
        }
    )
    assert got == expected
    assert [m for u, m in got if u == 1] == [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]


def test_month_header_conflicts(spark, frames):
    _, headers, _ = frames
    folder = tempfile.mkdtemp(prefix="demandgap-headers-")
    headers.write.parquet(os.path.join(folder, "sheet_headers.parquet"))
    got = sorted(tuple(r) for r in month_header_conflicts(spark, folder).collect())
    assert got == [
        (1, "PLAN", dt.date(2026, 1, 1), 7, "jan/26", True),
        (1, "PLAN", dt.date(2026, 1, 1), 8, "JAN-2026", True),
        (1, "PLAN", dt.date(2026, 2, 1), 9, "fev/26", True),
        (1, "PLAN", dt.date(2026, 2, 1), 10, "fev/26", False),
    ]


def test_one_sided_months(spark, frames):
    uploads, headers, _ = frames
    folder = tempfile.mkdtemp(prefix="demandgap-sheets-")
    uploads.write.parquet(os.path.join(folder, "workbook_uploads.parquet"))
    headers.write.parquet(os.path.join(folder, "sheet_headers.parquet"))
    got = sorted(tuple(r) for r in one_sided_months(spark, folder).collect())
    assert got == [
        (1, dt.date(2026, 2, 1), "PLAN"),
        (1, dt.date(2026, 4, 1), "REQUEST"),
        (4, dt.date(2025, 7, 1), "REQUEST"),
        (4, dt.date(2025, 8, 1), "REQUEST"),
        (5, dt.date(2026, 1, 1), "PLAN"),
    ]


@pytest.fixture(scope="module")
def sheet_folder(frames):
    uploads, headers, rows = frames
    folder = tempfile.mkdtemp(prefix="demandgap-workbooks-")
    for name, df in (("workbook_uploads", uploads), ("sheet_headers", headers), ("sheet_rows", rows)):
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_metadata_columns_and_mismatches(spark, sheet_folder):
    meta = sorted(tuple(r) for r in metadata_columns(spark, sheet_folder).collect())
    assert meta == sorted(
        [(1, i, h) for i, h in enumerate(META)]
        + [(2, i, h) for i, h in enumerate(META)]
        + [(5, 0, "SITE"), (5, 1, "SITE.1"), (5, 2, "PRODUCT NEED")]
    )
    mismatches = sorted(tuple(r) for r in metadata_layout_mismatches(spark, sheet_folder).collect())
    assert mismatches == [(1, "PRODUCT SERIES"), (5, "PRODUCT NEED"), (5, "SITE"), (5, "SITE.1")]
    # Every comparable upload has a month column in at least one sheet.
    assert require_month_columns(spark, sheet_folder).count() == 0


def test_report_key_columns(spark, sheet_folder):
    keys = sorted(tuple(r) for r in report_key_columns(spark, sheet_folder).where("upload_id = 1").collect())
    # Upload 1's REQUEST lacks PRODUCT SERIES, so its series and forecast reports are absent.
    assert keys == [
        (1, "Resumo_Request_Product_Need", 1, "SITE"),
        (1, "Resumo_Request_Product_Need", 2, "PRODUCT NEED"),
        (1, "Step1_Comparativo_Need", 1, "SITE"),
        (1, "Step1_Comparativo_Need", 2, "PRODUCT NEED"),
    ]
