"""Saved selections, moved demand, submissions and reconciliation, on made-up figures and by their laws."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from demandgap.plans.drivers import demand_moves_of
from demandgap.plans.late_loads import late_demand_of
from demandgap.plans.quality import reconciliation_of, typical_quantities
from demandgap.plans.selections import selection_impact, selection_impact_of
from demandgap.plans.submissions import cycle_submissions_of
from demandgap.plans.workbooks import compare_cycle, compare_cycle_selected, effective_selections
from tests.test_workbooks import HEADER_SCHEMA, META, ROW_SCHEMA, UPLOAD_SCHEMA, _at, _sheet

JAN, FEB, MAR, APR = (dt.date(2026, month, 1) for month in (1, 2, 3, 4))
NEED, SERIES, REQUEST, FORECAST = "Step1_Comparativo_Need", "Step1_Comparativo_Serie", "Resumo_Request_Product_Need", "REQ x PLAN FC - Produto Mensal"
LINES = "entry_id long, scenario string, site string, product_need string, product_series string, product_brand string, product_market string, month date, qty double"


def _tables(spark, uploads, months, rows):
    """Upload tables from (id, name, site, day) and each upload's month headers."""
    events = [(i, name, site, "u", _at(day), _at(day), 1, ["PLAN", "REQUEST"], False) for i, name, site, day in uploads]
    headers = [cell for i, names in months.items() for sheet in ("PLAN", "REQUEST") for cell in _sheet(i, sheet, META + names)]
    return [spark.createDataFrame(*x) for x in ((events, UPLOAD_SCHEMA), (headers, HEADER_SCHEMA), (rows, ROW_SCHEMA))]


def _row(upload_id, sheet, row_no, site, need, kind, *figures):
    return upload_id, sheet, row_no, [site, need, "A", "B", "M", kind, "P", *figures]


def test_selection_impact_on_worked_figures(spark):
    """Upload 1 hides site T, 2 hides all, 3 saved no values, 4 has no selection."""
    rows = [
        row
        for i in (1, 2, 3, 4)
        for row in (
            _row(i, "PLAN", 1, "S", "N", "FC", "10", "x"),
            _row(i, "PLAN", 2, "T", "N", "FIRM", "30", "-10"),
            _row(i, "REQUEST", 1, "S", "N", "FC", "15", "5"),
            _row(i, "REQUEST", 2, "T", "N", "FC", "20", "10"),
            _row(i, "REQUEST", 3, "unplanned", "N", "FC", "900", "900"),
        )
    ]
    tables = _tables(spark, [(i, f"{i}.xlsx", None, 2) for i in (1, 2, 3, 4)], dict.fromkeys((1, 2, 3, 4), ["jan/26", "fev/26"]), rows)
    choices = [(1, 1, "SITE", ["T"], _at(1)), (2, 1, "SITE", ["S"], _at(2)), (3, 2, "SITE", [], _at(1)), (4, 3, "SITE", None, _at(1))]
    schema = "choice_id long, upload_id long, dimension string, chosen array<string>, chosen_at timestamp"
    found = {(r.upload_id, r.report): tuple(r)[2:] for r in selection_impact_of(*tables, spark.createDataFrame(choices, schema)).collect()}
    assert found == {
        **{(1, report): (20, 10, 10, 0.7) for report in (NEED, SERIES)},
        (1, REQUEST): (50, 20, 30, 0.6),
        (1, FORECAST): (40, 10, 30, 0.5),
        **{(2, report): (total, 0, total, 1) for report, total in ((NEED, 20), (SERIES, 20), (REQUEST, 50), (FORECAST, 40))},
        **{(3, report): (total, total, 0, 0) for report, total in ((NEED, 20), (SERIES, 20), (REQUEST, 50), (FORECAST, 40))},
    }


def test_selection_impact_totals_are_the_reports_totals(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    whole, chosen = (
        {(r.upload_id, r.report): r.value for r in job(spark, source).where("month is null and keys[0] = 'TOTAL GERAL'").collect()}
        for job in (compare_cycle, compare_cycle_selected)
    )
    covered = {row.upload_id for row in effective_selections(spark, source).collect()}
    found = {(r.upload_id, r.report): r for r in selection_impact(spark, source).collect()}
    assert set(found) == {key for key in whole if key[0] in covered} and found
    for key, row in found.items():
        assert (row.total, row.selected_total) == (pytest.approx(whole[key]), pytest.approx(chosen[key]))
        assert row.hidden_share is None or -1e-9 <= row.hidden_share <= 1 + 1e-9


def test_demand_moves_keep_every_unit(spark):
    chance, rows, deltas = random.Random(1), [], defaultdict(dict)
    cases = [[-5, 3, 4, 0], [0, 0, 0, 0], [-2, 0, -3, 0], [1.5, -1.25, 0, 0.5], *([chance.randint(-9, 9) / 4 for _ in range(4)] for _ in range(40))]
    for i, case in enumerate(cases):
        for month, delta in zip((JAN, FEB, MAR, APR), case):
            deltas[f"{i}"][month] = delta
            rows += [(0, "PLAN", "S", f"{i}", None, "B", "M", month, 100.0), (0, "REQUEST", "S", f"{i}", None, "B", "M", month, 100.0 + delta)]
    moves = defaultdict(list)
    for row in demand_moves_of(spark.createDataFrame(rows, LINES)).collect():
        assert row.product_series is None
        moves[row.product_need].append((row.from_month, row.to_month, row.qty))
    assert sorted(moves["0"], key=str) == sorted([(JAN, FEB, 3), (JAN, MAR, 2), (None, MAR, 2)], key=str)
    assert "1" not in moves
    for need, months in deltas.items():
        for month, delta in months.items():
            assert sum(qty for _, to, qty in moves[need] if to == month) == pytest.approx(max(delta, 0))
            assert sum(qty for start, _, qty in moves[need] if start == month) == pytest.approx(max(-delta, 0))
        assert not ({None} <= {start for start, _, _ in moves[need]} and {None} <= {to for _, to, _ in moves[need]})
        paired = sorted((start, to) for start, to, _ in moves[need] if start and to)
        assert [to for _, to in paired] == sorted(to for _, to in paired) and len(set(paired)) == len(paired)


def test_sites_are_followed_through_each_cycle(spark):
    """Upload 2 lacks a sheet, 5 has no month; 6 belongs to no site but opens a cycle."""
    uploads = [(1, "a", "S", 2), (2, "b", "S", 3), (3, "c", "T", 4), (4, "d", "S", 5), (5, "e", "U", 5), (6, "f", None, 6)]
    months = {1: ["jan/26", "fev/26"], 2: ["fev/26"], 3: ["fev/26"], 4: ["fev/26"], 5: [], 6: ["mar/26"]}
    events, headers, _ = _tables(spark, uploads, months, [_row(1, "PLAN", 1, "S", "N", "FC", "1")])
    broken = events.where("upload_id in (2, 3)").withColumn("sheet_names", F.slice("sheet_names", 1, 1))
    events = events.where("upload_id not in (2, 3)").union(broken).union(events.where("upload_id = 4"))
    found = {(r.cycle, r.site_code): tuple(r)[2:] for r in cycle_submissions_of(events, headers).collect()}
    missing = ("missing", 0, None, None)
    assert found == {
        (JAN, "S"): ("accepted", 1, 1, _at(2)), (JAN, "T"): missing, (JAN, "U"): missing,
        (FEB, "S"): ("accepted", 2, 4, _at(5)), (FEB, "T"): ("rejected", 1, None, None), (FEB, "U"): missing,
        (MAR, "S"): missing, (MAR, "T"): missing, (MAR, "U"): missing,
    }


def test_export_is_reconciled_with_the_last_workbooks_of_its_cycle(spark):
    rows = [_row(1, "PLAN", 1, "S", "N", "FC", "900"), _row(2, "PLAN", 1, "S", "N", "FC", "3"), _row(2, "PLAN", 2, "S", "N", "FC", "4")]
    rows += [_row(2, "REQUEST", 1, None, "N", "FC", "x"), _row(3, "PLAN", 1, "S", "N", "FC", "70")]
    tables = _tables(spark, [(1, "a", None, 2), (2, "a", None, 3), (3, "a", None, 4)], {1: ["jan/26"], 2: ["jan/26"], 3: ["fev/26"]}, rows)
    lines = [(1, "PLAN", "S", "N", dt.date(2026, 1, 9), 5.0), (1, "PLAN", "S", "N", dt.date(2026, 1, 9), 5.0), (2, "PLAN", "S", "N", JAN, None), (3, "REQUEST", "S", "N", FEB, 2.0)]
    entries = spark.createDataFrame([(i, side, site, need, "A", "B", "M", month, qty) for i, side, site, need, month, qty in lines], LINES)
    assert {tuple(row) for row in reconciliation_of(entries, *tables).collect()} == {
        ("PLAN", "S", "N", JAN, 5, 7, -2),
        ("REQUEST", None, "N", JAN, None, 0, 0),
        ("REQUEST", "S", "N", FEB, 2, None, 2),
    }


def test_typical_quantities_are_medians(spark):
    chance = random.Random(3)
    sizes = {need: [chance.choice([0.0, None, 1.0, 7.25, -chance.lognormvariate(3, 3)]) for _ in range(n)] for need, n in (("a", 1), ("b", 2), (None, 301), ("d", 1000))}
    expected = {}
    for need, values in sizes.items():
        known = sorted(abs(value) for value in values if value)
        if known:
            expected[need] = pytest.approx((known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2)
    rows = [(need, value) for need, values in sizes.items() for value in values]
    assert {r.product_need: r.typical_qty for r in typical_quantities(spark.createDataFrame(rows, "product_need string, qty double")).collect()} == expected


def test_late_demand_counts_what_came_after_the_main_load(spark):
    """PLAN's main load is on days 1 and 2, REQUEST's on day 5. Entry 2 was delivered twice."""
    lines = [
        (1, "PLAN", "S", 10.0, _at(1)),
        (2, "PLAN", "S", 5.0, _at(2)),
        (2, "PLAN", "S", 5.0, _at(2)),
        (3, "PLAN", "S", 7.0, _at(9)),
        (4, "REQUEST", "S", 20.0, _at(5)),
        (5, "REQUEST", "S", None, _at(5)),
        (6, "REQUEST", "S", 4.0, _at(20)),
        (7, "REQUEST", None, 3.0, _at(20)),
        (8, "DRAFT", "S", 99.0, _at(30)),
    ]
    frame = spark.createDataFrame(lines, "entry_id long, scenario string, site string, qty double, loaded_at timestamp")
    rows = {row.site: tuple(row)[1:] for row in late_demand_of(frame).collect()}
    assert rows == {"S": (6, 2, 7.0, 4.0, 5.0, 2.0), None: (1, 1, 0.0, 3.0, 0.0, 3.0)}
    assert late_demand_of(frame.limit(0)).count() == 0


def test_equal_loads_count_the_earlier_one(spark):
    lines = [(1, "PLAN", "S", 1.0, _at(1)), (2, "PLAN", "S", 2.0, _at(5))]
    frame = spark.createDataFrame(lines, "entry_id long, scenario string, site string, qty double, loaded_at timestamp")
    assert [(row.n_late, row.late_plan_qty) for row in late_demand_of(frame).collect()] == [(1, 2.0)]
