"""The written wide reports read back as the long reports: an exact round trip through the sink."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from demandgap.constants import MONTH_ABBREVIATIONS
from demandgap.operators.reports import ALL_SPECS, wide_report
from demandgap.plans import report_tables
from demandgap.plans.report_tables import compare_demand_table, write_wide_reports
from demandgap.sources.tables import demand_entries


def _month_of(label: str) -> dt.date:
    abbr, year = label.split("/")
    return dt.date(2000 + int(year), MONTH_ABBREVIATIONS.index(abbr) + 1, 1)


def test_wide_tables_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="demandgap-reports-")
    manifest = {r.report: r for r in write_wide_reports(demand_entries(spark, data_dir), out).collect()}
    long = compare_demand_table(spark, data_dir).toPandas()
    for spec in ALL_SPECS:
        wide = spark.read.parquet(os.path.join(out, spec.name)).toPandas()
        months = [c for c in wide.columns if c not in (*spec.keys, "TOTAL")]
        assert list(wide.columns) == [*spec.keys, *months, "TOTAL"]
        # Sorted by key with the total row last.
        assert (wide.iloc[-1][list(spec.keys)] == "TOTAL GERAL").all()
        labelled = [*[(_month_of(m), m) for m in months], (None, "TOTAL")]
        got = [
            (*row[list(spec.keys)], month, float(row[label])) for _, row in wide.iterrows() for month, label in labelled
        ]
        mine = long[long.report == spec.name]
        expected = [
            (*row[list(spec.keys)], None if row.month is None or row.month != row.month else row.month, float(row.value))
            for _, row in mine.iterrows()
        ]
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
        assert len(got) == len(expected)
        for a, b in zip(got, expected):
            assert a[:-1] == b[:-1]
            assert abs(a[-1] - b[-1]) <= 1e-6 * max(1.0, abs(b[-1]))
        assert manifest[spec.name].n_rows == len(wide)
        assert manifest[spec.name].n_months == len(months)


def test_groups_are_summed_once_and_sorted_by_their_own_keys(spark, monkeypatch, capsys):
    """Made-up lines, one of them twice; one series is missing, one is 0."""
    rows = [("PLAN", "S", "N", series, "B", "M", "FC", "P", dt.date(2026, 1, 9), qty) for series, qty in ((None, 1.0), ("0", 2.0), ("Z", 4.0), ("Z", 4.0))]
    rows += [("REQUEST", "S", "N", "Z", None, "M", "FC", "P", dt.date(2026, 1, 1), 99.0), ("REQUEST", "S", "N", "A", "B", "M", "X", None, dt.date(2026, 2, 1), None)]
    schema = "scenario string, site string, product_need string, product_series string, product_brand string, product_market string, demand_type string, product string, month date, qty double"
    summed = []
    monkeypatch.setattr(report_tables, "wide_report", lambda groups, *rest: summed.append(groups) or wide_report(groups, *rest))
    out = tempfile.mkdtemp(prefix="demandgap-reports-")
    write_wide_reports(spark.createDataFrame(rows, schema), out)
    for groups in summed:
        groups.explain()
    assert len(summed) == 4 and "Exchange" not in capsys.readouterr().out
    series = spark.read.parquet(os.path.join(out, "Step1_Comparativo_Serie"))
    assert series.columns[5:] == ["jan/26", "fev/26", "TOTAL"]
    assert [tuple(row) for row in series.toPandas().itertuples(index=False)] == [
        ("S", "N", "0", "B", "M", -2.0, 0.0, -2.0),
        ("S", "N", "A", "B", "M", 0.0, 0.0, 0.0),
        ("S", "N", "Z", "B", "M", -8.0, 0.0, -8.0),
        ("S", "N", "0", "B", "M", -1.0, 0.0, -1.0),
        (*["TOTAL GERAL"] * 5, -11.0, 0.0, -11.0),
    ]
