"""Plain SQL statements stating what some jobs return, kept beside the jobs as a check on them.

Each ``sql/<name>.sql`` file computes the result of the job of the same name over tables
registered under their own names (``demand_entries``, ``sheet_headers``, ...). Those in
``sql/workbooks`` continue ``sql/shared/workbook_lines.sql``, which reads the sheets. Those in
``sql/comparisons`` stand between it and ``sql/shared/cycle_reports.sql``, which builds the reports.
The tests run the statements on a second SQL engine and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _texts(folder: str) -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted((_SQL_DIR / folder).glob("*.sql"))}


_SHARED = _texts("shared")

SQL_STATEMENTS: dict[str, str] = (
    _texts(".")
    | {name: _SHARED["workbook_lines"] + text for name, text in _texts("workbooks").items()}
    | {name: _SHARED["workbook_lines"] + text + _SHARED["cycle_reports"] for name, text in _texts("comparisons").items()}
)
