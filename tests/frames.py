"""Comparing result tables as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("demand_entries", "workbook_uploads", "sheet_headers", "sheet_rows", "filter_choices")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` on DuckDB with each table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _plain(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return int(value)
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_plain(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 2):.2f}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def differences(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Describe how two tables differ as multisets of rows; empty when they are equal."""
    if list(actual.columns) != list(expected.columns):
        return [f"columns {list(actual.columns)} != {list(expected.columns)}"]
    columns = list(actual.columns)
    a = sorted(_rows(actual, columns), key=_sort_key)
    b = sorted(_rows(expected, columns), key=_sort_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    found = []
    for x, y in zip(a, b):
        if not all(_same(u, v) for u, v in zip(x, y)):
            found.append(f"{x} != {y}")
            if len(found) >= limit:
                break
    return found
