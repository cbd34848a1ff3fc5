"""Column functions checked row by row against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from demandgap.constants import MONTH_ABBREVIATIONS
from demandgap.functions import (
    clean_header,
    coerce_quantity,
    header_month,
    is_missing_marker,
    month_label,
    normalised_header,
)

#: Header text, its cleaned form, and the first day of the month it names.
HEADERS = [
    ("jan/26", "jan/26", dt.date(2026, 1, 1)),
    ("JAN/26", "jan/26", dt.date(2026, 1, 1)),
    ("Jan-26", "jan/26", dt.date(2026, 1, 1)),
    ("jan_26", "jan/26", dt.date(2026, 1, 1)),
    ("jan/2026", "jan/2026", dt.date(2026, 1, 1)),
    ("jan26", "jan26", dt.date(2026, 1, 1)),
    ("jan - 26", "jan/26", dt.date(2026, 1, 1)),
    ("jan\u00a026", "jan/26", dt.date(2026, 1, 1)),
    (" \tJAN/26\n ", "jan/26", dt.date(2026, 1, 1)),
    ("fev--__26", "fev/26", dt.date(2026, 2, 1)),
    ("dez/68", "dez/68", dt.date(2068, 12, 1)),
    ("dez/69", "dez/69", dt.date(1969, 12, 1)),
    ("set/123", "set/123", dt.date(2023, 9, 1)),
    ("feb/26", "feb/26", None),
    ("janeiro/26", "janeiro/26", None),
    ("2026-01-01", "2026/01/01", None),
    ("jan / 26", "jan///26", None),
    ("out/7", "out/7", None),
    ("mai/26x", "mai/26x", None),
    ("PRODUCT NEED", "product/need", None),
    ("", "", None),
    (None, None, None),
]


def test_clean_header_and_month(spark):
    df = spark.createDataFrame([(i, row[0]) for i, row in enumerate(HEADERS)], "i int, header string")
    got = df.select("i", clean_header(F.col("header")).alias("cleaned"), header_month(F.col("header"), F.lit(None).cast("date")).alias("month"))
    for row in got.collect():
        assert (row.cleaned, row.month) == HEADERS[row.i][1:], HEADERS[row.i][0]


def test_date_cell_header_wins(spark):
    df = spark.createDataFrame(
        [("15/03/2026", dt.date(2026, 3, 15)), ("jan/26", dt.date(2025, 7, 31)), ("Obs", None)],
        "header string, header_date date",
    )
    got = df.select(
        header_month(F.col("header"), F.col("header_date")).alias("month"),
        normalised_header(F.col("header"), F.col("header_date")).alias("shown"),
    ).collect()
    assert [(r.month, r.shown) for r in got] == [
        (dt.date(2026, 3, 1), "mar/26"),
        (dt.date(2025, 7, 1), "jul/25"),
        (None, "obs"),
    ]


def test_month_label(spark):
    days = [dt.date(2026, 1, 15), dt.date(2025, 12, 1), dt.date(2009, 5, 31), dt.date(2100, 2, 28)]
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "month date")
    got = [r.label for r in df.select(month_label(F.col("month")).alias("label")).collect()]
    expected = [f"{MONTH_ABBREVIATIONS[d.month - 1]}/{d.year % 100:02d}" for d in days] + [None]
    assert got == expected


CELLS = [
    "12", " 12 ", "+5", "-3.5", ".5", "5.", "1e3", "1E-2", "0", "-0", "1,5", "1.234,5", "x", "NaN", "nan",
    "inf", "-inf", "Infinity", "1e999", "#REF!", "#N/A", "", "  ", "1d", "0x10", "12 3", "\t7\n", None,
]


def py_quantity(cell):
    if cell is None:
        return None
    if not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*", cell):
        return None
    value = float(cell)
    return value if math.isfinite(value) else None


def test_coerce_quantity(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "cell string")
    for row in df.select("cell", coerce_quantity(F.col("cell")).alias("qty")).collect():
        assert row.qty == py_quantity(row.cell), repr(row.cell)


def test_missing_markers(spark):
    df = spark.createDataFrame([("NA",), ("na",), ("N/A",), ("",), (" ",), ("-",), ("None",), ("x",)], "cell string")
    got = [r.m for r in df.select(is_missing_marker(F.col("cell")).alias("m")).collect()]
    assert got == [True, False, True, True, False, False, True, False]
