"""Column expressions that read quantities and missing values from sheet cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgap.constants import MISSING_MARKERS

# A plain decimal number with optional sign, fraction and exponent, ASCII only, no locale.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_missing_marker(cell: Column) -> Column:
    """True when the cell text is exactly one of the missing-value markers (case matters)."""
    return cell.isin(MISSING_MARKERS)


def read_cell(cell: Column) -> Column:
    """Cell text as the sheet reader gives it: missing-value markers become null."""
    return F.when(~is_missing_marker(cell), cell)


def coerce_quantity(cell: Column) -> Column:
    """Number a cell denotes, or null for blanks, markers, non-numbers and infinities.

    The text is checked against ``NUMBER_PATTERN`` as well, because ``try_cast`` also accepts forms
    such as ``1d``, ``NaN`` or ``inf``. White space around a number does not matter to either.
    """
    # Inside array functions Spark evaluates a repeated expression anew each time, so the number is
    # read once into an array and tested there.
    number = F.array(F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double")))
    return F.get(F.filter(number, lambda value: F.abs(value) < float("inf")), 0)
