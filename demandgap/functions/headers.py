"""Column expressions that recognise month headers.

A month column is found by its header: a real date cell, or text such as ``jan/26``,
``JAN-2026`` or ``jan26`` using Portuguese month abbreviations. All functions here are
built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgap.constants import MONTH_ABBREVIATIONS

# Characters Python's str.strip() removes: ASCII and Unicode white space, written as a Java regex class.
_WHITE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
_ABBR = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
# An abbreviation then either '/' and 2 to 4 digits, or exactly 2 digits directly.
_MONTH_FORM = "^" + _ABBR + "(?:/([0-9]{2,4})|([0-9]{2}))$"


def _abbreviations() -> Column:
    return F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])


def clean_header(header: Column) -> Column:
    """Normalise header text: NBSP to space, strip, lower-case, and ``-``/``_``/space runs to ``/``."""
    text = F.regexp_replace(header, "\u00a0", " ")
    text = F.regexp_replace(text, f"^{_WHITE}+|{_WHITE}+$", "")
    return F.regexp_replace(F.lower(text), "[-_ ]+", "/")


def month_label(month: Column) -> Column:
    """``mmm/yy`` label of a date: Portuguese abbreviation and two-digit year; the day is ignored."""
    abbr = F.element_at(_abbreviations(), F.month(month))
    return F.concat(abbr, F.lit("/"), F.lpad((F.year(month) % 100).cast("string"), 2, "0"))


def _year_from_digits(digits: Column) -> Column:
    """Four digits are the year; otherwise the last two map to 1969..2068."""
    last_two = F.substring(digits, -2, 2).cast("int")
    return (
        F.when(F.length(digits) == 4, digits.cast("int"))
        .when(last_two < 69, last_two + 2000)
        .otherwise(last_two + 1900)
    )


def month_parts(cleaned: Column) -> Column:
    """Struct (``abbr``, ``digits``) of a cleaned header naming a month; both empty when it names none."""
    return F.struct(
        F.regexp_extract(cleaned, _MONTH_FORM, 1).alias("abbr"),
        F.concat(F.regexp_extract(cleaned, _MONTH_FORM, 2), F.regexp_extract(cleaned, _MONTH_FORM, 3)).alias("digits"),
    )


def month_from_parts(parts: Column) -> Column:
    """First day of the month a ``month_parts`` struct names, or null."""
    abbr, digits = parts["abbr"], parts["digits"]
    month_no = F.array_position(_abbreviations(), abbr).cast("int")
    return F.when(abbr != "", F.make_date(_year_from_digits(digits), month_no, F.lit(1)))


def parse_month_text(cleaned: Column) -> Column:
    """First day of the month a cleaned header names, or null when it names none.

    Over a DataFrame, prefer selecting ``month_parts`` into a column first and applying
    ``month_from_parts`` to it, so the regular expression runs once per header.
    """
    return month_from_parts(month_parts(cleaned))


def header_month(header: Column, header_date: Column) -> Column:
    """Month a header names: a date cell's month, else the month its text names, else null."""
    return F.coalesce(F.trunc(header_date, "month"), parse_month_text(clean_header(header)))


def normalised_header(header: Column, header_date: Column) -> Column:
    """Normalised form shown for a header: ``mmm/yy`` for months, the cleaned text otherwise."""
    month = header_month(header, header_date)
    return F.when(month.isNotNull(), month_label(month)).otherwise(clean_header(header))
