"""Month-column discovery over a table of sheet headers.

Input: one row per header cell, ``upload_id, sheet, position, header, header_date``. Every
function adds or filters columns with built-in expressions; the only windows are keyed by
upload and sheet (and header), so each holds at most one sheet's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgap.constants import PLAN, REQUEST
from demandgap.functions.headers import clean_header, month_from_parts, month_label, month_parts, parse_month_text

SHEET_KEYS = ("upload_id", "sheet")


def _repeat_key() -> Column:
    """What makes two headers of one sheet the same name: the date of a date cell, else the text."""
    return F.struct(
        F.col("header_date").isNotNull().alias("is_date"),
        F.when(F.col("header_date").isNotNull(), F.col("header_date").cast("string"))
        .otherwise(F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col("position").cast("string"))))
        .alias("text"),
    )


def with_reader_names(headers: DataFrame) -> DataFrame:
    """Add ``repeat`` (how many lower positions hold the same name) and ``name``.

    ``name`` is the column name a sheet reader gives: the stored text, ``Unnamed: <position>``
    for a blank header, and ``<text>.<k>`` for the k-th repeat of an earlier name.
    """
    earlier = Window.partitionBy(*SHEET_KEYS, "_key").orderBy("position")
    base = F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
    return (
        headers.withColumn("_key", _repeat_key())
        .withColumn("repeat", F.row_number().over(earlier) - 1)
        .withColumn(
            "name",
            F.when(F.col("repeat") == 0, base).otherwise(F.concat(base, F.lit("."), F.col("repeat").cast("string"))),
        )
        .drop("_key")
    )


def with_parsed_month(headers: DataFrame) -> DataFrame:
    """Add ``cleaned``, ``month`` (first day of the month a header names, else null) and ``normalised``.

    Built in steps over named columns, so each header is cleaned and matched once.
    """
    cleaned = headers.select("*", clean_header(F.col("header")).alias("cleaned"))
    parts = cleaned.select("*", month_parts(F.col("cleaned")).alias("_parts"))
    month = F.coalesce(F.trunc(F.col("header_date"), "month"), month_from_parts(F.col("_parts")))
    dated = parts.select("*", month.alias("month")).drop("_parts")
    normalised = F.when(F.col("month").isNotNull(), month_label(F.col("month"))).otherwise(F.col("cleaned"))
    return dated.select("*", normalised.alias("normalised"))


def classified_headers(headers: DataFrame) -> DataFrame:
    """Headers with reader names, parsed months and ``is_month``: a month that is not a repeat.

    Already classified headers (those carrying ``is_month``) are returned unchanged, so a job
    can classify once, pin the result and hand it to every step.
    """
    if "is_month" in headers.columns:
        return headers
    parsed = with_parsed_month(with_reader_names(headers))
    return parsed.withColumn("is_month", F.col("month").isNotNull() & (F.col("repeat") == 0))


def month_columns(headers: DataFrame) -> DataFrame:
    """The month columns of every sheet: ``upload_id, sheet, position, header, month``."""
    return classified_headers(headers).where("is_month").select(*SHEET_KEYS, "position", "header", "month")


def text_normalised(text: Column) -> Column:
    """Normalised form of header text: ``mmm/yy`` when it names a month, else the cleaned text."""
    month = parse_month_text(clean_header(text))
    return F.when(month.isNotNull(), month_label(month)).otherwise(clean_header(text))


def reader_normalised() -> Column:
    """Normalised form of a header: a date cell's label, or the reader's name read as text.

    A blank header reads as ``Unnamed: <position>`` and a repeat as ``<text>.<k>``, and those
    names are what gets normalised, so a repeated ``jan/26`` shows ``jan/26.1``.
    """
    return F.when(F.col("header_date").isNotNull(), month_label(F.col("header_date"))).otherwise(text_normalised(F.col("name")))


def first_month_positions(months: DataFrame) -> DataFrame:
    """Lowest month-column position of each sheet: ``upload_id, sheet, first_month``."""
    return months.groupBy(*SHEET_KEYS).agg(F.min("position").alias("first_month"))


def metadata_headers(classified: DataFrame) -> DataFrame:
    """PLAN headers left of PLAN's physically leftmost month column: ``upload_id, position, header``."""
    plan = classified.where(F.col("sheet") == PLAN)
    firsts = first_month_positions(plan.where("is_month").select(*SHEET_KEYS, "position"))
    return plan.join(firsts, list(SHEET_KEYS)).where(F.col("position") < F.col("first_month")).select(
        "upload_id", "position", F.col("name").alias("header")
    )


def comparison_sheets() -> Column:
    """Sheet filter for the two sheets a comparison reads, named exactly."""
    return F.col("sheet").isin(PLAN, REQUEST)
