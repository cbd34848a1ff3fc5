"""Jobs over uploaded workbooks: reading sheets, per-upload comparisons, ingestion and archives.

The inputs are the upload events (``workbook_uploads``), the header cells (``sheet_headers``)
and the data rows (``sheet_rows``) of every sheet, decoded to text. A sheet's layout (where
its dimension, metadata and month columns are) is computed from its headers into one small
row per sheet and attached to the data rows by a lookup join, so reading a row's cells is
array work inside the task that holds the row: rows are never shuffled to be read.

Jobs taking ``(spark, data_dir)`` read the tables from ``data_dir``; the ``*_of`` functions
take DataFrames, so streams and tests can feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandgap.constants import DIMENSIONS, REPORTS
from demandgap.functions.numbers import is_missing_marker, read_cell
from demandgap.operators.books import by_sheet, workbook_layouts
from demandgap.operators.cycle import META_KEYS, by_month, cycle_rows, kept_rows
from demandgap.operators.months import SHEET_KEYS, comparison_sheets
from demandgap.operators.sheets import (
    cell_at,
    dimension_cells,
    marker_cells,
    month_cells,
    monthly_quantities,
    sheet_layouts,
)
from demandgap.plans.headers import comparable_uploads, distinct_uploads
from demandgap.session import keep, table_path
from demandgap.sources.tables import filter_choices, sheet_headers, sheet_rows, source_tag, workbook_uploads

ROW_KEYS = ("upload_id", "scenario", "row_no")


# ---------------------------------------------------------------------------------------------
# Reading the PLAN and REQUEST sheets
# ---------------------------------------------------------------------------------------------


def scanned_rows(uploads: DataFrame, headers: DataFrame, rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """PLAN and REQUEST rows of the given upload ids (default: uploads having both sheets) with their layout.

    Columns: ``upload_id, sheet, row_no, cells`` plus the layout: ``pos_<dim>``, ``months``
    and ``month_cols``. A sheet without headers keeps null positions.
    """
    ids = comparable_uploads(uploads) if ids is None else ids
    data = rows.where(comparison_sheets()).join(ids, "upload_id", "left_semi")
    layouts = sheet_layouts(headers.where(comparison_sheets()).join(ids, "upload_id", "left_semi"))
    return data.join(layouts, list(SHEET_KEYS), "left")


def scan_of(scanned: DataFrame) -> DataFrame:
    """``upload_id, scenario, row_no`` and the six dimension columns read from each row."""
    return scanned.select("upload_id", F.col("sheet").alias("scenario"), "row_no", *dimension_cells())


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PLAN and REQUEST row with its dimension cells named; blanks and missing markers null."""
    uploads, headers, rows = _inputs(spark, data_dir)
    return scan_of(scanned_rows(uploads, headers, rows))


def coerce_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month cell of every scanned row, its raw text and the number it denotes (or null)."""
    uploads, headers, rows = _inputs(spark, data_dir)
    cells = month_cells(scanned_rows(uploads, headers, rows))
    return cells.select(*SHEET_KEYS, "row_no", "position", "raw", "qty")


def demand_of(scanned: DataFrame) -> DataFrame:
    """One row per scanned row and distinct month of its sheet, quantities of one month's columns added."""
    keep = ["upload_id", F.col("sheet").alias("scenario"), "row_no", *dimension_cells()]
    return monthly_quantities(scanned, keep)


def select_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet row reshaped to one quantity per month of its own sheet, with its dimensions."""
    uploads, headers, rows = _inputs(spark, data_dir)
    return demand_of(scanned_rows(uploads, headers, rows))


def unparseable_of(scanned: DataFrame) -> DataFrame:
    cells = month_cells(scanned)
    return cells.where(
        F.col("raw").isNotNull() & ~is_missing_marker(F.col("raw")) & F.col("qty").isNull()
    ).select(*SHEET_KEYS, "row_no", "position", "raw")


def unparseable_quantity_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month cells holding text that is not a number, which the comparison would count as zero."""
    uploads, headers, rows = _inputs(spark, data_dir)
    return unparseable_of(scanned_rows(uploads, headers, rows))


def missing_marker_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, sheet and marker, how many cells read as missing because of that marker text."""
    uploads = workbook_uploads(spark, data_dir)
    rows = sheet_rows(spark, data_dir).where(comparison_sheets()).join(comparable_uploads(uploads), "upload_id", "left_semi")
    return marker_cells(rows).groupBy(*SHEET_KEYS, "marker").agg(F.count("*").alias("n"))


# ---------------------------------------------------------------------------------------------
# Selections and versions
# ---------------------------------------------------------------------------------------------


def effective_selections_of(choices: DataFrame) -> DataFrame:
    """The latest saved choice per upload and dimension; ties on time go to the greatest choice id.

    One aggregation with a map-side partial step: each task keeps only its latest choice per
    upload and dimension before the shuffle.
    """
    latest = F.max_by(F.struct("chosen", "choice_id"), F.struct("chosen_at", "choice_id"))
    return (
        choices.groupBy("upload_id", "dimension")
        .agg(latest.alias("_latest"))
        .select("upload_id", "dimension", F.col("_latest.chosen").alias("chosen"), F.col("_latest.choice_id").alias("choice_id"))
    )


def effective_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter selection in force for each upload and dimension."""
    return effective_selections_of(filter_choices(spark, data_dir))


def current_versions_of(uploads: DataFrame) -> DataFrame:
    """Per workbook name: the upload with the greatest ``uploaded_at`` (then id) and the version count."""
    events = distinct_uploads(uploads)
    latest = F.max_by(F.struct("upload_id", "uploaded_at"), F.struct("uploaded_at", "upload_id"))
    return events.groupBy("workbook_name").agg(latest.alias("_l"), F.count("*").alias("n_versions")).select(
        "workbook_name", F.col("_l.upload_id").alias("upload_id"), F.col("_l.uploaded_at").alias("uploaded_at"), "n_versions"
    )


# ---------------------------------------------------------------------------------------------
# Per-upload comparison
# ---------------------------------------------------------------------------------------------


def cycle_lines(scanned: DataFrame) -> DataFrame:
    """Rows with their layout, and ``meta_keys``: the cells under PLAN's descriptive columns."""
    positions = F.coalesce(F.col("meta_positions"), F.array().cast("array<int>"))
    return scanned.select("*", F.transform(positions, lambda p: read_cell(cell_at(p))).alias(META_KEYS))


def sheet_tables(uploads: DataFrame, headers: DataFrame) -> dict[str, DataFrame]:
    """The small tables a comparison of uploads is driven by.

    ``events``: distinct uploads; ``accepted``: ids of uploads that can be compared; ``available``:
    (upload, report) pairs they can produce; ``axes``: each upload's sorted month axis; ``layouts``:
    per sheet, where its columns are; ``n_meta``: how many descriptive columns PLAN has. All but the
    events are read from one stored table with a row for each workbook, never from data rows.
    """
    events = keep(distinct_uploads(uploads), "events")
    sheets = headers.where(comparison_sheets()).join(comparable_uploads(events), "upload_id", "left_semi")
    books = keep(workbook_layouts(sheets), "workbook-layouts")
    return {
        "events": events,
        "accepted": books.select("upload_id"),
        "available": books.select("upload_id", F.explode("reports").alias("report")),
        "axes": books.select("upload_id", "axis"),
        "layouts": by_sheet(books),
        "n_meta": books.select("upload_id", F.size("plan_meta").alias("n_meta")),
    }


def accepted_rows(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """PLAN and REQUEST rows of accepted uploads with their sheet layout attached."""
    return rows.join(tables["layouts"], list(SHEET_KEYS))


def cycle_rows_of(
    uploads: DataFrame, headers: DataFrame, rows: DataFrame, selections: DataFrame | None = None
) -> DataFrame:
    """All reports of every comparable upload, a row per group with its months as arrays (``cycle_rows``).

    With ``selections`` (``upload_id, dimension, chosen``), each upload's saved filters also apply.
    """
    tables = sheet_tables(uploads, headers)
    monthly = monthly_quantities(
        kept_rows(comparison_rows(rows, tables), selections), ["upload_id", "scenario", *DIMENSIONS, META_KEYS, "axis"]
    )
    return cycle_rows(monthly, tables["available"], tables["axes"], tables["n_meta"])


def compare_cycle_of(
    uploads: DataFrame, headers: DataFrame, rows: DataFrame, selections: DataFrame | None = None
) -> DataFrame:
    """``cycle_rows_of`` with a row per month: ``upload_id, report, group, keys, month, value``."""
    return by_month(cycle_rows_of(uploads, headers, rows, selections))


def comparison_rows(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of accepted uploads as a comparison reads them, their month cells still unread."""
    dims = ["upload_id", F.col("sheet").alias("scenario"), "row_no", *dimension_cells(), META_KEYS, "axis", "months", "cells"]
    return cycle_lines(accepted_rows(rows, tables)).select(*dims)


CYCLE_COLUMNS = ("upload_id", "report", "keys", "month", "value")


def write_cycle(reports: DataFrame, out_dir: str) -> DataFrame:
    """Write each report as a table of its own, its rows tagged by upload, and return all of them.

    ``reports`` is ``compare_cycle_of``'s result. A rerun replaces the tables whole. Each is a
    folder ``report=<name>`` under ``out_dir``.
    """
    # One write for all of them would sort every task's rows by report first, a row for each month.
    for name in REPORTS:
        reports.where(F.col("report") == name).drop("report").write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/report={name}")
    schema = StructType([*(field for field in reports.schema if field.name != "report"), reports.schema["report"]])
    return reports.sparkSession.read.schema(schema).parquet(out_dir)


def compare_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's four monthly reports of request against plan, every upload on its own."""
    out_dir = table_path(spark, "cycle", source_tag(spark, data_dir, "workbook_uploads"))
    return write_cycle(compare_cycle_of(*_inputs(spark, data_dir)), out_dir).select(*CYCLE_COLUMNS)


def compare_cycle_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's comparison rerun with the filter selections its user saved."""
    uploads, headers, rows = _inputs(spark, data_dir)
    return compare_cycle_of(uploads, headers, rows, effective_selections(spark, data_dir)).select(*CYCLE_COLUMNS)


def write_current_versions(uploads: DataFrame, out_dir: str) -> DataFrame:
    """Bring the current-version table, one row per workbook name, up to date with ``uploads``.

    The table is derived anew from all events and replaced whole, so a rerun, a repeated event or
    an old version that arrives late leaves it as it was.
    """
    current_versions_of(uploads).write.mode("overwrite").parquet(out_dir)
    return uploads.sparkSession.read.parquet(out_dir)


def latest_workbook_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each workbook name, however late or often its events arrive."""
    out_dir = table_path(spark, "current-versions", source_tag(spark, data_dir, "workbook_uploads"))
    return write_current_versions(workbook_uploads(spark, data_dir), out_dir)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir), sheet_rows(spark, data_dir)
