"""How much demand the filter selections that users saved leave out of their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.constants import DEMAND_TYPE, FORECAST, FORECAST_REPORT, PLAN, REQUEST, REQUEST_REPORT
from demandgap.operators.cycle import in_upload_domain, with_selected
from demandgap.operators.sheets import monthly_quantities
from demandgap.plans.workbooks import comparison_rows, effective_selections_of, sheet_tables
from demandgap.sources.tables import filter_choices, sheet_headers, sheet_rows, workbook_uploads


def selection_impact_of(uploads: DataFrame, headers: DataFrame, rows: DataFrame, choices: DataFrame) -> DataFrame:
    """Per upload with a saved selection and report: the grand total with and without the selection.

    Totals are differences and can cancel out, so ``hidden_share`` measures the demand itself: the part
    of all quantities in the report, whatever their sign and side, that the selection hides. It is null
    for a report without demand. Lines are read once; a handful of sums for each upload gives all reports.
    """
    selections = effective_selections_of(choices)
    tables = sheet_tables(uploads.join(selections, "upload_id", "left_semi"), headers)
    lines = with_selected(in_upload_domain(comparison_rows(rows, tables)), selections)
    is_forecast = F.coalesce(F.col(DEMAND_TYPE) == FORECAST, F.lit(False)).alias("is_forecast")
    monthly = monthly_quantities(lines, ["upload_id", "scenario", is_forecast, "is_selected"])
    sums = monthly.groupBy("upload_id", "scenario", "is_forecast", "is_selected").agg(F.sum("qty").alias("qty"), F.sum(F.abs("qty")).alias("size"))

    report = F.col("report")
    counts = ((report != REQUEST_REPORT) | (F.col("scenario") == REQUEST)) & ((report != FORECAST_REPORT) | F.col("is_forecast"))
    signed = F.when(F.col("scenario") == PLAN, -F.col("qty")).otherwise(F.col("qty"))

    def total(value, condition):
        return F.coalesce(F.sum(F.when(counts & condition, value)), F.lit(0.0))

    found = tables["available"].join(sums, "upload_id", "left").groupBy("upload_id", "report").agg(
        total(signed, F.lit(True)).alias("total"),
        total(signed, F.col("is_selected")).alias("selected_total"),
        total(F.col("size"), F.lit(True)).alias("demand"),
        total(F.col("size"), ~F.col("is_selected")).alias("hidden"),
    )
    left_out = (F.col("total") - F.col("selected_total")).alias("left_out")
    return found.select("upload_id", "report", "total", "selected_total", left_out, F.try_divide("hidden", "demand").alias("hidden_share"))


def selection_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each report's demand the saved selections of its upload hide."""
    tables = (read(spark, data_dir) for read in (workbook_uploads, sheet_headers, sheet_rows, filter_choices))
    return selection_impact_of(*tables)
