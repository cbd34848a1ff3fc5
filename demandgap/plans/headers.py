"""Jobs over the header cells of uploaded workbooks: months, metadata columns and validation.

Each job reads ``sheet_headers`` (and ``workbook_uploads`` where it needs the sheet list or
the user's options) from ``data_dir``. Upload events may be delivered twice, so uploads are
always taken distinct by id. Everything here is keyed by upload and sheet; the joins are
equi-joins on those keys and no step gathers more than one sheet's headers in a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.constants import HEADER_OF, NEED_KEYS, PLAN, REQUEST, SERIES_KEYS, DIMENSIONS, DEMAND_TYPE
from demandgap.constants import FORECAST_REPORT, NEED_REPORT, REQUEST_REPORT, SERIES_REPORT
from demandgap.functions.headers import clean_header, month_label
from demandgap.operators.months import (
    SHEET_KEYS,
    classified_headers,
    comparison_sheets,
    metadata_headers,
    month_columns,
    reader_normalised,
    with_parsed_month,
)
from demandgap.sources.tables import sheet_headers, workbook_uploads


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload id: a repeated delivery repeats the whole event."""
    return uploads.dropDuplicates(["upload_id"])


def has_sheet(name: str):
    return F.array_contains(F.col("sheet_names"), name)


def comparable_uploads(uploads: DataFrame) -> DataFrame:
    """Upload ids whose sheet list holds both ``PLAN`` and ``REQUEST``, spelled exactly."""
    return distinct_uploads(uploads).where(has_sheet(PLAN) & has_sheet(REQUEST)).select("upload_id")


def uploads_with_months(headers: DataFrame) -> DataFrame:
    """Upload ids whose PLAN or REQUEST sheet has at least one month column."""
    return month_columns(headers.where(comparison_sheets())).select("upload_id").distinct()


def accepted_uploads(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Uploads that can be compared: both sheets present and a month column in one of them."""
    return comparable_uploads(uploads).join(uploads_with_months(headers), "upload_id", "left_semi")


def clean_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header's text normalised for month recognition."""
    headers = sheet_headers(spark, data_dir)
    return headers.select(*SHEET_KEYS, "position", clean_header(F.col("header")).alias("cleaned"))


def month_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese ``mmm/yy`` label and month of every header cell that is a real date."""
    headers = sheet_headers(spark, data_dir).where(F.col("header_date").isNotNull())
    return headers.select(
        *SHEET_KEYS,
        "position",
        month_label(F.col("header_date")).alias("label"),
        F.trunc(F.col("header_date"), "month").alias("month"),
    )


def parse_month_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every header, its normalised form and the month it names (null when none)."""
    parsed = with_parsed_month(sheet_headers(spark, data_dir))
    return parsed.select(*SHEET_KEYS, "position", "normalised", "month")


def detect_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month columns of every sheet, with the raw header label and the parsed month."""
    return month_columns(sheet_headers(spark, data_dir))


def metadata_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLAN columns left of its leftmost month column, under the names the sheet reader gives."""
    return metadata_headers(classified_headers(sheet_headers(spark, data_dir)))


def require_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads with both sheets where neither sheet has a month column."""
    uploads = workbook_uploads(spark, data_dir)
    headers = sheet_headers(spark, data_dir)
    return comparable_uploads(uploads).join(uploads_with_months(headers), "upload_id", "left_anti")


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month columns of each sheet numbered in calendar order, by position within a month."""
    months = month_columns(sheet_headers(spark, data_dir))
    in_sheet = Window.partitionBy(*SHEET_KEYS).orderBy("month", "position")
    return months.select(*SHEET_KEYS, "position", "month", F.row_number().over(in_sheet).alias("ordinal"))


def comparison_months(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Month columns of the PLAN and REQUEST sheets of uploads having both sheets."""
    months = month_columns(headers.where(comparison_sheets()))
    return months.join(comparable_uploads(uploads), "upload_id", "left_semi")


def month_axes(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Each comparison's month axis: ``upload_id, month`` for every month either sheet has."""
    return comparison_months(uploads, headers).select("upload_id", "month").distinct()


def union_month_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months each comparison covers, matched by parsed value, with their labels."""
    axes = month_axes(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir))
    return axes.select("upload_id", "month", month_label(F.col("month")).alias("label"))


def month_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers naming a month that another header of the same sheet also names."""
    parsed = classified_headers(sheet_headers(spark, data_dir)).where(F.col("month").isNotNull())
    same_month = Window.partitionBy(*SHEET_KEYS, "month")
    return (
        parsed.withColumn("_n", F.count("*").over(same_month))
        .where(F.col("_n") >= 2)
        .select(*SHEET_KEYS, "month", "position", "header", (F.col("repeat") == 0).alias("counted"))
    )


def one_sided_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis months found in only one of the two sheets, with the sheet that has them."""
    months = comparison_months(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir))
    per_month = months.groupBy("upload_id", "month").agg(
        F.count_distinct("sheet").alias("_sheets"), F.min("sheet").alias("sheet")
    )
    return per_month.where(F.col("_sheets") == 1).select("upload_id", "month", "sheet")


def header_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PLAN and REQUEST header of uploads that asked for diagnostics, with its reading."""
    uploads = distinct_uploads(workbook_uploads(spark, data_dir)).where(F.col("show_debug")).select("upload_id")
    headers = sheet_headers(spark, data_dir).where(comparison_sheets()).join(uploads, "upload_id", "left_semi")
    classified = classified_headers(headers)
    return classified.select(
        *SHEET_KEYS,
        "position",
        F.col("name").alias("header"),
        reader_normalised().alias("normalised"),
        F.col("is_month"),
    )


def layout_mismatches(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Metadata columns of PLAN that REQUEST has no column of that name for: ``upload_id, header``."""
    classified = classified_headers(headers.where(comparison_sheets()))
    meta = metadata_headers(classified).join(comparable_uploads(uploads), "upload_id", "left_semi")
    request_names = classified.where(F.col("sheet") == REQUEST).select("upload_id", F.col("name").alias("header"))
    return meta.join(request_names, ["upload_id", "header"], "left_anti").select("upload_id", "header").distinct()


def metadata_layout_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan descriptive columns the request sheet lacks, which stop the product-level comparison."""
    return layout_mismatches(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir))


def dimension_presence(headers: DataFrame) -> DataFrame:
    """Per upload and comparison sheet, which dimension headers it has: ``has_<dim>`` booleans."""
    named = headers.where(comparison_sheets())
    return named.groupBy(*SHEET_KEYS).agg(
        *[F.max(F.col("header") == F.lit(HEADER_OF[d])).alias(f"has_{d}") for d in DIMENSIONS]
    )


def missing_dimensions(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """``upload_id, sheet, dimension, header`` for each dimension header a comparison sheet lacks."""
    sheets = comparable_uploads(uploads).select(
        "upload_id", F.explode(F.array(F.lit(PLAN), F.lit(REQUEST))).alias("sheet")
    )
    presence = sheets.join(dimension_presence(headers), list(SHEET_KEYS), "left")
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.lit(HEADER_OF[d]).alias("header"), F.col(f"has_{d}").alias("has"))
            for d in DIMENSIONS
        ]
    )
    return (
        presence.select(*SHEET_KEYS, F.inline(pairs))
        .where(~F.coalesce(F.col("has"), F.lit(False)))
        .select(*SHEET_KEYS, "dimension", "header")
    )


def invalid_upload_reasons(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Every reason an upload cannot be fully compared: ``upload_id, reason``."""
    events = distinct_uploads(uploads)
    missing_sheets = events.select(
        "upload_id",
        F.explode(
            F.array(
                F.when(~has_sheet(PLAN), F.lit(f"missing sheet {PLAN}")),
                F.when(~has_sheet(REQUEST), F.lit(f"missing sheet {REQUEST}")),
            )
        ).alias("reason"),
    ).where(F.col("reason").isNotNull())
    no_months = comparable_uploads(uploads).join(uploads_with_months(headers), "upload_id", "left_anti").select(
        "upload_id", F.lit("no month columns").alias("reason")
    )
    lacking = missing_dimensions(uploads, headers).select(
        "upload_id", F.concat_ws(" ", "sheet", F.lit("lacks"), "header").alias("reason")
    )
    layout = layout_mismatches(uploads, headers).select(
        "upload_id", F.concat(F.lit(f"{REQUEST} lacks "), F.col("header")).alias("reason")
    )
    return reduce(DataFrame.unionByName, [missing_sheets, no_months, lacking, layout]).distinct()


def invalid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation: every upload that cannot be fully compared, with each reason."""
    return invalid_upload_reasons(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir))


def available_reports(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """``upload_id, report`` for each report an accepted upload's sheets can produce.

    A report needs its key headers in both sheets; the product-level report also needs
    PLAN's metadata columns, all present in REQUEST, and the demand type in both sheets.
    """
    accepted = accepted_uploads(uploads, headers)
    missing = missing_dimensions(uploads, headers).groupBy("upload_id").agg(
        F.collect_set("dimension").alias("_missing")
    )
    mismatched = layout_mismatches(uploads, headers).select("upload_id").distinct().withColumn("_mismatch", F.lit(True))
    with_meta = metadata_headers(classified_headers(headers.where(F.col("sheet") == PLAN))).select("upload_id").distinct()
    base = (
        accepted.join(missing, "upload_id", "left")
        .join(mismatched, "upload_id", "left")
        .join(with_meta.withColumn("_meta", F.lit(True)), "upload_id", "left")
    )

    def lacks(keys) -> F.Column:
        cond = F.lit(False)
        for k in keys:
            cond = cond | F.coalesce(F.array_contains(F.col("_missing"), k), F.lit(False))
        return cond

    forecast_ok = (
        F.coalesce(F.col("_meta"), F.lit(False))
        & ~F.coalesce(F.col("_mismatch"), F.lit(False))
        & ~lacks([DEMAND_TYPE])
    )
    reports = F.array(
        F.when(~lacks(SERIES_KEYS), F.lit(SERIES_REPORT)),
        F.when(~lacks(NEED_KEYS), F.lit(NEED_REPORT)),
        F.when(~lacks(NEED_KEYS), F.lit(REQUEST_REPORT)),
        F.when(forecast_ok, F.lit(FORECAST_REPORT)),
    )
    return base.select("upload_id", F.explode(reports).alias("report")).where(F.col("report").isNotNull())


def report_key_headers(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Key columns of each report an upload produces: ``upload_id, report, ordinal, header``."""
    available = available_reports(uploads, headers)
    fixed = {
        SERIES_REPORT: [HEADER_OF[k] for k in SERIES_KEYS],
        NEED_REPORT: [HEADER_OF[k] for k in NEED_KEYS],
        REQUEST_REPORT: [HEADER_OF[k] for k in NEED_KEYS],
    }
    fixed_rows = reduce(
        DataFrame.unionByName,
        [
            available.where(F.col("report") == name).select(
                "upload_id", "report", F.posexplode(F.array(*[F.lit(h) for h in names])).alias("_pos", "header")
            )
            for name, names in fixed.items()
        ],
    ).select("upload_id", "report", (F.col("_pos") + 1).cast("int").alias("ordinal"), "header")
    meta = metadata_headers(classified_headers(headers.where(F.col("sheet") == PLAN)))
    in_order = Window.partitionBy("upload_id").orderBy("position")
    meta_rows = (
        meta.join(available.where(F.col("report") == FORECAST_REPORT), "upload_id")
        .select("upload_id", "report", F.row_number().over(in_order).cast("int").alias("ordinal"), "header")
    )
    return fixed_rows.unionByName(meta_rows)


def report_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key columns, in order, of each upload's reports."""
    return report_key_headers(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir))
