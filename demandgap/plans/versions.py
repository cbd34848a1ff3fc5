"""What a re-upload changed: each version of a workbook against the version before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.constants import PLAN, REQUEST
from demandgap.plans.workbooks import accepted_rows, demand_of, sheet_tables
from demandgap.session import keep
from demandgap.sources.tables import sheet_headers, sheet_rows, workbook_uploads


def version_delta_of(uploads: DataFrame, headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Monthly PLAN and REQUEST sums of each version, and their change since the previous version.

    Versions are the accepted uploads of a name by upload time, then id. Each version but the
    first has a row for every month that it or the one before it has; a missing month counts 0.
    """
    tables = sheet_tables(uploads, headers)
    in_name = Window.partitionBy("workbook_name").orderBy("uploaded_at", "upload_id")
    versions = (
        tables["events"]
        .join(tables["accepted"], "upload_id", "left_semi")
        .select("workbook_name", "upload_id", F.lag("upload_id").over(in_name).alias("previous_upload_id"))
        .where("previous_upload_id is not null")
    )
    qty = {side: F.sum(F.when(F.col("scenario") == scenario, F.col("qty"))) for side, scenario in (("plan", PLAN), ("request", REQUEST))}
    sums = demand_of(accepted_rows(rows, tables)).groupBy("upload_id", "month")
    sums = keep(sums.agg(*[F.coalesce(total, F.lit(0.0)).alias(side) for side, total in qty.items()]), "version-sums")

    axes = tables["axes"]
    before = axes.select(F.col("upload_id").alias("previous_upload_id"), F.col("axis").alias("axis_before"))
    months = versions.join(axes, "upload_id").join(before, "previous_upload_id").withColumn("month", F.explode(F.array_union("axis", "axis_before")))
    previous = sums.select(F.col("upload_id").alias("previous_upload_id"), "month", F.col("plan").alias("plan_before"), F.col("request").alias("request_before"))
    both = months.join(sums, ["upload_id", "month"], "left").join(previous, ["previous_upload_id", "month"], "left")
    both = both.fillna(0.0, ["plan", "request", "plan_before", "request_before"])
    return both.select(
        "workbook_name",
        "upload_id",
        "previous_upload_id",
        "month",
        F.col("plan").alias("plan_qty"),
        F.col("request").alias("request_qty"),
        (F.col("plan") - F.col("plan_before")).alias("plan_delta"),
        (F.col("request") - F.col("request_before")).alias("request_delta"),
    )


def version_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-upload of a workbook changed, month by month."""
    return version_delta_of(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir), sheet_rows(spark, data_dir))
