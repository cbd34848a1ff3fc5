"""Which sites delivered a usable workbook for each planning cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.operators.months import month_columns
from demandgap.plans.headers import accepted_uploads, distinct_uploads
from demandgap.session import keep
from demandgap.sources.tables import sheet_headers, workbook_uploads


def cycle_submissions_of(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Every cycle and site, with the site's uploads for it and the last accepted one.

    A cycle is the first month that any sheet of an upload has a column for. Cycles are as many as the
    calendar has months, so they are listed on the driver and set beside each site.
    """
    events = distinct_uploads(uploads).select("upload_id", "site_code", "uploaded_at")
    first = month_columns(headers).groupBy("upload_id").agg(F.min("month").alias("cycle"))
    accepted = accepted_uploads(uploads, headers).withColumn("is_accepted", F.lit(True))
    dated = keep(events.join(first, "upload_id").join(accepted, "upload_id", "left"), "dated-uploads")
    cycles = [row.cycle for row in dated.select("cycle").distinct().collect()]
    every = F.explode(F.array(*map(F.lit, cycles)) if cycles else F.array().cast("array<date>")).alias("cycle")
    expected = events.where("site_code is not null").select("site_code").distinct().select(every, "site_code")
    last = F.max(F.when(F.col("is_accepted"), F.struct("uploaded_at", "upload_id")))
    delivered = dated.groupBy("cycle", "site_code").agg(F.count("*").alias("n_uploads"), last.alias("last"))
    status = F.when(F.col("last").isNotNull(), "accepted").when(F.col("n_uploads") > 0, "rejected").otherwise("missing")
    both = expected.join(delivered, ["cycle", "site_code"], "left").fillna(0, ["n_uploads"])
    return both.select("cycle", "site_code", status.alias("status"), "n_uploads", "last.upload_id", "last.uploaded_at")


def cycle_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites have delivered for each cycle, and which still have to be chased."""
    return cycle_submissions_of(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir))
