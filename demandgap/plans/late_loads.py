"""What was loaded into the export after its scenario's main load, and how far that moved the gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.constants import PLAN, REQUEST, SITE
from demandgap.session import keep
from demandgap.sources.tables import demand_entries


def main_loads(days: DataFrame) -> DataFrame:
    """``scenario, last_day``: when each scenario's main load ended.

    ``days`` has ``scenario, day, n``, one row per day with entries. The main load is the unbroken run of
    days that brought the most entries, the earliest of equal ones. The rows are bounded by the calendar.
    """
    order = Window.partitionBy("scenario").orderBy("day")
    run = F.date_sub("day", F.row_number().over(order)).alias("run")
    runs = days.select("scenario", "day", "n", run).groupBy("scenario", "run").agg(F.sum("n").alias("n"), F.max("day").alias("last_day"))
    return runs.groupBy("scenario").agg(F.max_by("last_day", F.struct("n", -F.unix_date("last_day"))).alias("last_day"))


def late_demand_of(lines: DataFrame) -> DataFrame:
    """Per site: its entries, the late ones and their quantities, and the gap without and with them.

    The gap is REQUEST minus PLAN. Copies of an entry, equal in all columns, count once. A missing quantity
    counts 0, and entries without a site are a row of their own. Days are those of the session's time zone.
    """
    entries = lines.where(F.col("scenario").isin(PLAN, REQUEST)).select("entry_id", "scenario", SITE, "qty", F.to_date("loaded_at").alias("day"))
    loaded = keep(
        entries.distinct()
        .groupBy("scenario", SITE, "day")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty")),
        "daily-loads",
    )
    ends = main_loads(loaded.groupBy("scenario", "day").agg(F.sum("n").alias("n")))
    late = F.col("day") > F.col("last_day")
    signed = F.when(F.col("scenario") == REQUEST, F.col("qty")).otherwise(-F.col("qty"))

    def total(value, condition):
        return F.sum(F.when(condition, value).otherwise(0))

    return loaded.join(ends, "scenario").groupBy(SITE).agg(
        F.sum("n").alias("n_entries"),
        total(F.col("n"), late).alias("n_late"),
        total(F.col("qty"), late & (F.col("scenario") == PLAN)).alias("late_plan_qty"),
        total(F.col("qty"), late & (F.col("scenario") == REQUEST)).alias("late_request_qty"),
        total(signed, ~late).alias("gap_on_time"),
        F.sum(signed).alias("gap"),
    )


def late_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each site's demand arrived late, and the gap before and after it did."""
    return late_demand_of(demand_entries(spark, data_dir))
