"""How far the next planning cycle takes up what sites requested in this one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.constants import PLAN, REQUEST
from demandgap.plans.workbooks import accepted_rows, demand_of, sheet_tables
from demandgap.session import keep
from demandgap.sources.tables import sheet_headers, sheet_rows, workbook_uploads


def cycle_uploads(tables: dict[str, DataFrame]) -> DataFrame:
    """``upload_id, cycle``: the last accepted upload of each workbook name and cycle.

    A cycle is named by the first month its workbook covers. ``tables`` is ``sheet_tables``' result.
    """
    dated = tables["events"].join(tables["axes"], "upload_id").withColumn("cycle", F.array_min("axis"))
    last = F.max(F.struct("uploaded_at", "upload_id"))["upload_id"]
    return dated.groupBy("workbook_name", "cycle").agg(last.alias("upload_id")).select("upload_id", "cycle")


def request_follow_up_of(uploads: DataFrame, headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Each cycle's requests by site, need and month, beside the plan of the site's next cycle.

    The next cycle is the earliest later one that plans anything for the site. Its plan counts 0 if
    it has the site and month but not the need, and is null if it lacks them; ``gap`` is what is
    requested and still unplanned. A missing site or need is a value of its own.
    """
    tables = sheet_tables(uploads, headers)
    counted = keep(cycle_uploads(tables), "cycle-uploads")
    lines = demand_of(accepted_rows(rows, tables)).join(counted, "upload_id")
    keys = ["cycle", "site", "product_need", "month"]
    sides = {"plan": F.col("scenario") == PLAN, "request": F.col("scenario") == REQUEST}
    sums = [F.coalesce(F.sum(F.when(side, F.col("qty"))), F.lit(0.0)).alias(f"{name}_qty") for name, side in sides.items()]
    cells = keep(lines.groupBy(keys).agg(*sums, *[F.bool_or(side).alias(f"has_{name}") for name, side in sides.items()]), "cycle-sums")

    # One row per site and cycle, so a site's window is as long as its calendar.
    planned = F.collect_set(F.when(F.col("has_plan"), F.col("month")))
    later = Window.partitionBy("site").orderBy("cycle").rowsBetween(1, Window.unboundedFollowing)
    following = F.min(F.when(F.size("months") > 0, F.struct("cycle", "months"))).over(later)
    following = cells.groupBy("site", "cycle").agg(planned.alias("months")).select("site", "cycle", following.alias("following"))

    request, site, plan = cells.where("has_request").alias("r"), following.alias("s"), cells.where("has_plan").alias("p")
    same_site = F.col("r.site").eqNullSafe(F.col("s.site")) & (F.col("r.cycle") == F.col("s.cycle"))
    same_cell = (
        (F.col("following.cycle") == F.col("p.cycle"))
        & F.col("r.site").eqNullSafe(F.col("p.site"))
        & F.col("r.product_need").eqNullSafe(F.col("p.product_need"))
        & (F.col("r.month") == F.col("p.month"))
    )
    next_plan = F.when(F.array_contains("following.months", F.col("r.month")), F.coalesce("p.plan_qty", F.lit(0.0)))
    both = request.join(site, same_site).join(plan, same_cell, "left")
    return both.select(
        *[f"r.{name}" for name in (*keys, "plan_qty", "request_qty")],
        F.col("following.cycle").alias("next_cycle"),
        next_plan.alias("next_plan_qty"),
        (F.col("r.request_qty") - next_plan).alias("gap"),
    )


def request_to_next_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sites requested in each cycle and the next cycle's plan does or does not cover."""
    return request_follow_up_of(workbook_uploads(spark, data_dir), sheet_headers(spark, data_dir), sheet_rows(spark, data_dir))
