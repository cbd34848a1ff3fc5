"""Checks on the export: quantities in the wrong unit, and agreement with the planners' workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.constants import NEED, SITE
from demandgap.operators.cube import month_start
from demandgap.plans.follow_up import cycle_uploads
from demandgap.plans.workbooks import accepted_rows, demand_of, sheet_tables
from demandgap.session import keep
from demandgap.sources.tables import demand_entries, sheet_headers, sheet_rows, workbook_uploads

#: How many times the typical quantity looks like a wrong unit.
SUSPECT_FACTOR = 1000
#: Sizes that differ by less than one part in about so many fall into one range.
RANGES_PER_DOUBLING = 64


def typical_quantities(entries: DataFrame) -> DataFrame:
    """``product_need, typical_qty``: the exact median size of each need's quantities, zeros left out.

    Quantities are counted by value, then by range of values. The counts tell the ranges that hold the
    middle one or two, and only those ranges are put in order. So no task sorts all of a need's values.
    """
    sizes = entries.select(NEED, F.abs("qty").alias("size")).where("size > 0")
    ranged = sizes.withColumn("range", F.floor(F.log2("size") * RANGES_PER_DOUBLING))
    counts = keep(ranged.groupBy(NEED, "range", "size").agg(F.count("*").alias("n")), "quantity-counts")

    def placed(rows: DataFrame, within: list[str], order: str) -> DataFrame:
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    ranges = placed(counts.groupBy(NEED, "range").agg(F.sum("n").alias("n")), [NEED], "range")
    ranges = ranges.withColumn("all", F.sum("n").over(Window.partitionBy(NEED)))
    middles = F.explode(F.array(F.expr("(all - 1) div 2"), F.expr("all div 2"))).alias("middle")
    holds = (F.col("middle") >= F.col("before")) & (F.col("middle") < F.col("before") + F.col("n"))
    chosen = ranges.select(F.col(NEED).alias("of_need"), F.col("range").alias("of_range"), "n", "before", middles).where(holds)
    chosen = chosen.select("of_need", "of_range", (F.col("middle") - F.col("before")).alias("middle"))
    same = F.col(NEED).eqNullSafe(F.col("of_need")) & (F.col("range") == F.col("of_range"))
    inside = placed(counts.join(chosen.select("of_need", "of_range").distinct(), same, "left_semi"), [NEED, "range"], "size")
    return inside.join(chosen, same).where(holds).groupBy(NEED).agg(F.avg("size").alias("typical_qty"))


def suspect_quantities_of(lines: DataFrame) -> DataFrame:
    """Entries at least ``SUSPECT_FACTOR`` times their need's typical quantity, each entry once."""
    columns = ["entry_id", "scenario", SITE, NEED, "product", "month", "qty"]
    entries = keep(lines.select(*columns).dropDuplicates(["entry_id"]), "distinct-entries")
    typical = keep(typical_quantities(entries), "typical-quantities").withColumnRenamed(NEED, "of_need")
    suspect = F.col(NEED).eqNullSafe(F.col("of_need")) & (F.abs("qty") >= SUSPECT_FACTOR * F.col("typical_qty"))
    return entries.join(typical, suspect).select(*columns, "typical_qty")


def suspect_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export quantities that look a thousand times too large."""
    return suspect_quantities_of(demand_entries(spark, data_dir))


def reconciliation_of(lines: DataFrame, uploads: DataFrame, headers: DataFrame, rows: DataFrame) -> DataFrame:
    """The export's sums beside those of the workbooks of its cycle, by scenario, site, need and month.

    The export's cycle is its first month. Of each workbook name, the last accepted upload of that cycle
    counts. A side without a line has a null sum, which counts 0 in ``difference``.
    """
    keys = ["scenario", SITE, NEED, "month"]
    export = lines.select("entry_id", *keys, "qty").dropDuplicates(["entry_id"]).withColumn("month", month_start(F.col("month")))
    cycle = lines.agg(month_start(F.min("month"))).first()[0]
    tables = sheet_tables(uploads, headers)
    counted = cycle_uploads(tables).where(F.col("cycle") == F.lit(cycle))
    workbooks = demand_of(accepted_rows(rows, tables)).join(counted, "upload_id", "left_semi")
    qty = F.coalesce("qty", F.lit(0.0))
    both = export.select(*keys, qty.alias("export"), F.lit(None).cast("double").alias("workbook")).unionByName(
        workbooks.select(*keys, F.lit(None).cast("double").alias("export"), qty.alias("workbook"))
    )
    sums = both.groupBy(*keys).agg(*[F.sum(side).alias(f"{side}_qty") for side in ("export", "workbook")])
    return sums.withColumn("difference", F.coalesce("export_qty", F.lit(0.0)) - F.coalesce("workbook_qty", F.lit(0.0)))


def reconcile_export_to_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the export carries the quantities of the planners' workbooks."""
    return reconciliation_of(*(read(spark, data_dir) for read in (demand_entries, workbook_uploads, sheet_headers, sheet_rows)))
