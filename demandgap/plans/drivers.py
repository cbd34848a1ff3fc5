"""What lies behind a gap between request and plan: a few products, or units moved between months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgap.constants import FILTER_DIMENSIONS, PRODUCT, SERIES_KEYS, SITE
from demandgap.operators.cube import plan_col, request_col
from demandgap.plans.demand import kept_sums, series_cube
from demandgap.sources.tables import demand_entries

#: The share of a site's gaps that its drivers make up together.
DRIVER_SHARE = 0.8
#: Smaller amounts are what is left of adding fractions.
SMALLEST_AMOUNT = 1e-6


def variance_drivers_of(lines: DataFrame) -> DataFrame:
    """Per site and product its gap, REQUEST minus PLAN over all months, ranked by size within the site.

    The drivers are the fewest products that make up ``DRIVER_SHARE`` of the site's gaps, their signs
    left aside. A site's products are ranked in one task: one row each, whatever its number of lines.
    """
    sums, _ = kept_sums(lines, [*FILTER_DIMENSIONS, PRODUCT])
    gap = F.sum(F.coalesce("request", F.lit(0.0)) - F.coalesce("plan", F.lit(0.0)))
    gaps = sums.groupBy(SITE, PRODUCT).agg(gap.alias("gap")).withColumn("size", F.round(F.abs("gap"), 6))
    of_site = Window.partitionBy(SITE)
    ranked = of_site.orderBy(F.desc("size"), F.asc_nulls_last(PRODUCT))
    before = F.coalesce(F.sum("size").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    found = gaps.select("*", F.row_number().over(ranked).alias("driver_rank"), before.alias("before"), F.sum("size").over(of_site).alias("whole"))
    is_driver = F.coalesce(F.round(F.try_divide("before", "whole"), 9) < DRIVER_SHARE, F.lit(False))
    return found.select(SITE, PRODUCT, "gap", "driver_rank", F.try_divide("size", "whole").alias("share"), is_driver.alias("is_driver"))


def variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The few products behind most of each site's gap."""
    return variance_drivers_of(demand_entries(spark, data_dir))


def _running(deltas: Column, sign: int) -> Column:
    """For each month, the units of one sign up to and including it."""
    upto = lambda i: F.aggregate(F.slice(deltas, 1, i), F.lit(0.0), lambda total, delta: total + F.greatest(sign * delta, F.lit(0.0)))
    return F.transform(F.sequence(F.lit(1), F.size(deltas)), upto)


def demand_moves_of(lines: DataFrame) -> DataFrame:
    """Units that the request takes from one planned month to another, per series-level group.

    Units given up and units received are paired in calendar order. Laid end to end, both are lines of
    units, cut where a month ends; each stretch between two cuts goes from one month to one other.
    What one line is longer by is new demand (no ``from_month``) or cancelled (no ``to_month``).
    """
    cube, axis = series_cube(lines)
    months = F.array(*map(F.lit, axis)) if axis else F.array().cast("array<date>")
    sides = [(F.coalesce(request_col(i), F.lit(0.0)) - F.coalesce(plan_col(i), F.lit(0.0))) for i in range(len(axis))]
    deltas = cube.select(*SERIES_KEYS, (F.array(*sides) if sides else F.array().cast("array<double>")).alias("deltas")).where(F.size("deltas") > 0)
    lined = deltas.select(*SERIES_KEYS, _running(F.col("deltas"), -1).alias("given"), _running(F.col("deltas"), 1).alias("received"))
    cuts = lined.withColumn("cuts", F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0)), "given", "received"))))

    def month_at(line: str, cut: Column) -> Column:
        """The month whose units reach up to ``cut``, or null beyond the line's end."""
        return F.get(F.filter(F.arrays_zip(F.col(line).alias("upto"), months.alias("month")), lambda unit: unit["upto"] >= cut), F.lit(0))["month"]

    stretch = lambda cut, i: F.struct(
        month_at("given", cut).alias("from_month"),
        month_at("received", cut).alias("to_month"),
        (cut - F.coalesce(F.get("cuts", i - 1), F.lit(0.0))).alias("qty"),
    )
    return cuts.select(*SERIES_KEYS, F.inline(F.transform("cuts", stretch))).where(F.col("qty") >= SMALLEST_AMOUNT)


def demand_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each gap is timing, and how much is new or cancelled demand."""
    return demand_moves_of(demand_entries(spark, data_dir))
