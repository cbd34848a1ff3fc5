"""The comparison over the long export table ``demand_entries``.

Every report sums the export once, by month and the finest keys the report needs, and stores the
sums. The month axis, the plan-domain rule, user selections and coarser reports are then read from
those, so the lines are read and shuffled once per job however many reports are built from them.

Each public function taking ``(spark, data_dir)`` reads the export from ``data_dir`` and
returns one result; the ``*_of`` functions take a DataFrame of export lines instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.constants import (
    DEMAND_TYPE,
    FILTER_DIMENSIONS,
    MARKET,
    NEED,
    PLAN,
    PRODUCT_KEYS,
    REQUEST,
    SERIES_KEYS,
    SITE,
    TOTAL_LABEL,
)
from demandgap.functions import display
from demandgap.operators.cube import N_PLAN, N_REQUEST, month_axis, month_start, monthly_sums, plan_col, request_col, scenario_cube
from demandgap.operators.domain import (
    plan_domain,
    restrict_rows_to_plan_domain,
    rows_outside_plan_domain,
    sums_in_domain,
)
from demandgap.operators.filters import Selection, selection_condition
from demandgap.operators.filters import filter_dimensions as select_lines
from demandgap.operators.filters import filter_forecast as forecast_lines
from demandgap.operators.ordering import number_rows
from demandgap.operators.reports import (
    ALL_SPECS,
    FORECAST_SPEC,
    NEED_SPEC,
    REQUEST_SPEC,
    SERIES_SPEC,
    ReportSpec,
    grand_totals,
    long_report,
    month_entries,
    report_groups,
    show_keys,
    total_rows,
    ROW_TOTAL,
)
from demandgap.session import keep
from demandgap.sources.tables import demand_entries

# Saved market views a planner reruns the site-and-need comparison with.
OEM_AND_GOVERNMENT: Selection = {MARKET: ["OEM", "GOVERNO"]}
DOMESTIC_AND_EXPORT: Selection = {MARKET: ["MERCADO INTERNO", "EXPORTAÇÃO"]}

# All key columns a combined report result carries, in report order.
ALL_KEYS = PRODUCT_KEYS


def grain_for(keys: Sequence[str], forecast: bool = False) -> list[str]:
    """Keys of monthly sums: a report's keys plus every column the domain rule and filters test."""
    grain = list(keys)
    for extra in (*FILTER_DIMENSIONS, *((DEMAND_TYPE,) if forecast else ())):
        if extra not in grain:
            grain.append(extra)
    return grain


def kept_sums(lines: DataFrame, grain: Sequence[str], selection: Selection | None = None) -> tuple[DataFrame, list[dt.date]]:
    """Monthly sums of the lines at ``grain`` within the plan domain and a selection; and the month axis.

    The domain and the axis are read from all sums, so selections do not cascade into them. The
    selection tests only keys, so filtering sums equals filtering lines.
    """
    sums = keep(monthly_sums(lines, grain), "monthly-sums")
    kept = sums_in_domain(sums.where((F.col(N_PLAN) > 0) | (F.col(N_REQUEST) > 0)))
    return (kept.where(selection_condition(selection)) if selection else kept), month_axis(sums)


def report_of(
    lines: DataFrame, spec: ReportSpec, axis: Sequence[dt.date] | None = None, selection: Selection | None = None
) -> DataFrame:
    """One report in the long layout: keys, month (null for row totals), value; totals included.

    ``axis`` names the months to report; by default they are those of the lines.
    """
    sums, found = kept_sums(lines, grain_for(spec.keys, spec.forecast_only), selection)
    axis = found if axis is None else list(axis)
    return long_report(report_groups(sums, spec, axis), spec.keys, axis)


def need_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly REQUEST minus PLAN by site and need, with row totals and the TOTAL GERAL rows."""
    return report_of(demand_entries(spark, data_dir), NEED_SPEC)


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly REQUEST by site and need for groups with a kept REQUEST line; PLAN sets the domain."""
    return report_of(demand_entries(spark, data_dir), REQUEST_SPEC)


def series_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly REQUEST minus PLAN by site, need, series, brand and market."""
    return report_of(demand_entries(spark, data_dir), SERIES_SPEC)


def forecast_product_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly REQUEST minus PLAN of forecast (``FC``) lines by all seven line attributes."""
    return report_of(demand_entries(spark, data_dir), FORECAST_SPEC)


def need_variance_selected(spark: SparkSession, data_dir: str, selection: Selection = OEM_AND_GOVERNMENT) -> DataFrame:
    """The site-and-need variance after a user narrows the filters (by default to OEM and GOVERNO)."""
    return report_of(demand_entries(spark, data_dir), NEED_SPEC, selection=selection)


def restrict_to_plan_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose site, need, brand and market each occur in PLAN, columns unchanged."""
    return restrict_rows_to_plan_domain(demand_entries(spark, data_dir))


def plan_domain_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the plan-domain rule drops, with the first failing column as the reason."""
    return rows_outside_plan_domain(demand_entries(spark, data_dir))


def filter_dimensions(spark: SparkSession, data_dir: str, selection: Selection = DOMESTIC_AND_EXPORT) -> DataFrame:
    """Export lines of both scenarios matching a user's selections exactly."""
    return select_lines(demand_entries(spark, data_dir), selection)


def filter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose demand type is exactly ``FC``."""
    return forecast_lines(demand_entries(spark, data_dir))


def dimension_domains_of(lines: DataFrame) -> DataFrame:
    """Choices each filter offers: distinct PLAN values ranked from 1 in code-point order.

    Ranks come from a distributed numbering of all (dimension, value) pairs, minus the
    first number of each dimension, so no dimension's values are gathered in one task.
    """
    numbered = number_rows(plan_domain(lines), [F.col("dimension"), F.col("value")], "_ordinal")
    firsts = numbered.groupBy("dimension").agg(F.min("_ordinal").alias("_first"))
    return numbered.join(F.broadcast(firsts), "dimension").select(
        "dimension", "value", (F.col("_ordinal") - F.col("_first") + 1).cast("int").alias("rank")
    )


def dimension_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct PLAN values of brand, market, site and need, as the filters offer them."""
    return dimension_domains_of(demand_entries(spark, data_dir))


def sum_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per scenario, series-level keys and month over all lines; nulls count 0."""
    lines = demand_entries(spark, data_dir)
    keys = ["scenario", *SERIES_KEYS]
    return (
        lines.select(*keys, month_start(F.col("month")).alias("month"), "qty")
        .groupBy(*keys, "month")
        .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
    )


def series_cube(lines: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """Both sides' sums per series-level group within the plan domain, and the month axis."""
    sums, axis = kept_sums(lines, SERIES_KEYS)
    return scenario_cube(sums, SERIES_KEYS, axis), axis


def _series_groups(lines: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    sums, axis = kept_sums(lines, SERIES_KEYS)
    return report_groups(sums, SERIES_SPEC, axis), axis


def aligned_of(lines: DataFrame, fill: bool = False) -> DataFrame:
    """PLAN and REQUEST sums side by side per series-level group and axis month."""
    cube, axis = series_cube(lines)
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                F.coalesce(F.col(plan_col(i)), F.lit(0.0)).alias("plan_qty"),
                F.coalesce(F.col(request_col(i)), F.lit(0.0)).alias("request_qty"),
            )
            for i, m in enumerate(axis)
        ]
    )
    keys = show_keys(SERIES_KEYS) if fill else [F.col(k) for k in SERIES_KEYS]
    return cube.select(*keys, F.inline(pairs))


def align_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and request side by side per series-level group and month; null keys kept and matched."""
    return aligned_of(demand_entries(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned data in display form: null keys shown as ``0``, absent sides as 0."""
    return aligned_of(demand_entries(spark, data_dir), fill=True)


def monthly_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """REQUEST minus PLAN per series-level group and month, each side summed first."""
    aligned = aligned_of(demand_entries(spark, data_dir))
    return aligned.select(*SERIES_KEYS, "month", (F.col("request_qty") - F.col("plan_qty")).alias("delta"))


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed total over all months of each series-level group's deltas."""
    groups, _ = _series_groups(demand_entries(spark, data_dir))
    return groups.select(*SERIES_KEYS, F.col(ROW_TOTAL).alias("total"))


def one_sided_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-level groups with kept lines in only one scenario, with that side's total quantity."""
    cube, axis = series_cube(demand_entries(spark, data_dir))
    plan_total = reduce(lambda a, b: a + b, [F.coalesce(F.col(plan_col(i)), F.lit(0.0)) for i in range(len(axis))], F.lit(0.0))
    request_total = reduce(
        lambda a, b: a + b, [F.coalesce(F.col(request_col(i)), F.lit(0.0)) for i in range(len(axis))], F.lit(0.0)
    )
    only_plan = (F.col(N_PLAN) > 0) & (F.col(N_REQUEST) == 0)
    only_request = (F.col(N_PLAN) == 0) & (F.col(N_REQUEST) > 0)
    return cube.where(only_plan | only_request).select(
        *SERIES_KEYS,
        F.when(only_plan, F.lit(PLAN)).otherwise(F.lit(REQUEST)).alias("side"),
        F.when(only_plan, plan_total).otherwise(request_total).alias("qty"),
    )


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TOTAL GERAL figures of the site-and-need variance: one row per axis month and month null."""
    sums, axis = kept_sums(demand_entries(spark, data_dir), grain_for(NEED_SPEC.keys))
    groups = report_groups(sums, NEED_SPEC, axis)
    return grand_totals(groups, len(axis)).select(F.inline(month_entries(axis)))


def report_groups_of(lines: DataFrame) -> tuple[dict[str, DataFrame], list[dt.date]]:
    """Groups of all four reports from one table of sums at the forecast-product grain, and the axis.

    That table is the only aggregation over the lines; it is stored once, so the four reports, the
    domains and the totals read it instead of the lines.
    """
    sums, axis = kept_sums(lines, grain_for(PRODUCT_KEYS, forecast=True))
    return {spec.name: report_groups(sums, spec, axis) for spec in ALL_SPECS}, axis


def tagged(report: str, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    filled = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ALL_KEYS]
    return frame.select(F.lit(report).alias("report"), *filled, "month", "value")


def all_reports_of(lines: DataFrame) -> DataFrame:
    """The four reports in the long layout, tagged by report name, with null for absent keys."""
    groups, axis = report_groups_of(lines)
    parts = [tagged(spec.name, long_report(groups[spec.name], spec.keys, axis), spec.keys) for spec in ALL_SPECS]
    return reduce(DataFrame.unionByName, parts)


def append_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TOTAL GERAL rows each of the four reports ends with: report, month, value."""
    groups, axis = report_groups_of(demand_entries(spark, data_dir))
    parts = [
        total_rows(groups[spec.name], spec.keys, axis).select(F.lit(spec.name).alias("report"), "month", "value")
        for spec in ALL_SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row order of the series report: keys ascending with null after present values, total last."""
    groups, _ = _series_groups(demand_entries(spark, data_dir))
    body = groups.select(
        F.lit(0).alias("_is_total"), *[F.col(k).alias(f"_sort_{k}") for k in SERIES_KEYS], *show_keys(SERIES_KEYS)
    )
    total = (
        groups.sparkSession.range(1)
        .select(
            F.lit(1).alias("_is_total"),
            *[F.lit(None).cast("string").alias(f"_sort_{k}") for k in SERIES_KEYS],
            *[F.lit(TOTAL_LABEL).alias(k) for k in SERIES_KEYS],
        )
    )
    order = [F.col("_is_total"), *[F.col(f"_sort_{k}").asc_nulls_last() for k in SERIES_KEYS]]
    return number_rows(body.unionByName(total), order).select("ordinal", *SERIES_KEYS)


def format_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each site-and-need variance figure."""
    report = need_variance(spark, data_dir)
    return report.select(SITE, NEED, "month", display.format_quantity(F.col("value")).alias("text"))


def variance_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series-report figure marked as an increase, a decrease or unchanged."""
    report = series_variance(spark, data_dir)
    return report.withColumn("direction", display.variance_direction(F.col("value")))


def flag_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site-and-need variance rows with ``is_total`` marking the grand-total rows."""
    report = need_variance(spark, data_dir)
    return report.select(SITE, NEED, "month", display.is_total_row(F.col(SITE)).alias("is_total"))


def display_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports users see, each cell with its display text and direction of change."""
    groups, axis = report_groups_of(demand_entries(spark, data_dir))
    parts = []
    for spec in (SERIES_SPEC, NEED_SPEC, REQUEST_SPEC):
        report = long_report(groups[spec.name], spec.keys, axis)
        filled = [F.col(k) if k in spec.keys else F.lit(None).cast("string").alias(k) for k in SERIES_KEYS]
        parts.append(report.select(F.lit(spec.name).alias("report"), *filled, "month", "value"))
    combined = reduce(DataFrame.unionByName, parts)
    return combined.select(
        "*",
        display.format_quantity(F.col("value")).alias("text"),
        display.variance_direction(F.col("value")).alias("direction"),
    )


def reconcile_series_to_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Need-report figures beside the series report summed to site, need and month."""
    groups, axis = report_groups_of(demand_entries(spark, data_dir))
    need = long_report(groups[NEED_SPEC.name], NEED_SPEC.keys, axis)
    series = long_report(groups[SERIES_SPEC.name], SERIES_SPEC.keys, axis)
    series_sums = series.groupBy(SITE, NEED, "month").agg(F.sum("value").alias("series_value"))
    joined = need.alias("n").join(
        series_sums.alias("s"),
        (F.col("n." + SITE) == F.col("s." + SITE))
        & (F.col("n." + NEED) == F.col("s." + NEED))
        & F.col("n.month").eqNullSafe(F.col("s.month")),
        "left",
    )
    return joined.select(
        F.col("n." + SITE).alias(SITE),
        F.col("n." + NEED).alias(NEED),
        F.col("n.month").alias("month"),
        F.col("n.value").alias("need_value"),
        F.coalesce(F.col("s.series_value"), F.lit(0.0)).alias("series_value"),
    )
