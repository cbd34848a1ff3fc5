"""Monthly reports built from monthly sums: group rows, row totals and the grand-total row.

A report is long: one row per group and axis month, one row per group with month null
holding its row total, then the ``TOTAL GERAL`` rows (every key column set to that label),
one per axis month plus one for the overall total. The wide layout users read (months as
columns) is produced from the same groups by ``wide_report``.

Every step here works on aggregated groups, never on lines: the lines were summed once by month,
so the shuffles below move at most one row per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgap.constants import (
    DEMAND_TYPE,
    FORECAST,
    FORECAST_REPORT,
    MONTH_ABBREVIATIONS,
    NEED_KEYS,
    NEED_REPORT,
    NULL_KEY_TEXT,
    PRODUCT_KEYS,
    REQUEST_REPORT,
    SERIES_KEYS,
    SERIES_REPORT,
    TOTAL_LABEL,
)
from demandgap.operators.cube import N_REQUEST, plan_col, request_col, scenario_cube

DELTA = "delta"
REQUEST_ONLY = "request"
ROW_TOTAL = "v_total"


@dataclass(frozen=True)
class ReportSpec:
    """What one report compares: its keys, its measure and whether only forecast lines count."""

    name: str
    keys: tuple[str, ...]
    measure: str = DELTA
    forecast_only: bool = False


SERIES_SPEC = ReportSpec(SERIES_REPORT, SERIES_KEYS)
NEED_SPEC = ReportSpec(NEED_REPORT, NEED_KEYS)
REQUEST_SPEC = ReportSpec(REQUEST_REPORT, NEED_KEYS, measure=REQUEST_ONLY)
FORECAST_SPEC = ReportSpec(FORECAST_REPORT, PRODUCT_KEYS, forecast_only=True)

# The four reports in the order the exported workbook lists them.
ALL_SPECS = (SERIES_SPEC, NEED_SPEC, REQUEST_SPEC, FORECAST_SPEC)


def value_col(i: int) -> str:
    return f"v_{i}"


def month_name(month: dt.date) -> str:
    """``mmm/yy`` column name of a month, as the wide reports label it."""
    return f"{MONTH_ABBREVIATIONS[month.month - 1]}/{month.year % 100:02d}"


def _signed_sum(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns, F.lit(0.0))


def zero(value: Column) -> Column:
    """A sum with no value counts as 0."""
    return F.coalesce(value, F.lit(0.0))


def report_groups(sums: DataFrame, spec: ReportSpec, axis: Sequence[dt.date], demand_type_col: str = DEMAND_TYPE) -> DataFrame:
    """One row per report group: raw keys (nulls kept), ``v_<i>`` per axis month and ``v_total``.

    ``sums`` holds kept lines summed by month at a grain that contains the report keys. A delta
    report is REQUEST minus PLAN with each side summed first and an absent side counting 0; the
    request report keeps only groups with a REQUEST line and shows REQUEST alone.
    """
    source = sums.where(F.col(demand_type_col) == FORECAST) if spec.forecast_only else sums
    groups, months = scenario_cube(source, spec.keys, axis), range(len(axis))
    if spec.measure == REQUEST_ONLY:
        groups = groups.where(F.col(N_REQUEST) > 0)
        values = [zero(F.col(request_col(i))) for i in months]
    else:
        values = [zero(F.col(request_col(i))) - zero(F.col(plan_col(i))) for i in months]
    named = [v.alias(value_col(i)) for i, v in enumerate(values)]
    return groups.select(*spec.keys, *named).withColumn(ROW_TOTAL, _signed_sum([F.col(value_col(i)) for i in months]))


def month_entries(axis: Sequence[dt.date]) -> Column:
    """Array of (month, value) pairs of a group row: each axis month, then null for the row total."""
    entries = [
        F.struct(F.lit(month).alias("month"), F.col(value_col(i)).alias("value")) for i, month in enumerate(axis)
    ]
    entries.append(F.struct(F.lit(None).cast("date").alias("month"), F.col(ROW_TOTAL).alias("value")))
    return F.array(*entries)


def show_keys(keys: Sequence[str]) -> list[Column]:
    """Key columns as shown after grouping: a null key reads as the text ``0``."""
    return [F.coalesce(F.col(k), F.lit(NULL_KEY_TEXT)).alias(k) for k in keys]


def grand_totals(groups: DataFrame, n_months: int) -> DataFrame:
    """One row: each month's and the row totals' sums over all groups; zeros when there is no group.

    A global aggregate always yields exactly one row, so the total row exists even when no
    line passes the filters. Each task pre-sums its groups, so one row per task is shuffled.
    """
    cols = [value_col(i) for i in range(n_months)] + [ROW_TOTAL]
    return groups.agg(*[zero(F.sum(c)).alias(c) for c in cols])


def group_rows(groups: DataFrame, keys: Sequence[str], axis: Sequence[dt.date]) -> DataFrame:
    """Group rows in the long layout: shown keys, ``month`` (null for the row total), ``value``."""
    return groups.select(*show_keys(keys), F.inline(month_entries(axis)))


def total_rows(groups: DataFrame, keys: Sequence[str], axis: Sequence[dt.date]) -> DataFrame:
    """The ``TOTAL GERAL`` rows of a report: one per axis month and one with month null."""
    return grand_totals(groups, len(axis)).select(
        *[F.lit(TOTAL_LABEL).alias(k) for k in keys], F.inline(month_entries(axis))
    )


def long_report(groups: DataFrame, keys: Sequence[str], axis: Sequence[dt.date]) -> DataFrame:
    """Group rows and total rows in the long layout: keys, ``month``, ``value``."""
    return group_rows(groups, keys, axis).unionByName(total_rows(groups, keys, axis))


def ordered_rows(groups: DataFrame, keys: Sequence[str], axis: Sequence[dt.date]) -> DataFrame:
    """Wide rows, their keys as they are: ``_is_total``, the keys (null in the total row), months, ``TOTAL``."""
    values = [F.col(value_col(i)).alias(month_name(month)) for i, month in enumerate(axis)] + [F.col(ROW_TOTAL).alias("TOTAL")]
    body = groups.select(F.lit(0).alias("_is_total"), *keys, *values)
    no_keys = [F.lit(None).cast("string").alias(k) for k in keys]
    return body.unionByName(grand_totals(groups, len(axis)).select(F.lit(1).alias("_is_total"), *no_keys, *values))


def wide_order(keys: Sequence[str]) -> list[Column]:
    return [F.col("_is_total"), *[F.col(k).asc_nulls_last() for k in keys]]


def wide_report(groups: DataFrame, keys: Sequence[str], axis: Sequence[dt.date]) -> DataFrame:
    """The layout of the exported sheet: keys, one column per month named ``mmm/yy``, then ``TOTAL``.

    Rows are sorted by key (nulls last, before they are shown as ``0``) with the total row last.
    The sort is a range-partitioned distributed sort, and keys get their shown text after it, so each
    is shuffled once.
    """
    labels = [month_name(m) for m in axis]
    label = F.when(F.col("_is_total") == 1, F.lit(TOTAL_LABEL))
    shown = [F.coalesce(label, F.col(k), F.lit(NULL_KEY_TEXT)).alias(k) for k in keys]
    return ordered_rows(groups, keys, axis).orderBy(*wide_order(keys)).select(*shown, *labels, "TOTAL")
