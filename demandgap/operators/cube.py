"""Monthly sums and the scenario cube: PLAN and REQUEST quantities side by side per group.

Every report compares sums, so the lines are summed once, by month and the finest keys a report
needs, before anything else happens. That is a single hash aggregation with a map-side partial step:
each task pre-sums its rows, so a hot key (one site holding a large share of all lines) costs one
shuffled row per task and month instead of all of its lines. The month axis, filters, the plan-domain
rule and the reports then work on the sums, which are far fewer than the lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgap.constants import PLAN, REQUEST

N_PLAN = "n_plan"
N_REQUEST = "n_request"


def month_start(month: Column) -> Column:
    """First day of a date's month: the day of a month value carries no meaning."""
    return F.trunc(month, "month")


def monthly_sums(rows: DataFrame, grain: Sequence[str], qty_col: str = "qty") -> DataFrame:
    """Rows summed per grain group and month: ``month``, ``plan``, ``request``, ``n_plan``, ``n_request``.

    A null key is a value of its own. A sum is null when the side has no row, or only null
    quantities; the counts are the rows of each side.
    """
    plan, request = (F.col("scenario") == side for side in (PLAN, REQUEST))
    return rows.groupBy(*grain, month_start(F.col("month")).alias("month")).agg(
        F.sum(F.when(plan, F.col(qty_col))).alias("plan"),
        F.sum(F.when(request, F.col(qty_col))).alias("request"),
        F.count_if(plan).alias(N_PLAN),
        F.count_if(request).alias(N_REQUEST),
    )


def month_axis(sums: DataFrame) -> list[dt.date]:
    """Sorted distinct months of monthly sums, any scenario, before filtering.

    The axis is bounded by the calendar, not by the data volume, so it is brought to the
    driver: it decides the columns of a wide report.
    """
    return sorted(row.month for row in sums.where("month is not null").select("month").distinct().collect())


def plan_col(i: int) -> str:
    return f"plan_{i}"


def request_col(i: int) -> str:
    return f"request_{i}"


def scenario_cube(sums: DataFrame, keys: Sequence[str], axis: Sequence[dt.date]) -> DataFrame:
    """Monthly sums added up per group of ``keys``, one column pair for each axis month.

    Columns: the keys (nulls kept as their own group), ``n_plan`` and ``n_request`` (row counts per
    side), and ``plan_<i>`` / ``request_<i>`` for the i-th axis month.
    """
    counts = [F.sum(name).alias(name) for name in (N_PLAN, N_REQUEST)]
    sides = [
        F.expr(f"sum(if(month = date'{month}', {side}, null)) as {name(i)}")
        for i, month in enumerate(axis)
        for side, name in (("plan", plan_col), ("request", request_col))
    ]
    return sums.groupBy(*keys).agg(*counts, *sides)
