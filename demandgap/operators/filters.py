"""User filter selections and the forecast filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgap.constants import DEMAND_TYPE, FILTER_DIMENSIONS, FORECAST

# A selection maps a filter dimension to its allowed values; an absent dimension (or None)
# tests nothing, while an empty list keeps nothing.
Selection = Mapping[str, Sequence[str] | None]


def selection_condition(selection: Selection) -> Column:
    """AND of one exact IN-list per selected dimension."""
    condition = F.lit(True)
    for dim in FILTER_DIMENSIONS:
        values = selection.get(dim)
        if values is None:
            continue
        condition = condition & (F.col(dim).isin(list(values)) if values else F.lit(False))
    return condition


def filter_dimensions(rows: DataFrame, selection: Selection) -> DataFrame:
    """Lines (of both scenarios) whose selected dimensions hold one of the chosen values exactly."""
    return rows.where(selection_condition(selection))


def filter_forecast(rows: DataFrame) -> DataFrame:
    """Forecast lines: demand type exactly ``FC`` (``fc``, ``FC `` and null are not)."""
    return rows.where(F.col(DEMAND_TYPE) == FORECAST)
