"""The plan-domain rule: a line counts only if its site, need, brand and market occur in the plan.

The filters a user sees offer the distinct PLAN values of each dimension, all selected by
default, so a REQUEST-only site, a null value or a spelling unseen in PLAN drops the line.
Columns are tested separately: a new combination of known values is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgap.constants import FILTER_DIMENSIONS, PLAN
from demandgap.operators.cube import N_PLAN
from demandgap.session import keep


def plan_domain(rows: DataFrame, dims: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Distinct non-null PLAN values of each dimension: columns ``dimension``, ``value``.

    Taken over all PLAN rows before any filter, so selections do not cascade. Each task
    de-duplicates its own values before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return (
        rows.where(F.col("scenario") == PLAN)
        .select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def sums_in_domain(sums: DataFrame, dims: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Monthly sums whose dimension values all occur in PLAN.

    ``sums`` should be a stored table: the domain is read from it, so the lines are read and
    shuffled once, and the lookups run over sums, never over the lines.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    planned = sums.where(F.col(N_PLAN) > 0).select(F.inline(pairs)).where(F.col("value").isNotNull())
    domain, kept = keep(planned.distinct(), "plan-domain"), sums
    for dim in dims:
        kept = kept.join(domain.where(F.col("dimension") == dim).select(F.col("value").alias(dim)), dim, "left_semi")
    return kept.select(*sums.columns)


def with_domain_flags(rows: DataFrame, domain: DataFrame, dims: Sequence[str] = FILTER_DIMENSIONS) -> DataFrame:
    """Add ``_in_<dim>`` (true, or null when absent) for each dimension of each line.

    ``domain`` should be a stored table: Spark then knows its size, and sends it to every task
    if it is small or shuffles both sides if it is not.
    """
    flagged = rows
    for dim in dims:
        side = domain.where(F.col("dimension") == dim).select(
            F.col("value").alias(f"_v_{dim}"), F.lit(True).alias(f"_in_{dim}")
        )
        flagged = flagged.join(side, F.col(dim) == F.col(f"_v_{dim}"), "left").drop(f"_v_{dim}")
    return flagged


def in_domain(dims: Sequence[str] = FILTER_DIMENSIONS):
    keep = F.lit(True)
    for dim in dims:
        keep = keep & F.col(f"_in_{dim}").isNotNull()
    return keep


def restrict_rows_to_plan_domain(rows: DataFrame) -> DataFrame:
    """Every line whose four filter dimensions each occur in PLAN, all columns unchanged.

    The domain is computed from the lines once and stored, then the lines are read again
    and tested against it.
    """
    flagged = with_domain_flags(rows, keep(plan_domain(rows), "plan-domain"))
    return flagged.where(in_domain()).select(*rows.columns)


def reject_reason(dims: Sequence[str] = FILTER_DIMENSIONS):
    """``<column> null`` or ``<column> unknown`` for the first failing dimension, else null."""
    reason = F.lit(None).cast("string")
    for dim in reversed(dims):
        reason = (
            F.when(F.col(dim).isNull(), F.lit(f"{dim} null"))
            .when(F.col(f"_in_{dim}").isNull(), F.lit(f"{dim} unknown"))
            .otherwise(reason)
        )
    return reason


def rows_outside_plan_domain(rows: DataFrame, id_col: str = "entry_id") -> DataFrame:
    """Lines the plan-domain rule drops, with the first failing column as the reason."""
    flagged = with_domain_flags(rows, keep(plan_domain(rows), "plan-domain"))
    return flagged.select(id_col, "scenario", reject_reason().alias("reason")).where(F.col("reason").isNotNull())
