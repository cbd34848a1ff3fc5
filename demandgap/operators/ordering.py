"""Distributed row numbering in a sort order.

A window with an ORDER BY and no PARTITION BY would pull every row into one task. Instead
the rows are range-partitioned and sorted, and each row takes its partition id and its
position inside the partition (``monotonically_increasing_id`` holds the position in its
low 33 bits). The result is pinned with a reliable checkpoint so both survive recomputation,
each partition's row count gives its offset, and a row's number is offset plus position.
Only one count per partition crosses a shuffle, a list bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgap.session import pin

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Add a 1-based consecutive row number (int) following ``order``; ties must not occur."""
    placed = pin(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return (
        placed.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + position + 1).cast("int"))
        .drop("_part", "_mid", "_offset")
    )
