"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgap.session import pin


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (
        both.join(smallest, "node")
        .where((F.col("other") > F.col("node")) & (F.col("other") != F.col("root")))
        .select(F.col("other").alias("high"), F.col("root").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column ``links``, nodes being longs.

    ``component`` is the smallest node reachable. The component's own smallest node is listed too.
    Links only ever move to smaller nodes, and the number of rounds grows with the logarithm of
    the longest path. Each round is checkpointed, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    links = pin(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct())

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    before, now = None, state(links)
    while now != before:
        links = pin(_small_star(_large_star(links)))
        before, now = now, state(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
