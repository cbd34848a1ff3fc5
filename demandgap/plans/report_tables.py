"""The four reports of the export, computed together and written as tables.

All four come from one table of monthly sums at the forecast-product grain (the finest any report
needs), stored once, so the export lines are read and shuffled once for the whole set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.constants import TOTAL_LABEL
from demandgap.operators.reports import ALL_SPECS, long_report, wide_report
from demandgap.plans.demand import report_groups_of, tagged
from demandgap.session import keep, table_path
from demandgap.sources.tables import demand_entries, source_tag


def compare_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports in one long result, tagged by report name; keys a report lacks are null.

    Each is also written as its own table, which the result is read from.
    """
    out_dir = table_path(spark, "long-reports", source_tag(spark, data_dir, "demand_entries"))
    paths = write_long_reports(demand_entries(spark, data_dir), out_dir)
    return reduce(DataFrame.unionByName, [tagged(spec.name, spark.read.parquet(paths[spec.name]), spec.keys) for spec in ALL_SPECS])


def write_long_reports(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each report (long layout) as its own table named after it; a rerun replaces them."""
    groups, axis = report_groups_of(lines)
    paths = {}
    for spec in ALL_SPECS:
        path = f"{out_dir.rstrip('/')}/{spec.name}"
        long_report(groups[spec.name], spec.keys, axis).write.mode("overwrite").parquet(path)
        paths[spec.name] = path
    return paths


def write_wide_reports(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the four reports as wide sorted tables and return a manifest read back from them.

    Manifest: ``report, n_rows`` (total row included), ``n_months`` and ``grand_total`` (the
    ``TOTAL`` of the ``TOTAL GERAL`` row), each computed from the written table.
    """
    spark = lines.sparkSession
    groups, axis = report_groups_of(lines)
    parts = []
    for spec in ALL_SPECS:
        path = f"{out_dir.rstrip('/')}/{spec.name}"
        # The total row, the sort's ranges and the sorted rows each read the groups, so they are summed once and stored.
        report = keep(groups[spec.name], "report-groups")
        wide_report(report, spec.keys, axis).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        first_key = spec.keys[0]
        parts.append(
            written.agg(
                F.count("*").alias("n_rows"),
                F.max(F.when(F.col(first_key) == TOTAL_LABEL, F.col("TOTAL"))).alias("grand_total"),
            ).select(F.lit(spec.name).alias("report"), "n_rows", F.lit(len(axis)).cast("int").alias("n_months"), "grand_total")
        )
    return reduce(DataFrame.unionByName, parts)


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's four wide reports under the shared output root; return their manifest."""
    out_dir = table_path(spark, "reports", source_tag(spark, data_dir, "demand_entries"))
    return write_wide_reports(demand_entries(spark, data_dir), out_dir)
