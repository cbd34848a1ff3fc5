"""Clean the export: each entry once, and one spelling for each value.

A site typed with a trailing space or a market typed without its accent forms groups of its own and
falls outside the plan domain. Here all spellings of a value become its commonest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.constants import DIMENSIONS
from demandgap.functions.spelling import spelling_key
from demandgap.session import keep, table_path
from demandgap.sources.tables import demand_entries, source_tag

RESPELLED = (*DIMENSIONS, "product")


def replacements_of(entries: DataFrame) -> DataFrame:
    """``column, spelling, replacement`` for each value of ``entries`` that another spelling replaces.

    The spelling that most entries have wins; of equally common ones, the first in code point order.
    """
    values = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("spelling")) for name in RESPELLED])
    counted = entries.select(F.inline(values)).where("spelling is not null").groupBy("column", "spelling").agg(F.count("*").alias("n"))
    counted = keep(counted.withColumn("key", spelling_key("spelling")), "spellings")
    commonest = F.min(F.struct(-F.col("n"), "spelling"))["spelling"]
    best = counted.groupBy("column", "key").agg(commonest.alias("replacement"))
    return counted.join(best, ["column", "key"]).where("spelling != replacement").select("column", "spelling", "replacement")


def distinct_entries(lines: DataFrame) -> DataFrame:
    """``lines`` with each ``entry_id`` once.

    Copies are rare, so tasks that looked for them in their own rows would sort the whole export for
    nothing. The rows are placed by id first and sorted once, in parts that fit in memory.
    """
    return lines.repartition("entry_id").dropDuplicates(["entry_id"])


def write_clean_export(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned ``lines`` as table ``entries`` and what was replaced as ``replacements``.

    A rerun replaces both. Returns the cleaned entries, read back.
    """
    spark, folder = lines.sparkSession, out_dir.rstrip("/")
    entries = keep(distinct_entries(lines), "distinct-entries")
    replacements_of(entries).write.mode("overwrite").parquet(f"{folder}/replacements")
    replacements = spark.read.parquet(f"{folder}/replacements")
    cleaned = entries
    for name in RESPELLED:
        of_column = replacements.where(F.col("column") == name).select(F.col("spelling").alias(name), "replacement")
        cleaned = cleaned.join(of_column, name, "left").withColumn(name, F.coalesce("replacement", name)).drop("replacement")
    cleaned.select(lines.columns).write.mode("overwrite").parquet(f"{folder}/entries")
    return spark.read.parquet(f"{folder}/entries")


def clean_demand_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with each entry once and one spelling for each value, kept in the shared folder."""
    out_dir = table_path(spark, "clean-export", source_tag(spark, data_dir, "demand_entries"))
    return write_clean_export(demand_entries(spark, data_dir), out_dir)
