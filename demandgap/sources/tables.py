"""Readers for the tables the comparison starts from.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder. Readers return
lazy DataFrames, so the filters and column selections of a query reach the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def demand_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long export: one quantity per scenario, line and month."""
    return read_table(spark, data_dir, "demand_entries")


def workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per workbook upload; a repeated delivery repeats the whole row."""
    return read_table(spark, data_dir, "workbook_uploads")


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header cell of every column of every sheet of every upload."""
    return read_table(spark, data_dir, "sheet_headers")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data row of one sheet, as the text of its cells by column position."""
    return read_table(spark, data_dir, "sheet_rows")


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter selections users saved for an upload."""
    return read_table(spark, data_dir, "filter_choices")


def _files(spark: SparkSession, path: str) -> tuple[bool, list]:
    """Whether ``path`` is a folder, and the status of each data file of the table there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files = [file for file in fs.listStatus(jvm_path) if not file.getPath().getName().startswith(("_", "."))]
    return fs.getFileStatus(jvm_path).isDirectory(), files


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def source_tag(spark: SparkSession, data_dir: str, name: str) -> str:
    """Names a table for what is kept about it between runs: its path and its oldest file.

    New files leave the tag as it is, so a rerun goes on from what it has; a table that was
    rewritten at the same path gets another tag and starts anew.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in _files(spark, path)[1]), default=())
    return hashlib.sha256(repr((path, oldest)).encode()).hexdigest()[:16]


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its files, with the schema of the stored table.

    A batch takes all files that have arrived unless ``max_files_per_trigger`` is given. A table
    stored as one file is matched by a pattern, as a streaming source lists the files of a folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if _files(spark, path)[0] else f"{data_dir.rstrip('/')}/{name}*.parquet")
