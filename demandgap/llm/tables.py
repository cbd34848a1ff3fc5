"""Reading corpus tables, and moving them through Arrow inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns the corpus operators read, so other columns can have any name."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def parts(rows: pa.Array | pa.RecordBatch, max_bytes: int = 8 << 20) -> Iterator:
    """The same rows in parts of about ``max_bytes``, so that working arrays stay small.

    A single row above the bound is a part of its own.
    """
    size = max(1, int(len(rows) * max_bytes / max(1, rows.nbytes)))
    for start in range(0, len(rows), size):
        yield rows.slice(start, size)


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``parts`` of each batch in turn."""
    for batch in batches:
        yield from parts(batch, max_bytes)
