"""Ingest workbooks continuously as upload events arrive.

The upload events are read as a stream of files. Each micro-batch takes its events, drops those
already in the ledger (a repeated delivery, or a batch replayed after a restart), and runs the batch
ingestion on the rest against the header and row tables as they are then. Idempotence is per upload:
an upload is listed once its rows are written, so replaying a batch after a stop writes nothing twice
and loses nothing. Events days late are ingested when they arrive; nothing is dropped for lateness.

Sheets may arrive after their upload's event. Their files are part of the stream too, only to start a
batch: each batch also looks at the uploads that were not complete yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgap.plans.ingest import ingest_new_uploads, read_ingested
from demandgap.sources.tables import read_stream, sheet_headers, sheet_rows
from demandgap.streaming.need_variance import stream_output_dir


def upload_arrivals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload events as a stream, and with null event columns the uploads whose sheets arrive."""
    events = read_stream(spark, data_dir, "workbook_uploads", max_files_per_trigger)
    for name in ("sheet_headers", "sheet_rows"):
        sheets = read_stream(spark, data_dir, name, max_files_per_trigger).select("upload_id")
        events = events.unionByName(sheets, allowMissingColumns=True)
    return events


def start_ingest_stream(arrivals: DataFrame, data_dir: str, out_dir: str, every: str | None = None):
    """Start ingesting ``upload_arrivals`` of ``data_dir`` into ``out_dir``; returns the running query.

    It looks for new files at the interval ``every``, such as ``1 minute``; without one, it takes what
    has arrived and stops.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # Opened anew each time: a table's list of files is made when it is opened.
        headers, rows = sheet_headers(batch.sparkSession, data_dir), sheet_rows(batch.sparkSession, data_dir)
        ingest_new_uploads(batch.where("sheet_names is not null"), headers, rows, out_dir)

    writer = arrivals.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every upload that has arrived, then return the long demand table written."""
    out_dir = stream_output_dir(spark, "ingest", data_dir, "workbook_uploads")
    start_ingest_stream(upload_arrivals(spark, data_dir), data_dir, out_dir).awaitTermination()
    return read_ingested(spark, out_dir, "demand")
