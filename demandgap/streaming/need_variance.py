"""The site-and-need variance kept current while export lines arrive as a stream.

Lines are folded into a streaming aggregate at the grain the report and the plan-domain rule
need: scenario, site, need, brand, market and month, with the quantity sum and line count.
That aggregate is the stream's state, held in the checkpoint, so a restart resumes from the
last committed batch and no line is lost or counted twice. No watermark is set: a line loaded
weeks late still lands in its group. The state is bounded by the number of groups and months,
not by the number of lines, so each trigger rewrites the whole (small) aggregate table.

The report is then built from that table with the export's own plan. A late line may change
the domain or the month axis, so the report is always recomputed from the aggregate, never
patched: only the result after all lines have arrived is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgap.constants import FILTER_DIMENSIONS, NEED_KEYS
from demandgap.operators.cube import month_start
from demandgap.operators.reports import NEED_SPEC
from demandgap.plans.demand import report_of
from demandgap.session import table_path
from demandgap.sources.tables import read_stream, source_tag

# The grain lines are folded to: every column the report or the domain rule reads.
STREAM_GRAIN = ("scenario", *dict.fromkeys((*NEED_KEYS, *FILTER_DIMENSIONS)), "month")


def folded_lines(lines: DataFrame) -> DataFrame:
    """Lines summed per scenario, report keys, filter dimensions and month (also on a stream)."""
    return (
        lines.select(*[c for c in STREAM_GRAIN if c != "month"], month_start(F.col("month")).alias("month"), "qty")
        .groupBy(*STREAM_GRAIN)
        .agg(F.sum("qty").alias("qty"), F.count("*").alias("n_lines"))
    )


def start_need_variance_stream(lines: DataFrame, out_dir: str, available_now: bool = True):
    """Start folding a stream of export lines into ``<out_dir>/folded``; returns the running query.

    Each batch then brings the report in ``<out_dir>/report`` up to date.

    ``available_now`` processes what has arrived and stops; otherwise the query keeps running
    and picks up new files as they land.
    """
    folded_path = f"{out_dir.rstrip('/')}/folded"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folded_path)
        need_variance_from_folded(batch.sparkSession, out_dir).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/report")

    writer = (
        folded_lines(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def need_variance_from_folded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The site-and-need variance of everything folded so far."""
    folded = spark.read.parquet(f"{out_dir.rstrip('/')}/folded")
    return report_of(folded, NEED_SPEC)


def stream_output_dir(spark: SparkSession, job: str, data_dir: str, name: str) -> str:
    """Folder of one streaming job over one source table, under the shared output root."""
    return table_path(spark, "streams", f"{job}-{source_tag(spark, data_dir, name)}")


def stream_need_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over every export line that has arrived; returns the report table it keeps."""
    out_dir = stream_output_dir(spark, "need_variance", data_dir, "demand_entries")
    query = start_need_variance_stream(read_stream(spark, data_dir, "demand_entries"), out_dir)
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/report")
