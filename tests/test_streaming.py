"""The streaming jobs against their batch counterparts, including a stop and restart mid-stream.

The source tables are split into several files in a fresh folder so the streams see them
arrive in turns; after every file has been processed the stream's result must equal the batch
job over the same files, whether or not the stream was stopped and restarted in between.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from demandgap.plans.demand import need_variance
from demandgap.sources.tables import read_stream
from demandgap.streaming.need_variance import need_variance_from_folded, start_need_variance_stream
from tests.frames import differences


def _write_parts(df, folder, name, key, parts):
    """Write ``df`` as ``parts`` files of ``<folder>/<name>.parquet``, one append per part."""
    path = os.path.join(folder, f"{name}.parquet")
    for part in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(path)
    return path


def test_need_variance_stream_restarts(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="demandgap-stream-")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    lines = spark.read.parquet(os.path.join(source, "demand_entries.parquet"))
    path = os.path.join(src, "demand_entries.parquet")
    for part in range(2):
        lines.where(F.pmod("entry_id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(path)
    start_need_variance_stream(read_stream(spark, src, "demand_entries"), out).awaitTermination()
    lines.where(F.pmod("entry_id", F.lit(3)) == 2).coalesce(1).write.mode("append").parquet(path)
    start_need_variance_stream(read_stream(spark, src, "demand_entries"), out).awaitTermination()
    streamed = need_variance_from_folded(spark, out).toPandas()
    batch = need_variance(spark, src).toPandas()
    assert len(batch) > 0
    assert differences(streamed, batch) == []
    assert differences(batch, need_variance(spark, source).toPandas()) == []
