"""Spark session settings and the shared folder the library writes its tables to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "demandgap") -> SparkSession:
    """A session configured the way the library's plans expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and
    splits skewed join partitions; the session time zone is UTC so month boundaries are
    the same on every node. On a cluster, pass the cluster's master and a partition count
    sized for the data, and set ``spark.checkpoint.dir`` to a shared folder.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints, stream state and written tables.

    It is the folder named by ``spark.checkpoint.dir`` or, where only the SparkContext has one,
    that folder; every executor must be able to reach it. A session that runs in one process on
    this machine may leave it unset and gets a fresh temporary folder. On a cluster a missing
    folder is an error, as the machines do not see each other's temporary folders.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured and not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="demandgap-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a table the library writes, under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once with a reliable checkpoint in the shared folder.

    Later steps read the checkpoint instead of recomputing the plan, the optimizer cannot
    push later joins back below it, and a lost executor costs a re-read, not a recompute.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Like ``pin``, but columnar: later steps read only the columns they need.
    """
    path = table_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
