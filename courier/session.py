"""Session and shared-folder helpers.

Jobs that write tables (reports, indexes, model tables, walker state) put them
under the folder named by ``spark.checkpoint.dir``: on a cluster this is the
shared, fault-tolerant location every executor can reach. The setting is read
from the session; it is never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "courier", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder when the setting was made
    with ``setCheckpointDir``. Raises when neither is set, because writing to a
    machine-local temporary folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it as a stored Parquet table.

    For an expensive intermediate read by several branches of a plan (a
    training corpus, per-document term counts): the branches then scan the
    stored columns in the shared folder instead of recomputing the text work, and
    equal branches share one shuffle.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/courier/{name}-{uuid.uuid4().hex[:12]}"
