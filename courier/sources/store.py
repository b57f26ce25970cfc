"""Stored tables: write, read back, and check for completed outputs.

Paths may be on any Hadoop-compatible file system; existence checks go
through the session's Hadoop configuration, not the local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (it holds ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any table there, and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` where none was written yet."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def summary_lines(summaries: DataFrame) -> DataFrame:
    """(value): 'uuid<TAB>term,term,...' per summary."""
    return summaries.select(
        F.concat(F.col("uuid"), F.lit("\t"), F.array_join("terms", ",")).alias("value")
    )


def export_text(lines: DataFrame, path: str) -> DataFrame:
    """Write one text line per row (column ``value``) and read the lines back as ``line``."""
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).select(F.col("value").alias("line"))
