"""Exact-size, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions.draws import draw_hash


def sample_rows(mail: DataFrame, n: int = 10, seed: int = 42, key: str = "uuid") -> DataFrame:
    """The ``n`` rows with the smallest draw hash of ``'<seed>:<key>'``, ties by key.

    Exactly ``n`` rows (all, if fewer), independent of partitioning; Spark keeps
    a bounded top-n per task and merges them.
    """
    h = draw_hash(F.lit(seed), F.col(key))
    return mail.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
