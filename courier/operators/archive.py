"""Keyed upserts into a versioned Parquet archive.

The archive folder holds snapshots ``v=00000, v=00001, ...``; the newest
completed snapshot is the table. A merge reads the newest snapshot and writes
the next one, so readers never see a half-written table and a failed merge
leaves the previous snapshot intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courier.sources.store import is_complete, list_dirs


def latest_version(spark: SparkSession, archive_dir: str) -> int | None:
    versions = [d for d in list_dirs(spark, archive_dir) if d.startswith("v=")]
    done = [int(d[2:]) for d in versions if is_complete(spark, f"{archive_dir}/{d}")]
    return max(done) if done else None


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    v = latest_version(spark, archive_dir)
    if v is None:
        raise FileNotFoundError(f"no completed snapshot under {archive_dir}")
    return spark.read.parquet(f"{archive_dir}/v={v:05d}")


def merge_by_key(spark: SparkSession, archive_dir: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into the archive by ``key`` and return the new snapshot.

    Batch rows replace archived rows with the same key; new keys are inserted
    once even when the batch repeats them; archived keys absent from the batch
    stay. Merging the same batch again yields the same rows.
    """
    v = latest_version(spark, archive_dir)
    current = read_archive(spark, archive_dir)
    incoming = batch.select(*current.columns).dropDuplicates([key])
    kept = current.join(incoming.select(key), key, "left_anti")
    path = f"{archive_dir}/v={v + 1:05d}"
    kept.unionByName(incoming).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
