"""Exact deduplication by Grace hashing on complete content.

Copies within an input partition are folded first, so that a text held by a third
of all rows reaches the exchange once per partition. The remaining texts are split
by hash into shuffle files and, within those, into sorted runs. A task compares the
complete contents of one hash range at a time in an open-addressing table (a Python
dict), and starts a new table whenever the next range would no longer fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.session import fresh_dir
from courier.sources.store import write_table

# Bytes of distinct content a task's table holds before it starts afresh.
TABLE_BYTES = 64 << 20
ROW, COPY_OF, HASH = "_dedup_row", "_dedup_copy_of", "_dedup_hash"


def same_spacing(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def fold_local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the content, by the row id of its first copy met in this task."""
    table: dict[bytes, int] = {}
    held = 0
    for batch in batches:
        first = []
        for row, content in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
            if held > TABLE_BYTES:
                table.clear()
                held = 0
            known = table.setdefault(content, row)
            held += len(content) if known == row else 0
            first.append(known)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(first, pa.int64())], names=[*batch.schema.names[:-1], COPY_OF])


def match_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, first row with the same content) for (hash, row, content) rows sorted by hash."""
    table: dict[bytes, int] = {}
    held, last = 0, None
    for batch in batches:
        rows, first = batch.column(1), []
        for key, row, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held > TABLE_BYTES and key != last:
                table.clear()
                held = 0
            last = key
            known = table.setdefault(content, row)
            held += len(content) if known == row else 0
            first.append(known)
        yield pa.RecordBatch.from_arrays([rows, pa.array(first, pa.int64())], names=[COPY_OF, "_dedup_group"])


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after ``same_spacing``; null equals empty.
    Of equal texts the row with the smallest id stays; of repeated rows with one id,
    exactly one. The rows and their ids are stored once, so a lost task changes nothing.
    """
    spark = docs.sparkSession
    content = same_spacing(F.col(text_col))
    marked = docs.withColumn("_dedup_sha", F.sha2(content, 256)).withColumn(ROW, F.monotonically_increasing_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    folded = marked.withColumn("_dedup_content", content.cast("binary")).mapInArrow(fold_local_copies, f"{schema}, {COPY_OF} long")
    stored = write_table(folded, fresh_dir(spark, "exact-dedup"))

    singles = stored.where(F.col(ROW) == F.col(COPY_OF)).select(F.xxhash64(content).alias(HASH), ROW, content.cast("binary").alias("content"))
    groups = singles.repartition(HASH).sortWithinPartitions(HASH, ROW).mapInArrow(match_contents, f"{COPY_OF} long, _dedup_group long")
    members = stored.groupBy(COPY_OF).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col(id_col).alias("id"), F.col(ROW).alias("row"))).alias("first"))
    # A group has one row here for each input partition that holds a copy.
    whole = Window.partitionBy("_dedup_group")
    decided = members.join(groups, COPY_OF).select(
        COPY_OF, F.sum("n").over(whole).alias("group_size"), F.min("first").over(whole).alias("_dedup_first")
    )
    return stored.join(decided, COPY_OF).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.col("_dedup_first.id").alias("keep_id"),
        "group_size",
        (F.col("_dedup_first.row") == F.col(ROW)).alias("kept"),
        F.col("_dedup_sha").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    renamed = docs.toDF(*[f"c{k}" for k in range(len(docs.columns))])
    at = docs.columns.index
    kept = exact_groups(renamed, f"c{at(id_col)}", f"c{at(text_col)}").where("kept").select(*renamed.columns)
    return kept.toDF(*docs.columns)
