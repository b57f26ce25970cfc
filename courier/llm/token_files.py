"""Token ids in Arrow files of equal-length sequences.

A part file holds batches with two fixed-size-list columns, ``ids`` and ``mask``, so a
memory-mapped reader finds sequence ``i`` of a part at row ``i % BATCH`` of batch
``i // BATCH`` without copying. Documents follow one another across sequences; the mask
is false on the padding behind a part's last id. A second file lists the documents of
the part with their places.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courier.llm.tokens import as_bytes, byte_encoder, library_tokenizer
from courier.sources.store import write_table

SEQUENCE = 2048
# Sequences per batch.
BATCH = 256
PARTS = "part long, path string, n_tokens long, n_docs long"


def write_part(folder: str, docs: Iterator[tuple[int, bytes]], kind: np.dtype) -> tuple[str, int, int]:
    """Write (id, uint32 ids) documents as one part; returns its path, tokens and documents.

    The name is new for every attempt, so a repeated task never touches an earlier file.
    """
    from pyarrow import fs

    store, at = fs.FileSystem.from_uri(folder)
    store.create_dir(at)
    name = f"part-{uuid.uuid4().hex}"
    size = SEQUENCE * BATCH
    schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), SEQUENCE), "mask": pa.list_(pa.bool_(), SEQUENCE)})
    waiting, held, places, total = [], 0, [], 0
    with store.open_output_stream(f"{at}/{name}.arrow") as out, pa.ipc.new_file(out, schema) as file:

        def put(ids: np.ndarray) -> None:
            padded = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, kind)
            padded[: len(ids)] = ids
            columns = (padded, np.arange(len(padded)) < len(ids))
            file.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(c), SEQUENCE) for c in columns], schema=schema))

        for doc, ids in docs:
            places.append((doc, total, len(ids) // 4))
            total += len(ids) // 4
            waiting.append(np.frombuffer(ids, "<u4").astype(kind))
            held += len(waiting[-1])
            if held >= size:
                stream = np.concatenate(waiting)
                whole = held // size * size
                for k in range(0, whole, size):
                    put(stream[k : k + size])
                waiting, held = [stream[whole:]], held - whole
        if held:
            put(np.concatenate(waiting))
    columns = list(zip(*places, strict=True)) or [()] * 3
    index = pa.table([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens"])
    with store.open_output_stream(f"{at}/{name}.docs.arrow") as out, pa.ipc.new_file(out, index.schema) as file:
        file.write_table(index, max_chunksize=65_536)
    return f"{folder}/{name}", total, len(places)


def read_part(path: str) -> Iterator[tuple[int, int, bytes]]:
    """(id, start in the part, uint32 ids) of every document of a part, in order."""
    from pyarrow import fs

    store, at = fs.FileSystem.from_uri(path)
    with store.open_input_file(f"{at}.arrow") as tokens, store.open_input_file(f"{at}.docs.arrow") as index:
        sequences, places = pa.ipc.open_file(tokens), pa.ipc.open_file(index)
        stream, first, batch = np.empty(0, "<u4"), 0, 0
        for k in range(places.num_record_batches):
            for doc, start, n in zip(*(c.to_pylist() for c in places.get_batch(k).columns), strict=True):
                more = [stream[start - first :]]
                have = len(more[0])
                while have < n:
                    more.append(sequences.get_batch(batch).column("ids").flatten().to_numpy().astype("<u4"))
                    have, batch = have + len(more[-1]), batch + 1
                if len(more) > 1:
                    stream, first = np.concatenate(more), start
                yield doc, start, stream[start - first : start - first + n].tobytes()


def write_token_files(docs: DataFrame, path: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` with the byte-level vocabulary at ``path`` into part files in ``folder``.

    Parts and the documents within them are in ascending order of the id, nulls first; rows with
    the same id are ordered by their text. Every document ends with ``end_id``, also a null or empty
    one. Ids take 16 bits where the vocabulary allows. Returns the stored list of parts
    (part, path, n_tokens, n_docs); files that it does not list belong to repeated tasks.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_encoder(path), as_bytes([end_id])
        kind = np.dtype("<u2" if library_tokenizer(path).get_vocab_size() <= 1 << 16 else "<u4")
        found = ((doc, encode(text.as_py()) + end) for b in batches for doc, text in zip(b.column(0).to_pylist(), b.column(1), strict=True))
        name, tokens, n = write_part(folder, found, kind)
        row = [[TaskContext.get().partitionId()], [name], [tokens], [n]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["part", "path", "n_tokens", "n_docs"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"), "text")
    return write_table(ordered.mapInArrow(write, PARTS), f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files; start counts the ids of all documents before."""
    parts = spark.read.parquet(f"{folder}/parts").where("n_docs > 0")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "start", "n_tokens", "ids"])

        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, held = [], 0
                for doc, start, ids in read_part(path):
                    found.append((doc, first + start, len(ids) // 4, ids))
                    held += len(ids)
                    if held > 16 << 20:
                        yield rows(found)
                        found, held = [], 0
                if found:
                    yield rows(found)

    return placed.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
