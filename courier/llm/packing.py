"""Packing documents into training sequences by minimum bin slack.

Every task packs the documents it reads, so no tokens are shuffled. Stretches that
fill a whole sequence are cut off first. The remaining pieces wait in a pool; for
each sequence a bitset records which total lengths the pool can reach, and walking
back from the one closest to the capacity says how many pieces of each length to take.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.tokens import as_bytes, word_encoder

CAPACITY = 4096
END_ID = 2
# Pieces that wait for partners in one task.
POOL = 4096
# Text encoded at a time: the more, the fewer words are met again.
SLICE_BYTES = 8 << 20
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length, the longest one included, come closest to ``capacity``."""
    lengths = sorted(counts, reverse=True)
    taken = {lengths[0]: 1}
    reach, within, steps = 1 << lengths[0], (2 << capacity) - 1, []
    for length in lengths:
        left, n = counts[length] - taken.get(length, 0), 1
        while left and not reach >> capacity:
            n = min(n, left)
            steps.append((length, n, reach))
            reach |= reach << length * n & within
            left, n = left - n, 2 * n
        if reach >> capacity:
            break
    at = reach.bit_length() - 1
    for length, n, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + n
            at -= length * n
    return taken


class SequencePacker:
    """Assigns pieces (doc, start, ids, doc_tokens) to numbered sequences."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: defaultdict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            yield doc, start, length, doc_tokens, self.sequence, offset, ids
            offset += length
        self.sequence += 1

    def _fill(self) -> list[tuple]:
        taken = closest_fill({length: len(p) for length, p in self.pool.items()}, self.capacity)
        pieces = []
        for length, n in taken.items():
            pieces += [self.pool[length].pop() for _ in range(n)]
            if not self.pool[length]:
                del self.pool[length]
        self.waiting -= len(pieces)
        return pieces

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        size, step = len(ids) // 4, 4 * self.capacity
        for at in range(0, len(ids), step):
            piece = (doc, at // 4, ids[at : at + step], size)
            if len(piece[2]) == step:
                yield from self._emit([piece])
            else:
                self.pool[len(piece[2]) // 4].append(piece)
                self.waiting += 1
        while self.waiting >= POOL:
            yield from self._emit(self._fill())

    def finish(self) -> Iterator[tuple]:
        """Pack what waits. The tokens of a last, partly filled sequence are cut to powers of two, which need no padding."""
        while self.waiting:
            pieces = self._fill()
            if self.waiting:
                yield from self._emit(pieces)
                continue
            left = sum(len(p[2]) for p in pieces) // 4
            while left:
                room, now = 1 << left.bit_length() - 1, []
                left -= room
                while room:
                    doc, start, ids, size = pieces.pop()
                    head = ids[: 4 * room]
                    now.append((doc, start, head, size))
                    room -= len(head) // 4
                    if len(ids) > len(head):
                        pieces.append((doc, start + len(head) // 4, ids[len(head) :], size))
                yield from self._emit(now)


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of (id, text) in slices of about ``size`` bytes of text; a longer text is not cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64)
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def pack_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: (id, start, length, doc_tokens, sequence_id, offset, ids).

    A document's ids are those of the word vocabulary at ``path`` and an end id, so a null or
    empty text has one. ``ids`` holds a piece's ids as little-endian 32-bit integers; ``offset``
    is its place in the sequence. Each repeated row is a document of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path), as_bytes([END_ID])
        packer = SequencePacker(TaskContext.get().partitionId() << 40, capacity)
        kind = None

        def rows(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if found := list(found):
                columns = list(zip(*found, strict=True))
                types = [kind, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            kind = batch.schema.types[0]
            for part in text_slices(batch):
                docs_of = zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True)
                yield from rows(row for doc, ids in docs_of for row in packer.add(doc, ids + end))
        yield from rows(packer.finish())

    return docs.select(id_col, text_col).mapInArrow(pack, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {PIECE}")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the checksum of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
