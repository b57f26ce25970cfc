"""Near-duplicate documents by b-bit MinHash.

The minima of a document's word shingles under 100 hash functions give 20 band keys,
and their two lowest bits a sketch of 25 bytes. Documents with a common band key are
compared by their sketches: the share of equal bit pairs, corrected for chance, estimates
the similarity. What may be similar is then compared on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.components import connected_components, linked_members
from courier.llm.words import mix, shingles, slices, words_of
from courier.session import fresh_dir
from courier.sources.store import write_table

# A pair of similarity 0.85 shares no band with a probability of 8e-6.
BANDS, ROWS = 20, 5
BITS = 2
# Standard deviations that an estimate may lie below the threshold before a pair is given up.
SLACK = 5
MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
SIGNATURE = "n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function, 32 bits each."""
    low = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 1024):
        np.minimum(low, (values[at : at + 1024, None] * MULTIPLIERS).min(axis=0), out=low)
    return low >> np.uint64(32)


def signature(values: np.ndarray) -> tuple:
    """Size, 128-bit key, band keys and packed low bits for a set of shingle hashes."""
    if not len(values):
        return 0, 0, 0, [], b""
    low = minima(values)
    bands = np.full(BANDS, 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        bands = mix(bands * MULTIPLIERS[0] + column)
    bits = (low[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    keys = [int(mix(values ^ m).sum().astype(np.int64)) for m in MULTIPLIERS[:2]]
    return len(values), *keys, bands.astype(np.int64), np.packbits(bits).tobytes()


def sign_documents(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, n_shingles, set_a, set_b, bands, sketch) for each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
        names = [id_col, "text_key", "n_shingles", "set_a", "set_b", "bands", "sketch"]
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column(2))
            found = [signature(np.unique(shingles(words.hashes[a:b], size))) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=names)

    return docs.select(id_col, F.xxhash64(text_col).alias("text_key"), text_col).mapInArrow(sign, f"`{id_col}` long, text_key long, {SIGNATURE}")


def similar_sketches(least: float):
    """Compares packed sketches; similarity is estimated from equal bit pairs, less the share equal by chance."""
    n, chance = BANDS * ROWS, 2.0**-BITS
    expected = chance + (1 - chance) * least
    needed = n * expected - SLACK * np.sqrt(n * expected * (1 - expected))

    def neighbours(columns: list):
        packed = np.frombuffer(b"".join(columns[0].to_pylist()), np.uint8).reshape(len(columns[0]), -1)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            differ = packed[others] ^ packed[row]
            return n - np.bitwise_count((differ | differ >> 1) & 0x55).sum(axis=1) >= needed

        return near

    return neighbours


def similar_sets(percent: int):
    """Compares full sets of shingle hashes: 100 * intersection >= percent * union."""

    def neighbours(columns: list):
        sets = [np.frombuffer(s, np.uint64) for s in columns[0].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, dense = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.append(0, np.cumsum(sizes))
        known = np.zeros(dense.max() + 1, bool)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            own = dense[bounds[row] : bounds[row + 1]]
            known[own] = True
            like = np.flatnonzero(100 * np.minimum(sizes[others], len(own)) >= percent * np.maximum(sizes[others], len(own)))
            hit = np.zeros(len(others), bool)
            for k in like.tolist():
                other = others[k]
                both = np.count_nonzero(known[dense[bounds[other] : bounds[other + 1]]])
                hit[k] = 100 * both >= percent * (len(own) + sizes[other] - both)
            known[own] = False
            return hit

        return near

    return neighbours


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept, text_key): documents linked by shingle sets that are ``percent`` % similar.

    Shingles are runs of ``size`` words, with A-Z in lower case; fewer words are one shingle. A text
    without words, or null, is linked with nothing. The component is the smallest id reachable over
    links, the row's own included, and a row is kept when that is its own id. Rows that repeat an
    id get one result each, told apart by ``text_key``, Spark's xxhash64 of the text; rows with a
    null id are linked to nothing and kept.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = write_table(sign_documents(source, size, "id", "text"), fresh_dir(spark, "minhash"))
    # Documents with the same set are one from here on.
    full = signed.where("n_shingles > 0 and id is not null")
    sets = full.groupBy("set_a", "set_b", "bands", "sketch").agg(F.min("id").alias("first"))
    entries = sets.select(F.explode("bands").alias("band"), "first", "sketch")
    maybe = connected_components(linked_members(entries, "band", "first", ["sketch"], similar_sketches(percent / 100)))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column(2))
            found = [np.unique(shingles(words.hashes[a:b], size)).tobytes() for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["component", "id", "shingles"])

    # Candidates grow with the documents, so they are never broadcast, however few they are.
    texts = source.hint("merge").join(maybe, source.id == maybe.node).select("component", "id", "text").mapInArrow(collect_sets, "component long, id long, shingles binary")
    sure = connected_components(linked_members(texts, "component", "id", ["shingles"], similar_sets(percent)))

    firsts = sets.select("set_a", "set_b", "first").join(sure, F.col("first") == sure.node, "left")
    groups = firsts.select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    own = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return signed.select("id", "text_key", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept"), "text_key"
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document is kept."""
    found = near_duplicates(docs, percent, size, id_col, text_col)
    dropped = found.where("not kept").select(F.col(id_col).alias("_dropped_id"), F.col("text_key").alias("_dropped_key")).distinct()
    same = (F.col(id_col) == F.col("_dropped_id")) & (F.xxhash64(text_col) == F.col("_dropped_key"))
    return docs.hint("merge").join(dropped, same, "left_anti")
