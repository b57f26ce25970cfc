"""Passages that documents share, also with small edits, found by content-defined seeds.

A seed of 15 words starts wherever a five-word shingle has the smallest hash among ten
neighbours, so every 24 unchanged words hold the same seed in every document. Passages of 49
words or more whose shingles are 80 % similar have such a stretch, wherever they were edited.
Each seed is extended word by word against the document that keeps it, and neighbouring
stretches are joined across edits as long as the whole passage stays 80 % similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.words import FACTOR, mix, shingles, slices, words_of
from courier.session import fresh_dir
from courier.sources.store import write_table

SHINGLE = 5
SEED = 15
NEIGHBOURS = 10
# Words compared on either side of a seed: up to 9 to the next edit, the edit, and up to 23 without a seed.
CONTEXT = 34
# Words skipped in a text and in its keeper's at an edit: a changed, added or left out word, or two changed ones.
EDITS = ((1, 1), (1, 0), (0, 1), (2, 2))
# Fewest words of a passage.
LEAST = 22
PERCENT = 80
PLACES = "doc_id long, text_key long, base long, words binary, starts array<int>, content array<long>"
# Bits of the table that tells, by a hash, which seeds several documents hold.
BITS = 1 << 26


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and content key of each seed of a document."""
    if len(words) < LEAST:
        return (np.empty(0, np.int64),) * 2
    runs = shingles(words, SHINGLE)
    near = np.lib.stride_tricks.sliding_window_view(runs, min(NEIGHBOURS, len(runs)))
    starts = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    starts = starts[starts <= len(words) - SEED]
    content = np.zeros(len(starts), np.uint64)
    # Shingles side by side cover the seed.
    for at in range(0, SEED, SHINGLE):
        content = mix(content * np.uint64(FACTOR) + runs[starts + at])
    return starts, content.astype(np.int64)


def cut_seeds(docs: DataFrame) -> DataFrame:
    """One row per document of (id, text_key, text): its seeds, and 16 bits of each word.

    ``base`` numbers the words of all documents, so base + first word names a seed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        types = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()))
        for batch in (part for whole in batches for part in slices(whole)):
            words, rows = words_of(batch.column(2)), []
            for a, b in zip(words.bounds, words.bounds[1:], strict=False):
                own = words.hashes[a:b]
                rows.append((base, own.astype(np.uint16).tobytes(), *seeds(own)))
                base += len(own) + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "text_key", "base", "words", "starts", "content"])

    return docs.mapInArrow(cut, PLACES)


def shared_runs(own: np.ndarray, kept: np.ndarray) -> list[tuple[int, int, int]]:
    """(place in own, place in kept, length) of the equal runs from the start of both on, across small edits."""
    runs, i, j = [], 0, 0
    a, b = own.tobytes(), kept.tobytes()
    while True:
        n = min(len(own) - i, len(kept) - j)
        differ = np.flatnonzero(own[i : i + n] != kept[j : j + n])
        n = int(differ[0]) if len(differ) else n
        runs.append((i, j, n))
        i, j = i + n, j + n
        for x, y in EDITS:
            next_words = a[2 * (i + x) : 2 * (i + x + SHINGLE)]
            if len(next_words) == 2 * SHINGLE and next_words == b[2 * (j + y) : 2 * (j + y + SHINGLE)]:
                i, j = i + x, j + y
                break
        else:
            return runs


def joined_passages(words: np.ndarray, found: list[dict]) -> list[tuple[int, int, list[int]]]:
    """(first word, number of words, keepers) of the passages around a document's shared seeds."""
    stretches = []
    for seed in found:
        start, stop, keeper = seed["start"], seed["start"] + SEED, seed["keep_id"]
        shift = seed["keep_at"] - start
        before, after = (np.frombuffer(seed[side], np.uint16) for side in ("before", "after"))
        stretches.append((start, stop, shift, keeper))
        stretches += [(start - i - n, start - i, shift + i - j, keeper) for i, j, n in shared_runs(words[max(0, start - CONTEXT) : start][::-1], before[::-1]) if n]
        stretches += [(stop + i, stop + i + n, shift + j - i, keeper) for i, j, n in shared_runs(words[stop : stop + CONTEXT], after) if n]
    pieces: list[list] = []
    for first, stop, shift, keeper in sorted(stretches):
        if pieces and first <= pieces[-1][1]:
            last = pieces[-1]
            if stop > last[1]:
                last[1], last[3] = stop, shift
            last[4].add(keeper)
        else:
            # First and end word, distance to the keeper's copy at either end, keepers.
            pieces.append([first, stop, shift, shift, {keeper}])
    passages: list[list] = []
    for piece in pieces:
        # Shared shingles, and those that only one side has.
        passages.append([piece[0], piece[1], piece[1] - piece[0] - SHINGLE + 1, 0, *piece[2:]])
        while len(passages) > 1:
            a, b = passages[-2:]
            gap = b[0] - a[1]
            # The keeper's gap is known where both ends lie in the same text, close to each other.
            other = gap + b[4] - a[5]
            other = other if 0 <= other <= len(words) else gap
            both, single = a[2] + b[2], a[3] + b[3] + gap + other + 2 * (SHINGLE - 1)
            if 100 * both < PERCENT * (both + single):
                break
            passages[-2:] = [[a[0], b[1], both, single, a[4], b[5], a[6] | b[6]]]
    return [(p[0], p[1] - p[0], sorted(p[6])) for p in passages if p[1] - p[0] >= LEAST]


def only_shared(seeds: DataFrame, kept: DataFrame) -> DataFrame:
    """``seeds`` without most of those whose content is not in ``kept``; the table of bits has a fixed size."""
    place = F.col("content").bitwiseAND(F.lit(BITS - 1))
    block = F.shiftright(place, 6).alias("block")
    bits = kept.groupBy(block).agg(F.expr("bit_or(shiftleft(1L, cast(content & 63 AS int)))").alias("bits"))
    held = seeds.withColumn("block", block).join(F.broadcast(bits), "block").where(F.expr("shiftright(bits, cast(content & 63 AS int)) & 1 = 1"))
    return held.select(*seeds.columns)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, first_word, n_words, keep_ids): passages that documents with smaller ids also hold.

    Words are runs without ASCII white space, counted from 0, with A-Z in lower case. ``keep_ids``
    lists the documents that keep a copy, and ``text_key`` is Spark's xxhash64 of the text. A passage has 22 words or more, and its five-word
    shingles are 80 % similar to the kept ones. Repeats within one document, or in rows with the
    same id, are left alone, as are texts of under 22 words, null texts and rows with a null id.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).where(F.col(id_col).isNotNull())
    folder = fresh_dir(spark, "passages")
    places = write_table(cut_seeds(source), f"{folder}/places")
    each = places.select("doc_id", "base", F.explode(F.arrays_zip("starts", "content")).alias("s")).select("doc_id", "base", "s.starts", "s.content")
    first = F.min(F.struct("doc_id", "base", "starts")).alias("first")
    kept = each.groupBy("content").agg(first, F.max("doc_id").alias("last")).where("last > first.doc_id")
    kept = kept.select("content", F.col("first.doc_id").alias("keep_id"), F.col("first.base").alias("base"), F.col("first.starts").alias("at"))
    # Like all tables here, the seeds grow with the documents and are not broadcast.
    kept = kept.hint("merge").join(places.select("base", "words"), "base")
    near = lambda start, stop: F.substring("words", 2 * start + 1, 2 * (stop - start))
    begin = F.greatest(F.col("at") - CONTEXT, F.lit(0))
    sides = [near(begin, F.col("at")).alias("before"), near(F.col("at") + SEED, F.col("at") + SEED + CONTEXT).alias("after")]
    # Stored, so that the join below can split a seed that very many documents hold.
    kept = write_table(kept.select("content", "keep_id", (F.col("base") + F.col("at")).alias("keep_at"), *sides), f"{folder}/kept")
    removed = only_shared(each, kept).hint("merge").join(kept, "content").where("doc_id > keep_id")
    found = removed.groupBy("base").agg(F.collect_list(F.struct(F.col("starts").alias("start"), "keep_id", "keep_at", "before", "after")).alias("found"))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc, key, words, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += [(doc, key, *p) for p in joined_passages(np.frombuffer(words, np.uint16), own)]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "first_word", "n_words", "keep_ids"])

    texts = places.select("base", "doc_id", "text_key", "words").hint("merge").join(found, "base").select("doc_id", "text_key", "words", "found")
    # Rows that repeat an id and a text have the same passages.
    return texts.mapInArrow(join_up, "doc_id long, text_key long, first_word int, n_words int, keep_ids array<long>").distinct()


def without_words(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given (first word, number of words) spans and the white space before them."""
    out = []
    for text, cuts in zip(texts, spans, strict=True):
        if text is None or cuts is None:
            out.append(text)
            continue
        data, words = text.encode(), words_of(pa.array([text]))
        kept, at = [], 0
        for cut in sorted(cuts, key=lambda c: c["first_word"]):
            first = cut["first_word"]
            kept.append(data[at : words.ends[first - 1] if first else 0])
            at = max(at, int(words.ends[first + cut["n_words"] - 1]))
        out.append(b"".join([*kept, data[at:]]).decode())
    return pd.Series(out, dtype=object)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but one; rows and other columns stay."""
    spans = repeated_passages(docs, id_col, text_col).groupBy(F.col("doc_id").alias("_cut_id"), F.col("text_key").alias("_cut_key"))
    spans = spans.agg(F.collect_list(F.struct("first_word", "n_words")).alias("_cut_spans"))
    joined = docs.hint("merge").join(spans, (docs[id_col] == F.col("_cut_id")) & (F.xxhash64(docs[text_col]) == F.col("_cut_key")), "left")
    text = F.when(F.col("_cut_spans").isNull(), docs[text_col]).otherwise(F.pandas_udf(without_words, "string")(docs[text_col], F.col("_cut_spans")))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
