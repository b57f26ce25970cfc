"""Phrases whose words stand together far more often than by chance.

Words get ids by frequency, and neighbouring ids are counted as cells of a square matrix. The
matrix is cut into tiles: a tile that many pairs fall into is counted by direct address, with
one cell for every possible pair, and the others by sorting their pairs. Frequent pairs are
ranked in turn, and neighbouring pairs make phrases of three words, and so on. As every part
of a frequent phrase is frequent too, each pass only counts what the one before has left over.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.llm.words import FACTOR, mix
from courier.session import fresh_dir
from courier.sources.store import write_table

LEAST, MAX_WORDS, TOP = 100, 5, 2000
UNKNOWN = "und"
# Phrases with an id by frequency; the others get theirs anew for every stretch of text.
RANKED = 1 << 16
# Ids on either side of a tile, and pairs that make direct address worth while.
TILE, DENSE = 1 << 10, 1 << 17
# Words counted at a time.
STRETCH = 1 << 20
# Distinct words, of all languages together, that a task remembers.
REMEMBERED = 400_000
# Bits of the table that tells, by a hash, which phrases can be frequent.
BITS = 1 << 26

# A-Z in lower case; what ends a piece becomes a byte that no text holds.
BREAK = b"\xff"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in order, with a break between its pieces."""
    return text.translate(PLAIN).replace(BREAK, b" \xff ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of (lang, text); a null word stands for all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                found.pop(BREAK, None)
                n = [*found.values(), found.total()]
                columns = [pa.array([lang] * len(n), pa.string()), pa.array([*found, None], pa.binary()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                held -= len(counts[lang])
                counts[lang].update(words_of(text.as_py()))
                held += len(counts[lang])
                if held > REMEMBERED:
                    yield from counted()
                    held = 0
        yield from counted()

    return docs.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of the phrases made of overlapping ones; zero where one is missing."""
    return np.where((left == 0) | (right == 0), np.uint64(0), mix(left * np.uint64(FACTOR) + right))


class Frequent(NamedTuple):
    """Keys of the most frequent phrases by rank, and hash bits of all frequent ones."""

    ranked: np.ndarray
    bits: np.ndarray

    def ids(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An id for each key, -1 for those that are not frequent, and the key of each id."""
        order = np.argsort(self.ranked)
        at = np.searchsorted(self.ranked, keys, sorter=order)
        rank = order[np.minimum(at, len(order) - 1)]
        ids = np.where(self.ranked[rank] == keys, rank, -1)
        place = keys & np.uint64(BITS - 1)
        maybe = self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
        rest = np.flatnonzero((ids < 0) & (maybe == 1) & (keys != 0))
        others, ids[rest] = np.unique(keys[rest], return_inverse=True)
        ids[rest] += len(self.ranked)
        return ids, np.concatenate([self.ranked, others])


def frequent_keys(phrases: DataFrame) -> Frequent:
    """What tasks need to know of a table of frequent phrases; its size does not depend on theirs."""
    ranked = phrases.orderBy(F.desc("n"), "key").limit(RANKED).select("key").toPandas()["key"]
    place = F.col("key").bitwiseAND(F.lit(BITS - 1))
    blocks = phrases.groupBy(F.shiftright(place, 6).alias("block")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 AS int)))").alias("bits")).toPandas()
    bits = np.zeros(BITS >> 6, np.int64)
    bits[blocks["block"].to_numpy(np.int64)] = blocks["bits"].to_numpy(np.int64)
    return Frequent(ranked.to_numpy(np.int64).view(np.uint64), bits.view(np.uint64))


def tile_counts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and how often each occurs."""
    side = RANKED // TILE
    ranked = (a < RANKED) & (b < RANKED)
    tile = np.where(ranked, a // TILE * side + b // TILE, side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)
    found = []
    for t in np.flatnonzero(sizes[:-1] >= DENSE).tolist():
        own = tile == t
        cells = np.bincount(a[own] % TILE * TILE + b[own] % TILE)
        used = np.flatnonzero(cells)
        found.append((t // side * TILE + used // TILE, t % side * TILE + used % TILE, cells[used]))
    sparse = (sizes[tile] < DENSE) | ~ranked
    pairs, n = np.unique(a[sparse] << 32 | b[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


class WordKeys(dict):
    """word -> the key that Spark's xxhash64 gives to its language and itself; a break has none."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return key


def count_neighbours(docs: DataFrame, n_words: int, frequent: Frequent) -> DataFrame:
    """(left, right, n): phrases of ``n_words`` words by the two frequent ones that they are made of.

    Those are named by rank, which takes little room in a shuffle, and the unranked ones by key.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordKeys] = {}
        waiting: list[np.ndarray] = []
        held = 0

        def counted() -> pa.RecordBatch:
            keys = np.concatenate(waiting)
            waiting.clear()
            for _ in range(n_words - 2):
                keys = joined(keys[:-1], keys[1:])
            ids, key_of = frequent.ids(keys)
            both = (ids[:-1] >= 0) & (ids[1:] >= 0)
            a, b, n = tile_counts(ids[:-1][both], ids[1:][both])
            names = key_of.view(np.int64).copy()
            names[: len(frequent.ranked)] = np.arange(len(frequent.ranked))
            columns = [names[a], names[b], n]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["left", "right", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                table = known.setdefault(lang, WordKeys(lang))
                words = [*words_of(text.as_py()), BREAK]
                waiting.append(np.fromiter(map(table.__getitem__, words), np.uint64, len(words)))
                if sum(map(len, known.values())) > REMEMBERED:
                    known.clear()
                held += len(words)
                if held >= STRETCH:
                    yield counted()
                    held = 0
        if waiting:
            yield counted()

    return docs.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def with_keys(pairs: DataFrame, frequent: Frequent) -> DataFrame:
    """``pairs`` with keys in place of ranks, and the key of the phrase that each pair makes."""

    def key_of(names: np.ndarray) -> np.ndarray:
        rank = (names >= 0) & (names < len(frequent.ranked))
        return np.where(rank, frequent.ranked[np.where(rank, names, 0)], names.view(np.uint64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (key_of(c.to_numpy()) for c in batch.columns[:2])
            keys = [pa.array(k.view(np.int64)) for k in (left, right, joined(left, right))]
            yield pa.RecordBatch.from_arrays([*keys, batch.column(2)], names=["left", "right", "key", "n"])

    return pairs.mapInArrow(add, "left long, right long, key long, n long")


def longer_phrases(pairs: DataFrame, shorter: DataFrame, frequent: Frequent) -> DataFrame:
    """Frequent phrases in words, with the counts of what they begin and end with, from those that are a word shorter."""
    a = shorter.select(F.col("key").alias("left"), "lang", F.substring_index("phrase", " ", 1).alias("first"), "starts", F.col("n").alias("left_n"))
    b = shorter.select(F.col("key").alias("right"), F.col("phrase").alias("rest"), "ends", F.col("n").alias("right_n"))
    return with_keys(pairs, frequent).join(a, "left").join(b, "right").select(
        "key", "lang", F.concat_ws(" ", "first", "rest").alias("phrase"), "n",
        F.concat("starts", F.array("n")).alias("starts"), F.concat("ends", F.array("n")).alias("ends"),
        "left", "right", "left_n", "right_n",
    )


# The cut with the lowest score: n words in all, the first k words occur l times and the rest r times.
LOWEST_CUT = """
array_min(transform(sequence(1, size(starts) - 1), k -> struct(
    (CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(starts[k - 1] AS DECIMAL(38, 0)) * ends[size(ends) - k - 1]) AS score,
    k, starts[k - 1] AS l, ends[size(ends) - k - 1] AS r)))
"""


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to 5 words by score.

    A-Z are lower-cased; phrases don't cross punctuation or line ends, and words are what spaces and
    tabs part. A phrase occurs ``a`` times, at least ``least``; cutting it in two parts that occur
    ``l`` and ``r`` times among ``n`` words gives 1000 * a * n / (l * r), rounded down, and the cut
    with the lowest score counts. A phrase that only occurs within a longer one is left out. Ties
    go to the more frequent, then to the first in byte order. Rows without a language are one,
    ``und``; null and empty texts have no words, and repeated rows count as often as they occur.
    """
    folder = fresh_dir(docs.sparkSession, "phrases")
    source = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    words = write_table(count_words(source).where(f"word is null or n >= {least}"), f"{folder}/words")
    one = F.array("n")
    known = words.where("word is not null").select(F.xxhash64("lang", "word").alias("key"), "lang", F.col("word").cast("string").alias("phrase"), "n", one.alias("starts"), one.alias("ends"))
    levels = []
    for n_words in range(2, MAX_WORDS + 1):
        if known.isEmpty():
            break
        frequent = frequent_keys(known)
        pairs = count_neighbours(source, n_words, frequent).where(F.col("n") >= least)
        longer = write_table(longer_phrases(pairs, known, frequent), f"{folder}/{n_words}")
        if levels:
            # What occurs as often within a longer phrase occurs nowhere else.
            inside = longer.where("n = left_n").select(F.col("left").alias("key")).union(longer.where("n = right_n").select("right"))
            levels[-1] = levels[-1].join(inside.distinct(), "key", "left_anti")
        levels.append(longer)
        known = longer
    if not levels:
        return docs.sparkSession.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    found = reduce(DataFrame.unionAll, levels).select("lang", "phrase", F.col("n").alias("a"), "starts", "ends")
    totals = words.where("word is null").select("lang", "n")
    scored = found.join(totals, "lang").withColumn("cut", F.expr(LOWEST_CUT))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
