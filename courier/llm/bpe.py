"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can end its encoding. An automaton
over the vocabulary lists the tokens that end at each position; the one that may
follow the last token of the shorter prefix is kept. Walking back from the end of
the word gives the same ids as merging pairs in order of rank.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.tokens import ChunkIds, as_bytes, special_tokens, word_pieces

# Stands for the end-of-word suffix, so that a word's last letter is one character longer.
WORD_END = "\0"
# Remembered per Python worker: pairs by the compatibility test, and ids of chunks and of words.
CACHED_PAIRS, CACHED_WORDS = 300_000, 250_000
# Texts encoded at a time.
ROWS = 500


class PrefixEncoder:
    """Encodes pre-tokens given as byte letters with the merges of a tokenizer file."""

    def __init__(self, path: str):
        import ahocorasick

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, self._end = model["vocab"], WORD_END if model.get("end_of_word_suffix") else ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, int] = {}
        for rank, (left, right) in enumerate(pairs):
            pair, token = (vocab[left], vocab[right]), vocab[left.removesuffix(suffix) + right]
            self._rank.setdefault(pair, rank)
            if token not in self._made:
                self._parts[token], self._made[token] = pair, rank
        self._fits: dict[tuple[int, int], bool] = {}
        possible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for text, token in sorted(vocab.items(), key=lambda item: self._made.get(item[1], -1)):
            made = self._made.get(token)
            # A token is possible when no earlier merge joins its two parts in another way.
            possible[token] = made is None or (
                all(possible[p] for p in self._parts[token]) and self._compatible(*self._parts[token], made)
            )
            if possible[token]:
                shown = text.removesuffix(suffix) + WORD_END if suffix and text.endswith(suffix) else text
                self._automaton.add_word(shown, (token, len(shown)))
        self._automaton.make_automaton()

    def _compatible(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether merging leaves the boundary between two neighbouring tokens alone.

        Takes the merges that built both tokens back, latest first, and looks for a
        merge across the boundary that would have come earlier.
        """
        made, rank, parts = self._made, self._rank, self._parts
        while rank.get((left, right), math.inf) >= before:
            built_left, built_right = made.get(left, -1), made.get(right, -1)
            if built_left > built_right:
                before, left = built_left, parts[left][1]
            elif built_right >= 0:
                # Of equal merges the leftmost comes first, so an equal rank also crosses.
                before, right = built_right + 1, parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        text = word + self._end
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        fits = self._fits
        for end, (token, length) in self._automaton.iter(text):
            start = end + 1 - length
            if last[end + 1] is not None:
                continue
            if start:
                if last[start] is None:
                    continue
                pair = (last[start][0], token)
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= CACHED_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self._compatible(*pair)
                if not fit:
                    continue
            last[end + 1] = (token, start)
        ids, at = [], len(text)
        while at:
            if last[at] is None:
                raise ValueError(f"the vocabulary has no token for a part of {word!r}")
            token, at = last[at]
            ids.append(token)
        return ids[::-1]


@lru_cache(maxsize=2)
def chunk_table(path: str) -> ChunkIds:
    """Ids of space-separated chunks: special tokens first, then the words between them."""
    specials, pieces, words = special_tokens(path), word_pieces(path), PrefixEncoder(path)
    known = ChunkIds(lambda word: as_bytes(words.encode(word)), CACHED_WORDS)

    def encode_chunk(chunk: str) -> bytes:
        found = [(at, -len(s), s) for s in specials if (at := chunk.find(s)) >= 0]
        if not found:
            return b"".join(map(known.__getitem__, pieces(chunk)))
        at, _, special = min(found)
        return encode_chunk(chunk[:at]) + as_bytes([specials[special]]) + encode_chunk(chunk[at + len(special) :])

    return ChunkIds(encode_chunk, CACHED_WORDS)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """(id, text) -> (id, ids)."""
    table = chunk_table(path)
    for batch in batches:
        for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
            ids = [b"".join(map(table.__getitem__, (t.as_py() or "").replace("\n", " ").split(" "))) for t in part.column(1)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "ids"])


@lru_cache(maxsize=2)
def token_strings(path: str) -> list[str]:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["decoder"] is not None:
        raise ValueError("only vocabularies without a decoder are supported")
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """(id, ids) -> (id, ids, decoded)."""
    strings = token_strings(path)
    for batch in batches:
        for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
            texts = [" ".join(map(strings.__getitem__, ids.values.to_pylist())) if ids.is_valid else "" for ids in part.column(1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "ids", "decoded"])


def map_rows(rows: DataFrame, columns: list[str], fields: str, work: Callable) -> DataFrame:
    """What ``work`` makes of the batches of ``columns``: the first one as it is, then ``fields``."""
    name, kind = columns[0], rows.schema[columns[0]].dataType.simpleString()

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in work(batches):
            yield batch.rename_columns([name, *batch.schema.names[1:]])

    return rows.select(*columns).mapInArrow(named, f"`{name}` {kind}, {fields}")


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids array<int>): token ids of every whole text under the word vocabulary at ``path``.

    One row per input row, repeated rows included. A null or empty text has no ids.
    Other columns are not read.
    """
    return map_rows(docs, [id_col, text_col], "ids array<int>", lambda batches: encode_batches(batches, path))


def decode_ids(encoded: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded): the text that the vocabulary's tokenizer gives for each row's ids.

    The word vocabulary has no decoder, so its tokens are joined by one space, special ones
    included. No ids decode to an empty text; null ids count as none.
    """
    return map_rows(encoded, [id_col, "ids"], "ids array<int>, decoded string", lambda batches: decode_batches(batches, path))


def encode_and_decode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every text: ``decode_ids`` of ``encode_texts`` in one pass of one Python worker."""
    return map_rows(docs, [id_col, text_col], "ids array<int>, decoded string", lambda batches: decode_batches(encode_batches(batches, path), path))


def token_digests(decoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of decoded rows."""
    shown = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(shown, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
