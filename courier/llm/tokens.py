"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Neither supported vocabulary joins text across a space that stands between two
words. A text is therefore the concatenation of its space-separated chunks, and
a distinct chunk is encoded once for many texts. Texts or chunks for which
that does not hold (special-token strings, unusual white space) are encoded
whole by the library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Entries per table of a Python worker (about 150 MB); a full table starts afresh.
CACHED_CHUNKS = 700_000
# The same for chunks that only the library can encode.
CACHED_OTHERS = 100_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkIds(dict):
    """chunk -> uint32 ids; a missing chunk is encoded on first use."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = CACHED_CHUNKS):
        self._encode, self._limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        ids = self[chunk] = self._encode(chunk)
        return ids


class LastingIds(ChunkIds):
    """A table that, once full, forgets only what was not used since it was last full."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = CACHED_CHUNKS):
        super().__init__(encode, limit // 2)
        self._before: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._limit:
            self._before = dict(self)
            self.clear()
        ids = self._before.get(chunk)
        ids = self[chunk] = self._encode(chunk) if ids is None else ids
        return ids


def as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=4)
def library_tokenizer(path: str):
    """The tokenizer of a file, without truncation and padding, one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def special_tokens(path: str) -> dict[str, int]:
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[int, str]:
    """Byte value -> the printable character that byte-level vocabularies write for it.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def byte_letters(text: str) -> str:
    """Text as the characters that stand for its UTF-8 bytes."""
    return text if text.isascii() and " " not in text else text.encode().decode("latin-1").translate(byte_alphabet())


# A Latin word, and the plain punctuation after it: lower-casing and splitting need no library.
PLAIN = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]*)([.,!?;:|*#$%&]*)")


def word_pieces(path: str) -> Callable[[str], list[str]]:
    """chunk -> its pre-tokens in byte letters, for the lower-casing word vocabulary.

    Chunks beyond plain Latin words go through the library's own normaliser and splitter.
    """
    tokenizer = library_tokenizer(path)
    normalise, split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

    def pieces(chunk: str) -> list[str]:
        if plain := PLAIN.fullmatch(chunk):
            return [byte_letters(p.lower()) for p in plain.groups() if p]
        return [p for p, _ in split(normalise(chunk))]

    return pieces


# How the byte-level vocabulary splits text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where one of these occurs, text is not the concatenation of its chunks. The last ones are rare white space.
ENTANGLED = ("<|", "  ", " \n", "\n ", "\n\n", *map(chr, (9, 11, 12, 13, *range(28, 32), 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)))


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> Callable[[str | None], bytes]:
    """text -> ids of the byte-level vocabulary, in which a word's token includes the space before it."""
    import tiktoken

    tokenizer = library_tokenizer(path)
    byte_of = {letter: byte for byte, letter in byte_alphabet().items()}
    specials = special_tokens(path)
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in tokenizer.get_vocab(False).items() if t not in specials}
    merges = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    # A line's first word follows the line break, every other word a space.
    chunks = ChunkIds(lambda c: as_bytes(merges.encode_ordinary(c if c[:1] == "\n" else " " + c)))

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if text[0] in " \n" or text[-1] in " \n" or any(s in text for s in ENTANGLED):
            if "<|" in text:
                return as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            return as_bytes(merges.encode_ordinary(text))
        first, *rest = text.replace("\n", " \n").split(" ")
        return as_bytes(merges.encode_ordinary(first)) + b"".join(map(chunks.__getitem__, rest))

    return encode


# The same for a whole chunk, in Arrow's functions.
PLAIN_CHUNK = f"^{PLAIN.pattern}$"


@lru_cache(maxsize=2)
def word_merges(path: str):
    """The merges of the word vocabulary for many words at once, and the id that stands for a line break.

    The space after a word takes the place of the end-of-word suffix. Pre-tokens hold no white
    space, so that its two ids are free to mark ends.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    suffix, byte_of = model["end_of_word_suffix"], {letter: byte for byte, letter in byte_alphabet().items()}
    ranks = {bytes(map(byte_of.__getitem__, t.removesuffix(suffix))) + b" " * t.endswith(suffix): i for t, i in model["vocab"].items()}
    return tiktoken.Encoding("words", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks, special_tokens={}), ranks[b"\n"]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[pa.Array], list[bytes]]:
    """texts -> ids of each under the word vocabulary, in which white space has no ids.

    Each distinct chunk of the texts is encoded once, plain ones all together.
    """
    tokenizer, (merges, line_end) = library_tokenizer(path), word_merges(path)
    others = LastingIds(lambda chunk: as_bytes(tokenizer.encode(chunk, add_special_tokens=False).ids), CACHED_OTHERS)
    # A special token that looks like a plain word could be anywhere.
    marked = any(map(PLAIN.fullmatch, special_tokens(path)))

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        plain = pc.and_(pc.match_substring_regex(chunks, PLAIN_CHUNK), not marked)
        lines = pc.replace_substring_regex(chunks.filter(plain), PLAIN_CHUNK, r"\1 \2 ")
        ids = np.array(merges.encode_ordinary("".join(f"{line}\n" for line in lines.to_numpy(zero_copy_only=False)).lower()), np.uint32)
        ends = np.flatnonzero(ids == line_end)
        offsets = np.append(0, ends - np.arange(len(ends))) * 4
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != line_end])])
        rest = pa.array([others[c] for c in chunks.filter(pc.invert(plain)).to_pylist()], pa.large_binary())
        # Back in the order of the chunks.
        first = plain.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([found, rest]).take(pa.array(np.where(first, np.cumsum(first), len(found) + np.cumsum(~first)) - 1))

    def encode(texts: pa.Array) -> list[bytes]:
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        chunks = split.flatten().dictionary_encode()
        ids = encode_chunks(chunks.dictionary).take(chunks.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.append(0, np.cumsum(pc.list_value_length(split)))].tolist()
        data = ids.buffers()[2]
        return [data[a:b].to_pybytes() for a, b in pairwise(ends)]

    return encode
