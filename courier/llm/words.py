"""Hashes of all words of a batch of texts, computed on the Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Words are runs of bytes other than space, tab and the four line and page breaks.
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
FACTOR = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1 << 20


class Words(NamedTuple):
    """Words in order of their text; those of text ``k`` are ``bounds[k]`` to ``bounds[k + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def powers(n: int, factor: int = FACTOR) -> np.ndarray:
    """factor ** 0 ... factor ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hashed(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of ``data``; a word also starts wherever ``first`` says that a text does."""
    inside = WORD_BYTE[data]
    after = np.concatenate([[False], inside[:-1]])
    after[first] = False
    starts = np.flatnonzero(inside & ~after)
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    letters = LOWER[data[inside]].astype(np.uint64) + np.uint64(1)
    at = (np.cumsum(inside) - 1)[starts]
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    return mix(np.add.reduceat(letters * powers(int(lengths.max()))[place], at)), starts, starts + lengths


def words_of(texts: pa.Array) -> Words:
    """Lower-casing (A-Z) hashes and byte positions of all words; null texts have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    found, at, stop = [], int(offsets[0]), int(offsets[-1])
    while at < stop:
        # Blocks end at white space or at the end of a text, so that no word is cut.
        end = min(at + BLOCK_BYTES, stop)
        limit = int(offsets[np.searchsorted(offsets, end)])
        while end < limit and WORD_BYTE[data[end]]:
            end += 1
        inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        hashes, starts, ends = _hashed(data[at:end], inner)
        found.append((hashes, starts + at, ends + at))
        at = end
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)]
    bounds = np.searchsorted(columns[1], offsets)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(columns[0], columns[1] - base, columns[2] - base, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words count as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(FACTOR) + words[k : len(words) - size + 1 + k]
    return mix(total)


def slices(batch: pa.RecordBatch, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most 500 rows and about ``max_bytes``, one row at least."""
    at = 0
    while at < batch.num_rows:
        n = min(500, batch.num_rows - at)
        while n > 1 and batch.slice(at, n).nbytes > max_bytes:
            n //= 2
        yield batch.slice(at, n)
        at += n
