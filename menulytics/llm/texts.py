"""Numpy views of the texts in Arrow batches, and word hashes computed on them.

A batch's string column already holds all texts as one run of UTF-8 bytes, so
word boundaries and hashes are found for thousands of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15


def blocks(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each text starts (one more
    value closes the last). A null counts as an empty text."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = byte_set((0, 8), (14, 31), (33, 255))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A 64-bit value for each byte; A-Z share those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    out = np.full(1 << bits, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts: a 64-bit hash of each, with A-Z in lower case, and the index
    of each text's first word (one more value closes the last text).

    A word is a longest run of ``word_bytes`` within one text. The hash is a polynomial of
    the word's bytes, so two different words share one with a chance of about 2^-60.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sizes = np.diff(first, append=len(data))
    places = np.arange(first[0], len(data)) - np.repeat(first, sizes)  # within each word
    letters = np.where(inside, _letters()[data], np.uint64(0))[first[0] :]
    sums = np.add.reduceat(letters * _powers(int(sizes.max()).bit_length())[places], first - first[0])
    return mixed(sums), np.searchsorted(first, offsets)
