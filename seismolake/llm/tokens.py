"""Vectorised word hashing of whole text columns inside Spark tasks.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return; A-Z counts as a-z. Words are hashed from
the UTF-8 bytes of an Arrow column at once: every byte value has a fixed
random number, a word's hash is their polynomial sum modulo 2^64, read off
running sums. Equal words have equal hashes anywhere; two different words
share one with a chance of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C13
#: Bytes hashed in one go; bounds the working memory whatever the length of the texts.
CHUNK_BYTES = 512 << 10
#: What a row counts besides its text when batches are cut by size.
ROW_BYTES = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z = z ^ (z >> np.uint64(27))
    z = z * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _separator() -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(SEPARATORS)] = True
    return out


def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers_up_to(CHUNK_BYTES + (64 << 10))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse. Only a word of extreme length makes a block need more than are kept."""
    kept = _kept_powers()
    return kept if size <= len(kept[0]) else _powers_up_to(size)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Record batches in parts of about ``size`` bytes of text; a part exceeds that by at most one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        part = np.cumsum(lengths + ROW_BYTES) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
            yield batch.slice(start, end - start)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; a null row is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash_block(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and ends of the words of one block; breaks: where rows begin."""
    n = len(data)
    space = _separator()[data]
    before = np.ones(n + 1, bool)
    before[1:] = space
    before[breaks] = True
    after = np.ones(n + 1, bool)
    after[:-1] = space
    after[breaks] = True
    start = np.flatnonzero(~space & before[:-1])
    end = np.flatnonzero(~space & after[1:]) + 1
    up, down = _powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]), start, end


def words_and_endings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a string column in order, hashes of the words' last three bytes, and the offsets of each row's words."""
    data, offsets = text_buffers(column)
    hashes, endings, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        stop = min(len(data), at + CHUNK_BYTES)
        if stop < len(data):  # end a block at a row's end or else after a separator, never within a word
            row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if row > at:
                stop = row
            else:
                row_end = int(offsets[np.searchsorted(offsets, stop, "right")])
                while stop < row_end and not _separator()[data[stop - 1]]:
                    stop += 1
        block = data[at:stop]
        h, start, end = _hash_block(block, offsets[(offsets >= at) & (offsets <= stop)] - at)
        tail = np.zeros(len(h), np.uint64)
        for back in (1, 2, 3):
            inside = end - back >= start
            tail = np.where(inside, mix(tail + _byte_values()[block[np.maximum(end - back, 0)]]), tail)
        hashes.append(h)
        endings.append(tail)
        starts.append(start + at)
        at = stop
    return np.concatenate(hashes), np.concatenate(endings), np.searchsorted(np.concatenate(starts), offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a string column in order, and the offsets of each row's words in them."""
    hashes, _, offsets = words_and_endings(column)
    return hashes, offsets


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each row, ascending within the row, and the row offsets.

    A row with fewer words than the width has its whole word sequence as its
    one shingle; a row without words has none.
    """
    words, offsets = word_hashes(column)
    counts = np.diff(offsets)
    n_shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), n_shingles)
    first = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(n_shingles)[:-1]]), n_shingles) + np.arange(len(row))
    length = np.minimum(counts, width)[row]
    out = np.zeros(len(row), np.uint64)
    for k in range(width):
        has = length > k
        nxt = words[np.minimum(first + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(has, mix(out * np.uint64(_BASE) + nxt + np.uint64(k + 1)), out)
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    out, row = out[keep], row[keep]
    return out, np.searchsorted(row, np.arange(len(counts) + 1))
