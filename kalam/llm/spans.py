"""Words of whole texts as flat arrays, computed for many documents at once.

The Python side of the corpus operators receives Arrow columns. These helpers
turn such a column into byte spans and 64-bit hashes with array operations, so
no Python code runs per word. All of them take nulls as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# White space that separates words: space and the controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SLICE_BYTES = 512 << 10


class Words(NamedTuple):
    """Words of a slice of documents.

    ``data`` holds all texts, document ``d`` at ``text[d]:text[d + 1]``. Word
    ``w`` is ``data[start[w]:end[w]]``; document ``d`` has the words
    ``first[d]:first[d + 1]``.
    """

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``most`` bytes.

    Yields the first row's number, the bytes and the texts' offsets in them. A
    text is never split; one that is longer than ``most`` makes its own run.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    rows = len(column)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1] if rows else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, "right")) - 1)
        yield low, whole[at[low]:at[high]], at[low:high + 1] - at[low]
        low = high


def find_words(data: np.ndarray, text: np.ndarray, gap: np.ndarray = SPACE) -> Words:
    """The maximal runs of bytes that are not marked in ``gap``, none across texts."""
    inside = ~gap[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = text[(text > 0) & (text < len(data))]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, text, start, end, np.searchsorted(start, text))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = (end - start).astype(np.int64)
    out = mix(size.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    rows, at, left = None, start, size
    while True:
        if rows is None:
            out = mix(out ^ (eight[at] & keep[np.minimum(left, 8)])) if len(at) else out
            rows = np.arange(len(out))
        else:
            out[rows] = mix(out[rows] ^ (eight[at] & keep[np.minimum(left, 8)]))
        more = left > 8
        if not more.any():
            return out
        rows, at, left = rows[more], at[more] + 8, left[more] - 8


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values; the last ``size - 1`` places have none."""
    if len(units) < size:
        return np.zeros(0, np.uint64)
    # Runs of doubling lengths are put together; a longer run's hash follows from its halves.
    base, block, length = 0x9E3779B97F4A7C15, units, 1
    out, done = np.zeros(len(units) + 1, np.uint64), 0
    while True:
        power = np.uint64(pow(base, length, 1 << 64))
        if size & length:
            most = len(units) - done - length + 1
            out = out[:most] * power + block[done:done + most]
            done += length
        if done == size:
            return mix(out)
        block = block[:len(block) - length] * power + block[length:]
        length *= 2


def window_places(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start that lie inside one document, and their number per document."""
    each = np.maximum(np.diff(first) - size + 1, 0)
    total = int(each.sum())
    begin = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(each)[:-1])), each)
    return np.arange(total) + begin, each


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    blocks = -(-len(values) // size)
    padded = np.full(blocks * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, size)
    left = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    right = np.minimum.accumulate(grid, axis=1).reshape(-1)
    return np.minimum(left[:count], right[size - 1:size - 1 + count])
