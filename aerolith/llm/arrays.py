"""Numpy views of Arrow text columns, and fingerprints of spans of items.

Tasks receive documents as Arrow tables.  The helpers here look at the bytes
of many texts at once, in slices of about a megabyte, so memory stays bounded
whatever the size of a group, and no Python loop runs per character or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WORD_BREAKS = np.zeros(256, bool)
_WORD_BREAKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def text_slices(column: pa.ChunkedArray | pa.Array,
                size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) slices; null texts are empty.

    A slice holds whole texts, so one longer than ``size`` makes a slice of its own.
    """
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        empty = "" if pa.types.is_string(chunk.type) or pa.types.is_large_string(chunk.type) else b""
        data = pc.fill_null(chunk, empty)
        if empty == "":
            data = data.cast(pa.large_string())
        data = data.cast(pa.large_binary())
        buffers = data.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[data.offset:data.offset + len(data) + 1]
        body = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
        row = 0
        while row < len(data):
            end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
            end = min(max(end, row + 1), len(data))
            yield first + row, body[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
        first += len(data)


class _Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


class Spans:
    """Fingerprints of any span of a sequence of 64-bit item codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        _Powers.to(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _Powers.up[:len(codes)], out=self.sums[1:])

    def every(self, size: int) -> np.ndarray:
        """Raw fingerprint of the span of ``size`` items at every start."""
        count = len(self.sums) - size
        if count <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[size:] - self.sums[:count]) * _Powers.down[:count]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprint of the items from ``start`` to before ``end``; also tells lengths apart."""
        raw = (self.sums[end] - self.sums[start]) * _Powers.down[start]
        return scrambled(raw + (end - start).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    size, least = 1, values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every span, one span after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word (a run of other than ASCII white space), and the
    offsets of each text's words.  Words never reach across texts."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_WORD_BREAKS[text]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(text))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over one buffer."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


def list_column(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column; row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """All rows of a binary column as one array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
