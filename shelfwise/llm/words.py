"""Word arrays of whole text columns, computed with NumPy inside Spark tasks.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Texts are hashed straight from Arrow's buffers, a slice of a few
megabytes at a time, so a task's memory does not depend on its input; a text
longer than a slice is taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240304)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every input bit."""
    h = h ^ np.uint64((seed * 0xA24BAED4963EE407 + 0x5851F42D4C957F2D) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


NEAR = 64  #: places of a range whose scrambled bytes are looked up


def _scrambled(code: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A number for each byte code at its place in a range."""
    h = code + mix(place.astype(np.uint64), 7)
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


_BYTE_TABLE, _LOWER_TABLE = (_scrambled(np.tile(codes, NEAR), np.repeat(np.arange(NEAR), 256)) for codes in (_BYTE_CODES, _LOWER_CODES))


def range_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of ascending ranges of bytes that don't overlap; equal for equal contents.

    Each byte is scrambled together with its place in the range before all are
    added, so no pattern of exchanged letters cancels out.
    """
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    a, b = int(start[0]), int(end[-1])
    begin = (start - a).astype(np.int32)
    place = np.arange(b - a, dtype=np.int32)
    place -= np.repeat(begin, np.diff(begin, append=np.int32(b - a)))
    far = np.flatnonzero(place >= NEAR)
    beyond = place[far]
    place[far] = 0
    place <<= 8
    place |= data[a:b]
    sums = np.zeros(b - a + 1, dtype=np.uint64)
    np.take(_LOWER_TABLE if lower else _BYTE_TABLE, place, out=sums[1:], mode="clip")
    if len(far):
        sums[1 + far] = _scrambled((_LOWER_CODES if lower else _BYTE_CODES)[data[a + far]], beyond)
    np.cumsum(sums, out=sums)
    return mix(sums[end - a] - sums[begin] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive texts; arrays have one entry per word."""

    rows: int  #: texts covered
    text: np.ndarray  #: which text a word belongs to, from 0
    start: np.ndarray  #: byte offset in ``data``
    end: np.ndarray
    first: np.ndarray  #: per text, the index of its first word; one more entry at the end
    data: np.ndarray  #: the texts' bytes
    bounds: np.ndarray  #: per text, its first byte in ``data``; one more entry at the end
    lower: bool  #: whether hashes take A-Z as a-z

    @cached_property
    def hash(self) -> np.ndarray:
        """64-bit hashes of the words."""
        return self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ascending byte ranges that don't overlap, equal for equal bytes."""
        return range_hash(self.data, start, end, self.lower)

    def positions(self) -> np.ndarray:
        """Each word's position in its text."""
        return np.arange(len(self.text)) - self.first[self.text]


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32) if len(column) else np.zeros(1, np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else offsets
    values = column.buffers()[2] if len(column) else None
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut consecutive texts into ranges of at most ``limit`` bytes, one text at least."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def words_of(column, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of an Arrow string column, slice by slice, each with the
    number of the slice's first row. ``lower`` folds A-Z to a-z."""
    data, offsets = text_buffer(column)
    for a, b in slices(offsets):
        yield a, _words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower)


def _words(data: np.ndarray, bounds: np.ndarray, lower: bool) -> Words:
    rows = len(bounds) - 1
    space = _SPACE[data]
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    before = np.ones(len(data), dtype=bool)
    before[1:] = space[:-1]
    before[bounds[:-1][filled]] = True
    after = np.ones(len(data), dtype=bool)
    after[:-1] = space[1:]
    after[bounds[1:][filled] - 1] = True
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(rows), np.diff(first))
    return Words(rows, text, start, end, first, data, bounds, lower)


def runs(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Order-sensitive hashes of every n consecutive entries; n - 1 fewer than given."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:size].copy()
    for k in range(1, n):
        total *= _STEP
        total += hashes[k : k + size]
    return mix(total, seed + n)


def run_starts(words: Words, n: int) -> np.ndarray:
    """Indexes of the words that start n consecutive words of one text."""
    size = len(words.text) - n + 1
    if size <= 0:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(words.text[:size] == words.text[n - 1 :])


def pack(values: np.ndarray) -> bytes:
    """An array as bytes, byte plane by byte plane, which shuffles compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` was given."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(-1)


def group_edges(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal rows in sorted key arrays, and the total length."""
    n = len(keys[0])
    if not n:
        return np.zeros(1, dtype=np.int64)
    new = np.zeros(n, dtype=bool)
    new[0] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.append(np.flatnonzero(new), n)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for every range, one after the other."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)
