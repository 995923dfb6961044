"""Vectorised work on the words of many texts at once.

The texts of an Arrow column lie back to back in one buffer. Splitting and
hashing run over that buffer with NumPy, so the cost per word is a few
nanoseconds and memory is bounded by the slice of rows taken at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 20
SLICE_ROWS = 50_000

_rng = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_WORD_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD1342543DE82EF95

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but ASCII letters and digits and the bytes of other characters.
PUNCTUATION = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


class Words(NamedTuple):
    """Words of some rows: byte positions in ``data`` and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each row; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII letters and the accented letters of western European languages."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 32
    return data


def row_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stays whole."""
    if batch.num_rows == 0:
        return
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), start + SLICE_ROWS, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def split_words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that aren't ``outside`` (ASCII white space by default), never across rows."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    inside = ~outside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, SLICE_BYTES + 1), base % 2**64, np.uint64)
        held[0] = 1
        held = np.cumprod(held)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = held
    return held


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span, equal for equal contents."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(base, n)[:n], out=total[1:])
    return (total[ends] - total[starts]) * _powers(pow(base, -1, 2**64), n + 1)[starts]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if len(words.starts) == 0:
        return np.zeros(0, np.uint64)
    return mix(_span_sums(_BYTE_CODES[words.data], words.starts, words.ends, _WORD_BASE))


def hash_grams(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words [start, end)."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    return mix(_span_sums(hashes, starts, ends, _GRAM_BASE))


def word_windows(words: Words, length: int) -> np.ndarray:
    """First words of all runs of ``length`` consecutive words of one row."""
    at = np.arange(len(words.starts))
    return at[at + length <= words.first[1:][words.row]]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of values[offsets[i]:offsets[i + 1]]."""
    at = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def binary_values(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``binary_column``: all values and the offset of each row."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.frombuffer(raw.tobytes(), dtype), (at - at[0]) // np.dtype(dtype).itemsize
