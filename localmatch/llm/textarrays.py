"""Whole-column text work on NumPy arrays inside Spark tasks.

A string column's Arrow buffer already holds all texts of a batch back to
back as UTF-8 bytes. The functions here hash every word or every fixed-length
stretch of such a buffer with a handful of array operations, so Python never
loops over words or characters.

Hashes are polynomials modulo 2**64: with prefix sums ``P[i]`` of
``value[i] * BASE**i``, the stretch ``[s, e)`` hashes to
``(P[e] - P[s]) * BASE**-s``, whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260901).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all 64 bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 * CHUNK_BYTES:
            _powers[base] = table
    return table


class RollingHash:
    """Hashes of stretches of one uint64 sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._inverse = _power_table(_INVERSE, n + 1)
        self._prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, n + 1)[:n], out=self._prefix[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` values, by start."""
        count = max(0, len(self._prefix) - width)
        return mix((self._prefix[width:] - self._prefix[:count]) * self._inverse[:count])


def text_chunks(
    batch: pa.RecordBatch, text_col: str, limit: int = CHUNK_BYTES, most_rows: int = 1 << 16
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of at most ``most_rows`` rows with about ``limit`` bytes of text.

    Yields (rows, bytes, offsets): row ``i`` of the run has the text
    ``bytes[offsets[i]:offsets[i + 1]]``. Null texts are empty. A text longer
    than the limit is a run of its own; texts are never cut.
    """
    column = batch.column(text_col).cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(column))
        yield (
            batch.slice(first, last - first),
            raw[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of every text.

    Returns (starts, ends, firsts): byte spans of all words, and for text
    ``i`` its words ``firsts[i]:firsts[i + 1]``.
    """
    inside = (data != 0x20) & ((data < 9) | (data > 13))
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cuts[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cuts[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, firsts) of the texts, as ``word_spans`` orders them."""
    starts, ends, firsts = word_spans(data, offsets)
    return byte_hash(data).spans(starts, ends), firsts


def byte_hash(data: np.ndarray) -> RollingHash:
    return RollingHash(_BYTE_VALUES[data])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy of UTF-8 bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i]+1, ...`` for ``lengths[i]`` values each, joined."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Boolean mask of ``size`` positions that lie in any span, clipped to the size."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, np.clip(starts, 0, size), 1)
    np.add.at(edges, np.clip(ends, 0, size), -1)
    return np.cumsum(edges[:-1]) > 0


def signed(values: np.ndarray) -> np.ndarray:
    """uint64 hashes as the int64 that Spark's long holds."""
    return values.view(np.int64)


def span_lists(column: pa.Array, first: str, second: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, second) of every struct in a list column; null lists are empty."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten()
    rows = np.repeat(np.arange(len(column)), lengths)
    return rows, np.asarray(flat.field(first)), np.asarray(flat.field(second))
