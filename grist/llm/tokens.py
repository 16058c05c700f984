"""Vectorised words and word shingles of Arrow text batches.

Texts stay in their UTF-8 buffers: words are found and hashed for a whole slice of rows at
a time with numpy, without a Python object per word. A word is a run of characters other
than space and the ASCII controls 9-13; A-Z hash like a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of them hash well."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


class Texts(NamedTuple):
    """Consecutive rows of a text column: row i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts. Row i has the words rows[i]:rows[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of at most ``max_bytes``, or one row where that is longer."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        to = min(to, n)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def words(texts: Texts, breaks: np.ndarray | None = None, breaking: np.ndarray = _SPACE) -> Words:
    """Words with 64-bit hash codes. ``breaks`` (ascending byte positions) replaces the row
    bounds where words should be listed by other units, such as lines. ``breaking`` tells for each
    of the 256 byte values whether it stands between words."""
    data, bounds = texts.data, texts.offsets if breaks is None else breaks
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    solid = ~breaking[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    opens[cuts] = solid[cuts]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    closes[cuts - 1] = solid[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _TABLE.get(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    code = mix((sums[end] - sums[start]) * down[start])
    return Words(start, end, code, np.searchsorted(start, bounds))


def shingles(code: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's ``size``-word shingles with their row bounds. A row with fewer
    words has one shingle, its whole sequence; a row without words has none."""
    count = np.diff(rows)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    total = np.zeros(len(code), np.uint64)
    weights = _powers(np.uint64(0xD6E8FEB86659FD93), size + 1)[1:]
    for j in range(size):
        total[: len(code) - j] += code[j:] * weights[j]
    first = np.repeat(rows[:-1] - bounds[:-1], made) + np.arange(bounds[-1])
    out = total[first]
    for i in np.flatnonzero((count > 0) & (count < size)):
        part = code[rows[i] : rows[i + 1]]
        out[bounds[i]] = np.sum(part * weights[: len(part)], dtype=np.uint64) + np.uint64(len(part))
    return mix(out), bounds


def distinct_in_rows(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, with the new row bounds."""
    if not len(values):
        return values, np.zeros(len(rows), np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((values, row))
    values = values[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[keep], np.searchsorted(row[keep], np.arange(len(rows)))
