"""Whole-column text work in numpy: bytes, words and hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Blanks that separate words: 0x20 and 0x09 to 0x0D.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Odd multiplier of the byte polynomial and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def slabs(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of a string column: (first row, bytes, offsets of its rows).

    A piece has about ``limit`` bytes, or one longer text. Nulls count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row and the end) of all words in a piece."""
    blank = np.ones(len(data) + 1, dtype=bool)
    blank[:-1] = BLANK[data]
    before = np.ones(len(data) + 1, dtype=bool)
    before[1:] = blank[:-1]
    before[offsets] = True
    starts = np.flatnonzero(~blank & before)
    after = blank.copy()
    after[offsets[1:]] = True
    ends = np.flatnonzero(~blank[:-1] & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Finish 64-bit hashes so that every bit depends on all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit code for each byte value, the same in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes anywhere."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_codes(seed)[data] * _powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts])


def rolling_hashes(data: np.ndarray, width: int, piece: int = 1 << 14) -> np.ndarray:
    """Hash of every ``width`` consecutive bytes."""
    found = np.zeros(max(0, len(data) - width + 1), dtype=np.uint64)
    codes, powers, inverse = byte_codes(1), _powers(BASE, piece + width - 1), _powers(INVERSE, piece)
    sums = np.zeros(piece + width, dtype=np.uint64)
    for s in range(0, len(found), piece):
        own = codes[data[s:s + piece + width - 1]]
        own *= powers[:len(own)]
        np.cumsum(own, out=sums[1:len(own) + 1])
        count = len(own) - width + 1
        found[s:s + count] = mixed((sums[width:width + count] - sums[:count]) * inverse[:count])
    return found


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes, across row borders too."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + hashes[k:k + count]
    return mixed(total)
