"""Words, hashes and byte slices of Arrow text columns, vectorised.

A word is a maximal run of bytes other than ASCII white space (space and
0x09 to 0x0D). UTF-8 never uses those bytes inside a character, so byte
runs and character runs agree. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes; a longer
#: text is a slice of its own.
SLICE_BYTES = 2 << 20

_SEED = np.random.default_rng(20240229)
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class Slice(NamedTuple):
    """Neighbouring rows of a text column: their bytes and row bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # of each row in data, one more than rows


class Words(NamedTuple):
    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray  # index of each row's first word, one more than rows


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The bytes of a string or binary column, some rows at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type)
                                  or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + n + 1].astype(np.int64)
    whole = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Slice(row, whole[ends[row]:ends[last]], ends[row:last + 1] - ends[row])
        row = last


def byte_table(chars: bytes) -> np.ndarray:
    """True at the given byte values."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Where words start and stop; none crosses a row's bounds."""
    n = len(data)
    inside = ~byte_table(b"\x09\x0a\x0b\x0c\x0d\x20")[data]
    after = np.zeros(n + 1, bool)
    after[1:] = inside
    after[bounds] = False
    starts = np.flatnonzero(inside & ~after[:n])
    after[:n] = inside
    after[n] = False
    after[bounds] = False
    stops = np.flatnonzero(inside & ~after[1:]) + 1
    firsts = np.searchsorted(starts, bounds)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    return Words(starts, stops, rows, firsts)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes have equal hashes."""
    n = len(data)
    if not n or not len(starts):
        return np.zeros(len(starts), np.uint64)
    powers = np.full(n, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=sums[1:])
    back = np.full(n, _BASE_INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    length = (stops - starts).astype(np.uint64)
    return mixed((sums[stops] - sums[starts]) * back[starts] + length)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring hashes, rows not heeded."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _BASE + hashes[k:k + n]
    return mixed(total + np.uint64(size))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its ``size``-word runs;
    of the whole sequence when it has fewer words; none without words."""
    found = find_words(data, bounds)
    hashes = span_hashes(data, found.starts, found.stops)
    runs = window_hashes(hashes, size)
    out = []
    for a, b in zip(found.firsts[:-1].tolist(), found.firsts[1:].tolist()):
        if b - a >= size:
            x = np.sort(runs[a:b - size + 1])
            out.append(x[np.concatenate(([True], x[1:] != x[:-1]))])
        else:
            out.append(window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
