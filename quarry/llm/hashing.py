"""NumPy hashing of the words and byte ranges of whole Arrow string arrays.

A text is hashed through running sums of ``value[byte] * B**position`` modulo
2**64, from which the hash of any byte range follows by two look-ups. Work
and memory are linear in the bytes at hand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BLANK_BYTES = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _values() -> np.ndarray:
    return np.random.default_rng(20_011).integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    size = max(SLICE_BYTES * 2, 1 << int(n - 1).bit_length()) if n else 1
    return _powers(base, size)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and each text's offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return raw, bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES):
    """Ranges of texts of about ``limit`` bytes each; a longer text stands alone."""
    begin = 0
    while begin < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), len(bounds) - 1)
        yield begin, end
        begin = end


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums whose difference at two positions identifies the bytes between them."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_values()[data] * powers(BASE, len(data)), out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``start`` to ``end`` (exclusive), free of position."""
    shift = powers(BASE_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * shift[start] + (end - start).astype(np.uint64))


def word_bounds(
    data: np.ndarray, bounds: np.ndarray, is_blank: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word's index of each text (plus the total)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~is_blank[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


@lru_cache(maxsize=1)
def lower_bytes() -> np.ndarray:
    """A to Z mapped to a to z, all other bytes to themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table
