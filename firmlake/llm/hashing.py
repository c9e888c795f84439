"""Hashes of words and byte windows for whole batches of texts, computed with numpy.

Texts arrive as Arrow string arrays.  Their UTF-8 bytes are read in place, in
slices of a few megabytes, so that memory stays bounded by the slice (or by
the longest single text) and no Python object is made per word.

A window's hash is a polynomial over random 64-bit byte values modulo 2**64,
taken from prefix sums, followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Word separators: space and the control characters 0x09 to 0x0D.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for slices of the usual size."""
    kept = _powers.get(int(base))
    if kept is not None and len(kept) >= n:
        return kept[:n]
    table = np.ones(max(n, 1), dtype=np.uint64)
    table[1:] = base
    np.multiply.accumulate(table, out=table)
    if n <= 16 * SLICE_BYTES:
        _powers[int(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[i] * base**i before each position, modulo 2**64."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values behind the prefix sums."""
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


@dataclass
class Slice:
    """Some consecutive texts of a batch: rows first .. first + n - 1."""

    first: int
    data: np.ndarray  # their bytes, one text after the other
    offsets: np.ndarray  # n + 1 positions in data

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string array into slices of at most most_bytes, or one longer text each. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a slice: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # n + 1 positions in the word arrays


def words_of(part: Slice, lower: bool = False) -> Words:
    """Find and hash the maximal runs of bytes that are no separators; lower: A-Z count as a-z."""
    data = _LOWER[part.data] if lower else part.data
    inner = ~_IS_SPACE[data]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(data))]
    begins = inner.copy()
    begins[1:] &= ~inner[:-1]
    begins[edges] = inner[edges]
    closes = inner.copy()
    closes[:-1] &= ~inner[1:]
    closes[edges - 1] = inner[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = span_hashes(prefix_sums(_BYTE_VALUES[data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions of all windows of `length` items that stay within one text, and each one's text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    firsts = np.cumsum(counts) - counts
    return np.arange(len(texts)) - np.repeat(firsts - bounds[:-1], counts), texts


def byte_sums(part: Slice) -> np.ndarray:
    """Prefix sums over the bytes of a slice, for span_hashes."""
    return prefix_sums(_BYTE_VALUES[part.data])
