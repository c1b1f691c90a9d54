"""Words of whole Arrow batches as 64-bit hashes, without a Python loop over words.

A word is a run of characters other than space and the controls U+0009 to
U+000D, with A-Z lower-cased; every other character stands for itself.  All
texts of a batch are hashed together with numpy: a polynomial over the UTF-8
bytes, taken from running sums, then scrambled so that every bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the working arrays, but for one longer text.
CHUNK_BYTES = 256 << 10

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` each.

    Workers live on between tasks, so only tables of the usual size are kept.
    """
    if _powers and len(_powers[0]) >= size:
        return _powers
    length = max(size, CHUNK_BYTES + 1)
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(length, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    if length == CHUNK_BYTES + 1:
        _powers[:] = tables
    return tables


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def sequence_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``values[begin:end]``; equal stretches have equal ones wherever they stand."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return scramble((sums[end] - sums[begin]) * inverse[begin])


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string array; a null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return ends, raw


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield runs of texts as ``(first, hashes, bounds)``.

    ``hashes`` holds the words of texts ``first, first + 1, ...`` in reading
    order; those of the i-th of them lie in ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    ends, raw = _buffers(texts)
    first, n = 0, len(texts)
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n)
        low, high = int(ends[first]), int(ends[last])
        part = _LOWER[raw[low:high]]
        word = ~_IS_SPACE[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        stops = word.copy()
        stops[:-1] &= ~word[1:]
        edges = ends[first:last + 1] - low
        inner = edges[(edges > 0) & (edges < high - low)]
        begins[inner] = word[inner]
        stops[inner - 1] = word[inner - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        power, inverse = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        hashes = scramble((sums[stop] - sums[start]) * inverse[start])
        yield first, hashes, np.searchsorted(start, edges)
        first = last


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, as sorted hashes and bounds.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), made)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made) + bounds[:-1][owner]
    span = np.minimum(counts, width)[owner]
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = span.astype(np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + np.where(i < span, padded[start + i], np.uint64(0))
    total = scramble(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    fresh = np.ones(len(total), dtype=bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[fresh], owner[fresh]
    return total, np.searchsorted(owner, np.arange(len(counts) + 1))
