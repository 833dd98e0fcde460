"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

Tasks work on slices of a few megabytes of text: one pass finds word
boundaries, one running sum gives every word's hash, and a second running sum
gives the hash of every run of k words.  No Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII characters other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 64, 256, dtype=np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray   # one per word
    starts: np.ndarray   # byte position of each word in ``text``
    ends: np.ndarray
    bounds: np.ndarray   # words of document i are bounds[i]:bounds[i + 1]
    text: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``max_bytes``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_for(n: int, base: int) -> np.ndarray:
    return _powers(1 << max(22, int(n).bit_length()), base)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for each pair; equal runs hash equally wherever they stand."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers_for(n + 1, _BASE)[:n], out=total[1:])
    inverse = _powers_for(n + 1, pow(_BASE, -1, 1 << 64))
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def byte_values(text: np.ndarray, lower: bool = False) -> np.ndarray:
    """A random 64-bit value per byte, for ``run_hashes`` over characters."""
    return _BYTE_VALUES[(_LOWER if lower else _AS_IS)[text]]


def find_words(text: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
               lower: bool = False) -> Words:
    """Maximal runs of non-separator bytes, never across documents; ``lower`` folds A-Z only."""
    inside = ~separators[text]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(text))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = run_hashes(byte_values(text, lower), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), text)


def word_windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, hash) of every run of ``k`` words that stays inside its document."""
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(words.hashes)) + k <= last)
    return starts, run_hashes(words.hashes, starts, starts + k)


def shingle_sets(words: Words, k: int) -> list[np.ndarray]:
    """Sorted distinct k-word shingles of each document; a shorter document is one shingle."""
    starts, hashes = word_windows(words, k)
    cuts = np.searchsorted(starts, words.bounds)
    lengths = np.diff(words.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < k))
    whole = dict(zip(short.tolist(), run_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])))
    return [np.array([whole[i]], np.uint64) if i in whole else np.unique(hashes[cuts[i]:cuts[i + 1]])
            for i in range(len(lengths))]
