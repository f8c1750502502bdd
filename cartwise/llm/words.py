"""Word and n-gram hashes of whole texts, computed column-wise in numpy.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return.  All words of a slice of documents are hashed at once:
a polynomial prefix sum over the UTF-8 bytes gives every word's hash as a
difference of two entries, and the same trick over the word hashes gives every
n-gram's hash, whatever n is.  Arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of the base and of its inverse, kept per process and grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, factor in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair, independent of where the range lies."""
    up, down = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of documents, all in one run, in document order."""

    hashes: np.ndarray  # one per word
    first: np.ndarray  # index of each document's first word, and the total at the end
    data: np.ndarray  # the slice's UTF-8 bytes
    start: np.ndarray  # byte range of each word in data
    end: np.ndarray

    def starts(self, n: int) -> np.ndarray:
        """Index of every word at which a run of ``n`` words of one document begins."""
        at = np.arange(len(self.hashes))
        return at[at <= np.repeat(self.first[1:], np.diff(self.first)) - n]

    def place(self, at: np.ndarray) -> np.ndarray:
        """Place of each word of ``at`` in its own document, from 0."""
        return at - np.repeat(self.first[:-1], np.diff(self.first))[at]

    def ngrams(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word of ``at``."""
        return _range_hashes(self.hashes, at, at + n)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of all ``texts`` (a null has none); ``lower`` folds A-Z before hashing."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    values = (_BYTE_VALUES_LOWER if lower else _BYTE_VALUES)[data]
    return Words(_range_hashes(values, start, end), np.searchsorted(start, offsets), data, start, end)


def slices(table: pa.RecordBatch | pa.Table, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes; no row is split."""
    sizes = pc.binary_length(table.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), table.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield table.slice(a, b - a)
