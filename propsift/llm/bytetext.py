"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Tasks read texts as one flat byte array with row offsets, so words, shingles
and fixed-length windows are found and hashed by numpy without a Python object
per word.  Bytes above 0x7F always belong to a character outside ASCII, which
makes byte tests on ASCII separators exact for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = bytes([0x20, *range(0x09, 0x0E)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | U64(1)

_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power(which: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(1 << max(16, (n - 1).bit_length()), base, U64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=U64)
    return _powers[which][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_table(separators: bytes) -> np.ndarray:
    """Which byte values belong to words, given the separator bytes."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@dataclass
class Texts:
    """Texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` is row i."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> Texts:
        return Texts(_LOWER[self.data], self.offsets)

    def sums(self) -> np.ndarray:
        """Prefix sums from which ``span_hash`` takes any span's hash."""
        n = len(self.data)
        out = np.zeros(n + 1, U64)
        np.cumsum(_BYTE_VALUE[self.data] * _power("up", _BASE, n), out=out[1:], dtype=U64)
        return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(sums))[starts])


def window_hash(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` bytes, row borders ignored."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, U64)
    return mix((sums[width:] - sums[:-width]) * _power("down", _BASE_INVERSE, n))


def read_texts(column: pa.Array) -> Texts:
    """Bytes and offsets of an Arrow string column; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``most_bytes``.

    A row is never cut; one longer text forms a run of its own, so memory
    follows the longest text and not the size of the incoming batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = read_texts(batch.column(column)).offsets[1:]
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Word spans of some rows: row i owns words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts, table: np.ndarray) -> Words:
    """Maximal runs of word bytes; a run never crosses from one row to the next."""
    inside = table[texts.data]
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = texts.offsets[:-1][texts.lengths > 0]
    before[borders] = False
    after[borders[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.offsets))
