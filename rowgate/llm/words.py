"""Words of Arrow text columns as 64-bit hashes, computed for a whole slice of texts at once.

The text operators split, compare and count millions of words per task. They do that on NumPy arrays of word hashes
rather than on Python strings: a slice of texts is one byte buffer, its words are byte ranges of that buffer, and a
prefix sum over the bytes gives the hash of any range at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95

#: Bytes of text that are worked on at once, unless a single text is longer.
SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches all output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that white space separates: all but tab to carriage return and the space.
NOT_SPACE = ~_byte_class((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words of letters and digits; every byte of a character beyond ASCII counts.
ALPHANUMERIC = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: As ALPHANUMERIC, without digits.
LETTERS = _byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@lru_cache(maxsize=4)
def _byte_values(fold: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold``, A-Z have those of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[0x41:0x5B] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _STEP)


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64, up to n at least."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if size > 2 * SLICE_BYTES:  # an unusually long text; its tables are not kept
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes``: one value for each word; equal words have equal values. ``first``: index of each text's first word, and
    at the end the number of all words. ``starts`` and ``ends``: byte range of each word in ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    _sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of ``data``."""
        inverse = _power_tables(len(self.data) + 1)[1]
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def texts(self, which: np.ndarray) -> list[str]:
        """The words at these indices as strings."""
        data = self.data.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within one text, and the index of each run's first word."""
        return word_runs(self.hashes, self.first, size)


def word_runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _STEP
        total += hashes[k : k + n]
    last_start = np.repeat(first[1:] - size, np.diff(first))[:n]
    inside = np.flatnonzero(np.arange(n) <= last_start)
    return mix(total[inside]), inside


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and the offset of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE, fold: bool = True) -> Words:
    """Longest runs of ``word_bytes`` in each text. ``fold``: A-Z and a-z are equal."""
    data, offsets = text_buffer(texts)
    n = len(data)
    inside = word_bytes[data]
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False  # no word goes on into the next text
    starts = np.flatnonzero(inside & ~before[:n])
    after = np.zeros(n + 1, dtype=bool)
    after[:n] = inside
    after[offsets] = False
    after[offsets[:-1][offsets[:-1] < n]] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    power = _power_tables(n + 1)[0]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values(fold)[data] * power[:n], out=sums[1:])
    words = Words(np.zeros(0, np.uint64), np.searchsorted(starts, offsets), starts, ends, data, sums)
    words.hashes = words.range_hashes(starts, ends)
    return words


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start] - lengths[start]
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
        del batch
    pa.default_memory_pool().release_unused()  # the worker lives on, beside stages that need no Python
