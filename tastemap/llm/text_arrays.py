"""Words, word hashes and batches of whole texts as numpy arrays.

The Python tasks of this package read texts in bulk. A chunk of documents is one byte
array; words are found and hashed for the whole chunk at once, so no Python object is made
for a single word. All positions are byte positions in the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Texts handled together; one longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads close inputs far apart."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Chunk:
    """Whole texts of some rows: text i is data[bounds[i] : bounds[i + 1] - 1], and a space follows it.

    A null text is empty.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column of texts into chunks of about `most` bytes, never inside a text."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        bounds = offsets[start : end + 1] - offsets[start]
        spaced = np.insert(data[offsets[start] : offsets[end]], bounds[1:], SPACES[0])
        yield Chunk(slice(start, end), spaced, bounds + np.arange(len(bounds)))
        start = end


def byte_map(lower: bool = True, separators: bytes = SPACES) -> np.ndarray:
    """A table from byte to byte: separators become 0, and A-Z lower case if asked."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(1 << max(21, size.bit_length()), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:size]


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[starts[i] : ends[i]] for each i, from one running sum; values are spread 64-bit integers."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes data[starts[i] : ends[i]] for each i."""
    return sequence_hashes(mixed(np.arange(1, 257, dtype=np.uint64))[data], starts, ends)


class Words:
    """The words of a chunk: start, end and hash of each, and the first word of each text."""

    def __init__(self, chunk: Chunk, table: np.ndarray):
        self.data = table[chunk.data]
        inside = np.zeros(len(self.data) + 1, bool)
        inside[1:] = self.data != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])  # the last byte is a space, so they come in pairs
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, chunk.bounds)
        self.hashes = range_hashes(self.data, self.starts, self.ends)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i] : bounds[i + 1]] for each i; 0 for an empty range."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside one text, and the first run of each text.

    A text of fewer words, but at least one, has its whole sequence as its only run.
    """
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    last = np.repeat(first[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for step in range(size):
        here = np.where(at + step < last, padded[at + step], np.uint64(step + 1))
        total = mixed(total * np.uint64(3) + here)
    return total, bounds
