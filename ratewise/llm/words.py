"""Words of Arrow text columns as numpy arrays.

A block of texts is handled as one byte array: word borders, hashes and
shingles are found for all its documents at once, without a Python object
per word.  Blocks keep the memory of a task bounded whatever the table holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_ALL = np.arange(256)
#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of alphanumeric words: 0-9, a-z and everything outside ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of a block: byte borders, and the range of words of each document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def documents(self) -> np.ndarray:
        """Each word's document, by its place in the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def find_words(column: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """The longest runs of ``word_bytes`` in each text; ``lower`` first turns A-Z to a-z."""
    data, offsets = text_buffer(column)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    lengths = words.ends - words.starts
    out = np.empty(len(lengths), np.uint64)
    total = np.concatenate(([0], np.cumsum(lengths)))
    power = powers(int(lengths.max(initial=0)))
    start = 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(total, total[start] + BLOCK_BYTES // 4, "right")) - 1)
        begins = total[start:end] - total[start]
        inner = np.arange(total[end] - total[start]) - np.repeat(begins, lengths[start:end])
        values = words.data[np.repeat(words.starts[start:end], lengths[start:end]) + inner].astype(np.uint64)
        out[start:end] = np.add.reduceat((values + np.uint64(1)) * power[inner], begins)
        start = end
    return mix(out ^ mix(lengths.astype(np.uint64)))


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's ``width``-word shingles, in order, and their offsets.

    A document with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    n = len(hashes)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    total = np.zeros(n, np.uint64)
    left = np.repeat(offsets[1:], counts) - np.arange(n)
    for k, power in enumerate(powers(width + 1)[1:]):
        total += np.where(left > k, padded[k:k + n] * power, np.uint64(0))
    first = np.arange(n) == np.repeat(offsets[:-1], counts)
    keep = (left >= width) | (first & (left < width))
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate(([0], np.cumsum(made)))
