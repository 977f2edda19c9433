"""Words of Arrow text columns as numpy arrays: positions, owners and 64-bit hashes.

A text is never turned into Python strings one word at a time. The bytes of a
slice of documents are scanned at once, which keeps memory proportional to the
slice and works for any text length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_seeded = np.random.default_rng(20)
_BYTE_VALUES = _seeded.integers(1, 2**64, 256, dtype=np.uint64)


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


SPACE_SEPARATED = ~byte_table(WHITE_SPACE)
LINES = ~byte_table(b"\n")
ALPHANUMERIC = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


@lru_cache(maxsize=2)
def _folded_values(fold_case: bool) -> np.ndarray:
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _powers(log_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for texts up to 2^log_length bytes."""
    steps = np.full(1 << log_length, BASE, np.uint64)
    back = np.full(1 << log_length, pow(BASE, -1, 2**64), np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins and the last ends. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in reading order. ``doc`` is the text's row, ``first`` each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def scan(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold_case: bool = False,
         cuts: np.ndarray | None = None) -> Words:
    """Find the maximal runs of ``word_bytes`` in each text and hash them, A-Z as a-z if ``fold_case``.

    ``cuts`` are positions in ``data``, from 1 on, where a run is cut in two.
    """
    inside = word_bytes[data]
    size = len(data)
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    if cuts is not None:
        edges = np.concatenate([edges, cuts])
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    powers, inverse = _powers(max(16, int(size).bit_length()))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_folded_values(fold_case)[data] * powers[:size], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    first = np.searchsorted(starts, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(starts, ends, doc, first, hashes)


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``length`` consecutive words of one text, and the index of its first word."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for k in range(length):
        rolled *= np.uint64(BASE)
        rolled += words.hashes[k : k + count]
    at = np.flatnonzero(words.doc[:count] == words.doc[length - 1 :])
    return mix(rolled[at] + np.uint64(length)), at


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` words that begins at one of ``starts``."""
    begun = np.bincount(starts, minlength=total + 1)
    over = np.bincount(np.minimum(starts + length, total), minlength=total + 1)
    return np.cumsum(begun - over)[:total] > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` (one per word or byte) in each text, whose elements begin at ``first``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def release_memory() -> None:
    """Give the memory of finished slices back to the system; a worker that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        ends = np.cumsum(np.asarray(pc.binary_length(lengths), np.int64)) if len(batch) else np.zeros(0, np.int64)
        begin = 0
        while begin < len(batch):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
        release_memory()
