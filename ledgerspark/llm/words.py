"""Words of whole texts as 64-bit hashes, computed over Arrow buffers with numpy.

A text column arrives in a Python task as one UTF-8 buffer with offsets.  The
functions here find the words of all its texts at once and give each word a
64-bit hash of its lower-cased bytes (A-Z only), without making a Python string
per text or word.  Separators are ASCII characters, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
MULTIPLIER = 0x9E3779B97F4A7C15
#: Texts are worked on in slices of about this many bytes, which bounds the arrays made: some
#: take 150 times as much.  Small ones also stay in the processor's cache.
SLICE_BYTES = 1 << 18

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class Words:
    """``hashes`` of all words in order; those of text ``i`` lie in ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text (one row at least)."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


@lru_cache(maxsize=4)
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    lowered = np.arange(256)
    lowered[65:91] += 32
    return inside, mix(lowered.astype(U64) + U64(1))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier modulo 2**64, and of its inverse."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([[U64(1)], np.full(length, m, U64)])) for m in (MULTIPLIER, inverse))


def _spans(data: np.ndarray, offsets: np.ndarray, separators: bytes):
    """Starts and ends of all words, and a function that hashes bytes from starts to ends."""
    inside, value = _tables(separators)
    word = inside[data]
    joined = np.zeros(len(data) + 1, bool)  # position i continues the word of position i - 1
    joined[1:-1] = word[1:] & word[:-1]
    joined[offsets[(offsets > 0) & (offsets < len(data))]] = False
    starts = np.flatnonzero(word & ~joined[:-1])
    ends = np.flatnonzero(word & ~joined[1:]) + 1
    power, inverse = _powers(1 << max(len(data), SLICE_BYTES).bit_length())
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(value[data] * power[:len(data)], out=total[1:])
    return starts, ends, lambda a, b: mix((total[b] - total[a]) * inverse[a] + (b - a).astype(U64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = NOT_ALPHANUMERIC) -> Words:
    """Hashes of the maximal runs of bytes that are no separators, within each text."""
    if not len(data):
        return Words(np.zeros(0, U64), np.zeros(len(offsets), np.int64))
    starts, ends, hashes = _spans(data, offsets, separators)
    return Words(hashes(starts, ends), np.searchsorted(starts, offsets))


def beginnings(data: np.ndarray, offsets: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and of the first bytes of longer words, each with the text it is in."""
    if not len(data):
        return np.zeros(0, U64), np.zeros(0, np.int64)
    starts, ends, hashes = _spans(data, offsets, NOT_ALPHANUMERIC)
    text = np.searchsorted(offsets, starts, "right") - 1
    codes, texts = [hashes(starts, ends)], [text]
    for length in lengths:
        longer = np.flatnonzero(ends - starts > length)
        codes.append(hashes(starts[longer], starts[longer] + length) ^ U64(MULTIPLIER))
        texts.append(text[longer])
    return np.concatenate(codes), np.concatenate(texts)


def runs(words: Words, length: int) -> Words:
    """Hashes of every run of ``length`` consecutive words; a shorter text with words is one run."""
    counts = np.diff(words.bounds)
    rows = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(rows)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], rows) + np.arange(bounds[-1])
    last = np.repeat(words.bounds[1:], rows)
    out = np.zeros(len(first), U64)
    for k in range(length):
        at = first + k
        there = at < last
        out = out * U64(MULTIPLIER) + np.where(there, words.hashes[np.minimum(at, len(words.hashes) - 1)], U64(k + 1)) if len(first) else out
    return Words(mix(out), bounds)
