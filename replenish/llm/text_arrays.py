"""Whole texts as flat byte arrays: words, spans and 64-bit span hashes without a Python object per word.

Everything here works on a chunk of documents held as one UTF-8 byte array plus
offsets, the layout Arrow uses, so a task handles less than a megabyte at a time
whatever the length of a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashes and tables of a chunk take up to a hundred times its size, and a worker keeps that memory.
CHUNK_BYTES = 1 << 19
LONG_WORD = 128
#: Odd, so that its powers can be inverted modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that white space separates: all but space and \t \n \v \f \r.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES, max_rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts a batch into runs of at most `max_rows` rows and `limit` bytes of text, or one longer text.

    Yields the rows, their text as one byte array, and the offsets of each text in it. A null text is empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + max_rows, len(texts))
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document number of every maximal run of word bytes; runs end with their document."""
    inside = in_word[data]
    head, tail = inside.copy(), inside.copy()
    head[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    head[first], tail[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(head), np.flatnonzero(tail) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of `base` from 0 on, modulo 2**64."""
    powers = np.full(size, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Hashes any span of a byte array in constant time, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray):
        self.inverse = _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(BASE, len(data)), out=self.sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word. Long words get a digest of their bytes, as texts can be built whose sums modulo 2**64 agree."""
    hashes = SpanHasher(data)(starts, ends)
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return hashes


def shingles(words: np.ndarray, docs: np.ndarray, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of each run of `size` words; a shorter document gives its whole sequence once.

    `words` are word hashes in text order and `docs` their document numbers, ascending.
    """
    counts = np.bincount(docs, minlength=n_docs)
    begin = np.concatenate([[0], np.cumsum(counts)[:-1]])
    length = np.minimum(counts, size)
    runs = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
    doc = np.repeat(np.arange(n_docs), runs)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + begin[doc]
    value = length[doc].astype(np.uint64)
    for k in range(size):
        within = k < length[doc]
        part = words[np.minimum(start + k, max(len(words) - 1, 0))] if len(words) else value
        value = np.where(within, mix(value * np.uint64(BASE) + part), value)
    return value, doc
