"""Words of many texts at once, as flat numpy arrays inside a Spark task.

A column of texts is one byte buffer with offsets.  Splitting and hashing it
as a whole costs a few array passes instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one step inside a task works on (a longer text goes alone).
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for bytes in any of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words end at a space or one of the controls tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are letters, digits and everything outside ASCII (after lower-casing).
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int, base: np.uint64 = _ODD) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and each text's bounds in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text and a row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flat(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


@dataclass
class Words:
    """Words of several texts in order; text ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span (none of them empty)."""
    length = end - start
    begins = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(begins, length)
    coded = BYTE_CODES[raw[np.repeat(start, length) + place]] * powers(int(length.max(initial=1)))[place]
    return mix(np.add.reduceat(coded, begins) + length.astype(np.uint64)) if len(start) else coded


def split_words(texts: pa.Array, kept: np.ndarray = NOT_SPACE) -> Words:
    """Lower-case A-Z and take the runs of ``kept`` bytes as words; none crosses texts."""
    raw, bounds = flat(texts)
    raw = LOWER[raw]
    inside = kept[raw]
    fresh = np.ones(len(raw) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[bounds] = True  # a text's first byte starts a word even right after another's last
    start = np.flatnonzero(inside & fresh[:-1])
    last = np.ones(len(raw), bool)
    last[:-1] = ~inside[1:]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    end = np.flatnonzero(inside & last) + 1
    first = np.searchsorted(start, bounds)
    hashes = hash_spans(raw, start, end)
    return Words(hashes, first, start, end)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and each row's bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and each text's bounds in them.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    start = words.first[:-1][owner] + np.arange(bounds[-1]) - bounds[:-1][owner]
    length = np.minimum(counts[owner], size)
    total = np.zeros(len(start), np.uint64)
    for k, factor in enumerate(powers(size)):
        inside = k < length
        total[inside] += mix(words.hashes[start[inside] + k]) * factor
    return mix(total + length.astype(np.uint64)), bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different hashes in ascending order, and their bounds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(bounds)))
