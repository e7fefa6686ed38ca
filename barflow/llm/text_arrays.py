"""Whole texts of an Arrow batch as flat NumPy arrays: bytes, words and rolling hashes.

The operators run inside ``mapInArrow``: Spark partitions and shuffles the
rows, and each task handles its texts a slice at a time, so memory depends on
the slice (or on one very long text), never on the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES, SLICE_ROWS = 1 << 20, 4096
_BASE, _INVERSE = 0x9E3779B97F4A7C1B, pow(0x9E3779B97F4A7C1B, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose texts hold about ``size`` bytes together: one at least, ``SLICE_ROWS`` at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + size
            stop = min(max(start + 1, int(np.searchsorted(ends, limit, "right"))), start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text (one more than texts); null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, kept and doubled when a longer text comes."""
    while len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            have = _powers[i]
            _powers[i] = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``, equal for equal content wherever it stands."""
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_class(pattern_bytes: Iterable[int]) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


def lookup(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of single bytes or truth values, several times as fast."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: A-Z to a-z, other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, 0 for an empty one."""
    if not len(values):
        return np.zeros(len(offsets) - 1, np.int64)
    return np.where(offsets[1:] > offsets[:-1], np.add.reduceat(values, np.minimum(offsets[:-1], len(values) - 1), dtype=np.int64), 0)


class Words(NamedTuple):
    """Words of several texts: byte range and hash of each, and the index of each text's first word (one more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``inside``; none crosses from one text into the next."""
    marked = lookup(inside, data)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = marked[:-1], marked[1:]
    starts = np.flatnonzero(marked & (cut[:-1] | ~before))
    ends = np.flatnonzero(marked & (cut[1:] | ~after)) + 1
    return Words(starts, ends, range_hashes(BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets))


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside one text, with the index of its first word."""
    counts = np.diff(words.first)
    at = np.arange(len(words.hashes))
    at = at[at + length <= np.repeat(words.first[1:], counts)]
    return range_hashes(words.hashes, at, at + length), at


def owner(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Index of the text that each word index belongs to."""
    return np.searchsorted(first, at, "right") - 1
