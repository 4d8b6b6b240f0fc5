"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and word hashes.

Working on one byte array for many texts keeps the cost near a few
nanoseconds a byte. A word is a run of bytes other than the six ASCII white
space characters, so it is the same whatever alphabet the text uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text worked on at once; a longer single text is taken alone.
BLOCK_BYTES = 2_000_000

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# A random odd multiplier and its inverse modulo 2**64, for rolling hashes.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def fold(doc_id: str, folds: int) -> Column:
    """A row's fold from 0: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of about BLOCK_BYTES.

    `offsets` has one entry more than the run has texts. A null text is empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE_ANY_CASE = _BYTE.copy()
_BYTE_ANY_CASE[65:91] = _BYTE[97:123]


def hash_runs(data: np.ndarray, begin: np.ndarray, end: np.ndarray, any_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every run data[begin:end]; `any_case` takes A-Z as a-z."""
    powers = np.full(len(data) + 1, _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_ANY_CASE if any_case else _BYTE)[data] * powers[:-1], out=total[1:])
    powers[1:] = _BACK
    np.multiply.accumulate(powers, out=powers)
    return mix((total[end] - total[begin]) * powers[begin] + (end - begin).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end) of every word, and for each text the number of words before it."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    begins = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words stop at a text's end
    begins[edges] = word[1:-1][edges]
    ends[edges - 1] = word[1:-1][edges - 1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)
