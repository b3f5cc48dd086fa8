"""NumPy views of Arrow text batches: find words and hash them without a Python loop.

A batch's texts lie end to end in one byte buffer. Words are runs in a boolean
mask over that buffer, and a word's 64-bit hash comes from prefix sums of a
polynomial, so the cost is a few array passes however many words there are.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: True for the bytes that separate words: space and the controls tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``max_bytes`` of text each (one long text stays whole)."""
    ends = text_bytes(batch.column(column))[1][1:]
    row = 0
    while row < batch.num_rows:
        begin = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, begin + max_bytes, side="right")))
        yield batch.slice(row, stop - row)
        row = stop
    release_memory()


def release_memory() -> None:
    """Hand back what a finished batch has freed: Python workers outlive their tasks, and others need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each text begins (nulls are empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]: at[-1]], at - at[0]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the runs of True; no run crosses from one text into the next."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    borders = offsets[:-1][offsets[:-1] < len(mask)]
    first[borders] = mask[borders]
    before = borders[borders > 0] - 1
    last[before] = mask[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each run; equal runs hash alike wherever they lie."""
    global _powers, _inverses
    n = len(values)
    if len(_powers) <= n:
        size = max(n + 1, 1 << 20)
        one = np.ones(1, np.uint64)
        _powers = np.cumprod(np.concatenate([one, np.full(size, _BASE, np.uint64)]), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate([one, np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)]), dtype=np.uint64)
    prefix = np.zeros(n + 1, np.uint64)
    prefix[1:] = values
    prefix[1:] += np.uint64(1)
    prefix[1:] *= _powers[:n]
    np.cumsum(prefix, out=prefix)
    return mixed((prefix[ends] - prefix[starts]) * _inverses[starts])


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every white-space separated word; ``lower`` folds A-Z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, text = runs(~WHITE_SPACE[data], offsets)
    return run_hashes(data, starts, ends), text
