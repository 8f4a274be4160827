"""Whole-batch word splitting on Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
the split works on the raw bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Text handled at once by the vectorised functions, to bound their memory.
SLICE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the bounds of each text
    (one more than there are texts).  A null text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each [bounds[i], bounds[i + 1])."""
    starts = bounds[:-1]
    if not len(starts):
        return np.zeros(0, np.int64)
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), starts, dtype=np.int64)
    sums[starts == bounds[1:]] = 0
    return sums


def split_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the bounds of each text's words."""
    inside = ~BLANK[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(raw)]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    ends = np.concatenate(([0], np.cumsum(sum_between(inside.view(np.uint8), np.append(at, len(raw))))))
    words = pa.Array.from_buffers(pa.large_binary(), len(at),
                                  [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw[inside])])
    return words, np.searchsorted(at, bounds)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``limit`` bytes, at least one
    text each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def in_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, cut by the size of the texts in ``column``."""
    start = 0
    for part in slices(batch[column]):
        yield batch.slice(start, len(part))
        start += len(part)


def in_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` over ``texts``, one slice at a time."""
    parts = [function(part) for part in slices(texts)]
    found = pa.concat_arrays(parts) if parts else pa.array([], kind)
    # Arrow would keep the memory of the slices for later batches.
    pa.default_memory_pool().release_unused()
    return found
