"""Helpers for the Arrow batches that Spark passes to Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 3 << 20


def iter_text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices with about `chunk_bytes` of text each, to bound memory usage."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(offsets // chunk_bytes))
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_bytes(data: np.ndarray, boundaries: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` at `boundaries` into a zero-copy Arrow binary array."""
    offsets = boundaries.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one contiguous byte array, along with the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
