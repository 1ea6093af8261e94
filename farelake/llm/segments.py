"""Segment-level caching to avoid re-tokenizing repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.batches import split_bytes, concat_bytes

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SEGMENTS_PER_CALL = 4096


class SegmentCache:
    """Splits texts at boundaries no token can span and caches each segment's token ids.

    Args:
        boundary_fn: maps an array of UTF-8 bytes to a mask that is true where it is safe to split
            before a byte. It may look one byte behind and one ahead.
        encode_fn: returns the token ids of each segment in a list.
        capacity: cache size limit in bytes; the cache is cleared once it is exceeded.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_fn: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 64 << 20,
    ):
        self._cuts = boundary_fn
        self._encode = encode_fn
        self._capacity = capacity
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Tokenize each text. Null or empty texts have no ids; invalid UTF-8 becomes U+FFFD."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.append(self._cuts(data), True)
        # Never split before a text's last byte: the lookahead there reads into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = split_bytes(data, segment_offsets).dictionary_encode()
        cache_indices = self._places(segments.dictionary)
        ids = self._ids.take(cache_indices).take(segments.indices)
        token_offsets = ids.offsets.take(np.searchsorted(segment_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _places(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, encoding and inserting any cache misses."""
        if self._segments.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        matches = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[matches[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))
        new_segments = distinct_segments.take(misses)
        batch_starts = range(0, len(new_segments), _SEGMENTS_PER_CALL)
        ids = [
            self._ids_of(new_segments.slice(start, _SEGMENTS_PER_CALL))
            for start in batch_starts
        ]
        self._segments = pa.concat_arrays([self._segments, new_segments])
        self._ids = pa.concat_arrays([self._ids, *ids])
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        texts = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        return pa.array(self._encode(texts), _TOKEN_IDS_TYPE)

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
