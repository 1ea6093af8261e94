"""Similarity digests built from the statistically improbable byte windows of a text.

(Roussev, "Data fingerprinting with similarity digests", 2010.)
"""

from __future__ import annotations

import base64
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from farelake.llm.batches import iter_text_bytes, find_run_boundaries
from farelake.llm.frames import text_or_empty
from farelake.llm.tasks import apply_arrow_udf

# Each Bloom filter has 2**11 bits and holds up to 160 features, setting five bits per feature.
_ADDRESS_BITS = 11
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
_FILTER_BITS = 1 << _ADDRESS_BITS
_ADDRESS_SHIFTS = _ADDRESS_BITS * np.arange(_BITS_PER_FEATURE, dtype=np.uint64)
# An overlap must exceed the expected random overlap by this many standard deviations to count.
_NOISE_MARGIN = 3.0
# Entropy is summed in fixed point with this unit (in bits), so equal windows get equal values.
_ENTROPY_UNIT = 2.0**-20
_WINDOWS_PER_STEP = 1 << 14
_SMALL_WINDOW = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds digests that measure the content two texts share, regardless of its position.

    Each sliding window of `window` bytes is a candidate feature. Its rarity is the distance between
    its entropy and `usual_entropy`, the typical entropy of prose. Windows below `least_entropy` (in
    bits per byte) are uninformative and rank last. Each run of `window` candidates votes for its
    rarest, and candidates with at least `votes` votes are added to a sequence of Bloom filters. The
    ranking depends only on these parameters, so fingerprints are comparable across corpora.
    """

    window: int = 32
    votes: int = 8
    usual_entropy: float = 3.7
    least_entropy: float = 1.0

    def add_to(
        self, docs_df: DataFrame, text_col: str = "text", into: str = "fingerprint"
    ) -> DataFrame:
        """Add each text's Base64 fingerprint as column `into`, replacing any column of that name.

        Identical texts have identical fingerprints, and null or empty texts have an empty one. If a
        text is too short or too uniform for any feature to be selected, all its 8-byte windows are
        used instead. Rows are processed independently, without a shuffle. Empty input returns no
        rows.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(base64.b64encode, map(self.digest, iter_text_bytes(texts))),
                pa.string(),
            )

        return docs_df.withColumn(
            into,
            apply_arrow_udf(compute_fingerprints, "string", text_or_empty(text_col)),
        )

    def digest(self, text: bytes) -> bytes:
        """Return the digest of a text as concatenated Bloom filters."""
        if not text:
            return b""
        features = [
            text[start : start + self.window] for start in self.feature_starts(text)
        ]
        features = features or (
            text[start : start + _SMALL_WINDOW] for start in range(len(text))
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, dict.fromkeys(features)), np.uint64)
        filter_indices = np.arange(len(hashes)) // _FEATURES_PER_FILTER
        bits = np.zeros((filter_indices[-1] + 1, _FILTER_BITS), bool)
        bits[
            filter_indices[:, None],
            hashes[:, None] >> _ADDRESS_SHIFTS & _FILTER_BITS - 1,
        ] = True
        return np.packbits(bits).tobytes()

    def feature_starts(self, text: bytes) -> list[int]:
        """Return the start offsets of the selected windows. Rarity ties go to the earliest one."""
        data = np.frombuffer(text, np.uint8)
        n_windows = len(text) - self.window + 1
        if n_windows < self.window:
            return []
        chunk_starts = range(0, n_windows, _WINDOWS_PER_STEP)
        chunk_size = _WINDOWS_PER_STEP + self.window - 1
        rarity = np.concatenate(
            [self._rarity(data[start : start + chunk_size]) for start in chunk_starts]
        )

        rolling_min = np.arange(n_windows) - (rarity << 32)
        span = 1
        while step := min(span, self.window - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        bounds = find_run_boundaries(rolling_min)
        return (
            rolling_min[bounds[:-1][np.diff(bounds) >= self.votes]] & 0xFFFFFFFF
        ).tolist()

    def _rarity(self, data: np.ndarray) -> np.ndarray:
        """Score each window's rarity, updating a rolling entropy as bytes leave and enter."""
        shape = (self.window - 1, len(data) - self.window)
        retained_bytes = np.lib.stride_tricks.as_strided(
            data[1:], shape, (1, 1), writeable=False
        )
        outgoing_counts = (
            (retained_bytes == data[: -self.window])
            .view(np.uint8)
            .sum(0, dtype=np.uint8)
        )
        incoming_counts = (
            (retained_bytes == data[self.window :])
            .view(np.uint8)
            .sum(0, dtype=np.uint8)
        )
        entropy_deltas = self._gains.take(incoming_counts) - self._gains.take(
            outgoing_counts
        )
        initial_entropy = self._terms[np.bincount(data[: self.window])].sum(
            keepdims=True
        )
        entropy = np.concatenate((initial_entropy, entropy_deltas)).cumsum()
        distance = np.abs(entropy - round(self.usual_entropy / _ENTROPY_UNIT))
        return np.where(
            entropy < round(self.least_entropy / _ENTROPY_UNIT), -1, distance
        )

    @cached_property
    def _terms(self) -> np.ndarray:
        """Lookup table of a byte value's entropy contribution, indexed by its count in a window."""
        if not 2 <= self.window <= 256:
            raise ValueError("a window has 2 to 256 bytes")
        probabilities = (count / self.window for count in range(1, self.window + 1))
        return np.array(
            [0, *(round(-p * math.log2(p) / _ENTROPY_UNIT) for p in probabilities)]
        )

    @cached_property
    def _gains(self) -> np.ndarray:
        return np.diff(self._terms)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Score the containment of the smaller fingerprint in the larger one, from 0 to 1.

    Identical fingerprints score 1, even if both are empty. Null is treated as empty.
    """

    def compare_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        digests = (
            map(base64.b64decode, iter_text_bytes(column)) for column in (left, right)
        )
        return pa.array(map(compare_digests, *digests), pa.float64())

    return apply_arrow_udf(compare_fingerprints, "double", one, other)


def compare_digests(one: bytes, other: bytes) -> float:
    """Average the best overlap of each filter in the smaller digest with any filter in the larger.

    The average is weighted by each filter's number of set bits. Overlaps are normalized so that 0
    is the noise floor (the overlap attributable to chance) and 1 is the maximum possible overlap.
    """
    if one == other or not (one and other):
        return float(one == other)
    smaller, larger = (
        np.frombuffer(digest, np.uint64).reshape(-1, _FILTER_BITS // 64)
        for digest in sorted(
            (one, other), key=lambda d: (int.from_bytes(d).bit_count(), d)
        )
    )
    weights, larger_bit_counts = (
        np.bitwise_count(d).sum(axis=1, dtype=float) for d in (smaller, larger)
    )
    density = larger_bit_counts / _FILTER_BITS
    total = 0.0
    for bloom_filter, weight in zip(smaller, weights):
        stddev = np.sqrt(weight * density * (1 - density) * (1 - weight / _FILTER_BITS))
        max_overlap = np.minimum(weight, larger_bit_counts)
        noise_floor = np.minimum(
            weight * density + _NOISE_MARGIN * stddev, max_overlap - 0.5
        )
        overlap = np.bitwise_count(larger & bloom_filter).sum(axis=1)
        total += weight * max(
            0.0, ((overlap - noise_floor) / (max_overlap - noise_floor)).max()
        )
    return total / weights.sum()
