"""b-bit MinHash signatures and a Hamming distance self-join using multi-index hashing."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from farelake.llm.linking import PairPredicate, components, link_groups
from farelake.session import get_shuffle_partitions
from farelake.storage import ScratchSpace

_ELEMENTS_PER_STEP = 1024


@dataclass(frozen=True)
class MultiIndex:
    """A signature layout, which determines the Hamming distance within which all pairs are found.

    A signature has `chunks` chunks of `symbols` MinHash values, each truncated to `bits` bits. The
    distance between two signatures is the number of differing symbols. If every chunk differed in
    more than `errors` symbols, the distance would exceed `max_distance`. Signatures within that
    distance therefore match in at least one chunk once `errors` of its symbols are masked, so each
    possible mask produces a bucket key
    (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).

    With the defaults, sets with Jaccard similarity 0.85 differ in 14 of 96 symbols on average, and
    exceed the limit of 31 with a probability of 6 in a million. Lower similarities need more,
    shorter chunks; use `for_similarity` to choose a layout.
    """

    chunks: int = 16
    symbols: int = 6
    bits: int = 10
    errors: int = 1
    block_rows: int = 2048

    def __post_init__(self):
        if (
            self.bits > 16
            or self.symbols * self.bits > 63
            or not 0 <= self.errors < self.symbols
        ):
            raise ValueError(
                "a chunk has at most 63 bits, 16 to a symbol, and fewer errors"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-5, max_symbols: int = 96
    ) -> MultiIndex:
        """Return the layout with the longest keys that satisfies `max_miss_rate` and `max_symbols`.

        Shorter keys are shared by more signatures, so a lower similarity needs more comparisons.
        """
        for symbols in range(cls.symbols, cls.errors, -1):
            index = cls(max_symbols // symbols, symbols, bits=min(16, 63 // symbols))
            if index.miss_rate(similarity) <= max_miss_rate:
                return index
        raise ValueError(
            f"{max_symbols} symbols are too few to find sets of similarity {similarity}"
        )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that signatures of sets this similar exceed `max_distance`."""
        if not 0 <= similarity <= 1:
            raise ValueError("a similarity lies between 0 and 1")
        length = self.chunks * self.symbols
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(length, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (length - distance)
            for distance in range(self.max_distance + 1, length + 1)
        )

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit hashes, as one integer per chunk."""
        high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(len(self._permutations), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(high_bits), _ELEMENTS_PER_STEP):
            permuted = (
                self._permutations * high_bits[start : start + _ELEMENTS_PER_STEP]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        symbols = min_hashes.reshape(self.chunks, self.symbols) & self._symbol_mask
        return (symbols << self._shifts).sum(axis=1)

    def neighbourhoods(
        self, signatures_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Find the connected components of (`node`, `signature`) rows linked within `max_distance`.

        Returns each `node` that has a match, with the smallest node in its component as `root`.
        """
        # Each row explodes into many keys, so use all shuffle partitions even for small inputs.
        repartitioned_df = signatures_df.repartition(
            get_shuffle_partitions(signatures_df.sparkSession), "node"
        )
        keyed_df = repartitioned_df.select(
            "node", F.explode(self._keys(F.col("signature"))).alias("group")
        )
        shared_keys_df = scratch.keep(
            keyed_df.groupBy("group")
            .count()
            .filter("count > 1")
            .select("group", F.ceil(F.col("count") / self.block_rows).alias("blocks"))
        )
        buckets_df = scratch.keep(keyed_df.join(shared_keys_df, "group")).join(
            signatures_df, "node"
        )
        return components(link_groups(buckets_df, self.pair_test, scratch), scratch)

    def pair_test(self, table: pa.Table) -> PairPredicate:
        """Build a predicate that checks whether two rows' signatures are within `max_distance`."""
        chunks = table["signature"].combine_chunks().flatten().to_numpy()
        symbols = (chunks[:, None] >> self._shifts & self._symbol_mask).astype(
            np.uint16
        )
        symbols = symbols.reshape(len(table), -1)
        return (
            lambda left, right: (symbols[left] != symbols[right]).sum(1)
            <= self.max_distance
        )

    def _keys(self, signature: Column) -> Column:
        masks = [
            ~sum(self._symbol_mask << shift for shift in masked_shifts)
            for masked_shifts in combinations(self._shifts.tolist(), self.errors)
        ]

        def build_chunk_keys(chunk: Column, chunk_index: Column) -> Column:
            return F.array(
                *(F.xxhash64(chunk_index, F.lit(m), chunk.bitwiseAND(m)) for m in masks)
            )

        return F.flatten(F.transform(signature, build_chunk_keys))

    @property
    def _symbol_mask(self) -> int:
        return (1 << self.bits) - 1

    @cached_property
    def _shifts(self) -> np.ndarray:
        return self.bits * np.arange(self.symbols)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        seeds = range(self.chunks * self.symbols)
        return np.array(
            [[xxh32_intdigest(b"minhash", seed) | 1] for seed in seeds], np.uint32
        )
