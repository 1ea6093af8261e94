"""Approximate distinct counts in bounded memory, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a 0.8% standard error in at most 16 kB. Small sets are counted exactly.
SKETCH_BITS = 14


def fingerprint(value: Column | str) -> Column:
    """Hash a value of any type to 64 bits for use in a sketch, preserving nulls."""
    return F.when(F.isnotnull(value), F.xxhash64(value))


def distinct_sketch(fingerprint_col: str) -> Column:
    """Aggregate a column of fingerprints into a HyperLogLog sketch.

    Takes a column name because Spark would interpret an expression here instead of using codegen.
    """
    return F.hll_sketch_agg(fingerprint_col, SKETCH_BITS)


def estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    itself makes the estimate depend only on the set of values.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_union(sketch, sketch)), F.lit(0))
