"""Numeric column expressions for meter readings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite: false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def round_half_away(value: Column) -> Column:
    """Round to the nearest bigint, with ties rounded away from zero.

    Spark's `round` gives the same result but allocates a decimal object for every value.
    """
    return (value + F.signum(value) * 0.5).cast("bigint")


def cents(amount: str) -> Column:
    """Convert to whole cents with decimal rounding (1.005 gives 101); null if |amount| >= 1e26."""
    return (F.col(amount).try_cast("decimal(28, 2)") * 100).cast("decimal(28, 0)")


def signed_log(value: Column | str) -> Column:
    """Apply a signed log transform that preserves order, including for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null."""
    return F.coalesce(F.sum(value), F.lit(0))
