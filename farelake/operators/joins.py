"""Join helpers for null and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.text import quote_name


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Key columns come from `left_df`."""
    key_aliases = {key: f"_other_key{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_name(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform a 'semi' or 'anti' join on a key that may be skewed on both sides.

    The right side is reduced to its distinct keys. The rebalance hint then forces a separate
    shuffle, because Spark does not split skewed join partitions that it reuses from an aggregate.
    """
    return left_df.join(right_df.select(key).distinct().hint("rebalance"), key, how)
