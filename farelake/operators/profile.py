"""Column profiling. Each profile takes one scan and shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.sketches import (
    distinct_sketch,
    estimate_cardinality,
    fingerprint,
)
from farelake.functions.text import quote_name


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max, ignoring nulls."""
    profiles = []
    for name in columns:
        value = F.col(quote_name(name)).cast("double")
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                F.avg(value).alias("mean_value"),
                F.stddev_samp(value).alias("stddev_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def profile_completeness(df: DataFrame, group_column: str) -> DataFrame:
    """Compute row, null and approximate distinct counts per group for each non-grouping column."""
    columns = df.drop(group_column).columns
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            estimate_cardinality(distinct_sketch(name)).alias("distinct_values"),
        )
        for name in columns
    ]
    hashed_df = df.withColumns({name: fingerprint(name) for name in columns})
    profiles_df = hashed_df.groupBy(group_column).agg(
        F.array(*profiles).alias("profiles")
    )
    return profiles_df.select(group_column, F.inline("profiles"))


def filled_rows(df: DataFrame) -> DataFrame:
    """Count the non-null values in each column, keyed by lowercase column name."""
    counts = [F.count(quote_name(name)).alias(name.lower()) for name in df.columns]
    return df.agg(*counts).unpivot([], None, "column_name", "filled_rows")
