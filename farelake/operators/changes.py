"""Row-level changes as plain DataFrame transformations. Nothing here writes to a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.text import quote_name
from farelake.operators.conform import FAILED_CAST_COLUMN, conform_to_schema, get_field
from farelake.operators.joins import join_null_safe
from farelake.schemas import declare

IS_UPDATE_COLUMN = "_replaces"

_NEW_PREFIX = "_new_"


def assign(
    df: DataFrame, assignments: Mapping[str, Column], where: Column
) -> DataFrame:
    """Update columns in the rows that match `where`.

    The condition and all assignments are evaluated against the original row. Column types are
    preserved. Adds `FAILED_CAST_COLUMN`, which names a column whose new value could not be cast.
    """
    # Stage the new values in temporary columns so they can be cast to the existing types.
    staged_columns = {}
    target_types = {}
    updated_columns = {}
    for name, value in assignments.items():
        field = get_field(df.schema, name)
        old, new = field.name, _NEW_PREFIX + field.name
        staged_columns[new], target_types[new] = F.when(where, value), field.dataType
        updated_columns[old] = F.expr(
            f"if(_chosen, {quote_name(new)}, {quote_name(old)})"
        )
    flagged_df = df.withColumn("_chosen", where)
    return (
        conform_to_schema(
            flagged_df.withColumns(staged_columns),
            declare(flagged_df.schema, **target_types),
        )
        .withColumns(
            {
                **updated_columns,
                FAILED_CAST_COLUMN: F.substr(
                    FAILED_CAST_COLUMN, F.lit(len(_NEW_PREFIX) + 1)
                ),
            }
        )
        .drop("_chosen", *staged_columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, breaking ties on the remaining columns.

    Uses an aggregate instead of a window so that hot keys are reduced map-side, before the
    shuffle.
    """
    excluded_columns = {name.lower() for name in (*keys, *order_by)}
    tiebreakers = [name for name in df.columns if name.lower() not in excluded_columns]
    latest = F.max(F.struct(*order_by, *tiebreakers)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def detect_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the source rows that are new or supersede the latest target row for their key.

    Expects one source row per key. Adds `IS_UPDATE_COLUMN`, which is true if the key exists in the
    target. If `order_by` is empty, any difference counts as an update.
    """
    excluded_columns = {name.lower() for name in (*keys, *order_by)}
    state = F.struct(
        *order_by,
        *(name for name in source_df.columns if name.lower() not in excluded_columns),
    )
    latest_target_df = (
        join_null_safe(target_df, source_df, keys, "semi")
        .groupBy(*keys)
        .agg(F.max(state).alias("_rival"))
    )
    supersedes_target = (
        state > F.col("_rival") if order_by else state != F.col("_rival")
    )
    return (
        join_null_safe(source_df, latest_target_df, keys, "left")
        .filter(F.isnull("_rival") | supersedes_target)
        .select(*source_df.columns, F.isnotnull("_rival").alias(IS_UPDATE_COLUMN))
    )


def with_copy_counts(df: DataFrame, before: int, after: int) -> DataFrame:
    """Add constant `copies_before` and `copies_after` count columns."""
    return df.selectExpr(
        "*", f"{before}L AS copies_before", f"{after}L AS copies_after"
    )


def diff_copy_counts(*count_dfs: DataFrame) -> DataFrame:
    """Return the distinct rows whose `copies_before` and `copies_after` totals differ.

    Columns missing from an input are filled with null.
    """
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
    )
    count_columns = ("copies_before", "copies_after")
    return (
        combined_df.groupBy(
            *(name for name in combined_df.columns if name not in count_columns)
        )
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter("copies_before != copies_after")
    )
