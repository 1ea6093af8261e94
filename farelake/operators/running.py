"""Running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_aggregate(
    df: DataFrame,
    agg_fn: Callable[[str], Column],
    value_column: str,
    *,
    into: str,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    ungrouped: DataFrame | None = None,
) -> DataFrame:
    """Add the running sum, min or max of `value_column` per key, excluding the current row.

    Equivalent to a window partitioned by `keys` (null for the first row), but avoids sending an
    entire group to one task. Rows are split into blocks. A window over the per-block aggregates
    computes each block's starting value, which is prepended to the block as a seed row.

    Args:
        block: a coarse bucket expression that is non-decreasing in `order`, such as a timestamp
            truncated to the hour. A task processes one block's rows, or one row per block of a
            group.
        ungrouped: the input of `df`, if `df` was itself aggregated with `agg_fn`. The per-block
            aggregates are then computed from it, which avoids a second shuffle of all rows.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    seed_rows_df = (
        (df if ungrouped is None else ungrouped)
        .groupBy(*keys, block.alias("_block"))
        .agg(agg_fn(value_column).alias(value_column))
        .withColumns(
            {
                value_column: agg_fn(value_column).over(preceding_blocks_window),
                "_is_row": F.lit(False),
            }
        )
    )
    within_block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order)
    return (
        df.withColumns({"_block": block, "_is_row": F.lit(True)})
        .unionByName(seed_rows_df, allowMissingColumns=True)
        .withColumn(
            into,
            agg_fn(value_column).over(
                within_block_window.rowsBetween(*preceding_frame)
            ),
        )
        .filter("_is_row")
        .drop("_is_row", "_block")
    )
