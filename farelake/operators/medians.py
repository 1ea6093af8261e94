"""Exact medians without sorting or collecting whole groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import signed_log

# Values within a histogram band differ by at most about 3%.
_BANDS_PER_LOG_UNIT = 32


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, min_rows: int = 1
) -> DataFrame:
    """Compute the lower `median` and size (`group_rows`) of each group with at least `min_rows` rows.

    The lower median is the value at rank ceil(n / 2). Rows with a null key or value are excluded.

    Duplicate values are counted before the shuffle. A histogram of narrow bands then locates the
    band containing each group's median, and only the distinct values in that band are sorted.
    """
    log_value = signed_log(F.nanvl(F.col(value_column).cast("double"), F.lit(math.inf)))
    value_counts_df = (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, value_column)))
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_band", F.coalesce(F.floor(log_value * _BANDS_PER_LOG_UNIT), F.lit(0))
        )
    )

    group_window = Window.partitionBy(*keys)
    group_rows = F.sum("_rows").over(group_window)
    rows_below_band = F.sum("_rows").over(group_window.orderBy("_band")) - F.col(
        "_rows"
    )
    median_bands_df = (
        value_counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "group_rows": group_rows,
                "_place": F.ceil(group_rows / 2) - rows_below_band,
            }
        )
        .filter(
            (F.col("group_rows") >= min_rows)
            & F.col("_place").between(1, F.col("_rows"))
        )
        .drop("_rows")
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(value_column)
    return (
        value_counts_df.join(median_bands_df, [*keys, "_band"])
        .withColumn("_reached", F.sum("_rows").over(band_window))
        .filter("_reached - _rows < _place AND _place <= _reached")
        .select(*keys, F.col(value_column).alias("median"), "group_rows")
    )
