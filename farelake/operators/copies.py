"""Collapse duplicate rows into one row with a count, and expand them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import get_shuffle_partitions


def count_copies(df: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct row. Duplicates are aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_copies(df: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Repeat each row `copies` times.

    Large counts are split into chunks and repartitioned before being exploded, so that no single
    task has to generate an entire large group.
    """
    copies = F.col("copies").cast("bigint")
    chunk_offsets = F.sequence(F.lit(0).cast("bigint"), copies - 1, F.lit(chunk_rows))
    chunk_size = F.least(copies - F.col("_start"), F.lit(chunk_rows)).cast("int")
    return (
        df.filter(copies > 0)
        .withColumn("_start", F.explode(chunk_offsets))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop("copies", "_start", "_copy")
    )
