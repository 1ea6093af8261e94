"""Partitioning helpers that distribute rows across tasks, directories and output files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.schemas import INT, declare
from farelake.session import scoped_settings, get_shuffle_partitions
from farelake.sources.local import from_rows
from farelake.sources.parquet import partition_value, write_parquet
from farelake.storage import ScratchSpace

# Approximate size of a narrow row in a compressed shuffle file.
_SHUFFLED_ROW_BYTES = 24
_MIN_TASK_BYTES = 1024**2
_MAX_TASK_BYTES = 256 * 1024**2


@contextmanager
def gathered(rows: DataFrame, by: str, row_count: int) -> Iterator[DataFrame]:
    """Yield the rows rebalanced by a partition column. Write them inside the `with` block.

    This avoids writing a small file per task and partition value. Spark splits partitions larger
    than roughly the average task size. Partition coalescing is disabled because it would not
    reduce the file count.
    """
    spark = rows.sparkSession
    avg_task_bytes = row_count * _SHUFFLED_ROW_BYTES // get_shuffle_partitions(spark)
    target_task_bytes = min(max(avg_task_bytes, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_task_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield rows.hint("rebalance", by)


def repartition_by_group(
    rows: DataFrame,
    group_key: Column,
    partition_counts: Mapping[Any, int],
    hash_key: Column,
) -> DataFrame:
    """Repartition so that each `group_key` value gets `partition_counts[value]` dedicated partitions.

    Plain hash partitioning would mix some groups and leave a large group in a single partition.
    Here each group's rows are distributed across its partitions by the hash of `hash_key`.
    `partition_counts` must cover every group, including null; unlisted groups go to partition 0.
    Only `partition_counts` is broadcast, and it has at most one entry per partition.
    """
    if not partition_counts:
        return rows
    schema = declare(
        _group=rows.select(group_key).schema[0].dataType, _tasks=INT, _first_task=INT
    )
    offsets = accumulate(partition_counts.values(), initial=0)
    partition_ranges_df = from_rows(
        rows.sparkSession,
        zip(partition_counts, partition_counts.values(), offsets),
        schema,
    )
    partition_id = F.col("_first_task") + F.pmod("_hash", "_tasks")
    return (
        rows.withColumn("_hash", F.hash(hash_key))
        .join(
            F.broadcast(partition_ranges_df),
            group_key.eqNullSafe(F.col("_group")),
            "left",
        )
        .repartitionById(
            sum(partition_counts.values()), F.coalesce(partition_id, F.lit(0))
        )
        .drop("_hash", *schema.names)
    )


def split_batches(rows: DataFrame, by: str) -> Iterator[tuple[int | None, DataFrame]]:
    """Yield a (value, batch) pair per value of an integer column, ascending with null first.

    The input is written once, partitioned by value, to avoid a full scan for every batch.
    The temporary directories are deleted when iteration ends.
    """
    spark = rows.sparkSession
    with ScratchSpace(spark, "batches") as scratch:
        write_parquet(rows.withColumn("batch_no", F.col(by)), scratch.path, "batch_no")
        partition_dirs = {
            partition_value(dir_name): dir_name for dir_name in scratch.names()
        }
        for raw_value in sorted(
            partition_dirs, key=lambda value: (value is not None, int(value or 0))
        ):
            batch_df = spark.read.schema(rows.schema).parquet(
                scratch / partition_dirs[raw_value]
            )
            yield (None if raw_value is None else int(raw_value)), batch_df
