"""Replay stored data through a streaming job to backfill its tables or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.session import get_shuffle_partitions
from farelake.sources.parquet import write_parquet
from farelake.storage import ScratchSpace
from farelake.streaming.stream import FileStream


def replay(
    dfs: Sequence[DataFrame],
    start_job: Callable[[FileStream], StreamingQuery],
    parts: int = 3,
) -> None:
    """Split each DataFrame into `parts` chunks and run the job after landing each chunk.

    The job terminates after each chunk and restarts for the next, recovering only from its
    checkpoint and tables. Rows are distributed round-robin, so each chunk contains data that is
    late relative to the previous one.
    """
    spark = dfs[0].sparkSession
    with ScratchSpace(spark, "replay") as scratch:
        chunk_dirs = []
        for index, df in enumerate(dfs):
            staging_dir = f"waiting-{index}"
            chunk_id = F.pmod(F.monotonically_increasing_id(), F.lit(parts))
            write_parquet(
                df.withColumn("part", chunk_id), scratch / staging_dir, "part"
            )
            # An empty DataFrame lands as a single empty directory so the job still runs.
            chunk_dirs += [
                f"{staging_dir}/{name}" for name in scratch.names(staging_dir)
            ] or [staging_dir]

        num_partitions = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        landing_dir = scratch / "landing"
        checkpoint_dir = scratch / "checkpoint"
        stream = FileStream(
            spark, landing_dir, checkpoint_dir, state_partitions=num_partitions
        )
        for index, chunk_dir in enumerate(chunk_dirs):
            scratch.move(chunk_dir, f"landing/{index}")
            start_job(stream).awaitTermination()
