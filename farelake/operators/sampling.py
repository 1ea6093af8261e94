"""Exact-size sampling that is independent of input order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.copies import count_copies, expand_copies
from farelake.operators.joins import join_null_safe
from farelake.operators.running import with_running_aggregate
from farelake.session import get_shuffle_partitions
from farelake.storage import ScratchSpace

_MAX_RUNS = 32
_CELL_BITS = 10


def stratified_sample(
    df: DataFrame, stratum_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample k = ceil(n / `one_in`) rows from each stratum of n rows, with `weight` n / k.

    Uses circular systematic sampling over rows ordered by a seeded hash. From a seeded offset, k
    positions are selected in evenly spaced runs, giving each row an inclusion probability of k / n.
    Multiple runs keep large groups of duplicates proportionally represented, whereas a single run
    would tend to include all or none of such a group.

    To avoid a full sort, rows are counted per hash range (a cell), and only rows in the few cells
    that overlap a run are shuffled.
    """
    scratch = ScratchSpace(df.sparkSession, "sample")
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), *df.columns))
    hashed_df = hashed_df.withColumn("_cell", F.shiftright("_hash", 64 - _CELL_BITS))

    stratum_window = Window.partitionBy(stratum_column)
    offset = F.pmod(F.xxhash64(F.lit(seed), stratum_column), "_n")
    cells_df = scratch.keep(
        hashed_df.groupBy(stratum_column, "_cell")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_n", F.sum("_rows").over(stratum_window))
        .withColumn("_k", F.expr(f"(_n + {one_in - 1}) div {one_in}"))
        .withColumn(
            "_place",
            offset
            + F.sum("_rows").over(stratum_window.orderBy("_cell"))
            - F.col("_rows"),
        )
        .filter(_count_sampled_in_range("_place", "_rows") > 0)
        .drop("_rows")
    )
    candidates_df = scratch.keep(
        count_copies(join_null_safe(hashed_df, cells_df, [stratum_column, "_cell"]))
    )

    block_bits = (
        _CELL_BITS + (get_shuffle_partitions(df.sparkSession) // _MAX_RUNS).bit_length()
    )
    ranked_df = with_running_aggregate(
        candidates_df,
        F.sum,
        "copies",
        into="_before",
        keys=[stratum_column, "_cell"],
        order=["_hash", *df.columns],
        block=F.shiftright("_hash", 64 - block_bits),
    )
    weight = (F.col("_n") / F.col("_k")).alias("weight")
    sampled_copies = _count_sampled_in_range(
        "_place + coalesce(_before, 0)", "copies"
    ).alias("copies")
    return expand_copies(ranked_df.select(*df.columns, weight, sampled_copies))


def _count_sampled_in_range(start: str, length: str) -> Column:
    """Count the sampled positions in the range [start, start + length).

    With m runs, run j starts at position floor(j * n / m) and sample index floor(j * k / m).
    """
    num_runs = f"least(_k, {_MAX_RUNS})"

    def count_sampled_before(position: str) -> str:
        run_index = f"((({position} + 1) * {num_runs} - 1) div _n)"
        offset_in_run = f"{position} - ({run_index} * _n div {num_runs})"
        return f"least(({run_index} * _k div {num_runs}) + {offset_in_run}, ({run_index} + 1) * _k div {num_runs})"

    return F.expr(
        f"{count_sampled_before(f'{start} + {length}')} - {count_sampled_before(start)}"
    )
