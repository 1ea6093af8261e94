"""Benchmark the runtime and storage of a versioned trips table against plain Parquet."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.merge import Merge
from farelake.schemas import GREEN_TRIP, GREEN_TRIP_KEY
from farelake.sources.local import from_rows
from farelake.sources.parquet import write_parquet
from farelake.storage import ScratchSpace, generate_unique_id
from farelake.tables import VersionedTable
from farelake.trips.upkeep import MERGE_UPDATE_COLUMNS, merge_flags, set_rate_code

_REPORT_SCHEMA = (
    "step_no int, operation string, table_format string, seconds double, row_count bigint,"
    " bytes_written bigint, bytes_kept bigint, versions_kept bigint"
)


class _ParquetFormat:
    """Partitioned Parquet baseline. Updates rewrite one partition; merges rewrite all data."""

    name = "parquet"

    def __init__(self, scratch: ScratchSpace):
        self._scratch, self._current = scratch, ""

    def write(self, trips: DataFrame) -> None:
        output_dir = generate_unique_id()
        write_parquet(trips, self._scratch / output_dir, "vendorid")
        self._current = output_dir

    def read(self) -> DataFrame:
        return self._scratch.spark.read.schema(GREEN_TRIP).parquet(
            self._scratch / self._current
        )

    def update(self, vendor: int, rate_code: int) -> None:
        staging_dir = generate_unique_id()
        partition = f"vendorid={vendor}"
        trips = self.read().filter(partition).withColumn("ratecodeid", F.lit(rate_code))
        write_parquet(trips, self._scratch / staging_dir, "vendorid")
        if self._scratch.has(f"{staging_dir}/{partition}"):
            self._scratch.move(
                f"{self._current}/{partition}", f"{staging_dir}/replaced"
            )
            self._scratch.move(
                f"{staging_dir}/{partition}", f"{self._current}/{partition}"
            )

    def merge(self, changes: DataFrame) -> None:
        target = self.read()
        with ScratchSpace(target.sparkSession, "merge") as scratch:
            merge = Merge.match(
                target,
                changes,
                keys=GREEN_TRIP_KEY,
                columns=MERGE_UPDATE_COLUMNS,
                place="vendorid",
                scratch=scratch,
            )
            updated = merge.updated(target).select(*target.columns)
            self.write(updated.unionByName(merge.unmatched(changes)))

    def bytes_and_versions(self) -> tuple[int, int]:
        return self._scratch.size(self._current), 1


class _VersionedFormat:
    name = "versioned"

    def __init__(self, scratch: ScratchSpace):
        self._scratch, self._table = scratch, VersionedTable(
            scratch.spark, scratch / self.name
        )

    def write(self, trips: DataFrame) -> None:
        self._table.create(trips, partition_by="vendorid")

    def read(self) -> DataFrame:
        return self._table.read()

    def update(self, vendor: int, rate_code: int) -> None:
        set_rate_code(self._table, vendor=vendor, rate_code=rate_code)

    def merge(self, changes: DataFrame) -> None:
        merge_flags(self._table, changes)

    def bytes_and_versions(self) -> tuple[int, int]:
        return self._scratch.size(self.name), self._table.version().number + 1


def compare_formats(
    trips: DataFrame, changes: DataFrame, *, vendor: int, rate_code: int
) -> DataFrame:
    """Benchmark write, scan, update and merge, returning one row per step and format.

    `bytes_kept` is the storage that must be retained after the step: the current directory for
    plain Parquet, and all versions for the versioned table. An untimed write and scan run first,
    so that executor warm-up does not affect either format's timings.
    """
    steps = {
        "write": lambda table: table.write(trips),
        "full_scan": lambda table: _force_full_scan(table.read()),
        "vendor_scan": lambda table: _force_full_scan(
            table.read().filter(F.col("vendorid") == vendor)
        ),
        "update": lambda table: table.update(vendor, rate_code),
        "merge": lambda table: table.merge(changes),
    }
    results = []
    with ScratchSpace(trips.sparkSession, "formats") as scratch:
        parquet_table = _ParquetFormat(scratch)
        versioned_table = _VersionedFormat(scratch)
        parquet_table.write(trips)
        _force_full_scan(parquet_table.read())
        for step_no, (operation, run_step) in enumerate(steps.items(), 1):
            for table in (parquet_table, versioned_table):
                size_before, start_time = scratch.size(), time.perf_counter()
                run_step(table)
                seconds, bytes_written = (
                    time.perf_counter() - start_time,
                    scratch.size() - size_before,
                )
                metrics = (
                    seconds,
                    table.read().count(),
                    bytes_written,
                    *table.bytes_and_versions(),
                )
                results.append((step_no, operation, table.name, *metrics))
    return from_rows(trips.sparkSession, results, _REPORT_SCHEMA)


def _force_full_scan(df: DataFrame) -> None:
    """Evaluate every row and column by writing to the noop sink."""
    df.write.format("noop").mode("overwrite").save()
