"""Production loads for green trips and zones, run individually or as a restartable workflow."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from farelake.functions.times import Period
from farelake.schemas import GREEN_TRIP, ZONE, declare
from farelake.sources.catalog import create_database, get_database_name, save_table
from farelake.sources.csv_files import read_typed, write_csv
from farelake.sources.parquet import write_parquet
from farelake.tables import Batch, NamedTable, Version, VersionedTable
from farelake.tables.versioned import Audit
from farelake.trips.prepare import (
    move_date_columns_last,
    prepare_trips,
    build_trip_cleaner,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadTask:
    """A task that overwrites a named table.

    Attributes:
        rows: builds the DataFrame to write. Not called if the task is skipped.
        audit: validates the written rows before they are published; may raise to abort the commit.
    """

    task: str
    table: str
    rows: Callable[[SparkSession], DataFrame]
    audit: Audit | None = None

    def run(self, spark: SparkSession, run_id: str | None = None) -> NamedTable:
        """Commit the rows as a new table version, unless already committed for `run_id`.

        The run is recorded in the same history entry that commits the rows, so the data and the
        task's completion status are updated atomically.
        """
        create_database(spark, get_database_name(spark, self.table))
        table = NamedTable(spark, self.table, audit=self.audit)
        batch = Batch(f"run {run_id}, task {self.task}") if run_id else None
        if batch and table.includes(batch):
            log.info("%s is finished already", batch.source)
            table.register()
        else:
            table.overwrite(self.rows(spark), batch=batch)
        return table


def build_trip_load_task(input_path: str, period: Period, table: str) -> LoadTask:
    """Build a task that overwrites the table with cleaned, enriched green trips from CSV files."""
    return LoadTask(
        "trips",
        table,
        lambda spark: prepare_trips(read_trip_files(spark, input_path), period),
    )


def build_zone_load_task(input_path: str, table: str) -> LoadTask:
    """Build a task that overwrites the table from the zone lookup CSV file."""
    return LoadTask("zones", table, lambda spark: read_zone_file(spark, input_path))


def run_workflow(spark: SparkSession, run_id: str, tasks: Sequence[LoadTask]) -> None:
    """Run the tasks in order. A rerun with the same `run_id` skips completed tasks."""
    for task in tasks:
        task.run(spark, run_id)


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw green trips from CSV files using the declared schema."""
    return read_typed(spark, path, GREEN_TRIP).drop("file_name")


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV file using the declared schema."""
    return read_typed(spark, path, ZONE).drop("file_name")


def load_month(table: VersionedTable, month: str, raw_trips: DataFrame) -> Version:
    """Load or reload one month (yyyy-MM) of a table partitioned by `load_month`.

    Files in other partitions are neither read nor written. Vendor columns outside the declared
    schema are ignored.
    """
    period = Period.month(month)
    trips = prepare_trips(raw_trips.select(*GREEN_TRIP.names), period)
    table.declare(
        declare(trips.schema, load_month=DateType()), partition_by="load_month"
    )
    return table.replace_partition(period.start.date(), trips)


def quarantine_rejects(
    table: VersionedTable, raw_trips: DataFrame, period: Period
) -> Version:
    """Overwrite the table with the trips rejected during cleaning and their rejection reasons."""
    return table.overwrite(build_trip_cleaner(period).rejected(raw_trips))


def export_trips(
    raw_trips: DataFrame,
    period: Period,
    *,
    csv_path: str,
    parquet_path: str,
    table: str,
    mode: str = "error",
) -> None:
    """Export prepared trips to a CSV directory, a Parquet directory and a managed table.

    The trips are cleaned once and written to Parquet; the other outputs are copied from there.
    `mode` is the Spark save mode: with 'overwrite', a rerun replaces existing output.
    """
    spark = raw_trips.sparkSession
    trips = move_date_columns_last(prepare_trips(raw_trips, period))
    write_parquet(trips, parquet_path, mode=mode)
    parquet_trips = spark.read.schema(trips.schema).parquet(parquet_path)
    write_csv(parquet_trips, csv_path, mode=mode)
    create_database(spark, get_database_name(spark, table))
    save_table(parquet_trips, table, mode=mode)
