"""Ready-to-run jobs over the feeds in a data directory.

Each job writes to a new database or directory under the checkpoint directory and builds its result
from the persisted data.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import RunAbortedError
from farelake.functions.times import utc_date
from farelake.operators.placement import split_batches
from farelake.operators.quality import compute_rule_metrics, violating_rows
from farelake.plans import loads
from farelake.plans.admission import ingest_delivery
from farelake.plans.datasets import (
    RIDE_RULES,
    ZONE_RULES,
    aggregate_date_totals,
    filter_valid_rides,
)
from farelake.plans.incremental import IncrementalGold
from farelake.plans.medallion import Medallion
from farelake.plans.warehouse import build_warehouse_load_task
from farelake.sources.catalog import create_temp_database
from farelake.sources.csv_files import read_exported
from farelake.sources.feeds import get_feed_path, read_feed
from farelake.sources.local import from_rows
from farelake.sources.queries import land_trip_files, land_zone_file
from farelake.storage import ScratchSpace
from farelake.tables import NamedTable
from farelake.tables.queries import count_rows_by_version, make_temp_table
from farelake.tables.versioned import stop_before_publishing
from farelake.trips.lookups import get_latest_payment_labels
from farelake.trips.queries import JANUARY

__all__ = [
    "delivery_fail_gate",
    "expectation_metrics",
    "gold_by_date",
    "gold_by_location",
    "gold_by_zone",
    "green_trips_export",
    "green_trips_job",
    "incremental_gold_refresh",
    "load_workflow_restart",
    "medallion_refresh",
    "monthly_backfill",
    "rejected_rides",
    "rejected_trips",
    "rides_bronze",
    "rides_silver",
    "taxi_zones_job",
    "trip_warehouse_job",
    "zones_bronze",
    "zones_silver",
]


def green_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production load on January's CSV files and return the trips table."""
    table = f"{create_temp_database(spark)}.green_trips"
    return (
        loads.build_trip_load_task(land_trip_files(spark, data_dir), JANUARY, table)
        .run(spark)
        .read()
    )


def taxi_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production load on the zone lookup CSV file and return the zones table."""
    table = f"{create_temp_database(spark)}.zones"
    return (
        loads.build_zone_load_task(land_zone_file(spark, data_dir), table)
        .run(spark)
        .read()
    )


def trip_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse table of both fleets' cleaned trips, with zones and payment labels."""
    load_task = build_warehouse_load_task(
        green_trips=read_feed(spark, data_dir, "green_trips"),
        period=JANUARY,
        yellow_rides=read_feed(spark, data_dir, "yellow_rides"),
        zones=read_feed(spark, data_dir, "taxi_zones"),
        payment_labels=get_latest_payment_labels(
            read_feed(spark, data_dir, "payment_lines")
        ),
        table=f"{create_temp_database(spark)}.trips",
    )
    return load_task.run(spark).read()


def load_workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table versions and row counts after a simulated failure, a restart and a new run."""
    database = create_temp_database(spark)
    zone_task = loads.build_zone_load_task(
        land_zone_file(spark, data_dir), f"{database}.zones"
    )
    trip_task = loads.build_trip_load_task(
        land_trip_files(spark, data_dir), JANUARY, f"{database}.green_trips"
    )
    attempts = [
        ("first", [zone_task, replace(trip_task, audit=stop_before_publishing)]),
        ("first", [zone_task, trip_task]),
        ("second", [zone_task, trip_task]),
    ]
    report = []
    for attempt, (run_id, tasks) in enumerate(attempts, 1):
        with suppress(RunAbortedError):
            loads.run_workflow(spark, run_id, tasks)
        for load_task in tasks:
            table = NamedTable(spark, load_task.table)
            version = None
            row_count = None
            if table.exists():
                version = table.version().number
                row_count = spark.table(table.name).count()
            report.append((attempt, load_task.task, version, row_count))
    schema = "attempt int, task string, table_version bigint, row_count bigint"
    return from_rows(spark, report, schema)


def green_trips_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export January's prepared trips and read back the CSV output."""
    export_dir = ScratchSpace(spark, "export")
    table = f"{create_temp_database(spark)}.green_trips"
    loads.export_trips(
        read_feed(spark, data_dir, "green_trips"),
        JANUARY,
        csv_path=export_dir / "csv",
        parquet_path=export_dir / "parquet",
        table=table,
        mode="overwrite",
    )
    return read_exported(spark, export_dir / "csv", spark.table(table).schema)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips rejected from January's load and return them with their reasons."""
    quarantine = make_temp_table(spark)
    loads.quarantine_rejects(
        quarantine, read_feed(spark, data_dir, "green_trips"), JANUARY
    )
    return quarantine.read()


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two months, reload January and return daily trip counts and revenue."""
    table = make_temp_table(spark)
    loads.load_month(table, "2025-01", read_feed(spark, data_dir, "green_trips"))
    loads.load_month(table, "2025-02", read_feed(spark, data_dir, "green_february"))
    loads.load_month(
        table, "2025-01", read_feed(spark, data_dir, "green_trips", "green_appends")
    )
    return (
        table.read()
        .groupBy("load_month", utc_date("pickuptime").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), F.sum("totalamount").alias("total_amount"))
    )


def create_temp_medallion(spark: SparkSession, data_dir: str) -> Medallion:
    """Create a medallion pipeline in an empty database for the rides and zones in `data_dir`."""
    rides_path = get_feed_path(data_dir, "yellow_rides")
    zones_path = get_feed_path(data_dir, "taxi_zones")
    return Medallion(spark, create_temp_database(spark), [rides_path], zones_path)


def _refresh_and_read(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    medallion = create_temp_medallion(spark, data_dir)
    medallion.refresh(dataset)
    return medallion.table(dataset).read()


def zones_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table of raw zones."""
    return _refresh_and_read(spark, data_dir, "zones_bronze")


def zones_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of zones with a valid location id."""
    return _refresh_and_read(spark, data_dir, "zones_silver")


def rides_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table of all rides, with their source file and load time."""
    return _refresh_and_read(spark, data_dir, "rides_bronze")


def rides_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of rides that pass the quality rules, with pickup date parts."""
    return _refresh_and_read(spark, data_dir, "rides_silver")


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary of silver rides per pickup and drop-off location."""
    return _refresh_and_read(spark, data_dir, "gold_by_location")


def gold_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary of silver rides per pickup zone and borough."""
    return _refresh_and_read(spark, data_dir, "gold_by_zone")


def gold_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary of valid rides per day, with subtotals and a grand total."""
    gold = make_temp_table(spark)
    gold.overwrite(
        aggregate_date_totals(
            filter_valid_rides(read_feed(spark, data_dir, "yellow_rides"))
        )
    )
    return gold.read()


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and report row counts, ride counts and revenue for all six datasets."""
    medallion = create_temp_medallion(spark, data_dir)
    medallion.refresh()
    return medallion.reconcile()


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each rule, for each source of the silver layer."""
    rules_by_feed = {
        "taxi_zones": ZONE_RULES,
        "yellow_rides": RIDE_RULES,
        "yellow_deliveries": RIDE_RULES,
    }
    reports = (
        compute_rule_metrics(read_feed(spark, data_dir, feed), rules).select(
            F.lit(feed).alias("source_table"), "*"
        )
        for feed, rules in rules_by_feed.items()
    )
    return reduce(DataFrame.union, reports)


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rides rejected from silver and return them with the rules they violate."""
    quarantine = make_temp_table(spark)
    quarantine.overwrite(
        violating_rows(read_feed(spark, data_dir, "yellow_rides"), RIDE_RULES)
    )
    return quarantine.read()


def delivery_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries load into silver; one invalid ride id rejects the whole delivery."""
    silver = make_temp_table(spark)
    deliveries = split_batches(
        read_feed(spark, data_dir, "yellow_deliveries"), "delivery_no"
    )
    results = {
        delivery_no: ingest_delivery(silver, delivery_no, rides)
        for delivery_no, rides in deliveries
    }
    row_counts = count_rows_by_version(
        silver, (result.table_version for result in results.values())
    )
    report = [
        (
            delivery_no,
            r.offered_rows,
            r.violating_rows,
            r.accepted,
            r.added_rows,
            row_counts[r.table_version],
        )
        for delivery_no, r in results.items()
    ]
    schema = (
        "delivery_no int, input_rows bigint, bad_id_rows bigint, accepted boolean,"
        " added_rows bigint, silver_rows bigint"
    )
    return from_rows(spark, report, schema)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries incrementally and return the gold summary by location."""
    gold = IncrementalGold(spark, ScratchSpace(spark, "gold").path)
    gold.start(read_feed(spark, data_dir, "yellow_rides"))
    gold.apply(read_feed(spark, data_dir, "yellow_deliveries"))
    return gold.summary()
