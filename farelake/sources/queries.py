"""Ready-to-run queries that read and write the feeds in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.profile import filled_rows
from farelake.schemas import GREEN_TRIP, GREEN_TRIP_WITH_CONGESTION, ZONE
from farelake.sources import catalog, csv_files
from farelake.sources.feeds import read_feed
from farelake.sources.landing import (
    build_file_inventory,
    land_csv_files,
    land_file,
    land_files,
)
from farelake.sources.parquet import write_parquet
from farelake.storage import ScratchSpace
from farelake.trips.lookups import read_payment_types

__all__ = [
    "catalog_table_properties",
    "csv_header_scan",
    "csv_inferred_read",
    "csv_raw_scan",
    "csv_schema_inference",
    "csv_typed_read",
    "landed_file_inventory",
    "managed_table_describe",
    "payment_types_load",
    "trips_preview",
    "vendor_partitioned_write",
]


def land_trip_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived green trip files to a new landing folder and return its path."""
    lines = read_feed(spark, data_dir, "green_lines")
    return land_csv_files(lines, ScratchSpace(spark, "trips").path)


def land_zone_file(spark: SparkSession, data_dir: str) -> str:
    """Write the archived zone lookup to a new landing folder and return its path."""
    lines = read_feed(spark, data_dir, "zone_lines")
    return land_file(lines, ScratchSpace(spark, "zones").path, "zones.csv")


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed trip files with their size, line count and first three lines."""
    lines = read_feed(spark, data_dir, "green_lines")
    return build_file_inventory(
        spark, land_files(lines, ScratchSpace(spark, "trips").path)
    )


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first 20 fields of each line in the trip files as raw strings."""
    num_columns = len(GREEN_TRIP_WITH_CONGESTION)
    return csv_files.read_raw(spark, land_trip_files(spark, data_dir), num_columns)


def csv_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip files as strings, resolving columns from each file's header."""
    names = GREEN_TRIP_WITH_CONGESTION.names
    return csv_files.read_by_header(spark, land_trip_files(spark, data_dir), names)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each trip file to reveal schema drift."""
    return csv_files.infer_schemas(spark, land_trip_files(spark, data_dir))


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip files with the declared schema, adding each row's source file name."""
    return csv_files.read_typed(spark, land_trip_files(spark, data_dir), GREEN_TRIP)


def csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup with schema inference; return string values and the inferred types."""
    zones = csv_files.read_inferred(spark, land_zone_file(spark, data_dir)).drop(
        "file_name"
    )
    columns = [zones[position] for position in range(len(zones.columns))] + [
        F.lit(None)
    ] * len(ZONE)
    return zones.select(
        *(
            column.cast("string").alias(name)
            for name, column in zip(ZONE.names, columns)
        ),
        F.lit(",".join(dtype for _, dtype in zones.dtypes)).alias("inferred_types"),
    )


def payment_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment type lookup from its JSON Lines file, including malformed lines."""
    lines = read_feed(spark, data_dir, "payment_lines")
    folder = land_file(
        lines, ScratchSpace(spark, "payments").path, "payment_types.json"
    )
    return read_payment_types(spark, folder)


def vendor_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a partitioned dataset twice; return rows, revenue and file count per vendor."""
    path = ScratchSpace(spark, "by-vendor").path
    for _ in range(2):
        write_parquet(
            read_feed(spark, data_dir, "green_trips"),
            path,
            "vendorid",
            mode="overwrite",
        )
    return (
        spark.read.schema(GREEN_TRIP)
        .parquet(path)
        .withColumn("file", F.col("_metadata.file_path"))
        .groupBy("vendorid")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("total_amount").alias("total_amount"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def managed_table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save trips as a managed table, describe its columns, then drop the table."""
    catalog.use_catalog(spark)
    database = catalog.create_temp_database(spark)
    table = f"{database}.green_trips"
    try:
        catalog.save_table(read_feed(spark, data_dir, "green_trips"), table, "vendorid")
        columns = catalog.describe_columns(spark, table)
        description = columns.join(filled_rows(spark.table(table)), "column_name")
        return ScratchSpace(spark, "description").keep(description)
    finally:
        catalog.drop_table(spark, table)
        catalog.drop_database(spark, database)


def catalog_table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save trips, rides and zones as managed tables and return their catalog metadata."""
    database = catalog.create_temp_database(spark)
    trips, rides, zones = (
        read_feed(spark, data_dir, feed)
        for feed in ("green_trips", "yellow_rides", "taxi_zones")
    )
    catalog.save_table(trips, f"{database}.trips")
    catalog.save_table(rides, f"{database}.rides", "vendorid", comment="Yellow rides")
    catalog.save_table(zones, f"{database}.zones", comment="Zone list")
    return catalog.describe_database(spark, database)


def trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw trips, read through a temporary view."""
    read_feed(spark, data_dir, "green_trips").createOrReplaceTempView("raw_green_trips")
    return spark.table("raw_green_trips").limit(10)
