"""Ready-to-run reports on the January 2025 green taxi trips in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.times import Period
from farelake.operators.profile import profile_numeric_columns
from farelake.sources.feeds import read_feed
from farelake.trips import reports
from farelake.trips.lookups import get_latest_payment_labels
from farelake.trips.prepare import (
    move_date_columns_last,
    prepare_trips,
    build_trip_cleaner,
)

__all__ = [
    "cleaning_funnel",
    "daily_revenue",
    "drop_empty_fill_defaults",
    "duplicate_trip_groups",
    "rate_code_report",
    "revenue_by_payment_type",
    "sql_location_lookup",
    "trip_profile",
    "trips_with_pickup_zone",
    "zone_pair_average",
]

JANUARY = Period.month("2025-01")

# Display names for the taximeter rate codes.
RATE_NAMES = (
    (1, "Metered"),
    (2, "Airport"),
    (3, "Suburban"),
    (4, "Regional"),
    (5, "Agreed"),
    (6, "Shared"),
)


def prepared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's cleaned trips in the reporting schema."""
    return prepare_trips(read_feed(spark, data_dir, "green_trips"), JANUARY)


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for passenger count and trip distance before cleaning."""
    trips = read_feed(spark, data_dir, "green_trips")
    return profile_numeric_columns(trips, ["passenger_count", "trip_distance"])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining and removed at each cleaning step."""
    return build_trip_cleaner(JANUARY).funnel(read_feed(spark, data_dir, "green_trips"))


def drop_empty_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows and fill missing payment types and rate codes with defaults."""
    return build_trip_cleaner(JANUARY).repair(read_feed(spark, data_dir, "green_trips"))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated trip with its occurrence count."""
    return build_trip_cleaner(JANUARY).duplicate_groups(
        read_feed(spark, data_dir, "green_trips")
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per day of the month, latest day first."""
    return reports.aggregate_revenue_by_day(prepared_trips(spark, data_dir))


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned trips to their pickup zones."""
    trips = move_date_columns_last(prepared_trips(spark, data_dir))
    return reports.with_pickup_zone(trips, read_feed(spark, data_dir, "taxi_zones"))


def zone_pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trip amount for each pair of pickup and dropoff zones."""
    zones = read_feed(spark, data_dir, "taxi_zones")
    return reports.average_amount_by_zone_pair(prepared_trips(spark, data_dir), zones)


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, trip count, revenue and tips for each payment type."""
    trips = build_trip_cleaner(JANUARY).clean(read_feed(spark, data_dir, "green_trips"))
    labels = get_latest_payment_labels(read_feed(spark, data_dir, "payment_lines"))
    return reports.aggregate_revenue_by_payment_type(trips, labels)


def rate_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shared and solo trips by rate code."""
    return reports.compare_rate_codes(prepared_trips(spark, data_dir), RATE_NAMES)


def sql_location_lookup(
    spark: SparkSession, data_dir: str, location: int = 1
) -> DataFrame:
    """Query the pickups at one location using Spark SQL over a temp view of the cleaned trips."""
    prepared_trips(spark, data_dir).createOrReplaceTempView("clean_green_trips")
    return spark.sql(
        "SELECT passengercount, pickuptime FROM clean_green_trips WHERE pickuplocationid = :id",
        {"id": location},
    )
