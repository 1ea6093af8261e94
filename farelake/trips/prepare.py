"""Transform raw green taxi trips into the reporting schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import round_half_away
from farelake.functions.times import MINUTE, Period, date_parts, seconds_between
from farelake.operators.cleaning import Cleaner

# Taximeter codes for an unrecorded payment, the metered rate and a shared trip.
PAYMENT_NOT_RECORDED = 5
METERED_RATE_CODE = 1
SHARED_RATE_CODE = 6

# Maps the raw columns used in reports to their reporting names.
REPORT_COLUMN_MAPPING = {
    "vendorid": "vendorid",
    "passenger_count": "passengercount",
    "trip_distance": "tripdistance",
    "lpep_pickup_datetime": "pickuptime",
    "lpep_dropoff_datetime": "droptime",
    "pulocationid": "pickuplocationid",
    "dolocationid": "droplocationid",
    "ratecodeid": "ratecodeid",
    "total_amount": "totalamount",
    "payment_type": "paymenttype",
}


def build_trip_cleaner(period: Period) -> Cleaner:
    """Build a cleaner that keeps trips in `period` with positive passenger count and distance."""
    return Cleaner(
        positive={"passenger_count": "passengers", "trip_distance": "distance"},
        defaults={
            "payment_type": PAYMENT_NOT_RECORDED,
            "ratecodeid": METERED_RATE_CODE,
        },
        period=period,
        begins="lpep_pickup_datetime",
        ends="lpep_dropoff_datetime",
    )


def trip_minutes(pickup_column: str, dropoff_column: str) -> Column:
    """Return the duration rounded to whole minutes; negative if dropoff precedes pickup."""
    return round_half_away(
        seconds_between(pickup_column, dropoff_column) / MINUTE
    ).cast("double")


def trip_type(rate_code_column: str) -> Column:
    """Return 'SharedTrip' for the shared rate code and 'SoloTrip' otherwise, including for null."""
    return F.when(F.col(rate_code_column) == SHARED_RATE_CODE, "SharedTrip").otherwise(
        "SoloTrip"
    )


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Select and rename the report columns, then add pickup date parts, duration and trip type."""
    derived_columns = {
        **date_parts("pickuptime", "trip"),
        "triptimeinminutes": trip_minutes("pickuptime", "droptime"),
        "triptype": trip_type("ratecodeid"),
    }
    return (
        trips.select(*REPORT_COLUMN_MAPPING)
        .toDF(*REPORT_COLUMN_MAPPING.values())
        .withColumns(derived_columns)
    )


def move_date_columns_last(trips: DataFrame) -> DataFrame:
    """Move the date columns of enriched trips to the end, matching the export column order."""
    date_columns = ["tripyear", "tripmonth", "tripday"]
    return trips.select(
        *(name for name in trips.columns if name not in date_columns), *date_columns
    )


def prepare_trips(raw_trips: DataFrame, period: Period) -> DataFrame:
    """Clean and enrich trips. Rows that differ only in dropped columns become duplicates."""
    return enrich_trips(build_trip_cleaner(period).clean(raw_trips))
