"""Features and filters shared by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import HOUR, MINUTE, seconds_between

# Values outside these bounds are more likely meter faults than real rides.
MAX_DISTANCE_MILES = 100
MIN_DURATION_SECONDS = MINUTE
MAX_DURATION_SECONDS = 3 * HOUR


def with_duration(rides: DataFrame) -> DataFrame:
    """Add the ride duration as `duration_seconds` and `minutes`."""
    seconds = seconds_between("pickuptime", "droptime")
    return rides.withColumns({"duration_seconds": seconds, "minutes": seconds / MINUTE})


def filter_plausible_rides(rides: DataFrame) -> DataFrame:
    """Add the `with_duration` columns and keep rides within the distance and duration bounds."""
    return with_duration(rides).filter(
        (F.col("tripdistance") <= MAX_DISTANCE_MILES)
        & F.col("duration_seconds").between(MIN_DURATION_SECONDS, MAX_DURATION_SECONDS)
    )
