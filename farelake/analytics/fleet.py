"""Cab and driver activity. Keys can be skewed, as one mistyped ID may appear on many rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import sum_or_zero
from farelake.functions.text import normalize_id
from farelake.functions.times import HOUR, seconds_between, time_slot
from farelake.operators.graphs import connected_components
from farelake.operators.running import with_running_aggregate
from farelake.storage import ScratchSpace

# A longer gap between rides ends the shift and does not count as waiting time.
MAX_SHIFT_GAP_SECONDS = 4 * HOUR


def with_cab(rides: DataFrame) -> DataFrame:
    """Filter to rides with a non-blank cab number and add its normalized form as `cab`."""
    return rides.filter(F.trim("cabnumber") != "").withColumn(
        "cab", normalize_id("cabnumber")
    )


def with_driver(rides: DataFrame) -> DataFrame:
    """Filter to rides with a non-blank license number and add its normalized form as `driver`."""
    license_col = "driverlicensenumber"
    return rides.filter(F.trim(license_col) != "").withColumn(
        "driver", normalize_id(license_col)
    )


def sessionize_shifts(
    rides: DataFrame, max_gap_seconds: int = MAX_SHIFT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each driver's rides into shifts, splitting on gaps over `max_gap_seconds`.

    Rides starting in the same time bucket of that length always belong to one shift, so they are
    pre-aggregated before the shuffle. The window then processes only a few rows per driver and day.
    """
    bucket_totals = (
        with_driver(rides.filter("droptime >= pickuptime"))
        .groupBy("driver", time_slot("pickuptime", max_gap_seconds).alias("slot"))
        .agg(
            F.min("pickuptime").alias("first_pickup"),
            F.max("droptime").alias("last_drop"),
            F.count("*").alias("rides"),
            F.sum(seconds_between("pickuptime", "droptime")).alias("meter_seconds"),
            F.sum("totalamount").alias("totalamount"),
        )
    )
    driver_window = Window.partitionBy("driver").orderBy("slot")
    prev_dropoff = F.max("last_drop").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_shift = (
        F.unix_micros("first_pickup") - F.unix_micros(prev_dropoff)
        > max_gap_seconds * 1_000_000
    )
    return (
        bucket_totals.withColumn("rested", is_new_shift)
        .withColumn("shift_no", F.count_if("rested").over(driver_window))
        .groupBy("driver", "shift_no")
        .agg(
            F.min("first_pickup").alias("shift_start"),
            F.max("last_drop").alias("shift_end"),
            *(
                F.sum(name).alias(name)
                for name in ("rides", "meter_seconds", "totalamount")
            ),
        )
        .drop("shift_no")
    )


def turnarounds(
    rides: DataFrame, max_gap_seconds: int = MAX_SHIFT_GAP_SECONDS
) -> DataFrame:
    """Count each cab's rides, overlapping rides and turnarounds, and sum its waiting time."""
    time_columns = ["pickuptime", "droptime"]
    sequenced_rides = with_running_aggregate(
        with_cab(rides.filter("droptime > pickuptime"))
        .select("cab", *time_columns)
        .distinct(),
        F.max,
        "droptime",
        into="busy_until",
        keys=["cab"],
        order=time_columns,
        block=time_slot("pickuptime", max_gap_seconds),
    )
    gap = seconds_between("busy_until", "pickuptime")
    is_turnaround = gap.between(0, max_gap_seconds)
    return sequenced_rides.groupBy("cab").agg(
        F.count("*").alias("rides"),
        F.count_if(gap < 0).alias("overlapping_rides"),
        F.count_if(is_turnaround).alias("turnarounds"),
        sum_or_zero(F.when(is_turnaround, gap)).alias("waiting_seconds"),
    )


def cab_status(rides: DataFrame) -> DataFrame:
    """Return each cab's ride count, revenue and latest drop-off.

    Supports batch and streaming input, including out-of-order records.
    """
    return (
        with_cab(rides.filter("droptime IS NOT NULL"))
        .groupBy("cab")
        .agg(
            F.count("*").alias("rides"),
            F.sum("totalamount").alias("totalamount"),
            F.max(F.struct("droptime", "droplocationid")).alias("last"),
        )
        .selectExpr(
            "cab",
            "rides",
            "totalamount",
            "last.droptime AS last_droptime",
            "last.droplocationid AS last_locationid",
        )
    )


def fleets(rides: DataFrame) -> DataFrame:
    """Assign each cab to a fleet: a connected component of cabs linked by shared drivers.

    The fleet ID is its smallest cab number. Linking each driver's cabs to one representative cab
    (`home`) gives the same components as pairwise linking, with one edge per cab-driver pair.
    """
    scratch = ScratchSpace(rides.sparkSession, "fleets")
    driver_id = normalize_id("driverlicensenumber").alias("driver")
    cab_drivers = scratch.keep(with_cab(rides).select("cab", driver_id).distinct())
    representative_cabs = scratch.keep(
        cab_drivers.dropna().groupBy("driver").agg(F.min("cab").alias("home"))
    )
    edges = cab_drivers.join(representative_cabs, "driver").selectExpr(
        "cab AS source", "home AS target"
    )
    cab_components = scratch.keep(
        cab_drivers.selectExpr("cab", "0 AS drivers")
        .union(representative_cabs.selectExpr("home", "1"))
        .groupBy("cab")
        .agg(F.sum("drivers").alias("drivers"))
        .join(connected_components(edges).toDF("cab", "component"), "cab", "left")
        .withColumn("component", F.coalesce("component", "cab"))
    )
    fleet_sizes = scratch.keep(
        cab_components.groupBy("component").agg(
            F.min("cab").alias("fleet"),
            F.count("*").alias("fleet_cabs"),
            F.sum("drivers").alias("fleet_drivers"),
        )
    )
    return cab_components.join(fleet_sizes, "component").select(
        "cab", "fleet", "fleet_cabs", "fleet_drivers"
    )
