"""Audits for data quality issues not covered by the silver-layer rules."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import cents, is_finite, sum_or_zero
from farelake.functions.times import utc_month
from farelake.operators.changes import diff_copy_counts, with_copy_counts
from farelake.operators.copies import count_copies
from farelake.operators.joins import join_null_safe
from farelake.plans.datasets import ROUTE, VALID_RIDE_ID, aggregate_ride_totals
from farelake.storage import ScratchSpace

# The charges that should add up to a ride's total.
CHARGES = (
    "fareamount",
    "extra",
    "mtatax",
    "tipamount",
    "tollsamount",
    "improvementsurcharge",
)


def audit_ride_ids(rides: DataFrame) -> DataFrame:
    """Report ride IDs that are null, non-positive, or shared by conflicting or duplicate rows.

    Violations are detected from the ID column alone, so full rows are compared only for those IDs.
    """
    flagged_ids = ScratchSpace(rides.sparkSession, "ride-ids").keep(
        rides.groupBy("rideid")
        .count()
        .filter(VALID_RIDE_ID.broken() | (F.col("count") > 1))
    )
    violation_type = (
        F.when(F.isnull("rideid"), "missing")
        .when(F.col("rideid") <= 0, "not_positive")
        .when(F.col("variants") > 1, "conflicting")
        .otherwise("resent")
    )
    return (
        count_copies(join_null_safe(rides, flagged_ids, ["rideid"], "semi"))
        .groupBy("rideid")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .withColumn("problem", violation_type)
    )


def audit_unmatched_locations(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Report rides and revenue per pickup or drop-off location with zero or multiple zone rows."""
    unpivot_expr = "stack(2, 'pickup', pickuplocationid, 'drop', droplocationid) AS (side, locationid)"
    zone_counts = zones.groupBy("locationid").agg(F.count("*").alias("zone_rows"))
    return (
        aggregate_ride_totals(rides, *ROUTE)
        .selectExpr(unpivot_expr, "totalrides", "totalamount")
        .groupBy("side", "locationid")
        .agg(
            F.sum("totalrides").alias("rides"),
            F.sum("totalamount").alias("totalamount"),
        )
        .join(zone_counts, "locationid", "left")
        .fillna(0, ["zone_rows"])
        .filter("zone_rows != 1")
        .select("side", "locationid", "zone_rows", "rides", "totalamount")
    )


def audit_zone_changes(
    rides: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Report rows added, removed or duplicated in a new version of the zone lookup.

    Each row includes its location's pickups and revenue, which would be reassigned between zones.
    """
    zone_diff = diff_copy_counts(
        with_copy_counts(old_zones, before=1, after=0),
        with_copy_counts(new_zones, before=0, after=1),
    )
    pickup_totals = aggregate_ride_totals(
        rides, F.col("pickuplocationid").alias("locationid")
    )
    return zone_diff.join(
        pickup_totals.drop("totaldistance"), "locationid", "left"
    ).withColumns({name: F.zeroifnull(name) for name in ("totalrides", "totalamount")})


def audit_fare_mismatches(rides: DataFrame) -> DataFrame:
    """Count rides whose total is above or below the sum of their charges, per vendor and month.

    Amounts that overflow the decimal type fall back to floating-point comparison. `net_gap_cents`
    is null when it cannot be represented exactly as a 64-bit integer.
    """
    all_finite = reduce(and_, map(is_finite, ("totalamount", *CHARGES)))
    approx_gap = F.col("totalamount") - reduce(add, map(F.col, CHARGES))
    gap = F.col("gap")
    all_exact = F.count("gap") == F.count("cents")
    return (
        rides.withColumn(
            "cents", cents("totalamount") - reduce(add, map(cents, CHARGES))
        )
        .withColumn(
            "gap",
            F.when(all_finite, F.coalesce(F.col("cents").cast("double"), approx_gap)),
        )
        .groupBy("vendorid", utc_month("pickuptime").alias("pickup_month"))
        .agg(
            F.count("*").alias("rides"),
            F.count_if(gap.isNull()).alias("incomplete_rides"),
            F.count_if(gap > 0).alias("over_rides"),
            F.count_if(gap < 0).alias("under_rides"),
            F.when(all_exact, sum_or_zero("cents").try_cast("bigint")).alias(
                "net_gap_cents"
            ),
        )
    )
