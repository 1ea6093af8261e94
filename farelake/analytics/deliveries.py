"""Impact of new, late-arriving and corrected rides on previously published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import sum_or_zero
from farelake.functions.times import DAY, seconds_between, utc_date
from farelake.operators.changes import get_latest_per_key
from farelake.plans.datasets import RECORD_ORDER, VALID_RIDE_ID, filter_valid_rides
from farelake.schemas import YELLOW_RIDE
from farelake.storage import ScratchSpace


def summarize_late_arrivals(
    rides: DataFrame, deliveries: DataFrame, late_threshold_seconds: int = 2 * DAY
) -> DataFrame:
    """Report total, previously seen and late rows, plus max delay, per delivery and pickup date.

    Both inputs are pre-aggregated to one row per ID, delivery and date. This keeps the window
    partitions used to find each ID's first occurrence small, even for heavily duplicated IDs.
    """
    delay = seconds_between("pickuptime", "delivered_at")
    delivery_stats = deliveries.groupBy(
        "rideid", "delivery_no", utc_date("pickuptime").alias("pickup_date")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(delay > late_threshold_seconds).alias("late_rows"),
        F.max(delay).alias("delay"),
    )
    existing_ids = (
        rides.select("rideid").distinct().join(delivery_stats, "rideid", "semi")
    )
    ride_window = Window.partitionBy("rideid")
    exists_in_rides = F.bool_or(F.isnull("delivery_no")).over(ride_window)
    is_redelivered = F.col("delivery_no") > F.min("delivery_no").over(ride_window)
    return (
        delivery_stats.unionByName(existing_ids, allowMissingColumns=True)
        .withColumn(
            "known",
            F.expr(VALID_RIDE_ID.condition) & (exists_in_rides | is_redelivered),
        )
        .filter("delivery_no IS NOT NULL")
        .groupBy("delivery_no", "pickup_date")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            sum_or_zero(F.when(F.col("known"), F.col("rows"))).alias("known_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def restatements(rides: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare valid rides and revenue per pickup date before and after applying all deliveries."""
    columns = ["rideid", "pickuptime", "tripdistance", "totalamount"]
    records = deliveries.filter(VALID_RIDE_ID.condition).select(*RECORD_ORDER, *columns)
    latest = ScratchSpace(rides.sparkSession, "restatements").keep(
        get_latest_per_key(records, ["rideid"], RECORD_ORDER)
    )
    existing_rides = filter_valid_rides(rides).join(
        latest.selectExpr("rideid", "true AS stale"), "rideid", "left"
    )
    is_before = F.col("is_before")
    is_after = F.col("is_after")
    amount = F.col("totalamount")
    return (
        existing_rides.selectExpr(
            *columns, "true AS is_before", "stale IS NULL AS is_after"
        )
        .union(filter_valid_rides(latest).selectExpr(*columns, "false", "true"))
        .groupBy(utc_date("pickuptime").alias("pickup_date"))
        .agg(
            F.count_if(is_before).alias("rides_before"),
            F.count_if(is_after).alias("rides_after"),
            sum_or_zero(F.when(is_before, amount)).alias("amount_before"),
            sum_or_zero(F.when(is_after, amount)).alias("amount_after"),
        )
    )


def build_ride_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of delivered rides, with a validity interval per revision.

    Only a ride's last record in each delivery is used, so its window partition has at most one row
    per delivery. A record identical to the previous version does not create a revision.
    """
    records = deliveries.filter(VALID_RIDE_ID.condition)
    ride_window = Window.partitionBy("rideid").orderBy("delivery_no")
    ride_state = F.struct(*YELLOW_RIDE.names)
    return (
        get_latest_per_key(records, ["rideid", "delivery_no"], ["record_id"])
        .withColumn(
            "is_resent", ride_state.eqNullSafe(F.lag(ride_state).over(ride_window))
        )
        .filter("NOT is_resent")
        .select(
            *YELLOW_RIDE.names,
            F.row_number().over(ride_window).alias("revision"),
            "delivery_no",
            F.col("delivered_at").alias("valid_from"),
            F.lead("delivered_at").over(ride_window).alias("valid_to"),
        )
    )
