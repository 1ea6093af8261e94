"""Ride demand by location and time.

Rides are pre-aggregated so that joins and windows process one row per location and day or hour.
Their input size is bounded by the number of locations and periods, regardless of ride volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import sum_or_zero
from farelake.functions.times import hour_of_day, hour_start, utc_date, weekday
from farelake.operators.running import with_running_aggregate
from farelake.plans.datasets import ROUTE

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def compute_fleet_shares(green_trips: DataFrame, yellow_rides: DataFrame) -> DataFrame:
    """Compare green and yellow fleet trip counts and revenue per pickup location and date."""

    def tag_fleet(trips: DataFrame, is_green: bool) -> DataFrame:
        return trips.select(
            "pickuplocationid",
            "pickuptime",
            "totalamount",
            F.lit(is_green).alias("is_green"),
        )

    is_green = F.col("is_green")
    amount = F.col("totalamount")
    return (
        tag_fleet(green_trips, True)
        .unionByName(tag_fleet(yellow_rides, False))
        .groupBy("pickuplocationid", utc_date("pickuptime").alias("pickup_date"))
        .agg(
            F.count_if(is_green).alias("green_count"),
            F.count_if(~is_green).alias("yellow_count"),
            sum_or_zero(F.when(is_green, amount)).alias("green_amount"),
            sum_or_zero(F.when(~is_green, amount)).alias("yellow_amount"),
            (F.count_if(is_green) / F.count("*")).alias("green_share"),
        )
    )


def get_top_routes(rides: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each pickup borough's `top_n` routes by ride count, with their share of its rides."""
    route_totals = (
        rides.dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("rides"), F.sum("totalamount").alias("totalamount"))
    )
    borough_window = Window.partitionBy("borough")
    return (
        route_totals.join(_get_pickup_boroughs(zones), "pickuplocationid")
        .select(
            "borough",
            F.row_number()
            .over(borough_window.orderBy(F.desc("rides"), *ROUTE))
            .alias("route_rank"),
            *route_totals.columns,
            (F.col("rides") / F.sum("rides").over(borough_window)).alias(
                "borough_share"
            ),
        )
        .filter(F.col("route_rank") <= top_n)
    )


def pivot_pickups_by_weekday(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups per borough, with a row for each of the 24 hours and a column per weekday."""
    pickup_counts = (
        rides.filter("pickuptime IS NOT NULL")
        .groupBy(
            "pickuplocationid",
            hour_of_day("pickuptime").alias("hour"),
            weekday("pickuptime").alias("weekday"),
        )
        .count()
        .join(_get_pickup_boroughs(zones), "pickuplocationid")
        .groupBy("borough", F.expr("weekday * 24 + hour AS cell"))
        .agg(F.sum("count").alias("pickups"))
    )
    pickups_by_hour_of_week = F.map_from_entries(
        F.collect_list(F.struct("cell", "pickups"))
    )
    weekday_exprs = [
        f"coalesce(week[{index * 24} + pickup_hour], 0) AS {name}"
        for index, name in enumerate(WEEKDAYS)
    ]
    return (
        pickup_counts.groupBy("borough")
        .agg(pickups_by_hour_of_week.alias("week"))
        .selectExpr("*", "explode(sequence(0, 23)) AS pickup_hour")
        .selectExpr("borough", "pickup_hour", *weekday_exprs)
    )


def compute_revenue_trend(rides: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and week-ago revenue per pickup location."""
    daily_revenue = (
        rides.filter("pickuptime IS NOT NULL")
        .groupBy("pickuplocationid", utc_date("pickuptime").alias("pickup_date"))
        .agg(F.sum("totalamount").alias("day_amount"))
    )
    location_window = Window.partitionBy("pickuplocationid").orderBy("day")
    month_window = Window.partitionBy(
        "pickuplocationid", F.trunc("pickup_date", "month")
    ).orderBy("day")
    revenue_sum = F.sum("day_amount")
    return daily_revenue.withColumn("day", F.unix_date("pickup_date")).select(
        *daily_revenue.columns,
        revenue_sum.over(location_window.rangeBetween(-6, 0)).alias("week_amount"),
        revenue_sum.over(month_window).alias("month_to_date_amount"),
        revenue_sum.over(location_window.rangeBetween(-7, -7)).alias("week_ago_amount"),
    )


def compute_peak_concurrency(rides: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrent rides, measured at pickups, and the time of the peak.

    Concurrency is the running sum of pickups minus drop-offs. Each hour is summed in its own task,
    offset by the cumulative total of earlier hours. Hours without pickups are omitted.
    """
    events = rides.filter("droptime > pickuptime").selectExpr(
        "stack(2, pickuptime, 1, droptime, -1) AS (instant, change)"
    )
    net_changes = events.groupBy("instant").agg(
        F.count_if(F.col("change") > 0).alias("pickups"),
        F.sum("change").alias("change"),
    )
    hour = hour_start("instant")
    running_totals = with_running_aggregate(
        net_changes,
        F.sum,
        "change",
        into="before",
        keys=[],
        order=["instant"],
        block=hour,
        ungrouped=events,
    )
    return (
        running_totals.filter("pickups > 0")
        .withColumn("under_way", F.expr("coalesce(before, 0) + change"))
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.max("under_way").alias("peak_rides"),
            F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias(
                "peak_at"
            ),
        )
    )


def aggregate_hourly_pickups(rides: DataFrame) -> DataFrame:
    """Aggregate hourly rides and revenue per pickup location, for batch or streaming input."""
    return (
        rides.filter("pickuptime IS NOT NULL")
        .groupBy("pickuplocationid", hour_start("pickuptime").alias("hour_start"))
        .agg(F.count("*").alias("rides"), F.sum("totalamount").alias("totalamount"))
    )


def _get_pickup_boroughs(zones: DataFrame) -> DataFrame:
    return (
        zones.selectExpr("locationid AS pickuplocationid", "borough")
        .dropna()
        .distinct()
    )
