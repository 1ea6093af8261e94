"""Week-ahead forecast of hourly pickups per location."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import HOUR, HOURS_PER_WEEK, Period, is_weekend, time_slot

# (grouping columns, prior) pairs, coarse to fine, for adjusting citywide seasonality per location.
# The prior is the ride count at which observed data and the previous estimate have equal weight.
_REFINEMENTS = (
    (["part_of_day"], 10),
    (["weekend"], 40),
    (["hour_of_day"], 60),
    (["weekend", "part_of_day"], 60),
    (["slot"], 300),
)


def forecast_week(rides: DataFrame, history: Period) -> DataFrame:
    """Return `forecast_rides` and `actual_rides` per location for the 168 hours after `history`.

    `history` must be aligned to whole hours. Each location's baseline is its share of the citywide
    weekly profile. This is scaled by the observed-to-expected ratio in successively finer time
    groups, with shrinkage towards 1 for sparse groups. The rides are scanned once; later steps
    operate on 168 rows per location.
    """
    first_hour = int(history.end.timestamp()) // HOUR
    scan_period = Period(history.start, history.end + timedelta(weeks=1))
    in_history = F.col("pickuptime") < history.end
    slot = F.pmod(time_slot("pickuptime", HOUR) - first_hour, F.lit(HOURS_PER_WEEK))
    counts = F.struct(
        F.count_if(in_history).alias("past"), F.count_if(~in_history).alias("next")
    )
    weekly_profiles = (
        rides.filter("pickuplocationid IS NOT NULL")
        .filter(scan_period.covers("pickuptime", "pickuptime"))
        .groupBy("pickuplocationid", slot.cast("int").alias("slot"))
        .agg(counts.alias("counts"))
        .groupBy("pickuplocationid")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias(
                "week"
            ),
            F.sum("counts.past").alias("location_rides"),
        )
        .filter("location_rides > 0")
    )
    hour_start = F.timestamp_seconds((F.col("slot").cast("bigint") + first_hour) * HOUR)
    grid = weekly_profiles.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).select(
        "pickuplocationid",
        "location_rides",
        "slot",
        hour_start.alias("hour_start"),
        is_weekend(hour_start).alias("weekend"),
        F.expr("pmod(slot, 24) AS hour_of_day"),
        F.expr("pmod(slot, 24) div 3 AS part_of_day"),
        F.expr("coalesce(week[slot].past, 0) AS observed"),
        F.expr("coalesce(week[slot].next, 0) AS actual_rides"),
    )

    location_window = Window.partitionBy("pickuplocationid")
    grid = grid.withColumn(
        "city_rides", F.sum("observed").over(Window.partitionBy("slot"))
    )
    share = F.col("location_rides") / F.sum("city_rides").over(location_window)
    grid = grid.withColumn("expected", share * F.col("city_rides"))
    for group_cols, prior in _REFINEMENTS:
        window = Window.partitionBy("pickuplocationid", *group_cols)
        ratio = (F.sum("observed").over(window) + prior) / (
            F.sum("expected").over(window) + prior
        )
        grid = grid.withColumn("expected", F.col("expected") * ratio)

    history_hours = (history.end - history.start) // timedelta(hours=1)
    slot_occurrences = F.expr(
        f"greatest(({history_hours} + slot) div {HOURS_PER_WEEK}, 1)"
    )
    forecast = (F.col("expected") / slot_occurrences).alias("forecast_rides")
    return grid.select("pickuplocationid", "hour_start", "actual_rides", forecast)
