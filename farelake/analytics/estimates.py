"""Approximate dashboard metrics. Tasks shuffle one bounded sketch per group instead of raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.fleet import with_driver
from farelake.functions.sketches import (
    distinct_sketch,
    estimate_cardinality,
    fingerprint,
)
from farelake.functions.text import normalize_id
from farelake.functions.times import utc_date, utc_month

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def estimate_cabs_per_location(rides: DataFrame) -> DataFrame:
    """Count rides and estimate distinct cabs and drivers per pickup location and month."""
    id_columns = {"cabs": "cabnumber", "drivers": "driverlicensenumber"}
    estimates = [
        estimate_cardinality(distinct_sketch(name)).alias(name) for name in id_columns
    ]
    return (
        rides.withColumns(
            {name: normalize_id(column) for name, column in id_columns.items()}
        )
        .withColumns({name: fingerprint(name) for name in id_columns})
        .groupBy("pickuplocationid", utc_month("pickuptime").alias("pickup_month"))
        .agg(F.count("*").alias("rides"), *estimates)
    )


def estimate_active_drivers(
    rides: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active drivers per vendor over rolling windows ending on each date.

    Each ride is added to a single daily HLL sketch, and these are merged for each window.
    """
    daily_sketches = (
        with_driver(rides.filter("pickuptime IS NOT NULL"))
        .withColumn("driver", fingerprint("driver"))
        .groupBy("vendorid", utc_date("pickuptime").alias("pickup_date"))
        .agg(distinct_sketch("driver").alias("drivers"))
        .withColumn("day", F.unix_date("pickup_date"))
    )
    vendor_window = Window.partitionBy("vendorid").orderBy("day")
    merged_sketches = {
        f"drivers_{days}d": F.hll_union_agg("drivers").over(
            vendor_window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    }
    estimates = [
        estimate_cardinality(sketch).alias(name)
        for name, sketch in merged_sketches.items()
    ]
    return daily_sketches.select("vendorid", "pickup_date", *estimates)


def estimate_amount_percentiles(
    rides: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count rides and estimate the given percentiles of `totalamount` per pickup location."""
    fractions = [percentile / 100 for percentile in percentiles]
    amounts = F.percentile_approx("totalamount", fractions, _PERCENTILE_ACCURACY)
    return rides.groupBy("pickuplocationid").agg(
        F.count("*").alias("rides"),
        *(
            amounts[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
