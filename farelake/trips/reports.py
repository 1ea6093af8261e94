"""Reports on prepared trips.

Where possible, trips are aggregated before being joined to a lookup table, so the join sees
one row per key regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.local import from_tuples


def aggregate_revenue_by_day(trips: DataFrame) -> DataFrame:
    """Return the `total` revenue for each day of the month, latest day first."""
    daily_totals = trips.groupBy("tripday").agg(F.sum("totalamount").alias("total"))
    return daily_totals.sort("tripday", ascending=False)


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join trips to all zone rows matching their pickup location, dropping unmatched trips."""
    return trips.join(zones, trips.pickuplocationid == zones.locationid)


def average_amount_by_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the `average_amount` for each pair of pickup and dropoff zone names."""
    routes = trips.groupBy("pickuplocationid", "droplocationid").agg(
        F.sum("totalamount").alias("amount"),
        F.count("totalamount").alias("priced_trips"),
    )
    for prefix in ("pickup", "drop"):
        zone_lookup = zones.selectExpr(
            f"locationid AS {prefix}locationid", f"zone_name AS {prefix}zone"
        )
        routes = routes.join(zone_lookup, f"{prefix}locationid")
    average = F.try_divide(F.sum("amount"), F.sum("priced_trips"))
    return routes.groupBy("pickupzone", "dropzone").agg(average.alias("average_amount"))


def aggregate_revenue_by_payment_type(
    clean_trips: DataFrame, labels: DataFrame
) -> DataFrame:
    """Aggregate trip count, revenue and tips by payment type. Requires the raw schema for tips."""
    totals = clean_trips.groupBy("payment_type").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("tip_amount"),
    )
    return totals.join(labels, "payment_type", "left").select(
        "payment_type", "payment_label", "trips", "total_amount", "tip_amount"
    )


def compare_rate_codes(
    trips: DataFrame, rate_names: Iterable[tuple[int, str]]
) -> DataFrame:
    """Aggregate trips, passengers, duration and revenue by rate code, named from `rate_names`."""
    rate_lookup = from_tuples(
        trips.sparkSession, rate_names, ["ratecodeid", "rate_name"]
    )
    totals = trips.groupBy("ratecodeid", "triptype").agg(
        F.count("*").alias("trips"),
        F.sum("passengercount").alias("passengers"),
        F.avg("triptimeinminutes").alias("average_minutes"),
        F.sum("totalamount").alias("total_amount"),
    )
    return totals.join(rate_lookup, "ratecodeid", "left").select(
        "ratecodeid", "rate_name", *totals.columns[1:]
    )


def aggregate_totals_by_vendor(
    raw_trips: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Return `row_count` and `total_amount` per vendor, used to reconcile copies of a table."""
    return raw_trips.groupBy(*extra_group_columns, "vendorid").agg(
        F.count("*").alias("row_count"), F.sum("total_amount").alias("total_amount")
    )
