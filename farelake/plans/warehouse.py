"""The warehouse table of green and yellow trips, enriched with zones and payment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import Period, utc_month
from farelake.operators.quality import drop_failing, enforce_rules
from farelake.plans.datasets import RIDE_RULES, ROUTE, ZONE_RULES
from farelake.plans.loads import LoadTask
from farelake.storage import ScratchSpace
from farelake.trips.prepare import prepare_trips

_TRIP_COLUMNS = [
    "rideid",
    "vendorid",
    "pickuptime",
    "droptime",
    *ROUTE,
    "passengercount",
    "tripdistance",
    "ratecodeid",
    "totalamount",
    "paymenttype",
]


def build_warehouse_load_task(
    *,
    green_trips: DataFrame,
    period: Period,
    yellow_rides: DataFrame,
    zones: DataFrame,
    payment_labels: DataFrame,
    table: str,
) -> LoadTask:
    """Build a task that overwrites the table with both fleets' trips.

    It loads the period's cleaned green trips and all valid yellow rides. An invalid ride id fails
    the load before anything is written. Each lookup has one row per join key, so the left joins
    neither drop nor duplicate trips. The lookups are materialized first so that Spark knows their
    size and can broadcast them instead of shuffling the trips.
    """

    def build_enriched_trips(spark: SparkSession) -> DataFrame:
        green = prepare_trips(green_trips, period).withColumn(
            "rideid", F.lit(None).cast("bigint")
        )
        yellow = enforce_rules(yellow_rides, RIDE_RULES).kept
        trips = green.selectExpr("'green' AS fleet", *_TRIP_COLUMNS).union(
            yellow.selectExpr("'yellow'", *_TRIP_COLUMNS)
        )
        trips = trips.withColumn("pickup_month", utc_month("pickuptime"))

        scratch = ScratchSpace(spark, "lookups")
        zone_lookup = scratch.keep(_deduplicate_zones(zones))
        payment_lookup = scratch.keep(payment_labels)
        for lookup in (
            zone_lookup.toDF("pickuplocationid", "pickup_zone", "pickup_borough"),
            zone_lookup.toDF("droplocationid", "drop_zone", "drop_borough"),
            payment_lookup.selectExpr("payment_type AS paymenttype", "payment_label"),
        ):
            join_key, *lookup_columns = lookup.columns
            trips = trips.join(lookup, join_key, "left").select(
                *trips.columns, *lookup_columns
            )
        return trips

    return LoadTask("warehouse", table, build_enriched_trips)


def _deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Keep the first row per valid location id, ordered by zone name then borough, nulls last."""
    first_zone = F.min(
        F.struct(F.isnull("zone_name"), "zone_name", F.isnull("borough"), "borough")
    )
    return (
        drop_failing(zones, ZONE_RULES)
        .groupBy("locationid")
        .agg(first_zone.alias("first"))
        .select("locationid", "first.zone_name", "first.borough")
    )
