"""Structured Streaming jobs. Each job starts a streaming query and returns it.

None of the jobs uses a watermark. Rides arrive days late and some meter clocks run months ahead,
so any watermark would drop rides. State is instead kept small by aggregating on keys of bounded
cardinality, such as location, hour or cab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from farelake.analytics.demand import aggregate_hourly_pickups
from farelake.analytics.fleet import cab_status
from farelake.functions.times import Period, utc_date, utc_month
from farelake.operators.joins import join_null_safe
from farelake.operators.quality import drop_failing
from farelake.plans.datasets import (
    GOLD_BY_ZONE,
    RECORD_ORDER,
    RIDES_BRONZE,
    RIDES_SILVER,
    VALID_RIDE_ID,
    ZONE_RULES,
    aggregate_ride_totals,
    filter_valid_rides,
    aggregate_zone_totals,
)
from farelake.schemas import (
    DELIVERED_RIDE,
    GREEN_TRIP,
    YELLOW_RIDE,
    declare,
    select_fields,
)
from farelake.storage import ScratchSpace
from farelake.streaming.latest import MergeOnReadTable
from farelake.streaming.stream import FileStream
from farelake.tables import Batch, VersionedTable
from farelake.trips.prepare import build_trip_cleaner


def ingest_rides(
    stream: FileStream, bronze: VersionedTable, silver: VersionedTable
) -> StreamingQuery:
    """Append all rides to bronze and valid rides to silver. An invalid ride ID fails the job."""
    bronze.declare(
        RIDES_BRONZE.schema,
        partition_by=RIDES_BRONZE.partition_by,
        comment=RIDES_BRONZE.comment,
    )
    silver.declare(RIDES_SILVER.schema, comment=RIDES_SILVER.comment)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        bronze.append(batch_df, batch=batch)
        silver.append(RIDES_SILVER.build(batch_df).kept, batch=batch)
        stream.compact_when_due(batch, bronze, silver)

    rides_df = stream.read(YELLOW_RIDE).withColumn(
        "filename", F.col("_metadata.file_path")
    )
    return stream.start(RIDES_BRONZE.query(rides_df), write_batch)


def summarise_zones(
    stream: FileStream, zones_df: DataFrame, gold: VersionedTable
) -> StreamingQuery:
    """Overwrite the zone summary after each micro-batch from running totals per pickup location."""
    zones_df = drop_failing(zones_df, ZONE_RULES)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with ScratchSpace(stream.spark, "totals") as scratch:
            gold.overwrite(
                aggregate_zone_totals(scratch.keep(batch_df), zones_df), batch=batch
            )

    totals_df = aggregate_ride_totals(
        filter_valid_rides(stream.read(YELLOW_RIDE)), "pickuplocationid"
    )
    gold.declare(
        aggregate_zone_totals(totals_df, zones_df).schema, comment=GOLD_BY_ZONE.comment
    )
    return stream.start_aggregate(totals_df, gold, write_batch, mode="complete")


def count_hourly_demand(stream: FileStream, target: VersionedTable) -> StreamingQuery:
    """Upsert the changed hourly aggregates, rewriting only the affected month partitions."""
    hourly_df = aggregate_hourly_pickups(filter_valid_rides(stream.read(YELLOW_RIDE)))
    hourly_df = hourly_df.withColumn("pickup_month", utc_month("hour_start"))
    target.declare(hourly_df.schema, partition_by="pickup_month")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.upsert(batch_df, ["pickuplocationid", "hour_start"], batch=batch)
        stream.compact_when_due(batch, target)

    return stream.start_aggregate(hourly_df, target, write_batch)


def get_latest_cab_status(table: VersionedTable) -> MergeOnReadTable:
    """Wrap the `track_cabs` table to read each cab's latest row (the highest ride count)."""
    return MergeOnReadTable(table, ["cab"], ["rides"])


def track_cabs(stream: FileStream, target: VersionedTable) -> StreamingQuery:
    """Write the revenue and last known location of each cab with rides in a micro-batch."""
    status_df = cab_status(filter_valid_rides(stream.read(YELLOW_RIDE)))
    latest_table = get_latest_cab_status(target)
    target.declare(status_df.schema)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A running total always supersedes the stored one, so append without a lookup.
        target.append(batch_df, batch=batch)
        stream.compact_when_due(batch, latest_table)

    return stream.start_aggregate(status_df, target, write_batch, large_state=True)


def clean_trips(
    stream: FileStream, period: Period, target: VersionedTable
) -> StreamingQuery:
    """Append cleaned trips, dropping duplicates no matter how late they arrive.

    The job keeps no streaming state. It deduplicates against the target table, reading only the
    `pickup_date` partitions present in each micro-batch.
    """
    target.declare(
        declare(GREEN_TRIP, pickup_date=DateType()), partition_by="pickup_date"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with ScratchSpace(stream.spark, "trips") as scratch:
            batch_df = scratch.keep(batch_df.distinct())
            dates = [
                date for (date,) in batch_df.select("pickup_date").distinct().collect()
            ]
            existing_df = target.read().filter(F.col("pickup_date").isin(dates))
            # Find the duplicates first so the small side of both joins is bounded by the batch.
            duplicates_df = join_null_safe(
                existing_df, batch_df, GREEN_TRIP.names, "semi"
            )
            target.append(
                join_null_safe(batch_df, duplicates_df, GREEN_TRIP.names, "anti"),
                batch=batch,
            )
        stream.compact_when_due(batch, target)

    valid_df = build_trip_cleaner(period).admit(stream.read(GREEN_TRIP))
    trips_df = valid_df.withColumn("pickup_date", utc_date("lpep_pickup_datetime"))
    return stream.start(trips_df, write_batch)


def latest_rides(table: VersionedTable) -> MergeOnReadTable:
    """Wrap the `upsert_rides` table to read the latest record for each ride."""
    return MergeOnReadTable(table, ["rideid"], RECORD_ORDER)


def upsert_rides(
    stream: FileStream, target: VersionedTable, quarantine: VersionedTable
) -> StreamingQuery:
    """Upsert the latest delivered record per ride and quarantine records without a valid ID."""
    schema = select_fields(DELIVERED_RIDE, *YELLOW_RIDE.names, *RECORD_ORDER)
    latest_table = latest_rides(target)
    target.declare(schema)
    quarantine.declare(DELIVERED_RIDE)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.append(batch_df.filter(VALID_RIDE_ID.broken()), batch=batch)
        latest_table.add(
            batch_df.filter(VALID_RIDE_ID.condition).select(*schema.names), batch
        )
        stream.compact_when_due(batch, latest_table, quarantine)

    return stream.start(stream.read(DELIVERED_RIDE), write_batch)
