"""Entry points that run the streaming jobs on the feeds in a data directory.

Each query replays entire feeds as landing files, restarts its job after every micro-batch, and
returns the contents of the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.feeds import read_feed
from farelake.streaming import jobs
from farelake.streaming.replay import replay
from farelake.tables.queries import make_temp_table
from farelake.trips.queries import JANUARY

__all__ = [
    "stream_cab_status",
    "stream_gold_by_zone",
    "stream_green_clean",
    "stream_hourly_demand",
    "stream_rides_silver",
    "stream_rides_upsert",
]


def stream_rides_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of ride files and return the silver rides."""
    rides_df = read_feed(spark, data_dir, "yellow_rides")
    bronze = make_temp_table(spark)
    silver = make_temp_table(spark)
    replay([rides_df], lambda stream: jobs.ingest_rides(stream, bronze, silver))
    return silver.read()


def stream_gold_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of rides and return the gold zone summary."""
    rides_df = _read_ride_columns(spark, data_dir, "pickuplocationid")
    zones_df = read_feed(spark, data_dir, "taxi_zones")
    gold = make_temp_table(spark)
    replay([rides_df], lambda stream: jobs.summarise_zones(stream, zones_df, gold))
    return gold.read()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and revenue per location and hour, including all late-arriving rides."""
    rides_df = _read_ride_columns(spark, data_dir, "pickuplocationid", "pickuptime")
    target = make_temp_table(spark)
    replay([rides_df], lambda stream: jobs.count_hourly_demand(stream, target))
    return target.read().drop("pickup_month")


def stream_cab_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cab's revenue and last known location from out-of-order rides."""
    rides_df = _read_ride_columns(
        spark, data_dir, "cabnumber", "droptime", "droplocationid"
    )
    target = make_temp_table(spark)
    replay([rides_df], lambda stream: jobs.track_cabs(stream, target))
    return jobs.get_latest_cab_status(target).read()


def stream_green_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips followed by the append feed, and return January's cleaned trips."""
    feed_dfs = [
        read_feed(spark, data_dir, feed) for feed in ("green_trips", "green_appends")
    ]
    target = make_temp_table(spark)
    replay(feed_dfs, lambda stream: jobs.clean_trips(stream, JANUARY, target), parts=2)
    return target.read().drop("pickup_date")


def stream_rides_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each delivered ride."""
    deliveries_df = read_feed(spark, data_dir, "yellow_deliveries")
    target = make_temp_table(spark)
    quarantine = make_temp_table(spark)
    replay(
        [deliveries_df], lambda stream: jobs.upsert_rides(stream, target, quarantine)
    )
    return jobs.latest_rides(target).read()


def _read_ride_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all rides, pruned to the columns a job needs so the replay copies no unused data."""
    rides_df = read_feed(spark, data_dir, "yellow_rides")
    return rides_df.select(*columns, "tripdistance", "totalamount")
