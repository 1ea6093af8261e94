"""Input feeds, each stored in the data directory as a Parquet file or folder of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas

FEED_SCHEMAS = {
    "yellow_rides": schemas.YELLOW_RIDE,
    "yellow_deliveries": schemas.DELIVERED_RIDE,
    "green_trips": schemas.GREEN_TRIP,
    "green_appends": schemas.GREEN_TRIP,
    "green_changes": schemas.GREEN_TRIP,
    "green_february": schemas.GREEN_TRIP_WITH_CONGESTION,
    "green_lines": schemas.FILE_LINE,
    "taxi_zones": schemas.ZONE,
    "zone_lines": schemas.LINE,
    "payment_lines": schemas.LINE,
}


def get_feed_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{feed}.parquet"


def read_feed(
    spark: SparkSession, data_dir: str, feed: str, *extra_feeds: str
) -> DataFrame:
    """Read one or more feeds that share a layout, using the declared schema of `feed`."""
    paths = [get_feed_path(data_dir, name) for name in (feed, *extra_feeds)]
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(*paths)
