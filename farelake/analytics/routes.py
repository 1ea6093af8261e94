"""Fare outlier detection and graph analytics for routes between locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import seconds_between
from farelake.operators.graphs import pagerank, shortest_paths
from farelake.operators.medians import compute_lower_medians
from farelake.plans.datasets import ROUTE
from farelake.storage import ScratchSpace

# Minimum sample size for a meaningful route median.
MIN_ROUTE_RIDES = 3


def find_overcharges(rides: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return rides that cost more than `factor` times their route's exact median."""
    medians = compute_lower_medians(rides, ROUTE, "totalamount", MIN_ROUTE_RIDES)
    return (
        rides.join(ScratchSpace(rides.sparkSession, "medians").keep(medians), ROUTE)
        .filter(F.col("totalamount") > factor * F.col("median"))
        .selectExpr(
            "rideid",
            *ROUTE,
            "totalamount",
            "median AS median_amount",
            "group_rows AS route_rides",
        )
    )


def compute_location_pagerank(rides: DataFrame) -> DataFrame:
    """Compute each location's PageRank in the route graph, with pickup and drop-off counts."""
    edges = ScratchSpace(rides.sparkSession, "flows").keep(
        rides.dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    location_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, left, came)"
        )
        .groupBy("node")
        .agg(F.sum("left"), F.sum("came"))
    )
    location_scores = pagerank(edges).join(location_counts, "node")
    return location_scores.toDF("locationid", "flow_score", "pickups", "dropoffs")


def compute_shortest_travel_times(rides: DataFrame) -> DataFrame:
    """Compute shortest paths between locations, using median ride duration as the edge weight."""
    rides_with_duration = rides.withColumn(
        "seconds", seconds_between("pickuptime", "droptime")
    ).filter("seconds > 0 AND pickuplocationid != droplocationid")
    edges = compute_lower_medians(
        rides_with_duration, ROUTE, "seconds", MIN_ROUTE_RIDES
    ).select(*ROUTE, "median")
    return shortest_paths(edges.toDF("source", "target", "length")).toDF(
        "from_locationid", "to_locationid", "best_seconds", "legs", "direct_seconds"
    )
