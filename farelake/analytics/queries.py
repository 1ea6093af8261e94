"""Audit and analytics query entry points for the yellow taxi rides in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import audits, deliveries, demand, estimates, fleet, routes
from farelake.operators.profile import profile_completeness
from farelake.operators.quality import drop_failing
from farelake.operators.sampling import stratified_sample
from farelake.plans.datasets import ZONE_RULES, filter_valid_rides
from farelake.plans.loads import read_zone_file
from farelake.sources.feeds import read_feed
from farelake.sources.queries import land_zone_file
from farelake.trips.queries import JANUARY, prepared_trips

__all__ = [
    "approx_active_drivers",
    "approx_amount_quantiles",
    "approx_cabs_per_location",
    "cab_driver_fleets",
    "cab_turnarounds",
    "driver_shifts",
    "fare_component_audit",
    "fleet_share_by_location",
    "late_arrival_report",
    "location_flow_rank",
    "location_revenue_trend",
    "location_travel_times",
    "peak_concurrent_rides",
    "revenue_restatements",
    "ride_column_profile",
    "ride_id_audit",
    "ride_revision_history",
    "route_amount_outliers",
    "stratified_ride_sample",
    "top_routes_per_borough",
    "unknown_location_audit",
    "weekly_demand_grid",
    "zone_list_changes",
]


def read_valid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read yellow taxi rides with a positive total amount and distance."""
    return filter_valid_rides(read_feed(spark, data_dir, "yellow_rides"))


def _read_valid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_failing(read_feed(spark, data_dir, "taxi_zones"), ZONE_RULES)


def ride_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations across existing and delivered rides."""
    return audits.audit_ride_ids(
        read_feed(spark, data_dir, "yellow_rides", "yellow_deliveries")
    )


def unknown_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides and revenue that a join with the zone lookup would drop or duplicate."""
    rides = read_valid_rides(spark, data_dir)
    return audits.audit_unmatched_locations(rides, _read_valid_zones(spark, data_dir))


def zone_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the CSV zone lookup against its Parquet copy and report the affected ride totals."""
    new_zones = read_zone_file(spark, land_zone_file(spark, data_dir))
    old_zones = read_feed(spark, data_dir, "taxi_zones")
    return audits.audit_zone_changes(
        read_valid_rides(spark, data_dir), old_zones, new_zones
    )


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ride totals against the sum of their charges, per vendor and month."""
    return audits.audit_fare_mismatches(read_feed(spark, data_dir, "yellow_rides"))


def ride_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness and cardinality per vendor."""
    return profile_completeness(read_feed(spark, data_dir, "yellow_rides"), "vendorid")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickup dates whose metrics must be restated after each delivery."""
    records = read_feed(spark, data_dir, "yellow_deliveries")
    return deliveries.summarize_late_arrivals(
        read_feed(spark, data_dir, "yellow_rides"), records
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ride counts and revenue as first published and after all deliveries."""
    records = read_feed(spark, data_dir, "yellow_deliveries")
    return deliveries.restatements(read_feed(spark, data_dir, "yellow_rides"), records)


def ride_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each delivered ride with its validity interval."""
    return deliveries.build_ride_history(
        read_feed(spark, data_dir, "yellow_deliveries")
    )


def fleet_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the green and yellow fleets per pickup location and date in January."""
    yellow_rides = read_valid_rides(spark, data_dir).filter(
        JANUARY.covers("pickuptime", "droptime")
    )
    return demand.compute_fleet_shares(prepared_trips(spark, data_dir), yellow_rides)


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by ride count for each pickup borough."""
    return demand.get_top_routes(
        read_valid_rides(spark, data_dir), _read_valid_zones(spark, data_dir)
    )


def weekly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per borough, hour of day and weekday."""
    return demand.pivot_pickups_by_weekday(
        read_valid_rides(spark, data_dir), _read_valid_zones(spark, data_dir)
    )


def location_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and week-ago revenue per pickup location."""
    return demand.compute_revenue_trend(read_valid_rides(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per hour."""
    return demand.compute_peak_concurrency(read_valid_rides(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize rides into driver shifts, with metered time and revenue."""
    return fleet.sessionize_shifts(read_valid_rides(spark, data_dir))


def cab_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize waiting time between rides and overlapping rides per cab."""
    return fleet.turnarounds(read_valid_rides(spark, data_dir))


def cab_driver_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cabs linked by shared drivers."""
    return fleet.fleets(read_feed(spark, data_dir, "yellow_rides"))


def route_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that cost more than twice their route's median."""
    return routes.find_overcharges(read_valid_rides(spark, data_dir))


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by PageRank on the route graph, weighted by ride count."""
    return routes.compute_location_pagerank(read_valid_rides(spark, data_dir))


def location_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between all locations connected by observed routes."""
    return routes.compute_shortest_travel_times(read_valid_rides(spark, data_dir))


def approx_cabs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cabs and drivers per pickup location and month."""
    return estimates.estimate_cabs_per_location(read_valid_rides(spark, data_dir))


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active drivers per vendor over rolling 1-, 7- and 28-day windows."""
    return estimates.estimate_active_drivers(read_valid_rides(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 total amount per pickup location."""
    return estimates.estimate_amount_percentiles(read_valid_rides(spark, data_dir))


def stratified_ride_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a 1% sample of rides stratified by pickup location, with sampling weights."""
    columns = [
        "rideid",
        "pickuplocationid",
        "pickuptime",
        "tripdistance",
        "totalamount",
    ]
    rides = read_valid_rides(spark, data_dir).select(*columns)
    return stratified_sample(rides, "pickuplocationid", one_in=100, seed=seed)
