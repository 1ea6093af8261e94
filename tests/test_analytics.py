"""Tests for approximate and iterative analytics queries, and edge cases of the exact queries."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from farelake.analytics import audits, demand, duckdb_sql, fleet, queries
from farelake.functions.times import DAY, HOUR
from farelake.schemas import YELLOW_RIDE
from tests import brute_force
from tests.compare import bag
from tests.rows import at, ride


def make_rides_from_intervals(frame, *intervals):
    return frame(
        YELLOW_RIDE,
        *(ride(pickuptime=at(start), droptime=at(end)) for start, end in intervals)
    )


def test_shift_ends_only_when_idle_gap_exceeds_four_hours(frame):
    long_ride, nested_ride = (0, 9 * HOUR), (60, 120)
    at_threshold = (13 * HOUR, 13 * HOUR)
    over_threshold = (17 * HOUR + 1, 18 * HOUR)
    shifts_df = fleet.sessionize_shifts(
        make_rides_from_intervals(
            frame, long_ride, nested_ride, at_threshold, over_threshold
        )
    )
    assert [shift.rides for shift in shifts_df.sort("shift_start").collect()] == [3, 1]


def test_turnaround_gap_is_measured_from_latest_prior_dropoff(frame):
    intervals = [
        (0, DAY),
        (0, DAY),
        (60, 120),
        (20 * HOUR, 21 * HOUR),
        (DAY + 4 * HOUR, 2 * DAY),
    ]
    assert bag(fleet.turnarounds(make_rides_from_intervals(frame, *intervals))) == {
        ("CAB", 4, 2, 1, 4 * HOUR): 1
    }


def test_peak_concurrency_treats_dropoff_time_as_exclusive(frame):
    intervals = [(0, 400 * DAY), (DAY, DAY + 60), (DAY + 60, DAY + 120)]
    peaks = (
        demand.compute_peak_concurrency(make_rides_from_intervals(frame, *intervals))
        .sort("hour_start")
        .toArrow()
        .to_pylist()
    )
    expected = [(at(0), 1, 1, at(0)), (at(DAY), 2, 2, at(DAY))]
    assert [tuple(row.values()) for row in peaks] == expected


def test_fleets_are_linked_by_non_empty_licences_only(frame):
    cab_driver_pairs = [
        ("c", "x"),
        ("b", " X"),
        ("b", "y"),
        ("a", "y"),
        ("x", ""),
        ("z", ""),
        (None, "y"),
    ]
    rides_df = frame(
        YELLOW_RIDE,
        *(ride(cabnumber=c, driverlicensenumber=d) for c, d in cab_driver_pairs)
    )
    expected = [
        *((cab, "A", 3, 2) for cab in "ABC"),
        ("X", "X", 1, 0),
        ("Z", "Z", 1, 0),
    ]
    assert bag(fleet.fleets(rides_df)) == bag(expected)


def test_flow_scores_match_reference_pagerank(spark, harsh_dir, harsh_duck):
    flows = harsh_duck.sql(duckdb_sql.ROUTE_FLOWS).fetchall()
    ranks = queries.location_flow_rank(spark, harsh_dir).collect()
    scores = {row.locationid: row.flow_score for row in ranks}
    assert scores == pytest.approx(brute_force.pagerank(flows), abs=1e-9)
    for row in ranks:
        assert row.pickups == sum(n for src, _, n in flows if src == row.locationid)
        assert row.dropoffs == sum(n for _, dst, n in flows if dst == row.locationid)


def test_travel_times_match_reference_shortest_paths(spark, data_dir, duck):
    expected = brute_force.shortest_paths(duck.sql(duckdb_sql.ROUTE_LEGS).fetchall())
    assert bag(queries.location_travel_times(spark, data_dir)) == bag(expected)


@pytest.mark.parametrize(
    ("query", "sql", "exact_columns"),
    [
        (queries.ride_column_profile, duckdb_sql.EXACT_COLUMN_PROFILE, 4),
        (queries.approx_cabs_per_location, duckdb_sql.EXACT_CABS_PER_LOCATION, 3),
        (queries.approx_active_drivers, duckdb_sql.EXACT_ACTIVE_DRIVERS, 2),
    ],
    ids=["columns", "cabs", "active"],
)
def test_approx_distinct_counts_are_within_five_percent(
    spark, data_dir, duck, query, sql, exact_columns
):
    estimates, exact_counts = (
        {row[:exact_columns]: row[exact_columns:] for row in rows}
        for rows in (query(spark, data_dir).collect(), duck.sql(sql).fetchall())
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        estimates[key] == pytest.approx(exact, rel=0.05)
        for key, exact in exact_counts.items()
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, duck
):
    amounts_by_location = dict(
        duck.sql(duckdb_sql.SORTED_AMOUNTS_PER_LOCATION).fetchall()
    )
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[0]: row.rides for row in rows} == {
        key: len(xs) for key, xs in amounts_by_location.items()
    }
    for location, count, *estimates in rows:
        amounts = amounts_by_location[location]
        tolerance = 0.005 * count + 1
        for quantile, amount in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_weighted_stratified_sample_is_representative(spark, data_dir):
    sample_df = queries.stratified_ride_sample(spark, data_dir)
    rides = (
        queries.read_valid_rides(spark, data_dir)
        .select(*sample_df.columns[:-1])
        .collect()
    )
    sampled_rows = sample_df.collect()
    stratum_sizes = Counter(row.pickuplocationid for row in rides)
    assert bag([row[:-1] for row in sampled_rows]) <= bag(rides)
    sample_sizes = Counter(row.pickuplocationid for row in sampled_rows)
    assert sample_sizes == {
        location: -(-size // 100) for location, size in stratum_sizes.items()
    }

    median = np.median([row.totalamount for row in rides])
    lower_half_weight = sum(
        row.weight for row in sampled_rows if row.totalamount <= median
    )
    assert lower_half_weight / len(rides) == pytest.approx(0.5, abs=0.08)


def test_fare_audit_uses_decimal_rounding_and_tolerates_overflow(frame):
    totals = [1.005, -1.005, 0.285, 1e15, 1e18, -1e300]
    zero_charges = dict.fromkeys(audits.CHARGES, 0.0)
    rides = (
        ride(vendorid=n, totalamount=total, **zero_charges)
        for n, total in enumerate(totals)
    )
    report = (
        audits.audit_fare_mismatches(frame(YELLOW_RIDE, *rides))
        .sort("vendorid")
        .collect()
    )
    assert [row.net_gap_cents for row in report] == [101, -101, 29, 10**17, None, None]
    assert [row.over_rides - row.under_rides for row in report] == [1, -1, 1, 1, 1, -1]
