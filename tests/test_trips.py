"""Tests for cleaning and enriching green trips."""

import pytest

from farelake.functions.times import Period, utc
from farelake.schemas import GREEN_TRIP
from farelake.trips import queries
from farelake.trips.prepare import enrich_trips, prepare_trips, build_trip_cleaner
from tests.compare import bag
from tests.rows import at, trip

JANUARY = Period.month("2025-01")
CLEANER = build_trip_cleaner(JANUARY)
ALL_NULL_TRIP = (None,) * len(GREEN_TRIP)


@pytest.mark.parametrize(
    ("month", "end"), [("2024-02", "2024-03-01"), ("2024-12", "2025-01-01")]
)
def test_month_period_ends_at_start_of_next_month(month, end):
    assert Period.month(month) == Period(utc(f"{month}-01"), utc(end))


def test_deduplicates_after_filling_defaults_and_before_projection(frame):
    dupes = [
        trip(payment_type=5),
        trip(payment_type=None),
        trip(payment_type=5, ratecodeid=None),
    ]
    other_flag = trip(payment_type=5, store_and_fwd_flag="n")
    assert list(
        bag(prepare_trips(frame(GREEN_TRIP, *dupes, other_flag), JANUARY)).values()
    ) == [2]


def test_period_filter_applies_lower_bound_to_pickup_and_upper_bound_to_dropoff(frame):
    def make_trip(pickup, dropoff):
        return trip(
            lpep_pickup_datetime=utc(pickup), lpep_dropoff_datetime=utc(dropoff)
        )

    valid = [
        make_trip("2025-01-01", "2025-01-31 23:59:59.999999"),
        make_trip("2025-03-01", "2024-01-01"),
    ]
    invalid = [
        make_trip("2024-12-31 23:59:59", "2025-01-01"),
        make_trip("2025-01-31", "2025-02-01"),
    ]
    cleaned_df = CLEANER.clean(
        frame(GREEN_TRIP, *valid, *invalid, trip(lpep_pickup_datetime=None))
    )
    assert bag(cleaned_df) == bag(frame(GREEN_TRIP, *valid))


def test_trip_minutes_use_whole_seconds_and_round_half_away_from_zero(frame):
    expected = {
        (0, 29): 0,
        (0, 30): 1,
        (0, 150): 3,
        (0, -30): -1,
        (0.9, 30.1): 1,
        (0, 29.9): 0,
    }
    rows = [
        trip(
            vendorid=index,
            lpep_pickup_datetime=at(start),
            lpep_dropoff_datetime=at(end),
        )
        for index, (start, end) in enumerate(expected)
    ]
    enriched = enrich_trips(frame(GREEN_TRIP, *rows)).sort("vendorid").collect()
    assert [row.triptimeinminutes for row in enriched] == list(expected.values())


def test_trip_type_is_shared_only_for_shared_rate_code(frame):
    enriched_df = enrich_trips(
        frame(GREEN_TRIP, *(trip(ratecodeid=code) for code in (1, 6, None)))
    )
    trip_types = dict(enriched_df.select("ratecodeid", "triptype").collect())
    assert trip_types == {1: "SoloTrip", 6: "SharedTrip", None: "SoloTrip"}


def test_repair_drops_all_null_rows_before_filling_defaults(frame):
    only_flag = (None, None, None, "", *ALL_NULL_TRIP[4:])
    only_nan = (*ALL_NULL_TRIP[:8], float("nan"), *ALL_NULL_TRIP[9:])
    assert CLEANER.repair(frame(GREEN_TRIP, only_nan)).count() == 1
    repaired_df = CLEANER.repair(frame(GREEN_TRIP, ALL_NULL_TRIP, only_flag))
    actual_df = repaired_df.select("store_and_fwd_flag", "ratecodeid", "payment_type")
    assert bag(actual_df) == {("", 1, 5): 1}
    assert bag(CLEANER.repair(repaired_df)) == bag(repaired_df)


def test_each_row_is_kept_or_rejected_by_first_failed_rule(frame):
    early_trip = trip(lpep_pickup_datetime=utc("2024-01-01"))
    df = frame(
        GREEN_TRIP,
        ALL_NULL_TRIP,
        ALL_NULL_TRIP,
        trip(trip_distance=0.0),
        *[trip()] * 3,
        *[early_trip] * 2,
    )
    reason_counts = dict(CLEANER.rejected(df).groupBy("reason").count().collect())
    assert reason_counts == {
        "passengers": 2,
        "distance": 1,
        "duplicate": 3,
        "period": 1,
    }
    assert [stage.rows_left for stage in CLEANER.funnel(df).collect()] == [
        8,
        5,
        5,
        2,
        1,
    ]


def test_funnel_reports_all_stages_for_empty_input(frame):
    assert bag(
        CLEANER.funnel(frame(GREEN_TRIP)).select("rows_left", "rows_removed")
    ) == {(0, 0): 5}


def test_daily_revenue_is_sorted_by_day_descending(spark, data_dir):
    days = [row.tripday for row in queries.daily_revenue(spark, data_dir).collect()]
    assert days == list(range(31, 0, -1))
