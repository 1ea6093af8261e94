"""Factories for synthetic trip and ride rows, with typical defaults that tests can override."""

from __future__ import annotations

from datetime import datetime, timedelta

from farelake.functions.times import utc
from farelake.schemas import DELIVERED_RIDE, GREEN_TRIP, YELLOW_RIDE

NOON = utc("2025-01-15 12:00")

_TRIP_DEFAULTS = {
    "vendorid": 1,
    "lpep_pickup_datetime": NOON,
    "lpep_dropoff_datetime": NOON + timedelta(minutes=10),
    "store_and_fwd_flag": "N",
    "ratecodeid": 1,
    "pulocationid": 1,
    "dolocationid": 2,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "total_amount": 10.0,
    "payment_type": 1,
}

_RIDE_DEFAULTS = {
    "rideid": 1,
    "vendorid": 1,
    "pickuptime": NOON,
    "droptime": NOON + timedelta(minutes=10),
    "pickuplocationid": 1,
    "droplocationid": 2,
    "cabnumber": "CAB",
    "driverlicensenumber": "LICENCE",
    "tripdistance": 2.0,
    "ratecodeid": 1,
    "paymenttype": 1,
    "totalamount": 10.0,
    "fareamount": 10.0,
}


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def trip(**overrides: object) -> tuple:
    """Build a row matching the `GREEN_TRIP` schema."""
    return _make_row(GREEN_TRIP.names, _TRIP_DEFAULTS | overrides)


def ride(**overrides: object) -> tuple:
    """Build a row matching the `YELLOW_RIDE` schema."""
    return _make_row(YELLOW_RIDE.names, _RIDE_DEFAULTS | overrides)


def record(delivery_no: int, record_id: int, **overrides: object) -> tuple:
    """Build a row matching the `DELIVERED_RIDE` schema."""
    delivery_metadata = {
        "delivery_no": delivery_no,
        "record_id": record_id,
        "delivered_at": NOON,
    }
    return _make_row(
        DELIVERED_RIDE.names, _RIDE_DEFAULTS | delivery_metadata | overrides
    )


def _make_row(columns: list[str], values: dict) -> tuple:
    assert values.keys() <= set(columns)
    return tuple(map(values.get, columns))
