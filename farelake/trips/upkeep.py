"""Routine maintenance operations on a table of raw green taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import GREEN_TRIP_KEY
from farelake.tables import Version, VersionedTable

# The only columns that a merge may update on an existing trip.
MERGE_UPDATE_COLUMNS = ("store_and_fwd_flag",)


def set_rate_code(table: VersionedTable, *, vendor: int, rate_code: int) -> Version:
    """Set the rate code on all trips for the given vendor."""
    return table.update(
        {"ratecodeid": F.lit(rate_code)}, where=f"vendorid = {vendor:d}"
    )


def merge_flags(
    table: VersionedTable, changes: DataFrame, set_aside: VersionedTable | None = None
) -> Version:
    """Upsert changes: update the store-and-forward flag on matched trips and insert new trips."""
    return table.merge(
        changes, GREEN_TRIP_KEY, MERGE_UPDATE_COLUMNS, set_aside=set_aside
    )


def delete_refunds(table: VersionedTable) -> Version:
    """Delete refunded and voided trips. Trips with a null `total_amount` are kept."""
    return table.delete("total_amount <= 0")


def add_max_passengers_check(table: VersionedTable, max_passengers: int) -> Version:
    """Add a check constraint that limits `passenger_count`. Nulls are allowed."""
    condition = f"passenger_count IS NULL OR passenger_count <= {max_passengers}"
    return table.add_check(f"at_most_{max_passengers}_passengers", condition)
