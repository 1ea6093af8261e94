"""Incremental refresh of the gold summary by location from changed rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.changes import get_latest_per_key
from farelake.operators.joins import filter_by_keys
from farelake.operators.placement import split_batches
from farelake.plans.datasets import (
    RECORD_ORDER,
    ROUTE,
    VALID_RIDE_ID,
    build_rollup_aggregates,
    filter_valid_rides,
)
from farelake.storage import ScratchSpace
from farelake.tables import Batch, VersionedTable

_RIDE_COLUMNS = ["rideid", *ROUTE, "tripdistance", "totalamount"]
_AGGREGATION_KEYS = [*ROUTE, "distance_band", "amount_band"]
_DELIVERY_PREFIX = "delivery "
_INFINITY_SQL = "double('Infinity')"


class IncrementalGold:
    """Maintains two tables under `path`: a ledger of ride changes and the totals derived from it.

    The ledger is append-only. An entry with `copies` 1 inserts a valid ride; when the ride is
    corrected or voided, an entry with negative `copies` reverses it. Each delivery appends its
    entries, then applies only those to the totals. No ride is rewritten, and the narrow ledger is
    scanned once for all pending deliveries. Both tables record a delivery in the same commit as
    its data, so the job can safely restart after a failure at any point.

    Totals are aggregated separately by order of magnitude. Otherwise, an extreme outlier would
    leave floating-point error in its route's sums even after it was reversed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = VersionedTable(spark, f"{path}/ledger")
        self.totals = VersionedTable(spark, f"{path}/totals")

    def start(self, rides: DataFrame) -> None:
        """Initialize the ledger and totals from `rides`, skipping tables that already exist."""
        if not self.ledger.exists():
            self.ledger.create(_build_insert_entries(rides))
        if not self.totals.exists():
            self.totals.create(
                _merge_partial_aggregates(_to_partial_aggregates(self.ledger.read(0)))
            )

    def applied(self) -> list[int]:
        """Return the sorted delivery numbers already applied to the summary."""
        return sorted(
            int(name.removeprefix(_DELIVERY_PREFIX))
            for name in self.totals.version().batches
        )

    def apply(self, deliveries: DataFrame) -> None:
        """Apply delivered records, one `delivery_no` at a time and in ascending order.

        A ride's latest record in a delivery replaces all current rows with its id. Previously
        applied deliveries are skipped; the rest must be newer than the last applied delivery.
        """
        self._catch_up()
        applied = self.applied()
        start_version = self.ledger.version().number
        is_new = ~F.col("delivery_no").isin(applied)
        pending = deliveries.filter(is_new).select(*RECORD_ORDER, *_RIDE_COLUMNS)
        with ScratchSpace(deliveries.sparkSession, "deliveries") as scratch:
            affected_entries = scratch.keep(
                filter_by_keys(self.ledger.read(), pending, "rideid", "semi")
            )
            for delivery_no, records in split_batches(pending, "delivery_no"):
                if applied and delivery_no < applied[-1]:
                    raise ValueError(
                        f"delivery {delivery_no} is older than one that is applied"
                    )
                entries = _build_ledger_entries(
                    records,
                    affected_entries.union(self.ledger.read_added(start_version)),
                )
                self.ledger.append(
                    entries, batch=Batch(f"{_DELIVERY_PREFIX}{delivery_no}")
                )
                self._catch_up()

    def summary(self) -> DataFrame:
        """Return ride count, distance and revenue per pickup and drop-off location."""
        return self.totals.read().groupBy(*ROUTE).agg(*build_rollup_aggregates())

    def _catch_up(self) -> None:
        """Apply pending ledger versions so that totals version n aggregates ledger version n."""
        totals_version = self.totals.version()
        for version_no in range(
            totals_version.number + 1, self.ledger.version().number + 1
        ):
            (source,) = (
                self.ledger.version(version_no).batches.keys()
                - totals_version.batches.keys()
            )
            partials = self.totals.read().union(
                _to_partial_aggregates(
                    self.ledger.read_added(version_no - 1, version_no)
                )
            )
            totals_version = self.totals.overwrite(
                _merge_partial_aggregates(partials), batch=Batch(source)
            )


def _build_ledger_entries(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build entries that reverse each changed ride's current state and insert its new state."""
    valid_id_records = records.filter(VALID_RIDE_ID.condition)
    reversals = (
        filter_by_keys(ledger, valid_id_records, "rideid", "semi")
        .groupBy(*_RIDE_COLUMNS)
        .agg(F.expr("-sum(copies) AS copies"))
        .filter("copies != 0")
    )
    return reversals.union(
        _build_insert_entries(
            get_latest_per_key(valid_id_records, ["rideid"], RECORD_ORDER)
        )
    )


def _build_insert_entries(rides: DataFrame) -> DataFrame:
    return filter_valid_rides(rides).select(
        *_RIDE_COLUMNS, F.lit(1).cast("bigint").alias("copies")
    )


def _magnitude_band_sql(column: str) -> str:
    """Return SQL that bins a column into bands spanning six orders of magnitude.

    All typical values share one band. NaN and infinity each have their own.
    """
    return f"if({column} < {_INFINITY_SQL}, floor(log10({column}) / 6 + 0.4), {column})"


def _to_partial_aggregates(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *ROUTE,
        f"{_magnitude_band_sql('tripdistance')} AS distance_band",
        f"{_magnitude_band_sql('totalamount')} AS amount_band",
        "copies AS totalrides",
        "copies * tripdistance AS totaldistance",
        "copies * totalamount AS totalamount",
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    # Infinity minus infinity is NaN, but a group with infinite values left must sum to infinity.
    sum_exprs = [
        F.expr(
            f"if({band} = {_INFINITY_SQL}, {_INFINITY_SQL}, sum({measure})) AS {measure}"
        )
        for measure, band in (
            ("totaldistance", "distance_band"),
            ("totalamount", "amount_band"),
        )
    ]
    ride_count = F.sum("totalrides").alias("totalrides")
    return (
        partials.groupBy(*_AGGREGATION_KEYS)
        .agg(ride_count, *sum_exprs)
        .filter("totalrides > 0")
    )
