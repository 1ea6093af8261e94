"""The bronze, silver and gold datasets: their queries, schemas and quality rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.numbers import sum_or_zero
from farelake.functions.times import date_parts
from farelake.operators.quality import (
    Rule,
    ValidationResult,
    drop_failing,
    enforce_rules,
)
from farelake.schemas import (
    INT,
    STRING,
    TIMESTAMP,
    YELLOW_RIDE,
    declare,
    select_fields,
    with_comments,
)

# Data quality rules for the silver layer. The rule names appear in reports.
ZONE_RULES = (Rule("Valid_LocationId", "locationid > 0", "drop"),)
VALID_RIDE_ID = Rule("Valid_RideId", "rideid > 0", "fail")
RIDE_RULES = (
    Rule("Valid_TotalAmount", "totalamount > 0", "drop"),
    Rule("Valid_TripDistance", "tripdistance > 0", "drop"),
    VALID_RIDE_ID,
)

ROUTE = ["pickuplocationid", "droplocationid"]

# Ordering columns for a ride's delivered records: higher values are newer.
RECORD_ORDER = ["delivery_no", "record_id"]

_RIDE_SCHEMA = with_comments(
    YELLOW_RIDE, rideid="Declared key of a ride; repeats are not checked"
)
_SILVER_FIELDS = select_fields(
    _RIDE_SCHEMA,
    "rideid",
    "vendorid",
    "pickuptime",
    "droptime",
    *ROUTE,
    "tripdistance",
    "totalamount",
)


@dataclass(frozen=True)
class Dataset:
    """A materialized query result that is overwritten on each refresh.

    Attributes:
        inputs: the sources or datasets passed to `query`, in order.
        schema: the declared columns, types and comments; defaults to the query's schema.
        generated: returns expressions for the declared columns derived from the query's output.
        gather_partitions: shuffle by `partition_by` before writing, for high-cardinality columns.
    """

    name: str
    comment: str
    inputs: Sequence[str]
    query: Callable[..., DataFrame] = lambda rows: rows
    schema: StructType | None = None
    generated: Callable[[], Mapping[str, Column]] = dict
    rules: Sequence[Rule] = ()
    partition_by: str | None = None
    gather_partitions: bool = False

    def build(self, *inputs: DataFrame) -> ValidationResult:
        """Run the query, add generated columns and enforce the quality rules."""
        return enforce_rules(
            self.query(*inputs).withColumns(dict(self.generated())), self.rules
        )


def filter_valid_rides(rides: DataFrame) -> DataFrame:
    """Return the rides that pass the silver drop rules: positive total amount and distance."""
    return drop_failing(rides, RIDE_RULES)


def aggregate_ride_totals(rides: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the gold measures per key: `totalrides`, `totaldistance` and `totalamount`."""
    return rides.groupBy(*keys).agg(
        F.count("*").alias("totalrides"),
        F.sum("tripdistance").alias("totaldistance"),
        F.sum("totalamount").alias("totalamount"),
    )


def build_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up gold measures to a coarser grain."""
    return [
        sum_or_zero("totalrides").alias("totalrides"),
        F.sum("totaldistance").alias("totaldistance"),
        F.sum("totalamount").alias("totalamount"),
    ]


def aggregate_zone_totals(pickup_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up pickup location totals by zone name and borough.

    Aggregating before the join avoids skew from airport rides. The result is the same as joining
    individual rides, even if the zone lookup has duplicate ids.
    """
    joined = pickup_totals.join(
        zones, pickup_totals.pickuplocationid == zones.locationid
    )
    return joined.groupBy("zone_name", "borough").agg(*build_rollup_aggregates())


def aggregate_date_totals(rides: DataFrame) -> DataFrame:
    """Compute totals per pickup day, month and year, plus a grand total, labelled by `grain`.

    Subtotals are rolled up from the daily totals, so the rides are aggregated only once.
    """
    date_columns = date_parts("pickuptime", "pickup")
    daily_totals = aggregate_ride_totals(rides.withColumns(date_columns), *date_columns)
    year, month, day = date_columns
    grain = F.when(F.grouping(day) == 0, "day").when(F.grouping(month) == 0, "month")
    subtotals = daily_totals.groupingSets(
        [[year, month, day], [year, month], [year]], *date_columns
    ).agg(grain.otherwise("year").alias("grain"), *build_rollup_aggregates())
    grand_total = daily_totals.agg(
        F.lit("all").alias("grain"), *build_rollup_aggregates()
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *daily_totals.columns
    )


def _with_created_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("createdon", F.current_timestamp())


ZONES_BRONZE = Dataset("zones_bronze", "The zone list as it came", inputs=["zones"])

ZONES_SILVER = Dataset(
    "zones_silver",
    "Zones with a usable location id",
    inputs=["zones_bronze"],
    rules=ZONE_RULES,
)

RIDES_BRONZE = Dataset(
    "rides_bronze",
    "Yellow rides as they came, with their source file and load time",
    inputs=["rides"],
    query=_with_created_timestamp,
    schema=declare(_RIDE_SCHEMA, filename=STRING, createdon=TIMESTAMP),
    partition_by="vendorid",
)

RIDES_SILVER = Dataset(
    "rides_silver",
    "Yellow rides with a positive total and distance",
    inputs=["rides_bronze"],
    query=lambda rides: _with_created_timestamp(rides.select(*_SILVER_FIELDS.names)),
    schema=declare(
        _SILVER_FIELDS,
        pickupyear=INT,
        pickupmonth=INT,
        pickupday=INT,
        createdon=TIMESTAMP,
    ),
    generated=lambda: date_parts("pickuptime", "pickup"),
    rules=RIDE_RULES,
    partition_by="pickuplocationid",
    gather_partitions=True,
)

GOLD_BY_LOCATION = Dataset(
    "gold_by_location",
    "Rides, distance and revenue per pickup and drop-off location",
    inputs=["rides_silver"],
    query=lambda rides: aggregate_ride_totals(rides, *ROUTE),
)

GOLD_BY_ZONE = Dataset(
    "gold_by_zone",
    "Rides, distance and revenue per pickup zone and borough",
    inputs=["rides_silver", "zones_silver"],
    query=lambda rides, zones: aggregate_zone_totals(
        aggregate_ride_totals(rides, "pickuplocationid"), zones
    ),
)

# Refresh order (topological): every dataset comes after its inputs.
DATASETS = (
    ZONES_BRONZE,
    ZONES_SILVER,
    RIDES_BRONZE,
    RIDES_SILVER,
    GOLD_BY_LOCATION,
    GOLD_BY_ZONE,
)
