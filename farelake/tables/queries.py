"""Ready-to-run table maintenance queries on the green trips in a data directory.

Each query creates its own table in the checkpoint directory and reports on the persisted data.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import astuple
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import (
    RuleViolationError,
    SchemaMismatchError,
    VersionExpiredError,
    VersionNotFound,
)
from farelake.functions.times import utc, utc_date
from farelake.operators.joins import join_null_safe
from farelake.operators.placement import repartition_by_group, split_batches
from farelake.plans.admission import ingest_files, ingest_rows
from farelake.schemas import GREEN_TRIP, GREEN_TRIP_WITH_CONGESTION
from farelake.sources.catalog import create_temp_database
from farelake.sources.feeds import read_feed
from farelake.sources.local import from_rows
from farelake.sources.queries import land_trip_files
from farelake.storage import ScratchSpace
from farelake.tables import Effect, NamedTable, VersionedTable
from farelake.trips.formats import compare_formats
from farelake.trips.reports import aggregate_totals_by_vendor
from farelake.trips.upkeep import (
    delete_refunds,
    add_max_passengers_check,
    merge_flags,
    set_rate_code,
)

__all__ = [
    "table_add_check",
    "table_append",
    "table_compact",
    "table_delete",
    "table_drop_recreate",
    "table_enforce_check",
    "table_expire_versions",
    "table_format_comparison",
    "table_history",
    "table_merge",
    "table_merge_conflicts",
    "table_overwrite_restore",
    "table_repair_commands",
    "table_schema_enforcement",
    "table_schema_evolution",
    "table_timestamp_as_of",
    "table_update",
    "table_version_diff",
]

_ROWS_PER_DAILY_FILE = 1_000_000


def make_temp_table(spark: SparkSession, **options) -> VersionedTable:
    """Return a handle to a table in a new scratch directory, without creating the table."""
    return VersionedTable(spark, ScratchSpace(spark, "table").path, **options)


def create_trips_table(
    spark: SparkSession, data_dir: str, *more_feeds: str, **options
) -> VersionedTable:
    """Create a table partitioned by vendor, with the raw trips as version 0."""
    table = make_temp_table(spark, **options)
    table.create(
        read_feed(spark, data_dir, "green_trips", *more_feeds), partition_by="vendorid"
    )
    return table


def read_versions(table: VersionedTable, version_numbers: Iterable[int]) -> DataFrame:
    """Union the given versions, tagging each row with its `table_version`."""
    version_dfs = (
        table.read(number).withColumn("table_version", F.lit(number).cast("bigint"))
        for number in version_numbers
    )
    return reduce(DataFrame.unionByName, version_dfs)


def count_rows_by_version(
    table: VersionedTable, version_numbers: Iterable[int]
) -> Counter[int]:
    """Count rows per version number by scanning the data files in a single job."""
    counts_df = (
        read_versions(table, {0, *version_numbers}).groupBy("table_version").count()
    )
    return Counter(dict(counts_df.collect()))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after appending a later batch."""
    table = create_trips_table(spark, data_dir)
    table.append(read_feed(spark, data_dir, "green_appends"))
    return table.read()


def table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after correcting one vendor's rate code."""
    table = create_trips_table(spark, data_dir)
    set_rate_code(table, vendor=4, rate_code=2)
    return table.read()


def table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after deleting refunded and voided trips."""
    table = create_trips_table(spark, data_dir)
    delete_refunds(table)
    return table.read()


def table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after merging in the corrections."""
    table = create_trips_table(spark, data_dir, "green_appends")
    conflicts_table = VersionedTable(spark, f"{table.path}-disputed")
    merge_flags(
        table, read_feed(spark, data_dir, "green_changes"), set_aside=conflicts_table
    )
    return table.read()


def table_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting corrections to existing trips that a merge quarantines."""
    table = create_trips_table(spark, data_dir, "green_appends")
    conflicts_table = make_temp_table(spark)
    merge_flags(
        table, read_feed(spark, data_dir, "green_changes"), set_aside=conflicts_table
    )
    return conflicts_table.read()


def table_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added or removed by merging the corrections."""
    table = create_trips_table(spark, data_dir, "green_appends")
    merged_version = merge_flags(table, read_feed(spark, data_dir, "green_changes"))
    return table.diff(merged_version.number - 1, merged_version.number)


def table_schema_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed trip file passes schema enforcement, and if not, why."""
    table = make_temp_table(spark)
    table.declare(GREEN_TRIP, partition_by="vendorid")
    return ingest_files(table, land_trip_files(spark, data_dir))


def table_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table with February's new column, added by opting in to schema evolution."""
    table = create_trips_table(spark, data_dir)
    february_df = read_feed(spark, data_dir, "green_february")
    try:
        table.append(february_df)
    except SchemaMismatchError:
        table.append(february_df, add_columns=True)
    return table.read()


def table_add_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the populated trips table accepts a six-passenger limit, then a limit of nine."""
    table = create_trips_table(spark, data_dir, "green_appends")
    row_count, attempts = table.read().count(), []
    for limit in (6, 9):
        try:
            add_max_passengers_check(table, limit)
            violation_count = 0
        except RuleViolationError as exc:
            (violation_count,) = exc.violations.values()
        attempts.append(
            (
                limit,
                row_count,
                violation_count,
                not violation_count,
                table.version().number,
            )
        )
    schema = (
        "max_passengers int, checked_rows bigint, violating_rows bigint, accepted boolean,"
        " table_version bigint"
    )
    return from_rows(spark, attempts, schema)


def table_enforce_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendors' February batches pass a check constraint of at most nine passengers."""
    table = make_temp_table(spark)
    table.declare(GREEN_TRIP_WITH_CONGESTION, partition_by="vendorid")
    add_max_passengers_check(table, 9)
    batches = split_batches(read_feed(spark, data_dir, "green_february"), "vendorid")
    results = {vendor: ingest_rows(table, trips_df) for vendor, trips_df in batches}
    row_counts = count_rows_by_version(
        table, (result.table_version for result in results.values())
    )
    report = [
        (
            vendor,
            r.offered_rows,
            r.violating_rows,
            r.accepted,
            row_counts[r.table_version],
        )
        for vendor, r in results.items()
    ]
    schema = (
        "vendorid int, offered_rows bigint, violating_rows bigint, accepted boolean,"
        " table_rows bigint"
    )
    return from_rows(spark, report, schema)


def table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact daily files and report each vendor's rows, revenue and before/after file counts."""
    trips_df = read_feed(spark, data_dir, "green_trips")
    pickup_date = utc_date("lpep_pickup_datetime")
    files_per_day = {
        date: math.ceil(row_count / _ROWS_PER_DAILY_FILE)
        for date, row_count in trips_df.groupBy(pickup_date).count().collect()
    }
    table = make_temp_table(spark)
    daily_df = repartition_by_group(
        trips_df, pickup_date, files_per_day, F.monotonically_increasing_id()
    )
    versions = {
        "before": table.create(daily_df, partition_by="vendorid"),
        "after": table.compact(),
    }

    report_df = aggregate_totals_by_vendor(table.read())
    vendor = F.col("partition_value").cast("int").alias("vendorid")
    for label, version in versions.items():
        file_counts_df = (
            table.files(version.number)
            .groupBy(vendor)
            .agg(F.count("*").alias(f"files_{label}"))
        )
        report_df = join_null_safe(report_df, file_counts_df, ["vendorid"])
    return report_df


def table_timestamp_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time travel reads at five timestamps around a create, an append and a merge."""
    commit_times = map(utc, ["2025-02-01", "2025-02-02", "2025-02-03"])
    table = create_trips_table(spark, data_dir, clock=lambda: next(commit_times))
    table.append(read_feed(spark, data_dir, "green_appends"))
    merge_flags(table, read_feed(spark, data_dir, "green_changes"))

    def get_version_number(timestamp: datetime) -> int | None:
        with suppress(VersionNotFound):
            return table.version(timestamp).number
        return None

    timestamps = [
        "2025-01-31 23:59:59",
        "2025-02-01 12:00:00",
        "2025-02-02 00:00:00",
        "2025-02-02 23:59:59",
        "2025-02-03 00:00:00",
    ]
    version_by_timestamp = {ts: get_version_number(ts) for ts in map(utc, timestamps)}
    count_dfs = (
        table.read(number).selectExpr(
            f"{number}L AS table_version",
            "count(*) AS row_count",
            "count_if(vendorid = 3 AND store_and_fwd_flag = 'Y') AS flagged_rows",
        )
        for number in set(version_by_timestamp.values()) - {None}
    )
    return (
        from_rows(
            spark,
            version_by_timestamp.items(),
            "read_at timestamp, table_version bigint",
        )
        .join(reduce(DataFrame.union, count_dfs), "table_version", "left")
        .select("read_at", "table_version", "row_count", "flagged_rows")
    )


def table_overwrite_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows and revenue per vendor before an accidental overwrite, after it and once restored."""
    table = create_trips_table(spark, data_dir)
    with suppress(SchemaMismatchError):
        table.overwrite(read_feed(spark, data_dir, "green_february"))
    table.overwrite(read_feed(spark, data_dir, "green_appends"))
    restored_version = table.restore(0)
    return aggregate_totals_by_vendor(
        read_versions(table, range(restored_version.number + 1)), "table_version"
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of a month's maintenance, with rows changed and written per operation."""
    table = create_trips_table(spark, data_dir)
    table.append(read_feed(spark, data_dir, "green_appends"))
    set_rate_code(table, vendor=4, rate_code=2)
    delete_refunds(table)
    table.append(read_feed(spark, data_dir, "green_february"), add_columns=True)
    return table.history()


def table_repair_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each command run to repair a named table that rejects a new constraint."""
    table = NamedTable(spark, f"{create_temp_database(spark)}.green_trips")
    table.create(read_feed(spark, data_dir, "green_trips"), partition_by="vendorid")
    passenger_check = "passenger_count is null or passenger_count <= 6"
    commands = [
        (
            "append",
            None,
            lambda _: table.append(read_feed(spark, data_dir, "green_appends")),
        ),
        ("add_check", passenger_check, partial(table.add_check, "few_passengers")),
        ("delete", "total_amount <= 0", table.delete),
        (
            "update",
            "passenger_count > 6",
            partial(table.update, {"passenger_count": "NULL"}),
        ),
        (
            "add_check",
            passenger_check,
            partial(table.add_check, "few_passengers_after_repair"),
        ),
        ("update", "vendorid = 4", partial(table.update, {"passenger_count": "7"})),
    ]
    report = []
    for command_no, (operation, predicate, run_command) in enumerate(commands, 1):
        before = table.version()
        with suppress(RuleViolationError):
            run_command(predicate)
        after = table.version()
        accepted = after.number > before.number
        *change_counts, predicate = astuple(
            after.effect if accepted else Effect(predicate=predicate)
        )
        row_count = spark.table(table.name).count()
        report.append(
            (
                command_no,
                operation,
                predicate,
                accepted,
                *change_counts,
                after.number,
                row_count,
            )
        )
    schema = (
        "command_no int, operation string, predicate string, accepted boolean,"
        " rows_inserted bigint, rows_updated bigint, rows_deleted bigint, table_version bigint,"
        " row_count bigint"
    )
    return from_rows(spark, report, schema)


def table_drop_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what catalog readers see as a named table is loaded, dropped and recreated."""
    table = NamedTable(spark, f"{create_temp_database(spark)}.green_trips")
    path_table = VersionedTable(spark, table.path)
    february_df = read_feed(spark, data_dir, "green_february")
    steps = [
        lambda: table.create(
            read_feed(spark, data_dir, "green_trips"), partition_by="vendorid"
        ),
        lambda: path_table.append(read_feed(spark, data_dir, "green_appends")),
        lambda: add_max_passengers_check(table, 9),
        table.drop,
        table.drop,
        lambda: table.create(february_df, partition_by="vendorid"),
        lambda: path_table.append(february_df),
    ]
    report = []
    for step_no, step in enumerate(steps, 1):
        with suppress(RuleViolationError):
            step()
        exists = spark.catalog.tableExists(table.name)
        state = [None] * 5
        if exists:
            df = spark.table(table.name)
            version = table.version()
            counts = df.selectExpr("count(*)", "count_if(passenger_count > 9)").first()
            state = [version.number, len(df.columns), len(version.checks), *counts]
        report.append((step_no, exists, *state))
    schema = (
        "step_no int, table_exists boolean, table_version bigint, column_count int,"
        " check_count int, row_count bigint, crowded_rows bigint"
    )
    return from_rows(spark, report, schema)


def table_expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of four versions stay readable under 7-day retention, and the bytes freed."""
    timestamps = map(
        utc, ["2025-02-01", "2025-02-02", "2025-02-03", "2025-02-12", "2025-02-13"]
    )
    table = create_trips_table(spark, data_dir, clock=lambda: next(timestamps))
    table.overwrite(read_feed(spark, data_dir, "green_trips"))
    table.append(read_feed(spark, data_dir, "green_appends"))
    delete_refunds(table)
    expiry = table.expire(timedelta(days=7))

    report = []
    for number in range(table.version().number + 1):
        try:
            totals = (
                table.read(number).selectExpr("count(*)", "sum(total_amount)").first()
            )
            report.append((number, True, *totals, expiry.freed_bytes))
        except VersionExpiredError:
            report.append((number, False, None, None, expiry.freed_bytes))
    schema = (
        "table_version bigint, readable boolean, row_count bigint, total_amount double,"
        " freed_bytes bigint"
    )
    return from_rows(spark, report, schema)


def table_format_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime and storage for the same workload on plain Parquet and a versioned table."""
    feed_dfs = (
        read_feed(spark, data_dir, feed) for feed in ("green_trips", "green_changes")
    )
    return compare_formats(*feed_dfs, vendor=4, rate_code=2)
