"""The command line: one command for each job that a scheduler would run."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import VersionNotFound, WriteRefused
from farelake.functions.times import Period, utc
from farelake.operators.placement import split_batches
from farelake.plans import loads
from farelake.plans.admission import ingest_delivery
from farelake.plans.incremental import IncrementalGold
from farelake.plans.medallion import Medallion
from farelake.plans.warehouse import build_warehouse_load_task
from farelake.queries import QUERIES
from farelake.schemas import DELIVERED_RIDE
from farelake.session import build_session
from farelake.sources.catalog import create_database, get_database_name
from farelake.sources.local import from_rows
from farelake.sources.parquet import write_parquet
from farelake.streaming import jobs
from farelake.streaming.stream import FileStream
from farelake.tables import NamedTable, VersionedTable
from farelake.trips.lookups import get_latest_payment_labels
from farelake.trips.upkeep import merge_flags

log = logging.getLogger(__name__)

# Every option is described once, and means the same in all commands that take it.
_OPTIONS = {
    "trips": {"help": "CSV file or folder with green trips"},
    "zones": {"help": "the zone list: CSV for loads, Parquet otherwise"},
    "rides": {"help": "Parquet file or folder with yellow rides"},
    "deliveries": {"help": "Parquet file or folder with delivered rides"},
    "month": {"help": "the month to load, as yyyy-MM"},
    "table": {"help": "name of the table, as database.table"},
    "database": {"help": "name of the database"},
    "path": {"help": "folder of the table or tables"},
    "run-id": {"help": "name of this run; give it again to resume the run"},
    "datasets": {
        "help": "refresh only these and their inputs",
        "nargs": "+",
        "default": [],
    },
    "landing": {"help": "folder in which Parquet files land"},
    "every": {
        "help": "time between batches, such as '1 minute'; by default run until caught up"
    },
    "as-of": {"help": "a version number, or a time in ISO 8601"},
    "days": {
        "help": "keep the versions that were current in so many past days",
        "type": float,
    },
    "overwrite": {
        "help": "replace the copies of an earlier run",
        "action": "store_true",
    },
    "set": {"help": "assignments, each as column=SQL expression", "nargs": "+"},
    "where": {"help": "a SQL condition; null counts as false"},
    "check": {"help": "name of the check"},
    "payments": {
        "help": "Parquet file with the numbered JSON lines of the payment types"
    },
    "data": {"help": "folder with one Parquet table per feed"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def load_trips(spark: SparkSession, args: Namespace) -> None:
    """Clean a month of green trip files and replace the trips table."""
    loads.build_trip_load_task(args.trips, Period.month(args.month), args.table).run(
        spark, args.run_id
    )


def load_zones(spark: SparkSession, args: Namespace) -> None:
    """Replace the zones table."""
    loads.build_zone_load_task(args.zones, args.table).run(spark, args.run_id)


def load_all(spark: SparkSession, args: Namespace) -> None:
    """Load zones and then trips, as one run that can be resumed."""
    zones = loads.build_zone_load_task(args.zones, f"{args.database}.zones")
    trips = loads.build_trip_load_task(
        args.trips, Period.month(args.month), f"{args.database}.green_trips"
    )
    loads.run_workflow(spark, args.run_id, [zones, trips])


def load_month(spark: SparkSession, args: Namespace) -> None:
    """Load or reload one month of a table that holds many."""
    trips = loads.read_trip_files(spark, args.trips)
    loads.load_month(_table(spark, args), args.month, trips)


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish a month's clean trips as CSV and Parquet folders and a managed table."""
    loads.export_trips(
        loads.read_trip_files(spark, args.trips),
        Period.month(args.month),
        csv_path=f"{args.path}/csv",
        parquet_path=f"{args.path}/parquet",
        table=args.table,
        mode="overwrite" if args.overwrite else "error",
    )


def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Replace the table of both fleets' clean trips, with their zones and payment labels."""
    build_warehouse_load_task(
        green_trips=loads.read_trip_files(spark, args.trips),
        period=Period.month(args.month),
        yellow_rides=spark.read.parquet(args.rides),
        zones=spark.read.parquet(args.zones),
        payment_labels=get_latest_payment_labels(spark.read.parquet(args.payments)),
        table=args.table,
    ).run(spark, args.run_id)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append raw green trips to a table, creating it partitioned by vendor if need be."""
    table = _table(spark, args)
    trips = loads.read_trip_files(spark, args.trips)
    table.declare(trips.schema, partition_by="vendorid")
    table.append(trips)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into a table of raw green trips; disputed ones go to <path>-disputed."""
    table = _table(spark, args)
    disputed = VersionedTable(spark, f"{table.path}-disputed")
    merge_flags(table, loads.read_trip_files(spark, args.trips), set_aside=disputed)


def update(spark: SparkSession, args: Namespace) -> None:
    """Set columns in the rows that meet a condition."""
    assignments = (assignment.partition("=") for assignment in args.set)
    _table(spark, args).update(
        {name.strip(): value for name, _, value in assignments}, args.where
    )


def delete(spark: SparkSession, args: Namespace) -> None:
    """Remove the rows that meet a condition."""
    _table(spark, args).delete(args.where)


def add_check(spark: SparkSession, args: Namespace) -> None:
    """Bind all rows of a table, stored and future, to a condition."""
    _table(spark, args).add_check(args.check, args.where)


def drop_check(spark: SparkSession, args: Namespace) -> None:
    """Release a table from a check."""
    _table(spark, args).drop_check(args.check)


def drop(spark: SparkSession, args: Namespace) -> None:
    """Drop a named table with its files, history and checks, if it exists."""
    create_database(spark, get_database_name(spark, args.table))
    NamedTable(spark, args.table).drop()


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a table's versions, latest first."""
    return _table(spark, args).history().sort("table_version", ascending=False)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a table as it is, or as it was."""
    return _table(spark, args).read(_parse_as_of(args.as_of) if args.as_of else None)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Make an earlier version of a table its latest."""
    _table(spark, args).restore(_parse_as_of(args.as_of))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table's small files into large ones."""
    _table(spark, args).compact()


def expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give up a table's old versions, and list the folders that may now be removed."""
    expiry = _table(spark, args).expire(timedelta(days=args.days))
    return from_rows(
        spark, [(folder,) for folder in expiry.left_folders], "folder string"
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the bronze, silver and gold datasets, and show how they reconcile."""
    medallion = Medallion(spark, args.database, [args.rides], args.zones)
    medallion.refresh(*args.datasets, run_id=args.run_id)
    return medallion.reconcile(*args.datasets)


def admit(spark: SparkSession, args: Namespace) -> None:
    """Append deliveries to a silver table, except those that have a bad ride id."""
    silver = VersionedTable(spark, args.path)
    for number, rides in split_batches(_read_deliveries(spark, args), "delivery_no"):
        log.info("delivery %d: %s", number, ingest_delivery(silver, number, rides))


def apply_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the summary by location up to date with the deliveries that it does not have yet."""
    gold = IncrementalGold(spark, args.path)
    gold.start(spark.read.parquet(args.rides))
    gold.apply(_read_deliveries(spark, args))
    return gold.summary()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job. Its tables and its checkpoint lie under --path."""
    files = FileStream(
        spark, args.landing, f"{args.path}/checkpoint-{args.job}", every=args.every
    )

    def table(name: str) -> VersionedTable:
        return VersionedTable(spark, f"{args.path}/{name}")

    match args.job:
        case "rides":
            running = jobs.ingest_rides(files, table("bronze"), table("silver"))
        case "zones" if args.zones:
            running = jobs.summarise_zones(
                files, spark.read.parquet(args.zones), table("by_zone")
            )
        case "demand":
            running = jobs.count_hourly_demand(files, table("hourly_demand"))
        case "cabs":
            running = jobs.track_cabs(files, table("cab_status"))
        case "trips" if args.month:
            running = jobs.clean_trips(
                files, Period.month(args.month), table("clean_trips")
            )
        case "deliveries":
            running = jobs.upsert_rides(
                files, table("latest_rides"), table("quarantine")
            )
        case _:
            raise SystemExit(
                "the job 'zones' needs --zones, and the job 'trips' needs --month"
            )
    running.awaitTermination()


def latest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each cab's or ride's latest state, as the streaming job under --path has it."""
    if args.job == "cabs":
        return jobs.get_latest_cab_status(
            VersionedTable(spark, f"{args.path}/cab_status")
        ).read()
    return jobs.latest_rides(VersionedTable(spark, f"{args.path}/latest_rides")).read()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a data folder."""
    return QUERIES[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def add(
        run: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in f"{required} {optional}".split():
            is_required = option in required.split()
            command.add_argument(
                f"--{option}", required=is_required, **_OPTIONS[option]
            )
        return command

    def add_for_table(run: Callable, required: str = "", optional: str = "") -> None:
        either = add(run, required, optional).add_mutually_exclusive_group(
            required=True
        )
        for option in ("table", "path"):
            either.add_argument(f"--{option}", **_OPTIONS[option])

    add(load_trips, "trips month table", "run-id")
    add(load_zones, "zones table", "run-id")
    add(load_all, "zones trips month database run-id")
    add(export, "trips month path table", "overwrite")
    add(warehouse, "trips month rides zones payments table", "run-id")
    add_for_table(load_month, "trips month")
    add_for_table(append, "trips")
    add_for_table(merge, "trips")
    add_for_table(update, "set where")
    add_for_table(delete, "where")
    add_for_table(add_check, "check where")
    add_for_table(drop_check, "check")
    add(drop, "table")
    add_for_table(history, optional="output")
    add_for_table(show, optional="as-of output")
    add_for_table(restore, "as-of")
    add_for_table(compact)
    add_for_table(expire, "days output")
    add(refresh, "rides zones database", "datasets run-id output")
    add(admit, "deliveries path")
    add(apply_deliveries, "rides deliveries path", "output")
    add(stream, "landing path", "every zones month").add_argument(
        "job", choices=["rides", "zones", "demand", "cabs", "trips", "deliveries"]
    )
    add(latest, "path", "output").add_argument("job", choices=["cabs", "deliveries"])
    add(query, "data", "output").add_argument(
        "name", choices=sorted(QUERIES), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command; return 1 if its input was refused or its table was not found."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (WriteRefused, VersionNotFound) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        write_parquet(result, args.output)
    elif result is not None:
        result.show(truncate=40)
    return 0


def _table(spark: SparkSession, args: Namespace) -> VersionedTable:
    if args.path:
        return VersionedTable(spark, args.path)
    create_database(spark, get_database_name(spark, args.table))
    return NamedTable(spark, args.table)


def _parse_as_of(text: str) -> int | datetime:
    return int(text) if text.isdigit() else utc(text)


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(DELIVERED_RIDE).parquet(args.deliveries)
