"""End-to-end job tests covering reruns, failures and restarts."""

import math
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farelake.errors import RuleViolationError, RunAbortedError, TypeConversionError
from farelake.functions.times import Period, utc
from farelake.plans import loads
from farelake.plans.admission import IngestResult, ingest_delivery, ingest_files
from farelake.plans.incremental import IncrementalGold
from farelake.plans.medallion import Medallion
from farelake.schemas import DELIVERED_RIDE, GREEN_TRIP, INT, YELLOW_RIDE, ZONE, declare
from farelake.sources import catalog
from farelake.sources.csv_files import read_exported
from farelake.sources.parquet import write_parquet
from farelake.storage import generate_unique_id
from farelake.tables import VersionedTable
from farelake.tables.versioned import stop_before_publishing
from tests.compare import bag
from tests.rows import record, ride, trip

JANUARY = Period.month("2025-01")
RIDE_DATASETS = ("rides_bronze", "rides_silver", "gold_by_location")


@pytest.fixture
def medallion(spark, frame, tmp_path):
    rides_path = str(tmp_path / "rides")
    zones_path = str(tmp_path / "zones")
    rows = [ride(), ride(vendorid=None, pickuplocationid=None), ride(totalamount=None)]
    write_parquet(frame(YELLOW_RIDE, *rows), rides_path)
    write_parquet(
        frame(ZONE, (1, "North", "Wharf", None), (0, None, None, None)), zones_path
    )
    return Medallion(spark, f"layers_{generate_unique_id()}", [rides_path], zones_path)


def get_dataset_versions(medallion):
    return [medallion.table(name).version().number for name in RIDE_DATASETS]


def test_refresh_records_rule_failures_and_table_metadata(spark, medallion):
    failure_counts = medallion.refresh()
    assert failure_counts["zones_silver"] == {"Valid_LocationId": 1}
    assert failure_counts["rides_silver"] == {
        "Valid_TotalAmount": 1,
        "Valid_TripDistance": 0,
        "Valid_RideId": 0,
    }
    gold_df = spark.table(f"{medallion.database}.gold_by_zone")
    assert bag(gold_df) == {("Wharf", "North", 1, 2, 10): 1}

    bronze = medallion.table("rides_bronze")
    silver = medallion.table("rides_silver")
    assert bronze.version().partition_by == "vendorid"
    assert silver.version().partition_by == "pickuplocationid"
    assert silver.version().metrics == {
        "checked_rows": 3,
        **failure_counts["rides_silver"],
    }
    assert catalog.describe_table(spark, bronze.name)["Comment"]
    assert "key" in spark.catalog.listColumns(bronze.name)[0].description
    (bronze_ts,), (silver_ts,) = (
        bag(table.read().select("createdon")) for table in (bronze, silver)
    )
    assert bronze_ts < silver_ts


def test_invalid_ride_id_leaves_silver_and_gold_unchanged(medallion, frame):
    medallion.refresh("gold_by_location")
    invalid_df = frame(YELLOW_RIDE, ride(rideid=0, totalamount=0.0))
    write_parquet(invalid_df, medallion.ride_paths[0], mode="append")
    with pytest.raises(RuleViolationError, match="Valid_RideId"):
        medallion.refresh("gold_by_location")
    assert get_dataset_versions(medallion) == [1, 0, 0]


def test_bronze_rejects_source_with_type_mismatch(medallion, frame):
    invalid_df = frame(YELLOW_RIDE, ride()).withColumn("passengercount", F.lit("two"))
    write_parquet(invalid_df, medallion.ride_paths[0], mode="overwrite")
    with pytest.raises(TypeConversionError, match="passengercount"):
        medallion.refresh("rides_bronze")


def test_restart_resumes_refresh_and_new_run_overwrites_it(medallion):
    with pytest.raises(RunAbortedError):
        aborting_medallion = replace(
            medallion, audits={"rides_silver": stop_before_publishing}
        )
        aborting_medallion.refresh("gold_by_location", run_id="monday")
    assert not medallion.table("rides_silver").exists()
    assert list(medallion.refresh("gold_by_location", run_id="monday")) == list(
        RIDE_DATASETS[1:]
    )

    first_report = medallion.reconcile("gold_by_location")
    medallion.refresh("gold_by_location", run_id="tuesday")
    assert get_dataset_versions(medallion) == [1, 1, 1]
    assert bag(medallion.reconcile("gold_by_location")) == bag(first_report)


def test_refresh_rejects_unknown_dataset(medallion):
    with pytest.raises(ValueError, match="platinum"):
        medallion.refresh("platinum")


def test_month_reload_is_atomic_and_preserves_other_months(spark, new_table, frame):
    table, day = new_table(), utc("2025-02-10")
    february_trip = trip(lpep_pickup_datetime=day, lpep_dropoff_datetime=day)
    raw_df = frame(GREEN_TRIP, trip(), february_trip)
    february_slices = loads.load_month(table, "2025-02", raw_df).slices
    loads.load_month(table, "2025-01", raw_df)

    late_df = frame(GREEN_TRIP, trip(), trip(vendorid=2))
    aborting_table = VersionedTable(spark, table.path, audit=stop_before_publishing)
    with pytest.raises(RunAbortedError):
        loads.load_month(aborting_table, "2025-01", late_df)
    assert bag(table.read().select("tripmonth")) == {(1,): 1, (2,): 1}
    assert february_slices < loads.load_month(table, "2025-01", late_df).slices
    assert bag(table.read().select("tripmonth")) == {(1,): 2, (2,): 1}


def test_repeated_export_keeps_csv_parquet_and_table_consistent(spark, frame, tmp_path):
    raw_df = frame(
        GREEN_TRIP, trip(), trip(lpep_pickup_datetime=utc("2025-01-02 00:00:00.123456"))
    )
    csv_path = str(tmp_path / "csv")
    parquet_path = str(tmp_path / "parquet")
    table = f"d{generate_unique_id()}.trips"
    export = partial(
        loads.export_trips,
        raw_df,
        JANUARY,
        csv_path=csv_path,
        parquet_path=parquet_path,
    )
    export(table=table)
    with pytest.raises(AnalysisException, match="already exists"):
        export(table=table)
    export(table=table, mode="overwrite")
    managed_df = spark.table(table)
    assert managed_df.count() == 2
    assert bag(managed_df) == bag(spark.read.parquet(parquet_path))
    assert bag(managed_df) == bag(read_exported(spark, csv_path, managed_df.schema))


def test_rejected_file_writes_no_rows(new_table, tmp_path):
    (tmp_path / "in").mkdir()
    contents = {"good": "a,b\n1,\n2,3,x\n", "bad": "a,b\n4,5\n6,x\n", "bare": "a,b\n"}
    for name, text in contents.items():
        (tmp_path / "in" / name).write_text(text)
    table = new_table()
    table.declare(declare(a=INT, b=INT))
    assert bag(ingest_files(table, str(tmp_path / "in"))) == bag(
        [
            ("good", 2, 0, None, True, 2),
            ("bad", 2, 1, "b", False, 0),
            ("bare", 0, 0, None, True, 0),
        ]
    )
    assert bag(table.read()) == bag([(1, None), (2, 3)])


def test_rejected_delivery_is_ingested_once_after_correction(new_table, frame):
    silver = new_table()
    records = [record(1, 1), record(1, 2, tripdistance=0.0)]
    invalid_df = frame(DELIVERED_RIDE, *records, record(1, 3, rideid=None))
    assert ingest_delivery(silver, 1, invalid_df) == IngestResult(
        3, 1, added_rows=0, table_version=0
    )
    assert ingest_delivery(
        silver, 2, frame(DELIVERED_RIDE, record(2, 4, rideid=2))
    ).accepted
    corrected_df = frame(DELIVERED_RIDE, *records)
    assert ingest_delivery(silver, 1, corrected_df) == IngestResult(
        2, 0, added_rows=1, table_version=2
    )
    assert ingest_delivery(silver, 1, corrected_df) == IngestResult(
        2, 0, added_rows=0, table_version=2
    )
    assert bag(silver.read().select("rideid")) == {(1,): 1, (2,): 1}


def test_gold_totals_recover_after_extreme_values_are_corrected(spark, frame, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path))
    amounts = {1: 0.1, 2: 1e30, 3: math.nan, 4: math.inf, 5: math.inf}
    gold.start(
        frame(YELLOW_RIDE, *(ride(rideid=n, totalamount=x) for n, x in amounts.items()))
    )

    def void_rides(delivery_no, *ride_ids):
        corrections = [
            record(delivery_no, n, rideid=n, totalamount=0.0) for n in ride_ids
        ]
        gold.apply(frame(DELIVERED_RIDE, *corrections))

    void_rides(1, 2, 3, 4)
    assert bag(gold.summary()) == {(1, 2, 2, 4.0, math.inf): 1}
    void_rides(2, 5)
    assert bag(gold.summary()) == {(1, 2, 1, 2.0, 0.1): 1}
    void_rides(3, 1)
    assert gold.summary().isEmpty()


def test_interrupted_delivery_is_applied_exactly_once(spark, frame, tmp_path):
    aborting_gold = IncrementalGold(spark, str(tmp_path))
    aborting_gold.start(frame(YELLOW_RIDE, ride(), ride()))
    aborting_gold.totals = VersionedTable(
        spark, aborting_gold.totals.path, audit=stop_before_publishing
    )
    updates_df = frame(
        DELIVERED_RIDE, record(5, 2, droplocationid=9), record(5, 1, droplocationid=8)
    )
    with pytest.raises(RunAbortedError):
        aborting_gold.apply(updates_df)

    gold = IncrementalGold(spark, str(tmp_path))
    assert gold.applied() == []
    for _ in range(2):
        gold.apply(updates_df)
    assert gold.applied() == [5]
    assert bag(gold.summary()) == {(1, 9, 1, 2.0, 10.0): 1}
    with pytest.raises(ValueError, match="older"):
        gold.apply(frame(DELIVERED_RIDE, record(4, 3)))
