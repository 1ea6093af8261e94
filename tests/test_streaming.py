"""Tests for streaming jobs with restarts, batch replays, and late or invalid rows."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelake.functions.times import DAY, Period
from farelake.schemas import DELIVERED_RIDE, GREEN_TRIP, YELLOW_RIDE, ZONE
from farelake.streaming import jobs
from farelake.streaming.stream import FileStream
from farelake.tables.versioned import stop_before_publishing
from tests.compare import bag
from tests.rows import at, record, ride, trip


@pytest.fixture
def stream(spark, tmp_path):
    return FileStream(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


@pytest.fixture
def land(stream, frame):
    """Return a function that writes rows to the landing directory as a single new file."""

    def write(schema, *rows):
        frame(schema, *rows).coalesce(1).write.parquet(stream.landing, mode="append")

    return write


def run_with_replay(stream, start_query):
    """Run a job, then restart it and replay its last batch.

    Simulates a crash after the batch is published but before the checkpoint commit.
    """
    start_query().awaitTermination()
    commits_dir = Path(stream.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    start_query().awaitTermination()


def test_ingest_is_exactly_once_after_failure_between_bronze_and_silver(
    stream, land, new_table
):
    bronze = new_table("bronze")
    silver = new_table("silver")
    land(YELLOW_RIDE, ride(), ride(), ride(totalamount=0.0))
    failing_silver = new_table("silver", audit=stop_before_publishing)
    with pytest.raises(StreamingQueryException, match="not published"):
        jobs.ingest_rides(stream, bronze, failing_silver).awaitTermination()
    jobs.ingest_rides(stream, bronze, silver).awaitTermination()
    assert (bronze.read().count(), silver.read().count()) == (3, 2)
    assert stream.landing in bronze.read().first().filename


def test_invalid_ride_id_fails_stream_before_silver_write(stream, land, new_table):
    silver = new_table("silver")
    land(YELLOW_RIDE, ride(), ride(rideid=None))
    with pytest.raises(StreamingQueryException, match="Valid_RideId"):
        jobs.ingest_rides(stream, new_table("bronze"), silver).awaitTermination()
    assert silver.read().isEmpty()


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    stream, land, new_table
):
    bronze = new_table("bronze")
    silver = new_table("silver")
    land(YELLOW_RIDE, ride())
    for checkpoint in (stream.checkpoint, f"{stream.checkpoint}-new"):
        jobs.ingest_rides(
            replace(stream, checkpoint=checkpoint), bronze, silver
        ).awaitTermination()
    assert silver.read().count() == 2


def test_zone_summary_is_published_after_every_batch(stream, land, frame, new_table):
    gold = new_table()
    zones_df = frame(ZONE, (1, "North", "Wharf", None))
    stream = replace(stream, files_per_batch=1)
    for _ in range(2):
        land(YELLOW_RIDE, ride())
    run_with_replay(stream, lambda: jobs.summarise_zones(stream, zones_df, gold))
    assert gold.version().number == 2
    assert [gold.read(version).first().totalrides for version in (1, 2)] == [1, 2]


def test_late_ride_updates_hourly_demand_after_future_dated_ride(
    stream, land, new_table
):
    demand = new_table()
    for rides in (
        [ride(), ride(pickuptime=at(200 * DAY))],
        [ride(pickuptime=at(3599))],
    ):
        land(YELLOW_RIDE, *rides)
        run_with_replay(stream, lambda: jobs.count_hourly_demand(stream, demand))
    assert [row.rides for row in demand.read().sort("hour_start").collect()] == [2, 1]
    assert demand.version().rows_written == 1


def test_out_of_order_ride_updates_cab_totals_but_not_location(stream, land, new_table):
    status = new_table()
    for row in (
        ride(droptime=at(900), droplocationid=9),
        ride(cabnumber=" cab", droptime=at(60)),
    ):
        land(YELLOW_RIDE, row)
        run_with_replay(stream, lambda: jobs.track_cabs(stream, status))
    latest_df = jobs.get_latest_cab_status(status).read()
    assert bag(latest_df.drop("last_droptime")) == {("CAB", 2, 20.0, 9): 1}


def test_trips_are_deduplicated_across_restarts(stream, land, new_table):
    target = new_table()
    for trips in ([trip(), trip()], [trip(ratecodeid=None), trip(vendorid=2)]):
        land(GREEN_TRIP, *trips)
        run_with_replay(
            stream, lambda: jobs.clean_trips(stream, Period.month("2025-01"), target)
        )
    assert bag(target.read().select("vendorid")) == {(1,): 1, (2,): 1}
    assert not Path(stream.checkpoint, "state").exists()


def test_periodic_compaction_limits_slice_count(stream, land, new_table):
    bronze = new_table("bronze")
    silver = new_table("silver")
    for _ in range(7):
        land(YELLOW_RIDE, ride())
    stream = replace(stream, files_per_batch=1, compact_every=3)
    jobs.ingest_rides(stream, bronze, silver).awaitTermination()
    for table in (bronze, silver):
        assert (table.read().count(), len(table.version().slices)) == (7, 2)


def test_running_query_processes_files_as_they_arrive(stream, land, new_table):
    target = new_table()
    stream = replace(stream, every="100 milliseconds", state_partitions=2)
    land(GREEN_TRIP, trip())
    query = jobs.clean_trips(stream, Period.month("2025-01"), target)
    try:
        query.processAllAvailable()
        land(GREEN_TRIP, trip(), trip(vendorid=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(target.read().select("vendorid")) == {(1,): 1, (2,): 1}


def test_older_record_never_replaces_newer_record(stream, land, new_table):
    rides = new_table("rides")
    quarantine = new_table("quarantine")
    for records in (
        [record(2, 1), record(2, 2, rideid=0)],
        [record(1, 9), record(1, 8, rideid=2)],
    ):
        land(DELIVERED_RIDE, *records)
        run_with_replay(stream, lambda: jobs.upsert_rides(stream, rides, quarantine))
    assert bag(rides.read().select("rideid", "record_id")) == bag([(1, 1), (2, 8)])
    assert bag(quarantine.read().select("record_id")) == {(2,): 1}


def test_correction_batches_write_only_changed_rows_until_compaction(frame, new_table):
    table = new_table()
    table.declare(DELIVERED_RIDE)
    latest = jobs.latest_rides(table)
    rows_written = []
    for delivery in range(1, 6):
        corrected_and_new = [
            record(delivery, n, rideid=n) for n in (delivery, delivery + 1)
        ]
        redelivered = record(1, 1, rideid=1)
        latest.add(frame(DELIVERED_RIDE, *corrected_and_new, redelivered))
        rows_written.append(table.version().rows_written)
    assert rows_written == [2] * 5

    expected = bag([(n, min(n, 5)) for n in range(1, 7)])
    assert bag(latest.read().select("rideid", "delivery_no")) == expected
    latest.compact()
    assert bag(table.read().select("rideid", "delivery_no")) == expected
