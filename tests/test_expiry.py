"""Tests that expiry deletes files used only by expired versions, but never those of another run."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from farelake.errors import VersionExpiredError, VersionNotFound
from farelake.functions.times import utc
from farelake.sources.catalog import create_temp_database
from farelake.storage import ScratchSpace
from farelake.tables import NamedTable
from tests.compare import bag

SCHEMA = "vendor string, id int"
ROWS = [("a", 1), ("a", 1), ("b", 2), (None, 3), (None, None)]
ZERO_RETENTION = timedelta(0)


def days(*days_of_month):
    """Return a fake clock that steps through the given days of February 2025, one per call."""
    timestamps = (utc(f"2025-02-{day:02d}") for day in days_of_month)
    return lambda: next(timestamps)


def get_data_file_sizes(table):
    """Map each data file in the table directory to its size in bytes."""
    files = Path(urlparse(table.path).path).rglob("*.parquet")
    return {str(file): file.stat().st_size for file in files}


def get_referenced_files(table, *versions):
    return {
        urlparse(file.path).path for n in versions for file in table.files(n).collect()
    }


@pytest.mark.parametrize("partition_by", ["vendor", None])
def test_deletes_only_files_unreferenced_by_retained_versions(
    new_table, frame, partition_by
):
    table = new_table(clock=days(1, 2, 3, 12, 13, 13))
    table.create(frame(SCHEMA, *ROWS), partition_by=partition_by)
    table.overwrite(frame(SCHEMA, *ROWS))
    table.delete("id = 3")
    table.delete("id = 2")
    sizes_before = get_data_file_sizes(table)

    result = table.expire(timedelta(days=7))
    assert (
        get_data_file_sizes(table).keys()
        == get_referenced_files(table, 2, 3)
        < sizes_before.keys()
    )
    assert result == (
        sum(sizes_before.values()) - sum(get_data_file_sizes(table).values()),
        [],
    )
    assert bag(table.read(2)) == bag([row for row in ROWS if row[1] != 3])
    assert table.expire(timedelta(days=7)) == (0, [])


def test_expired_version_raises_for_all_readers(new_table, frame):
    writer = new_table(clock=days(1, 2, 8, 9, 9))
    reader = new_table()
    writer.create(frame(SCHEMA, *ROWS))
    writer.append(frame(SCHEMA, *ROWS))
    writer.expire(timedelta(days=7))
    assert reader.version(0).number == 0
    for retention_days in (7, 30):
        assert writer.expire(timedelta(days=retention_days)) == (0, [])
        for operation in (reader.read, reader.restore, reader.files):
            for as_of in (0, utc("2025-02-01 12:00:00")):
                with pytest.raises(VersionExpiredError):
                    operation(as_of)
    assert bag(reader.read_added(since=0)) == bag(ROWS)
    assert reader.history().count() == 2


def test_retains_files_of_restored_version(new_table, frame):
    table = new_table()
    table.create(frame(SCHEMA, *ROWS), partition_by="vendor")
    table.overwrite(frame(SCHEMA, ("../c=d", 4)))
    table.restore(0)
    assert table.expire(ZERO_RETENTION).freed_bytes
    assert get_data_file_sizes(table).keys() == get_referenced_files(table, 2)
    assert bag(table.read()) == bag(ROWS)


def test_directories_from_other_runs_are_reported_but_not_deleted(new_table, frame):
    new_table().create(frame(SCHEMA, *ROWS), partition_by="vendor")
    table = new_table()
    table.delete("vendor = 'b'")
    sizes_before = get_data_file_sizes(table)
    freed_bytes, (folder,) = table.expire(ZERO_RETENTION)
    assert (freed_bytes, get_data_file_sizes(table), Path(folder).name) == (
        0,
        sizes_before,
        "vendor=b",
    )


def test_named_table_returns_all_rows_after_expiry(spark, frame):
    table = NamedTable(spark, f"{create_temp_database(spark)}.trips")
    table.create(frame(SCHEMA, *ROWS), partition_by="vendor")
    table.delete("vendor = 'b'")
    assert table.expire(ZERO_RETENTION).freed_bytes
    table.append(frame(SCHEMA, ("b", 2)))
    assert bag(spark.table(table.name)) == bag(ROWS)


def test_rejects_invalid_requests(spark, new_table):
    with pytest.raises(VersionNotFound):
        new_table().expire(ZERO_RETENTION)
    with pytest.raises(ValueError):
        new_table().expire(timedelta(days=-1))
    with pytest.raises(ValueError):
        ScratchSpace(spark, "test").discard("../other")
