"""Tests for versioned tables: writes, validation, time travel and maintenance."""

import random
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.errors import (
    ConcurrentWriteError,
    RuleViolationError,
    SchemaMismatchError,
    RunAbortedError,
    TypeConversionError,
    VersionNotFound,
)
from farelake.functions.times import utc
from farelake.sources import catalog
from farelake.tables import Batch, NamedTable, VersionedTable, queries
from farelake.tables.versioned import stop_before_publishing
from tests.compare import bag

SCHEMA = "vendor int, id int, flag string"
ROWS = [
    (1, 1, "N"),
    (1, 1, "N"),
    (2, 2, "Y"),
    (2, None, ""),
    (None, 3, None),
    (None, None, None),
]


@pytest.fixture
def table(new_table, frame):
    table = new_table()
    table.create(frame(SCHEMA, *ROWS), partition_by="VENDOR")
    return table


def get_data_files(table, as_of=None):
    return {(file.partition_value, file.path) for file in table.files(as_of).collect()}


def list_table_folder(table):
    return sorted(path.name for path in Path(table.path).iterdir())


def test_read_preserves_declared_column_order(table):
    assert table.read().columns == ["vendor", "id", "flag"]
    assert bag(table.read()) == bag(ROWS)


def test_create_fails_if_table_exists(table):
    with pytest.raises(FileExistsError):
        table.create(table.read())


def test_read_fails_for_missing_table_or_version(table, new_table):
    for version in (-1, 1):
        with pytest.raises(VersionNotFound):
            table.read(version)
    with pytest.raises(VersionNotFound):
        new_table("absent").read()


def test_append_resolves_columns_by_name_and_writes_only_new_rows(table, frame):
    version = table.append(frame("ID bigint, vendor string", (9, "3")))
    assert (version.number, version.rows_written, version.partition_by) == (
        1,
        1,
        "vendor",
    )
    assert bag(table.read()) == bag([*ROWS, (3, 9, None)])
    assert bag(table.read_added(since=0)) == bag([(3, 9, None)])
    assert bag(table.read(0)) == bag(ROWS)


@pytest.mark.parametrize("value", ["JUNK", "1.0", 1.5, 2**31, float("nan")])
def test_invalid_cast_fails_entire_write(table, value):
    entries_before = list_table_folder(table)
    with pytest.raises(TypeConversionError, match="'id'"):
        table.insert(["vendor", "id"], [(5, 5), (5, value)])
    assert table.version().number == 0
    assert list_table_folder(table) == entries_before


@pytest.mark.parametrize(
    ("column", "value"), [("n", utc("2025-01-01")), ("n", True), ("at", 5)]
)
def test_all_writes_reject_incompatible_types(spark, new_table, frame, column, value):
    table = new_table()
    table.create(frame("id int, n int, at timestamp", (1, None, None)))
    wrong_type_df = table.read().withColumn(column, F.lit(value))
    for write in (
        lambda: table.insert([column], [(value,)]),
        lambda: table.append(wrong_type_df),
        lambda: table.overwrite(wrong_type_df),
        lambda: table.update({column: F.lit(value)}),
        lambda: table.merge(wrong_type_df, ["id"], [column]),
    ):
        with pytest.raises(TypeConversionError, match=f"'{column}'"):
            write()
    assert table.version().number == 0


def test_insert_casts_strings_to_column_types(new_table):
    table = new_table()
    table.declare(StructType.fromDDL("n int, at timestamp, x double"))
    table.insert(
        ["at", "n", "x"],
        [("2025-01-01T00:15:34.000Z", "4", 1), ("2025-01-01", None, 2)],
    )
    stored_df = table.read().select("n", F.unix_seconds("at"), "x")
    midnight = utc("2025-01-01").timestamp()
    assert bag(stored_df) == bag([(4, midnight + 934, 1.0), (None, midnight, 2.0)])


def test_schema_evolution_is_opt_in_and_leaves_old_versions_unchanged(table, frame):
    extra_column_df = frame(f"toll double, {SCHEMA}", (0.5, 1, 7, "N"))
    with pytest.raises(SchemaMismatchError, match="toll"):
        table.append(extra_column_df)
    table.append(extra_column_df, add_columns=True)
    assert bag(table.read()) == bag([*((*row, None) for row in ROWS), (1, 7, "N", 0.5)])
    assert table.read(0).columns == ["vendor", "id", "flag"]


def test_overwrite_preserves_schema_and_partitioning_by_default(table, frame):
    missing_column_df = frame("vendor int, id int", (7, 7))
    with pytest.raises(SchemaMismatchError, match="flag"):
        table.overwrite(missing_column_df)
    with pytest.raises(SchemaMismatchError, match="partitioning"):
        table.overwrite(table.read(), partition_by="id")
    assert table.overwrite(table.read().filter("vendor = 1")).partition_by == "vendor"
    assert bag(table.read()) == bag(ROWS[:2])
    table.overwrite(missing_column_df, replace_schema=True)
    assert bag(table.read()) == bag([(7, 7)])


def test_restore_recovers_rows_and_schema_without_copying_files(table, frame):
    table.overwrite(frame("x int", (1,)), replace_schema=True)
    assert table.restore(0).number == 2
    assert bag(table.read()) == bag(ROWS)
    assert get_data_files(table) == get_data_files(table, 0)


def test_update_uses_original_values_and_rewrites_only_affected_partitions(table):
    table.update(
        {"id": "length(flag)", "FLAG": "string(id)"}, where="vendor = 2 AND id > 0"
    )
    assert bag(table.read()) == bag([*ROWS[:2], (2, 1, "2"), *ROWS[3:]])
    assert {value for value, _ in get_data_files(table) ^ get_data_files(table, 0)} == {
        "2"
    }


def test_delete_rewrites_only_affected_chunk_of_large_partition(spark, new_table):
    table = new_table(tasks_per_chunk=2)
    df = spark.range(0, 800, numPartitions=8).withColumn("vendor", F.lit(1))
    table.create(df, partition_by="vendor")
    assert table.delete("id = 5").rows_written == 199
    assert bag(table.read()) == bag(df.filter("id != 5"))


def test_update_can_move_rows_to_another_partition(table):
    table.update({"vendor": "1"}, where="vendor IS NULL")
    assert table.read().filter("vendor = 1").count() == 4


def test_update_rejects_invalid_cast(table):
    with pytest.raises(TypeConversionError, match="'id'"):
        table.update({"id": "flag"}, where="flag = 'Y'")


def test_delete_keeps_rows_whose_condition_is_null(table):
    table.delete("id <= 2")
    assert bag(table.read()) == bag(ROWS[3:])
    assert table.delete("id <= 2").rows_written == 0
    table.delete("true")
    assert table.read().isEmpty()
    assert bag(table.read(0)) == bag(ROWS)


def brute_force_merge(target, changes):
    def find_matches(row, candidates):
        return [
            other
            for other in candidates
            if None not in row[:2] and other[:2] == row[:2]
        ]

    flags = [{change[2] for change in find_matches(row, changes)} for row in target]
    updated = [
        (*row[:2], *new, row[3]) if len(new) == 1 else row
        for row, new in zip(target, flags)
    ]
    matched = [change for change in changes if find_matches(change, target)]
    conflicts = [
        row for row in matched if len({m[2] for m in find_matches(row, changes)}) > 1
    ]
    return updated + [change for change in changes if change not in matched], conflicts


def test_merge_matches_brute_force(new_table, frame):
    rng = random.Random(1)
    schema = f"{SCHEMA}, fare int"
    choices = ([1, 2, None], [*range(40), None], ["Y", "Y ", None], [1, 2])
    target, changes = (
        [tuple(map(rng.choice, choices)) for _ in range(n)] for n in (150, 120)
    )
    table = new_table()
    quarantine = new_table("disputed")
    table.create(frame(schema, *target), partition_by="vendor")

    table.merge(
        frame(schema, *changes), ["vendor", "id"], ["flag"], set_aside=quarantine
    )
    expected, conflicts = brute_force_merge(target, changes)
    assert conflicts and bag(quarantine.read()) == bag(conflicts)
    assert bag(table.read()) == bag(expected)
    assert table.version().metrics == {
        "disputed_keys": len({row[:2] for row in conflicts})
    }

    rerun_version = table.merge(frame(schema, *changes), ["vendor", "id"], ["flag"])
    null_key_rows = [change for change in changes if None in change[:2]]
    assert rerun_version.rows_written == len(null_key_rows)
    assert bag(table.read()) == bag(expected + null_key_rows)


def test_versions_are_immutable_across_random_writes(spark, new_table, frame):
    rng = random.Random(6)
    schema = f"{SCHEMA}, fare int"
    choices = ([1, 2, 3, None], [*range(30), None], ["Y", "N", None], range(5))
    table = new_table(tasks_per_chunk=2)
    snapshots = [[]]
    table.declare(StructType.fromDDL(schema), partition_by="vendor")
    operations = ["append", "merge", "update", "delete", "compact", "restore"] * 2
    for operation in ["append", *rng.sample(operations, len(operations))]:
        rows, fare = snapshots[-1], rng.randrange(5)
        batch = [tuple(map(rng.choice, choices)) for _ in range(20)]
        match operation:
            case "append":
                table.append(frame(schema, *batch))
                rows = rows + batch
            case "merge":
                table.merge(frame(schema, *batch), ["vendor", "id"], ["flag"])
                rows, _ = brute_force_merge(rows, batch)
            case "update":
                table.update({"vendor": "3"}, where=f"fare = {fare}")
                rows = [(3, *row[1:]) if row[3] == fare else row for row in rows]
            case "delete":
                table.delete(f"fare = {fare} AND flag != 'Y'")
                rows = [row for row in rows if row[2:] != ("N", fare)]
            case "compact":
                table.compact()
            case "restore":
                version = rng.randrange(1, len(snapshots))
                table.restore(version)
                rows = snapshots[version]
        snapshots.append(rows)

    reader = VersionedTable(spark, table.path)
    assert reader.version().number == len(snapshots) - 1
    assert [bag(reader.read(v)) for v in range(len(snapshots))] == list(
        map(bag, snapshots)
    )
    first = bag(snapshots[1])
    last = bag(snapshots[-1])
    changed = [
        (*row, first[row], last[row]) for row in first | last if first[row] != last[row]
    ]
    assert bag(reader.diff(1, len(snapshots) - 1)) == bag(changed)


def test_merge_quarantines_conflicts_once_and_only_after_validation(
    spark, table, new_table, frame
):
    quarantine = new_table("disputed")
    conflicts = [(2, 2, "A"), (2, 2, "B")]
    table.add_check("small", "id IS NULL OR id <= 9")

    def merge(target, *extra_rows):
        target.merge(
            frame(SCHEMA, *conflicts, *extra_rows),
            ["id"],
            ["flag"],
            set_aside=quarantine,
        )

    with pytest.raises(RuleViolationError):
        merge(table, (1, 10, "N"))
    with pytest.raises(RunAbortedError):
        merge(VersionedTable(spark, table.path, audit=stop_before_publishing))
    assert not quarantine.exists()
    # A failing clock aborts the merge after the quarantine write but before the target commit.
    with pytest.raises(RunAbortedError):
        merge(
            VersionedTable(
                spark, table.path, clock=lambda: stop_before_publishing(None)
            )
        )
    merge(table)
    assert bag(quarantine.read()) == bag(conflicts)


def test_history_records_changes_per_operation(table, frame):
    table.update({"flag": "'Y'"}, where="id = 1")
    table.delete("id = 2")
    table.merge(
        frame(SCHEMA, (1, 1, "N"), (5, 3, None), *[(5, None, "N")] * 3),
        ["id"],
        ["flag"],
    )
    table.add_check("small", "id IS NULL OR id < 9")
    table.overwrite(frame(SCHEMA, ROWS[0]), metrics={"checked": 4})
    history_df = table.history().sort("table_version")
    assert [row[2:7] for row in history_df.collect()] == [
        ("create", None, 6, 0, 0),
        ("update", "id = 1", 0, 2, 0),
        ("delete", "id = 2", 0, 0, 1),
        ("merge", None, 3, 2, 0),
        ("add check", "id IS NULL OR id < 9", 0, 0, 0),
        ("overwrite", None, 1, 0, 8),
    ]
    assert history_df.tail(1)[0].metrics == '{"checked":4}'


def test_merge_column_names_are_case_insensitive(table, frame):
    table.merge(
        frame("VENDOR int, Id int, Flag string", (2, 2, "N")),
        ["Vendor", "ID"],
        ["FLAG"],
    )
    assert table.read().columns == ["vendor", "id", "flag"]
    assert bag(table.read().filter("id = 2")) == bag([(2, 2, "N")])


def test_merge_rejects_invalid_cast_in_matched_row(table, frame):
    changes_df = frame("vendor int, id string, flag string", (2, "two", "Y"))
    with pytest.raises(TypeConversionError):
        table.merge(changes_df, ["vendor", "flag"], ["id"])


def test_upsert_keeps_latest_row_regardless_of_arrival_order(new_table, frame):
    table = new_table()
    schema = "id int, seen int, flag string"
    table.declare(StructType.fromDDL(schema))
    table.upsert(
        frame(schema, (1, 5, "a"), (1, 4, "b"), (None, 1, "c")), ["id"], order=["seen"]
    )
    table.upsert(
        frame(schema, (1, 3, "d"), (None, 2, None), (2, 1, "e")), ["id"], order=["seen"]
    )
    assert bag(table.read()) == bag([(1, 5, "a"), (None, 2, None), (2, 1, "e")])
    stale_and_duplicate_df = frame(schema, (1, 4, "z"), (2, 1, "e"))
    assert (
        table.upsert(stale_and_duplicate_df, ["id"], order=["seen"]).rows_written == 0
    )
    table.upsert(frame(schema, (1, 0, "f")), ["id"])
    assert bag(table.read().filter("id = 1")) == bag([(1, 0, "f")])


@pytest.mark.parametrize(
    ("kind", "one", "other"),
    [("date", date(2025, 1, 1), None), ("string", "007", "a/b='c' %20\\")],
)
def test_replace_partition_preserves_other_partitions(
    new_table, frame, kind, one, other
):
    table = new_table()
    table.declare(StructType.fromDDL(f"part {kind}, n int"), partition_by="part")
    for value, n in ((one, 1), (other, 2), (other, 3)):
        table.replace_partition(value, frame("n int", (n,)))
    assert bag(table.read()) == bag([(one, 1), (other, 3)])
    table.replace_partition(one, frame("n int"))
    assert bag(table.read()) == bag([(other, 3)])


def test_empty_string_partition_value_is_rejected(new_table, frame):
    with pytest.raises(RuleViolationError, match="not_empty"):
        new_table().create(frame(SCHEMA, *ROWS), partition_by="flag")


def test_check_constraint_applies_to_existing_rows_and_all_writers(spark, table, frame):
    with pytest.raises(RuleViolationError) as exc_info:
        table.add_check("small", "id IS NULL OR id <= 1")
    assert (exc_info.value.checked_rows, exc_info.value.violations) == (6, {"small": 2})
    assert table.add_check("small", "id IS NULL OR id <= 9").number == 1

    other_writer = VersionedTable(spark, table.path)
    invalid_df = frame(SCHEMA, (1, 10, "N"))
    for write in (
        lambda: other_writer.append(invalid_df),
        lambda: other_writer.overwrite(invalid_df),
        lambda: other_writer.update({"id": "id * 5"}),
        lambda: other_writer.merge(invalid_df, ["id"], ["flag"]),
    ):
        with pytest.raises(RuleViolationError, match="small"):
            write()
    assert table.drop_check("small").number == 2
    assert other_writer.append(invalid_df).number == 3


def test_batch_append_is_idempotent(table, frame):
    for batch_id in (0, 0, 1, 0):
        table.append(frame(SCHEMA, (5, batch_id, "N")), batch=Batch("feed", batch_id))
    table.append(frame(SCHEMA, (5, 9, "N")), batch=Batch("other feed"))
    assert sorted(row.id for row in table.read().filter("vendor = 5").collect()) == [
        0,
        1,
        9,
    ]


def test_aborted_write_is_not_visible(spark, table, frame):
    failing_writer = VersionedTable(spark, table.path, audit=stop_before_publishing)
    with pytest.raises(RunAbortedError):
        failing_writer.append(frame(SCHEMA, (1, 8, "N")))
    table.append(frame(SCHEMA, (1, 9, "N")))
    assert bag(table.read(1)) == bag([*ROWS, (1, 9, "N")])


def test_slower_concurrent_writer_is_rejected(spark, table, frame):
    slow_writer = VersionedTable(
        spark, table.path, audit=lambda df: table.delete("vendor = 1")
    )
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(frame(SCHEMA, (1, 8, "N")))
    assert bag(table.read()) == bag(ROWS[2:])


def test_time_travel_by_timestamp_handles_clock_moving_backwards(new_table, frame):
    clock_times = map(utc, ["2025-02-01", "2025-02-03", "2025-02-02"])
    table = new_table(clock=lambda: next(clock_times))
    for n in range(3):
        table.overwrite(frame("n int", (n,)))
    timestamps = ["2025-02-01", "2025-02-02 23:59:59", "2025-02-03", "2030-01-01"]
    assert [table.version(utc(timestamp)).number for timestamp in timestamps] == [
        0,
        0,
        1,
        2,
    ]
    with pytest.raises(VersionNotFound):
        table.read(utc("2025-01-31 23:59:59"))
    history_df = (
        table.history().sort("committed_at").select("table_version", "operation")
    )
    assert history_df.collect() == [(0, "create"), (1, "overwrite"), (2, "overwrite")]


def test_diff_counts_duplicates_in_files_shared_between_versions(table, frame):
    table.append(frame(f"{SCHEMA}, toll int", (1, 1, "N", None)), add_columns=True)
    table.update({"flag": "'N'"}, where="id = 2")
    assert bag(table.diff(0, 2)) == bag(
        [(1, 1, "N", None, 2, 3), (2, 2, "Y", None, 1, 0), (2, 2, "N", None, 0, 1)]
    )


def test_compaction_merges_small_files_only(spark, new_table):
    table = new_table()
    df = spark.range(0, 4000, numPartitions=12).selectExpr(
        "int(id = 0) AS part", "hash(id) AS x"
    )
    table.create(df, partition_by="part")
    partition_bytes = (
        table.files()
        .filter("partition_value = '0'")
        .agg(F.sum("size_bytes"))
        .first()[0]
    )

    table.compact(target_file_bytes=partition_bytes // 3 + 1)
    assert 1 <= len(get_data_files(table) - get_data_files(table, 0)) <= 3
    assert {value for value, _ in get_data_files(table) & get_data_files(table, 0)} == {
        "1"
    }
    assert bag(table.read()) == bag(df)


def test_compaction_skips_large_files_in_partition(spark, new_table, frame):
    table = new_table()
    table.create(spark.range(0, 5000, numPartitions=1).selectExpr("hash(id) AS x"))
    for x in range(2):
        table.append(frame("x int", (x,)))
    assert table.compact(target_file_bytes=20_000).rows_written == 2
    assert table.compact(target_file_bytes=20_000).rows_written == 0
    assert (len(get_data_files(table)), table.read().count()) == (2, 5002)


def test_daily_files_are_compacted_to_one_per_vendor(spark, harsh_dir, harsh_duck):
    days_per_vendor = harsh_duck.sql(
        "SELECT vendorid, count(DISTINCT [lpep_pickup_datetime::DATE]) FROM green_trips GROUP BY 1"
    )
    report = queries.table_compact(spark, harsh_dir).collect()
    assert {row.vendorid: row.files_before for row in report} == dict(
        days_per_vendor.fetchall()
    )
    assert {row.files_after for row in report} == {1}


def test_table_formats_have_equal_row_counts_and_update_one_partition(spark, harsh_dir):
    report = queries.table_format_comparison(spark, harsh_dir).collect()
    parquet = {row.operation: row for row in report if row.table_format == "parquet"}
    versioned = {
        row.operation: row for row in report if row.table_format == "versioned"
    }
    assert all(parquet[op].row_count == versioned[op].row_count for op in parquet)
    for metrics in (parquet, versioned):
        assert 0 < metrics["update"].bytes_written < metrics["write"].bytes_written / 2
    assert versioned["full_scan"].bytes_written == 0
    assert versioned["merge"].bytes_kept > parquet["merge"].bytes_kept


def test_sql_reads_latest_published_version_of_named_table(spark, frame):
    database = catalog.create_temp_database(spark)
    table = NamedTable(spark, f"{database.upper()}.Trips")

    def read_via_sql():
        return bag(spark.sql(f"SELECT * FROM {database}.trips"))

    table.create(
        frame(SCHEMA, *ROWS), partition_by="vendor", comment="The fleet's trips"
    )
    assert read_via_sql() == bag(ROWS)
    table.delete("id = 2")
    table.append(frame("toll int", (1,)), add_columns=True)
    assert read_via_sql() == bag(VersionedTable(spark, table.path).read())
    table.restore(0)
    assert read_via_sql() == bag(ROWS)
    assert catalog.describe_table(spark, table.name)["Comment"] == "The fleet's trips"

    VersionedTable(spark, table.path.removeprefix("file:")).delete("vendor = 1")
    assert read_via_sql() == bag(ROWS[2:])
    spark.sql(f"DROP VIEW {table.name}")
    table.register()
    assert read_via_sql() == bag(ROWS[2:])


def test_drop_removes_table_data_and_metadata(spark, frame):
    database = catalog.create_temp_database(spark)
    table = NamedTable(spark, f"{database}.trips")
    catalog.save_table(frame("n int", (1,)), f"{database}.other")
    table.create(frame(SCHEMA, *ROWS))
    table.add_check("small", "id IS NULL OR id <= 9")
    for _ in range(2):
        table.drop()
        assert not Path(table.path.removeprefix("file:")).exists()
    table_names = [
        t.name for t in spark.catalog.listTables(database) if not t.isTemporary
    ]
    assert table_names == ["other"] and spark.table(f"{database}.other").count() == 1

    version = table.create(frame("id int", (10,)))
    assert (version.number, version.checks) == (0, {})
    assert bag(spark.table(table.name)) == bag([(10,)])


def test_writing_to_copy_of_named_table_leaves_catalog_entry_unchanged(
    spark, frame, tmp_path
):
    table = NamedTable(spark, f"{catalog.create_temp_database(spark)}.trips")
    table.create(frame(SCHEMA, *ROWS))
    copy_path = shutil.copytree(table.path.removeprefix("file:"), tmp_path / "copy")
    VersionedTable(spark, str(copy_path)).delete("true")
    assert bag(spark.table(table.name)) == bag(ROWS)
