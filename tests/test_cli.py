"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from farelake.cli import main
from farelake.schemas import DELIVERED_RIDE, YELLOW_RIDE, ZONE
from farelake.sources.parquet import write_parquet
from farelake.storage import generate_unique_id
from tests.compare import bag
from tests.rows import record, ride


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands @ to the temp directory and returns the exit code."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def csv_inputs(tmp_path):
    template = "header\n2,2025-01-05 10:00:00,2025-01-05 10:10:00,{flag},1,7,8,1,2.5\n"
    (tmp_path / "trips.csv").write_text(template.format(flag="N"))
    (tmp_path / "changes.csv").write_text(template.format(flag="Y"))
    (tmp_path / "zones.csv").write_text("header\n7,North,Wharf,Inner\n")


@pytest.fixture
def parquet_inputs(frame, tmp_path):
    write_parquet(frame(YELLOW_RIDE, ride()), str(tmp_path / "rides"))
    write_parquet(frame(YELLOW_RIDE, ride(rideid=0)), str(tmp_path / "bad"))
    write_parquet(frame(ZONE, (1, "North", "Wharf", None)), str(tmp_path / "zones"))
    write_parquet(
        frame(DELIVERED_RIDE, record(1, 1, rideid=2)), str(tmp_path / "deliveries")
    )
    payments_df = frame(
        "line_no bigint, line string", (1, '{"payment_type": 1, "label": "Card"}')
    )
    write_parquet(payments_df, str(tmp_path / "payments"))


def test_load_and_export_commands(spark, run, csv_inputs, new_table):
    database = f"d{generate_unique_id()}"
    trip_args = "--trips @/trips.csv --month 2025-01"
    assert (
        run(
            f"load-all {trip_args} --zones @/zones.csv --database {database} --run-id a"
        )
        == 0
    )
    join_sql = (
        f"{database}.green_trips JOIN {database}.zones ON pickuplocationid = locationid"
    )
    loaded_df = spark.sql(f"SELECT zone_name, triptimeinminutes FROM {join_sql}")
    assert bag(loaded_df) == {("Wharf", 10): 1}
    assert run(f"load-zones --zones @/trips.csv --table {database}.zones") == 0
    assert run(f"restore --table {database}.zones --as-of 0") == 0
    assert spark.table(f"{database}.zones").first().zone_name == "Wharf"
    assert run(f"load-month {trip_args} --path @/months") == 0
    for _ in range(2):
        assert (
            run(
                f"export {trip_args} --path @/export --table {database}.exported --overwrite"
            )
            == 0
        )
    assert (
        new_table("months").read().count()
        == spark.table(f"{database}.exported").count()
        == 1
    )


def test_table_maintenance_commands(spark, run, csv_inputs, tmp_path, capsys):
    for command in (
        "append --trips @/trips.csv",
        "merge --trips @/changes.csv",
        "restore --as-of 1",
    ):
        assert run(f"{command} --path @/table") == 0
    assert run("show --path @/table --as-of 2 --output @/shown") == 0
    assert spark.read.parquet(str(tmp_path / "shown")).first().store_and_fwd_flag == "Y"
    assert run("compact --path @/table") == run("history --path @/table") == 0
    assert "restore" in capsys.readouterr().out
    assert run("show --path @/table --as-of 2020-01-01") == 1


def test_expire_lists_unreferenced_dirs_from_previous_runs(
    spark, run, csv_inputs, tmp_path
):
    for command in ("append --trips @/trips.csv", "merge --trips @/changes.csv"):
        assert run(f"{command} --path @/table") == 0
    assert run("expire --days 0 --path @/table --output @/unneeded") == 0
    (unreferenced,) = spark.read.parquet(str(tmp_path / "unneeded")).collect()
    assert spark.read.parquet(unreferenced.folder).first().store_and_fwd_flag == "N"
    assert [run(f"show --path @/table --as-of {version}") for version in (1, 2)] == [
        1,
        0,
    ]


def test_dml_check_constraints_and_drop_on_named_table(spark, run, csv_inputs):
    name = f"d{generate_unique_id()}.trips"
    exit_codes = [
        ("append --trips @/trips.csv", 0),
        ("add-check --check far --where trip_distance>3", 1),
        ("update --set trip_distance=trip_distance*2 vendorid=1 --where vendorid=2", 0),
        ("add-check --check far --where trip_distance>3", 0),
        ("append --trips @/trips.csv", 1),
        ("drop-check --check far", 0),
        ("append --trips @/trips.csv", 0),
        ("delete --where vendorid=2", 0),
    ]
    assert [
        (command, run(f"{command} --table {name}")) for command, _ in exit_codes
    ] == exit_codes
    assert bag(spark.table(name).select("vendorid", "trip_distance")) == {(1, 5): 1}
    assert run(f"drop --table {name}") == 0
    assert run(f"show --table {name}") == 1


def test_invalid_ride_id_leaves_warehouse_unchanged(
    spark, run, csv_inputs, parquet_inputs
):
    name = f"d{generate_unique_id()}.trips"
    source_args = (
        "--trips @/trips.csv --month 2025-01 --zones @/zones --payments @/payments"
    )
    assert run(f"warehouse {source_args} --rides @/rides --table {name}") == 0
    assert run(f"warehouse {source_args} --rides @/bad --table {name}") == 1
    stored_df = spark.table(name).select("fleet", "pickup_zone", "payment_label")
    assert bag(stored_df) == bag([("green", None, None), ("yellow", "Wharf", "Card")])


def test_refresh_prints_report_or_fails_on_invalid_data(run, parquet_inputs, capsys):
    command = f"refresh --zones @/zones --database d{generate_unique_id()} --datasets rides_silver"
    assert run(f"{command} --rides @/rides") == 0
    assert "rides_silver" in capsys.readouterr().out
    assert run(f"{command} --rides @/bad") == 1


def test_delivery_and_streaming_commands(
    spark, run, parquet_inputs, new_table, tmp_path
):
    delivery_args = "--deliveries @/deliveries"
    assert run(f"admit {delivery_args} --path @/silver") == 0
    assert (
        run(
            f"apply-deliveries {delivery_args} --rides @/rides --path @/gold --output @/out"
        )
        == 0
    )
    assert (
        run("stream cabs --landing @/rides --path @")
        == run("latest cabs --path @")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().totalrides == 2
    assert (
        new_table("silver").read().count()
        == new_table("cab_status").read().count()
        == 1
    )


def test_runs_query_by_name(run, data_dir, capsys):
    assert run(f"query cleaning_funnel --data {data_dir}") == 0
    assert "in_period" in capsys.readouterr().out
