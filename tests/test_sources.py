"""Tests for landing and reading files. The malformed and wrongly typed lines are synthetic."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pytest

from farelake.functions.times import utc
from farelake.schemas import DOUBLE, INT, STRING, TIMESTAMP, declare
from farelake.session import scoped_settings
from farelake.sources import catalog, csv_files, landing, queries
from farelake.sources.feeds import read_feed
from farelake.sources.parquet import write_parquet
from farelake.trips.lookups import get_latest_payment_labels, read_payment_types
from tests.compare import bag

LINES_SCHEMA = "file_name string, line_no bigint, line string"


@pytest.fixture
def files(tmp_path):
    """Provide a helper that writes text files to a temp directory and returns its path."""

    def write_files(**contents):
        for name, text in contents.items():
            (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8")
        return str(tmp_path)

    return write_files


def test_land_files_writes_lines_in_order_per_file(frame, tmp_path):
    lines_df = frame(
        LINES_SCHEMA, ("a b.csv", 10, "é"), ("b=1.csv", 1, "x"), ("a b.csv", 2, "")
    )
    landing.land_files(lines_df, str(tmp_path))
    contents = {path.name: path.read_bytes() for path in tmp_path.glob("[!.]*")}
    assert contents == {"a b.csv": "\né\n".encode(), "b=1.csv": b"x\n"}
    with pytest.raises(FileExistsError):
        landing.land_files(lines_df, str(tmp_path))


@pytest.mark.parametrize("name", ["../up.csv", "_hidden.csv", "a.csv.gz", ""])
def test_land_files_rejects_unsafe_file_names(frame, tmp_path, name):
    with pytest.raises(ValueError, match="cannot land"):
        landing.land_files(frame(LINES_SCHEMA, (name, 1, "x")), str(tmp_path))


@pytest.mark.parametrize("header", ["n", " "])
def test_multipart_csv_reads_same_as_single_file(spark, frame, tmp_path, header):
    name = "jan 1.piece-2.csv"
    lines_df = frame(
        LINES_SCHEMA, (name, 1, header), *((name, n, str(n)) for n in range(2, 25))
    )
    single_file_dir = landing.land_files(lines_df, str(tmp_path / "whole"))
    multipart_dir = landing.land_csv_files(
        lines_df, str(tmp_path / "parts"), part_lines=5
    )
    assert len(list(Path(multipart_dir, name).glob("part=*"))) == 6

    expected = bag([(n, name) for n in range(2, 25)])
    for path in (single_file_dir, multipart_dir, f"{multipart_dir}/{name}"):
        assert bag(csv_files.read_typed(spark, path, declare(n=INT))) == expected
    assert spark.read.csv(f"{multipart_dir}/{name}", "n int", header=True).count() == 23
    for read_fn in (
        lambda path: csv_files.read_raw(spark, path, 1),
        lambda path: csv_files.read_by_header(spark, path, ["n"]),
    ):
        assert bag(read_fn(multipart_dir)) == bag(read_fn(single_file_dir))


def test_inventory_reports_size_line_count_and_preview_of_large_file(spark, tmp_path):
    lines_df = spark.range(1_000_001, 0, -1).selectExpr(
        "id AS line_no", "string(id) AS line"
    )
    landing_dir = landing.land_file(lines_df, str(tmp_path), "a")
    (entry,) = landing.build_file_inventory(spark, landing_dir).collect()
    assert entry[:4] == ("a", (tmp_path / "a").stat().st_size, 1_000_001, "1\n2\n3")


def test_read_first_lines_handles_multiple_input_splits(spark, files):
    input_dir = files(a="".join(f"line {n}\n" for n in range(1, 40)))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        for count in (1, 5):
            expected = [("a.txt", n, f"line {n}") for n in range(1, count + 1)]
            assert bag(landing.read_first_lines(spark, input_dir, count)) == bag(
                expected
            )


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            INT,
            {"+7": 7, "-007": -7},
            ["1.0", "1.", "1e3", "2147483648", "٣", " 1", "1\t", "1L", "-"],
        ),
        (
            DOUBLE,
            {"1e3": 1000.0, ".5": 0.5, "-5.": -5.0},
            ["12f", "1D", "0x1p3", '"1,000.5"', "1.2.3", ".", "1e", "NaN", "-inf"],
        ),
        (
            TIMESTAMP,
            {"2024-02-29 23:59:59": utc("2024-02-29 23:59:59")},
            [
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025",
                "2025-01-01T00:00:00",
            ],
        ),
        (STRING, {" Y ": " Y ", '"a,b"': "a,b", '"\\"': "\\"}, ['""']),
    ],
)
def test_read_typed_casts_only_well_formed_values(spark, files, kind, fitting, unfit):
    fields = [*fitting, *unfit]
    input_dir = files(
        a="header\n" + "".join(f"{text},{n}\n" for n, text in enumerate(fields))
    )
    result = (
        csv_files.read_typed(spark, input_dir, declare(value=kind, n=INT))
        .sort("n")
        .toArrow()
    )
    assert result["value"].to_pylist() == [fitting.get(text) for text in fields]


def test_schema_inference_scans_all_files_and_ignores_header_only_files(spark, files):
    header = "id,big,fare,at,note,unused\n"
    input_dir = files(
        a=header + "1,1,1,2025-01-01 00:00:00,1,\n",
        b=header + "2,3000000000,1.5,,one,\n",
        c=header,
    )
    expected_types = ["int", "bigint", "double", "timestamp", "string", "string"]
    df = csv_files.read_inferred(spark, input_dir).drop("file_name")
    assert df.dtypes == list(zip(header.strip().split(","), expected_types))
    assert df.count() == 2


def test_csv_export_round_trips(spark, frame, tmp_path):
    df = frame(
        "n int, x double, at timestamp, text string",
        (
            1,
            0.1 + 0.2,
            utc("2025-01-01 00:00:00.000001"),
            ' a "quoted", padded \\ text ',
        ),
        (None, math.inf, None, None),
        (None, None, None, None),
    )
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path / "csv"), mode="overwrite")
    assert bag(csv_files.read_exported(spark, str(tmp_path / "csv"), df.schema)) == bag(
        df
    )


def test_parses_only_well_formed_json_objects(spark, files):
    malformed = [
        '{"payment_ty',
        '{"payment_type": 1} x',
        "{'payment_type': 1}",
        "7",
        "null",
        "{}, {}",
    ]
    valid_or_blank = [
        '{"label": "a\\u2013b", "payment_type": 2, "Label": [1]}',
        " {} ",
        "",
        "  ",
    ]
    df = read_payment_types(spark, files(a="\n".join(malformed + valid_or_blank)))
    expected = [
        (2, "a–b", None),
        (None, None, None),
        *((None, None, line) for line in malformed),
    ]
    assert bag(df) == bag(expected)


def test_field_missing_from_all_records_is_null(spark, files):
    assert bag(read_payment_types(spark, files(a='{"other": 1}'))) == bag(
        [(None, None, None)]
    )


def test_keeps_latest_record_per_payment_type_even_with_null_label(frame):
    lines_df = frame(
        "line_no bigint, line string",
        (2, '{"payment_type": 1}'),
        (1, '{"payment_type": 1, "label": "Card"}'),
        (3, '{"payment_type": 1, "label": "Torn'),
    )
    assert bag(get_latest_payment_labels(lines_df)) == bag([(1, None)])


def test_overwrite_removes_partitions_missing_from_new_data(spark, frame, tmp_path):
    path = str(tmp_path / "folder")
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for vendor in (1, 2):
            df = frame("n int, vendor int", (0, vendor))
            write_parquet(df, path, "vendor", mode="overwrite")
    assert bag(spark.read.parquet(path)) == bag([(0, 2)])


def test_dropping_managed_table_removes_its_files(spark, frame):
    database = catalog.create_temp_database(spark)
    table = f"{database}.Trips"
    catalog.save_table(frame("n int", (1,)), table)
    metadata = catalog.describe_table(spark, table.upper())
    table_dir = Path(urlparse(metadata["Location"]).path)
    assert metadata["Type"] == "MANAGED" and table_dir.exists()
    for _ in range(2):
        catalog.drop_table(spark, table)
        assert not table_dir.exists()
        catalog.drop_database(spark, database)


def test_preview_returns_ten_source_rows(spark, harsh_dir):
    preview = bag(queries.trips_preview(spark, harsh_dir))
    assert preview.total() == 10
    assert preview <= bag(read_feed(spark, harsh_dir, "green_trips"))
