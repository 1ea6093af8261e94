"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.sources.feeds import FEED_SCHEMAS, get_feed_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with one table per feed in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for feed in FEED_SCHEMAS:
        path = Path(get_feed_path(data_dir, feed))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {feed} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def bag(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches(
    rows: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual = _normalize_table(rows)
    expected = _normalize_table(connection.sql(sql).to_arrow_table())
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(*pair), (name, pair, actual.slice(index, 1).to_pylist())


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.column_names, table.schema.types))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to a common type and sort rows, using float columns as the last sort keys."""
    fields = [
        (name, pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type)
        for name, data_type in _get_column_types(table)
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
