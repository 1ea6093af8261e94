"""Tests comparing each query's result with its DuckDB reference SQL, where one exists."""

from importlib import import_module

import pytest

from farelake.queries import QUERIES
from tests.compare import assert_matches

# Run-dependent columns that the reference SQL cannot reproduce. They must never be null.
NONDETERMINISTIC_COLUMNS = {
    "createdon",
    "committed_at",
    "modified_at",
    "filename",
    "file_count",
    "files_before",
    "files_after",
    "freed_bytes",
    "created_at",
    "location",
    "catalog_table_properties.size_bytes",
}


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.duckdb_sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, harsh_dir, harsh_duck, name):
    result = QUERIES[name](spark, harsh_dir).toArrow()
    excluded_columns = [
        c for c in result.column_names if NONDETERMINISTIC_COLUMNS & {c, f"{name}.{c}"}
    ]
    assert not any(result[column].null_count for column in excluded_columns)
    assert_matches(
        result.drop_columns(excluded_columns), harsh_duck, get_reference_sql(name)
    )
