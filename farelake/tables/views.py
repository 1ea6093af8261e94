"""Register versioned tables in the Spark catalog.

Each table is exposed as a view of its latest version. The view reads from an external table with
one partition per slice, so readers switch between versions atomically. A managed table with no
registered partitions owns the directory, so the catalog deletes the data when the table is dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession

from farelake.functions.text import quote_name, quote_table, quote_text
from farelake.operators.conform import get_missing_fields
from farelake.sources.catalog import drop_table
from farelake.storage import Folder
from farelake.tables.history import VersionHistory, Version
from farelake.tables.slices import (
    WRITE_ID_COLUMN,
    get_partition_schema,
    folder_values,
    slice_filter_sql,
)


def show(spark: SparkSession, path: str, version: Version) -> None:
    """Create or replace the table's catalog view so that it reads the given version."""
    current_properties = _get_table_properties(spark, version.name)
    external_table = _external_table_name(version)
    if not current_properties:
        _create_owner_table(spark, path, _owner_table_name(version.name))
    registered_slices = frozenset()
    if current_properties.get("files") == external_table:
        registered_slices = (
            VersionHistory(spark, path).get(int(current_properties["version"])).slices
        )
    else:
        _create_external_table(spark, path, version)
    _add_slice_partitions(spark, version, version.slices - registered_slices)

    columns = [
        f"{quote_name(field.name)} {_comment_sql(field.metadata.get('comment'))}"
        for field in version.schema
    ]
    table_uri = Folder(spark, path).uri()
    properties = {
        "version": str(version.number),
        "files": external_table,
        "folder": table_uri,
    }
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table(version.name)} ({', '.join(columns)})"
        f" {_comment_sql(version.comment)} TBLPROPERTIES ({_assignments_sql(properties.items())})"
        f" AS SELECT {', '.join(map(quote_name, version.schema.names))}"
        f" FROM {quote_table(external_table)} WHERE {slice_filter_sql(version, version.slices)}"
    )
    if current_properties.get("files", external_table) != external_table:
        drop_table(spark, current_properties["files"])


def is_registered_at(spark: SparkSession, table_name: str, path: str) -> bool:
    """Return whether `table_name` is registered in the catalog and points to `path`."""
    return (
        _get_table_properties(spark, table_name).get("folder")
        == Folder(spark, path).uri()
    )


def drop(spark: SparkSession, table_name: str) -> None:
    """Drop the view and its backing tables, which also deletes the table directory."""
    if properties := _get_table_properties(spark, table_name):
        drop_table(spark, properties["files"])
        spark.sql(f"DROP VIEW {quote_table(table_name)}")
    drop_table(spark, _owner_table_name(table_name))


def _get_table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(quote_table(table_name)):
        return {}
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_table(table_name)}").collect()
    )
    if "version" not in properties:
        raise ValueError(
            f"{table_name} is in the catalog, but not as a versioned table"
        )
    return properties


def _owner_table_name(table_name: str) -> str:
    return (
        f"{table_name}_folder_{zlib.crc32(table_name.rpartition('.')[2].encode()):08x}"
    )


def _external_table_name(version: Version) -> str:
    """Return a name per schema and partitioning, so the view never references a missing table."""
    layout = f"{version.schema.simpleString()} by {version.partition_by}"
    return f"{version.name}_files_{zlib.crc32(layout.encode()):08x}"


def _create_owner_table(spark: SparkSession, path: str, owner_table: str) -> None:
    """Create a managed table, then set its location; doing so at creation makes it external."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(owner_table)} (unused int, {WRITE_ID_COLUMN} string)"
        f" USING parquet PARTITIONED BY ({WRITE_ID_COLUMN})"
    )
    spark.sql(f"ALTER TABLE {quote_table(owner_table)} SET LOCATION {quote_text(path)}")


def _create_external_table(spark: SparkSession, path: str, version: Version) -> None:
    partition_schema = get_partition_schema(version)
    fields = [*version.schema, *get_missing_fields(partition_schema, version.schema)]
    columns = ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in fields
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(_external_table_name(version))} ({columns}) USING parquet"
        f" PARTITIONED BY ({', '.join(map(quote_name, partition_schema.names))}) LOCATION {quote_text(path)}"
    )


def _add_slice_partitions(
    spark: SparkSession, version: Version, slices: Collection[str]
) -> None:
    partition_columns = get_partition_schema(version).names
    external_table = quote_table(_external_table_name(version))
    partition_specs = " ".join(
        f"PARTITION ({_assignments_sql(zip(partition_columns, folder_values(slice_name)))})"
        for slice_name in sorted(slices)
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")


def _comment_sql(comment: str | None) -> str:
    return f"COMMENT {quote_text(comment)}" if comment else ""


def _assignments_sql(pairs: Iterable[tuple[str, str | None]]) -> str:
    return ", ".join(
        f"{quote_name(name)} = {quote_text(value)}" for name, value in pairs
    )
