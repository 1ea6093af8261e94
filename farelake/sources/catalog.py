"""Database and managed table helpers for the Spark catalog."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.text import quote_table, quote_text
from farelake.functions.times import utc
from farelake.session import WRITE_SETTINGS, scoped_settings
from farelake.sources.local import from_rows
from farelake.storage import ScratchSpace

SESSION_CATALOG = "spark_catalog"

_TABLE_PROPERTIES_SCHEMA = (
    "table_name string, is_managed boolean, data_format string, partition_columns string,"
    " table_comment string, column_count int, row_count bigint, location string,"
    " size_bytes bigint, created_at timestamp"
)


def use_catalog(spark: SparkSession, catalog: str = SESSION_CATALOG) -> None:
    """Set the current catalog, which is used to resolve unqualified names."""
    spark.catalog.setCurrentCatalog(catalog)


def get_database_name(spark: SparkSession, table: str) -> str:
    """Return the database part of a table name, or the current database if unqualified."""
    return table.rpartition(".")[0] or spark.catalog.currentDatabase()


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default under the warehouse directory."""
    location_clause = f" LOCATION {quote_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table(database)}{location_clause}")


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty, uniquely named database in the checkpoint directory and return its name."""
    scratch = ScratchSpace(spark, "database")
    create_database(spark, f"taxi_{scratch.id}", scratch.path)
    return f"taxi_{scratch.id}"


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database if it exists. Fails if the database still contains tables."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_table(database)}")


def save_table(
    df: DataFrame,
    table: str,
    *partition_by: str,
    mode: str = "error",
    comment: str | None = None,
) -> None:
    """Write `df` as a managed Parquet table using the given Spark save mode."""
    writer = df.write.mode(mode).format("parquet").partitionBy(*partition_by)
    with scoped_settings(df.sparkSession, WRITE_SETTINGS):
        writer.saveAsTable(quote_table(table))
    if comment:
        df.sparkSession.sql(
            f"COMMENT ON TABLE {quote_table(table)} IS {quote_text(comment)}"
        )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists. Dropping a managed table also deletes its data files."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(table)}")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return each column's name, type, nullability and partition flag from the catalog."""
    columns = [
        (column.name.lower(), column.dataType, column.nullable, column.isPartition)
        for column in spark.catalog.listColumns(quote_table(table))
    ]
    schema = "column_name string, data_type string, is_nullable boolean, is_partition boolean"
    return from_rows(spark, columns, schema)


def describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    """Return table-level catalog metadata, such as Type, Location and Comment."""
    rows = spark.sql(f"DESCRIBE EXTENDED {quote_table(table)}").collect()
    start = [row.col_name for row in rows].index("# Detailed Table Information") + 1
    return {row.col_name: row.data_type for row in rows[start:]}


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return catalog metadata, row count and size for each managed or external table."""
    names = (
        f"{database}.{table.name}"
        for table in spark.catalog.listTables(quote_table(database))
        if table.tableType in ("MANAGED", "EXTERNAL")
    )
    return from_rows(
        spark,
        (_get_table_properties(spark, name) for name in names),
        _TABLE_PROPERTIES_SCHEMA,
    )


def _get_table_properties(spark: SparkSession, table: str) -> tuple:
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table(table)} AS JSON").first()[0]
    )
    files = spark.read.load(
        metadata["location"], "binaryFile", recursiveFileLookup=True
    )
    return (
        metadata["table_name"].lower(),
        metadata["type"] == "MANAGED",
        metadata["provider"].lower(),
        ",".join(metadata.get("partition_columns", [])).lower() or None,
        metadata.get("comment"),
        len(metadata["columns"]),
        spark.table(quote_table(table)).count(),
        metadata["location"],
        files.selectExpr("coalesce(sum(length), 0)").first()[0],
        utc(metadata["created_time"]),
    )
