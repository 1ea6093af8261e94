"""Versioned tables registered in the Spark catalog."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from farelake.functions.text import quote_table
from farelake.sources.catalog import get_database_name
from farelake.tables import views
from farelake.tables.versioned import VersionedTable


class NamedTable(VersionedTable):
    """A versioned table stored under a database location and queryable by name in Spark SQL.

    The name is stored in the table metadata, so path-based writes also update the catalog entry.
    """

    def __init__(self, spark: SparkSession, name: str, **options: Any):
        database = get_database_name(spark, name).lower()
        table = name.rpartition(".")[2].lower()
        self.name = f"{database}.{table}"
        database_info = dict(
            spark.sql(f"DESCRIBE DATABASE {quote_table(database)}").collect()
        )
        super().__init__(spark, f"{database_info['Location']}/{table}", **options)

    def register(self) -> None:
        """Register the latest version in the catalog under the table's name.

        Every write does this automatically. Call it after a failure between the commit and the
        catalog update, or in a new session without a persistent catalog.
        """
        views.show(self.spark, self.path, replace(self.version(), name=self.name))

    def drop(self) -> None:
        """Drop the table if it exists, including its files, history and check constraints."""
        if self.exists():
            self.register()
        views.drop(self.spark, self.name)
