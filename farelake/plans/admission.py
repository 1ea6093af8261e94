"""Validated ingestion that accepts or rejects each input as a whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.errors import RuleViolationError
from farelake.plans.datasets import RIDES_SILVER, VALID_RIDE_ID
from farelake.sources.csv_files import (
    parse_fields,
    read_text_fields,
    summarize_cast_failures,
)
from farelake.sources.landing import list_files
from farelake.storage import ScratchSpace
from farelake.tables import Batch, VersionedTable


@dataclass(frozen=True)
class IngestResult:
    """Row counts and the resulting table version for one batch ingestion attempt."""

    offered_rows: int
    violating_rows: int
    added_rows: int
    table_version: int

    @property
    def accepted(self) -> bool:
        """Whether the batch had no fatal rule violations."""
        return not self.violating_rows


def ingest_rows(table: VersionedTable, df: DataFrame) -> IngestResult:
    """Append the rows, rejecting the whole batch if any row violates a check constraint."""
    try:
        new_version = table.append(df)
    except RuleViolationError as error:
        violating_rows = max(error.violations.values())
        return IngestResult(
            error.checked_rows, violating_rows, 0, table.version().number
        )
    return IngestResult(
        new_version.rows_written, 0, new_version.rows_written, new_version.number
    )


def ingest_delivery(
    silver_table: VersionedTable, delivery_no: int, rides_df: DataFrame
) -> IngestResult:
    """Append a delivery's valid rides to silver, rejecting the delivery if any ride ID is invalid.

    A rejected delivery can be corrected and retried. Ingestion is idempotent: replaying an
    accepted delivery adds no rows. The table is not partitioned by location, because that would
    split every delivery into hundreds of small files.
    """
    version_before = silver_table.declare(
        RIDES_SILVER.schema, comment=RIDES_SILVER.comment
    )
    try:
        validation = RIDES_SILVER.build(rides_df)
    except RuleViolationError as error:
        invalid_id_count = error.violations[VALID_RIDE_ID.name]
        return IngestResult(
            error.checked_rows, invalid_id_count, 0, version_before.number
        )
    version_after = silver_table.append(
        validation.kept, batch=Batch(f"delivery {delivery_no}")
    )
    added_rows = version_after.rows_written if version_after != version_before else 0
    return IngestResult(validation.checked_rows, 0, added_rows, version_after.number)


def ingest_files(table: VersionedTable, path: str) -> DataFrame:
    """Append the CSV files that have no cast failures and return a validation result per file.

    Each file is accepted or rejected independently. One job validates all files and a second
    writes the accepted ones, so the job count does not grow with the number of files.
    """
    schema = table.version().schema
    raw_df = read_text_fields(table.spark, path, schema.names)
    validation_df = ScratchSpace(table.spark, "verdicts").keep(
        list_files(table.spark, path)
        .select("file_name")
        .join(summarize_cast_failures(raw_df, schema), "file_name", "left")
        .fillna(0, ["data_rows", "unfit_values"])
        .withColumn("accepted", F.col("unfit_values") == 0)
    )
    accepted_df = raw_df.join(validation_df.filter("accepted"), "file_name", "semi")
    table.append(parse_fields(accepted_df, schema).drop("file_name"))
    return validation_df.withColumn("stored_rows", F.expr("if(accepted, data_rows, 0)"))
