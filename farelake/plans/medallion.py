"""Refresh the bronze, silver and gold datasets in a database."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.placement import gathered
from farelake.operators.quality import ValidationResult
from farelake.plans.datasets import DATASETS, Dataset
from farelake.sources.catalog import create_database
from farelake.sources.parquet import read_with_source
from farelake.tables import Batch, NamedTable, Version
from farelake.tables.versioned import Audit

log = logging.getLogger(__name__)

_CHECKED_ROWS = "checked_rows"


@dataclass(frozen=True)
class Medallion:
    """A medallion pipeline that builds one database's datasets from Parquet sources.

    Attributes:
        audits: per-dataset checks on the written rows; each may raise to abort the commit.
    """

    spark: SparkSession
    database: str
    ride_paths: Sequence[str]
    zones_path: str
    audits: Mapping[str, Audit] = field(default_factory=dict)
    _tables: dict[str, NamedTable] = field(default_factory=dict, init=False, repr=False)
    _scans: dict[str, tuple[Version, DataFrame]] = field(
        default_factory=dict, init=False, repr=False
    )

    def table(self, dataset: str) -> NamedTable:
        """Return the table that stores a dataset."""
        if dataset not in self._tables:
            name = f"{self.database}.{dataset}"
            audit = self.audits.get(dataset)
            self._tables[dataset] = NamedTable(self.spark, name, audit=audit)
        return self._tables[dataset]

    def refresh(
        self, *targets: str, run_id: str | None = None
    ) -> dict[str, dict[str, int]]:
        """Rebuild the target datasets (all by default) and their upstream dependencies.

        Each dataset reads its materialized inputs and commits atomically, so a failure leaves
        it and all later datasets unchanged. A rerun with the same `run_id` skips datasets whose
        table history already has a commit from that run.

        Returns the number of rows that failed each rule, for every rebuilt dataset.
        These counts are also recorded in the table history.
        """
        create_database(self.spark, self.database)
        batch = Batch(f"refresh {run_id}") if run_id else None
        failure_counts = {}
        for dataset in _resolve_dependencies(targets):
            table = self.table(dataset.name)
            if batch and table.includes(batch):
                log.info("%s: published by %s already", dataset.name, batch.source)
                table.register()
                continue
            validation = dataset.build(*map(self._read, dataset.inputs))
            _write_dataset(dataset, validation, table, batch)
            failure_counts[dataset.name] = validation.failed_rows
            log.info(
                "%s: rows that broke a rule: %s", dataset.name, validation.failed_rows
            )
        return failure_counts

    def reconcile(self, *targets: str) -> DataFrame:
        """Report row count, rows dropped by rules, ride count and revenue per stored dataset."""
        return reduce(
            DataFrame.unionByName, map(self._measure, _resolve_dependencies(targets))
        )

    def _read(self, name: str) -> DataFrame:
        if name == "rides":
            return read_with_source(self.spark, *self.ride_paths)
        if name == "zones":
            return self.spark.read.parquet(self.zones_path)
        # Reuse the scan across datasets and reports so each version's files are listed only once.
        version = self.table(name).version()
        if name not in self._scans or self._scans[name][0] != version:
            self._scans[name] = version, self.table(name).read(version.number)
        return self._scans[name][1]

    def _measure(self, dataset: Dataset) -> DataFrame:
        df = self._read(dataset.name)
        dropped_count = F.lit(0)
        ride_count = F.lit(None)
        revenue = F.lit(None)
        if dataset.rules:
            dropped_count = self.table(dataset.name).version().metrics[
                _CHECKED_ROWS
            ] - F.count("*")
        if "totalamount" in df.columns:
            ride_count = (
                F.sum("totalrides") if "totalrides" in df.columns else F.count("*")
            )
            ride_count = F.coalesce(ride_count, F.lit(0))
            revenue = F.sum("totalamount")
        return df.agg(
            F.lit(dataset.name).alias("dataset"),
            F.count("*").alias("row_count"),
            dropped_count.cast("bigint").alias("dropped_rows"),
            ride_count.cast("bigint").alias("rides"),
            revenue.cast("double").alias("totalamount"),
        )


def _write_dataset(
    dataset: Dataset,
    validation: ValidationResult,
    table: NamedTable,
    batch: Batch | None,
) -> None:
    partitioning = nullcontext(validation.kept)
    if dataset.gather_partitions:
        partitioning = gathered(
            validation.kept, dataset.partition_by, validation.checked_rows
        )
    with partitioning as df:
        table.overwrite(
            df,
            schema=dataset.schema,
            partition_by=dataset.partition_by,
            comment=dataset.comment,
            replace_schema=True,
            batch=batch,
            metrics={_CHECKED_ROWS: validation.checked_rows, **validation.failed_rows},
        )


def _resolve_dependencies(targets: Sequence[str]) -> list[Dataset]:
    """Return the targets and all their upstream datasets in refresh order."""
    names = {dataset.name for dataset in DATASETS}
    if unknown := set(targets) - names:
        raise ValueError(f"unknown dataset(s): {', '.join(sorted(unknown))}")
    required = set(targets) or names
    for dataset in reversed(DATASETS):
        if dataset.name in required:
            required.update(dataset.inputs)
    return [dataset for dataset in DATASETS if dataset.name in required]
