"""A versioned table where each change runs as a Spark job and commits a new version."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from farelake.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    RunAbortedError,
    VersionExpiredError,
    VersionNotFound,
    WriteRefused,
)
from farelake.functions.text import quote_text
from farelake.operators.changes import (
    IS_UPDATE_COLUMN,
    assign,
    diff_copy_counts,
    get_latest_per_key,
    detect_changes,
    with_copy_counts,
)
from farelake.operators.conform import (
    FAILED_CAST_COLUMN,
    conform_to_schema,
    get_field,
    get_missing_fields,
)
from farelake.operators.joins import join_null_safe
from farelake.operators.merge import Merge
from farelake.operators.placement import repartition_by_group
from farelake.operators.quality import Rule, enforce_rules
from farelake.sources.local import from_tuples
from farelake.storage import Folder, OwnedFolder, ScratchSpace
from farelake.tables import slices, views
from farelake.tables.history import Batch, Effect, VersionHistory, Version
from farelake.tables.slices import SLICE_COLUMN

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Operations for which every written row counts as an insert.
_LOAD_OPERATIONS = {"create", "overwrite", "append", "insert", "replace partition"}

Audit = Callable[[DataFrame], None]


class ExpiryResult(NamedTuple):
    """Bytes freed by expiring versions, and unreferenced folders that still need cleanup."""

    freed_bytes: int
    left_folders: list[str]


def stop_before_publishing(rows: DataFrame) -> None:
    """Abort the write before it commits. Use as the audit hook in dry runs and recovery tests."""
    raise RunAbortedError("the rows are written but not published")


class VersionedTable:
    """A table stored as Parquet folders under `path`, with a history mapping versions to folders.

    Each change writes new folders first, then commits by adding a history entry. Rejected or
    aborted writes are therefore never visible, and earlier versions stay readable. Only slices with
    changed rows are rewritten. The table assumes a single writer; readers are never blocked.

    Args:
        clock: Returns the current time, used for commit timestamps and the retention cutoff.
        audit: Pre-commit hook that receives the full staged table and may raise to abort the write.
        tasks_per_chunk: Lower values make rewrites cheaper but history entries larger.
    """

    name: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
        audit: Audit | None = None,
        tasks_per_chunk: int = 128,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._history = VersionHistory(spark, self.path)
        self._clock = clock
        self._audit = audit
        self._tasks_per_chunk = tasks_per_chunk
        self._own_writes: dict[str, OwnedFolder] = {}

    # Reading

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._history.latest() is not None

    def includes(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""
        latest = self._history.latest()
        return latest is not None and latest.includes(batch)

    def version(self, as_of: int | datetime | None = None) -> Version:
        """Look up a version by number or as of a timestamp, defaulting to the latest."""
        if isinstance(as_of, datetime):
            version = self._history.at(
                as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
            )
        else:
            version = (
                self._history.latest() if as_of is None else self._history.get(as_of)
            )
        if version is None:
            raise VersionNotFound(f"nothing is published at {self.path}")
        if as_of is not None and version.number < self._history.first_kept():
            raise VersionExpiredError(
                f"version {version.number} of {self.path} has expired"
            )
        return version

    def read(self, as_of: int | datetime | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        version = self.version(as_of)
        return self._rows(version, version.slices)

    def read_added(self, since: int, until: int | None = None) -> DataFrame:
        """Read the rows in version `until` that were written after version `since`."""
        version = self.version(until)
        return self._rows(version, version.slices - self._history.get(since).slices)

    def history(self) -> DataFrame:
        """Return one row per version with its timestamp, operation, predicate and change counts."""
        self.version()
        return self._history.rows()

    def files(self, as_of: int | datetime | None = None) -> DataFrame:
        """List a version's data files with their partition values and sizes."""
        return slices.list_slice_files(self.spark, self.path, self.version(as_of))

    def diff(self, before: int | datetime, after: int | datetime) -> DataFrame:
        """Return rows whose occurrence count changed, with `copies_before` and `copies_after`.

        Only slices unique to either version are compared. Shared slices are scanned only to
        count additional occurrences of the changed rows.
        """
        old = self.version(before)
        new = self.version(after)
        diff_df = ScratchSpace(self.spark, "diff").keep(
            diff_copy_counts(
                with_copy_counts(
                    self._rows(new, new.slices - old.slices), before=0, after=1
                ),
                with_copy_counts(
                    self._rows(old, old.slices - new.slices), before=1, after=0
                ),
            )
        )
        shared_df = self._rows(new, old.slices & new.slices)
        duplicates_df = join_null_safe(shared_df, diff_df, new.schema.names, "semi")
        return diff_copy_counts(
            diff_df, with_copy_counts(duplicates_df, before=1, after=1)
        )

    # Loading

    def declare(
        self,
        schema: StructType,
        *,
        partition_by: str | None = None,
        comment: str | None = None,
    ) -> Version:
        """Create an empty table if it does not exist."""
        latest = self._history.latest()
        return latest or self._publish(
            "create", _build_empty_version(schema, partition_by, comment)
        )

    def create(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        comment: str | None = None,
    ) -> Version:
        """Create the table from `rows`, failing if it already exists."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        return self._write(
            "create", _build_empty_version(rows.schema, partition_by, comment), rows
        )

    def overwrite(
        self,
        rows: DataFrame,
        *,
        schema: StructType | None = None,
        partition_by: str | None = None,
        comment: str | None = None,
        replace_schema: bool = False,
        batch: Batch | None = None,
        metrics: Mapping[str, int] | None = None,
    ) -> Version:
        """Replace all rows, creating the table if it does not exist.

        `schema` defaults to `rows.schema`. Changes to an existing table's columns, types or
        partitioning are rejected unless `replace_schema` is set. `metrics` holds statistics
        about the rows to record in the history entry.
        """
        requested = _build_empty_version(schema or rows.schema, partition_by, comment)
        base = self._history.latest()
        if base is None:
            return self._write("create", requested, rows, batch=batch, metrics=metrics)
        if base.includes(batch):
            return base
        if replace_schema:
            base = replace(
                base, schema=requested.schema, partition_by=requested.partition_by
            )
        else:
            _require_compatible_layout(base, requested)
        base, effect = replace(base, comment=comment or base.comment), Effect(
            0, 0, base.row_count
        )
        return self._write("overwrite", base, rows, base.slices, effect, batch, metrics)

    def append(
        self, rows: DataFrame, *, add_columns: bool = False, batch: Batch | None = None
    ) -> Version:
        """Append rows. New columns are rejected unless `add_columns` enables schema evolution."""
        base = self.version()
        if base.includes(batch):
            return base
        if add_columns:
            new_fields = get_missing_fields(rows.schema.toNullable(), base.schema)
            base = replace(base, schema=StructType([*base.schema, *new_fields]))
        return self._write("append", base, rows, batch=batch)

    def insert(
        self, columns: Sequence[str], values: Iterable[Sequence[Any]]
    ) -> Version:
        """Insert literal values into the given columns, casting strings to the column types."""
        rows = from_tuples(self.spark, values, columns).coalesce(1)
        return self._write("insert", self.version(), rows)

    def replace_partition(
        self, value: int | str | date | None, rows: DataFrame
    ) -> Version:
        """Overwrite one partition with `rows`, setting their partition column to `value`."""
        base = self.version()
        if not base.partition_by:
            raise ValueError(f"the table at {self.path} is not partitioned")
        value_col = F.lit(value).cast(base.schema[base.partition_by].dataType)
        (value_str,) = (
            self.spark.range(1, numPartitions=1)
            .select(value_col.cast("string"))
            .first()
        )
        old_slices = slices.get_partition_slices(base, [value_str])
        rows = rows.withColumn(base.partition_by, value_col)
        predicate = f"{base.partition_by} <=> {quote_text(value_str)}"
        effect = Effect(
            rows_deleted=self._rows(base, old_slices).count(), predicate=predicate
        )
        return self._write("replace partition", base, rows, old_slices, effect)

    # Row-level operations

    def update(
        self, values: Mapping[str, Column | str], where: Column | str = "true"
    ) -> Version:
        """Update columns in rows matching `where`. Strings are parsed as SQL expressions."""
        base = self.version()
        condition = _to_column(where)
        matches_by_slice = _count_rows_by_slice(
            self._sliced_rows(base).filter(condition)
        )
        assignments = {name: _to_column(value) for name, value in values.items()}
        rows = assign(self._rows(base, matches_by_slice), assignments, condition)
        effect = Effect(
            rows_updated=sum(matches_by_slice.values()), predicate=_text_of(where)
        )
        return self._write("update", base, rows, matches_by_slice, effect)

    def delete(self, where: Column | str) -> Version:
        """Delete rows matching `where`. Rows for which it evaluates to null are kept."""
        base = self.version()
        condition = _to_column(where)
        matches_by_slice = _count_rows_by_slice(
            self._sliced_rows(base).filter(condition)
        )
        rows = self._rows(base, matches_by_slice).filter(~condition.eqNullSafe(True))
        effect = Effect(
            rows_deleted=sum(matches_by_slice.values()), predicate=_text_of(where)
        )
        return self._write("delete", base, rows, matches_by_slice, effect)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        update_cols: Sequence[str],
        *,
        set_aside: VersionedTable | None = None,
    ) -> Version:
        """Merge `changes`, updating `update_cols` in matched rows and inserting unmatched rows.

        Keys containing nulls never match. If changes for an existing key conflict, its rows are
        left unchanged and the changes are appended to the quarantine table `set_aside`. That
        append runs only after the merge passes validation and is idempotent across retries.
        """
        base = self.version()
        changes = conform_to_schema(changes, base.schema)
        with ScratchSpace(self.spark, "merge") as scratch:
            target = self._sliced_rows(base)
            merge = Merge.match(
                target,
                changes,
                keys=keys,
                columns=update_cols,
                place=SLICE_COLUMN,
                scratch=scratch,
            )
            affected, inserted, updated, conflict_count = merge.outcome()
            if conflict_count:
                log.warning(
                    "%s: the changes disagree about %d key(s)",
                    self.path,
                    conflict_count,
                )

            def write_conflicts() -> None:
                if set_aside:
                    set_aside.declare(base.schema)
                if set_aside and conflict_count:
                    conflicts = scratch.keep(merge.disputed(changes))
                    set_aside.append(
                        conflicts,
                        batch=Batch(f"disputes {_fingerprint_rows(conflicts)}"),
                    )

            # Include changes with failed casts, even if they match, so that the write is rejected.
            rows = (
                merge.updated(self._rows(base, affected))
                .unionByName(
                    merge.unmatched(changes.filter(F.isnull(FAILED_CAST_COLUMN)))
                )
                .unionByName(changes.filter(F.isnotnull(FAILED_CAST_COLUMN)))
            )
            effect = Effect(inserted, updated)
            metrics = {"disputed_keys": conflict_count}
            return self._write(
                "merge",
                base,
                rows,
                affected,
                effect,
                metrics=metrics,
                when_valid=write_conflicts,
            )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        order: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> Version:
        """Upsert whole rows using null-safe key matching, keeping one row per key.

        With `order`, keep the existing or incoming row that ranks highest by those columns.
        Otherwise, keep the incoming row; `rows` must then have unique keys. Stale or replayed rows
        cause no rewrite, while any other row rewrites the slice containing the row it replaces.
        """
        base = self.version()
        if base.includes(batch):
            return base
        rows = conform_to_schema(rows, base.schema)
        if order:
            rows = get_latest_per_key(rows, keys, order)
        with ScratchSpace(self.spark, "upsert") as scratch:
            target = conform_to_schema(self._rows(base, base.slices), base.schema)
            changes = scratch.keep(
                detect_changes(scratch.keep(rows), target, keys, order)
            )
            inserted, updated = changes.selectExpr(
                f"count_if(NOT {IS_UPDATE_COLUMN})", f"count_if({IS_UPDATE_COLUMN})"
            ).first()
            matches_by_slice = _count_rows_by_slice(
                join_null_safe(self._sliced_rows(base), changes, keys, "semi")
            )
            unchanged = join_null_safe(
                self._rows(base, matches_by_slice), changes, keys, "anti"
            )
            rows = conform_to_schema(unchanged, base.schema).unionByName(
                changes.drop(IS_UPDATE_COLUMN)
            )
            effect = Effect(
                inserted, updated, rows_deleted=sum(matches_by_slice.values()) - updated
            )
            return self._write("upsert", base, rows, matches_by_slice, effect, batch)

    # Maintenance

    def add_check(self, name: str, condition: str) -> Version:
        """Add a SQL check constraint for future writes. Existing rows must already satisfy it."""
        base = self.version()
        if name in base.checks:
            raise ValueError(f"the table has a check named {name} already")
        enforce_rules(self._rows(base, base.slices), [Rule(name, condition)])
        staged = replace(base, checks=base.checks | {name: condition})
        return self._publish("add check", staged, effect=Effect(predicate=condition))

    def drop_check(self, name: str) -> Version:
        """Drop a check constraint."""
        base = self.version()
        if name not in base.checks:
            raise ValueError(f"the table has no check named {name}")
        remaining_checks = {
            key: condition for key, condition in base.checks.items() if key != name
        }
        effect = Effect(predicate=base.checks[name])
        return self._publish(
            "drop check", replace(base, checks=remaining_checks), effect=effect
        )

    def restore(self, as_of: int | datetime) -> Version:
        """Recommit an earlier version, including its schema and checks, without copying data."""
        latest = self.version()
        snapshot = self.version(as_of)
        staged = replace(
            snapshot, number=latest.number, committed_at=latest.committed_at
        )
        effect = Effect(
            snapshot.row_count, 0, latest.row_count, f"version {snapshot.number}"
        )
        return self._publish(
            "restore", replace(staged, name=latest.name), effect=effect
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> Version:
        """Compact slices whose average file size is below half the target size."""
        base = self.version()
        files = self.files(base.number)
        slices_to_compact, file_counts = slices.plan_compaction(
            files, target_file_bytes
        )
        partition_col = F.col(base.partition_by) if base.partition_by else F.lit(None)
        # Colocate rows from the same small file to keep per-file time ranges narrow.
        rows = repartition_by_group(
            self._rows(base, slices_to_compact),
            partition_col.cast("string"),
            file_counts,
            F.input_file_name(),
        )
        return self._write("compact", base, rows, retire=slices_to_compact)

    def expire(self, retention: timedelta) -> ExpiryResult:
        """Expire versions that were not current at any point in the `retention` window.

        Versions become unavailable for reads and restores before any files are deleted. Folders no
        retained version references are deleted only if this instance wrote them. Folders from other
        runs are reported for the storage owner to clean up.
        """
        if retention < timedelta(0):
            raise ValueError("a retention period cannot be negative")
        self.version()
        with suppress(VersionNotFound):
            self._history.keep_from(self.version(self._clock() - retention).number)

        expired_slices = self._history.released_slices()
        freed_bytes = 0
        skipped_folders = []
        for write_id in slices.get_write_ids(expired_slices):
            owned_folder = self._own_writes.get(write_id)
            folder = owned_folder or Folder(
                self.spark, f"{self.path}/{slices.WRITE_ID_COLUMN}={write_id}"
            )
            slice_dirs = slices.list_slice_folders(folder)
            expired_dirs = [
                subdir for name, subdir in slice_dirs.items() if name in expired_slices
            ]
            if owned_folder is None:
                skipped_folders += (folder / subdir for subdir in expired_dirs)
                continue
            freed_bytes += sum(map(owned_folder.size, expired_dirs))
            for subdir in expired_dirs:
                owned_folder.discard(subdir)
            if len(expired_dirs) == len(slice_dirs):
                self._own_writes.pop(write_id).discard()
        return ExpiryResult(freed_bytes, sorted(skipped_folders))

    def _rows(self, version: Version, slice_names: Collection[str]) -> DataFrame:
        return slices.read_slices(self.spark, self.path, version, slice_names).drop(
            SLICE_COLUMN
        )

    def _sliced_rows(self, version: Version) -> DataFrame:
        return slices.read_slices(self.spark, self.path, version, version.slices)

    def _write(
        self,
        operation: str,
        base: Version,
        rows: DataFrame,
        retire: Collection[str] = (),
        effect: Effect = Effect(),
        batch: Batch | None = None,
        metrics: Mapping[str, int] | None = None,
        when_valid: Callable[[], None] = lambda: None,
    ) -> Version:
        """Write and commit a new version on top of `base`, replacing `retire` slices with `rows`."""
        folder = OwnedFolder(self.spark, self.path, f"{slices.WRITE_ID_COLUMN}=")
        try:
            new_slices, rows_written = slices.write_slices(
                rows, base, folder, self._tasks_per_chunk
            )
            if operation in _LOAD_OPERATIONS:
                effect = replace(effect, rows_inserted=rows_written)
            staged = replace(
                base,
                slices=base.slices.difference(retire).union(new_slices),
                whole_writes=base.whole_writes - slices.get_write_ids(retire)
                | slices.get_write_ids(new_slices),
                row_count=base.row_count + effect.rows_inserted - effect.rows_deleted,
                batches=base.batches | ({batch.source: batch.number} if batch else {}),
            )
            if self._audit:
                self._audit(self._rows(staged, staged.slices))
            when_valid()
            version = self._publish(operation, staged, rows_written, metrics, effect)
        except (WriteRefused, ConcurrentWriteError):
            folder.discard()
            raise
        if new_slices:
            self._own_writes[folder.id] = folder
        else:
            folder.discard()
        return version

    def _publish(
        self,
        operation: str,
        staged: Version,
        rows_written: int = 0,
        metrics: Mapping[str, int] | None = None,
        effect: Effect = Effect(),
    ) -> Version:
        """Commit `staged`, which still carries its parent version's number and commit timestamp."""
        committed_at = self._clock()
        if staged.committed_at:
            committed_at = max(
                committed_at, staged.committed_at + timedelta(microseconds=1)
            )
        version = replace(
            staged,
            number=staged.number + 1,
            committed_at=committed_at,
            operation=operation,
            rows_written=rows_written,
            metrics=dict(metrics or {}),
            effect=effect,
            name=self.name or staged.name,
        )
        self._history.add(version)
        if (
            self.name
            or version.name
            and views.is_registered_at(self.spark, version.name, self.path)
        ):
            views.show(self.spark, self.path, version)
        log.info(
            "%s: version %d, %s, %d rows",
            self.path,
            version.number,
            operation,
            rows_written,
        )
        return version


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _text_of(condition: Column | str) -> str:
    return (
        condition
        if isinstance(condition, str)
        else str(condition)[len("Column<'") : -len("'>")]
    )


def _count_rows_by_slice(rows: DataFrame) -> dict[str, int]:
    """Count rows per slice. The collected result is bounded by the version's number of slices."""
    return dict(rows.groupBy(SLICE_COLUMN).count().collect())


def _fingerprint_rows(rows: DataFrame) -> str:
    """Compute an order-independent content hash of the rows."""
    hash_inputs = (
        expr for name in rows.columns for expr in (rows[name], rows[name].isNull())
    )
    return str(
        rows.agg(F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)"))).first()[0]
    )


def _build_empty_version(
    schema: StructType, partition_by: str | None, comment: str | None
) -> Version:
    """Build the empty table definition used as the base for version 0."""
    if partition_by:
        field = get_field(schema, partition_by)
        if not isinstance(field.dataType, (IntegralType, DateType, StringType)):
            raise ValueError(
                "a table is partitioned by an integer, date or text column"
            )
        partition_by = field.name
    return Version(schema.toNullable(), partition_by, comment)


def _require_compatible_layout(current: Version, requested: Version) -> None:
    mismatched_fields = get_missing_fields(
        requested.schema, current.schema
    ) + get_missing_fields(current.schema, requested.schema)
    if mismatched_fields:
        names = ", ".join(field.name for field in mismatched_fields)
        raise SchemaMismatchError(
            f"the schemas differ in {names}; replace_schema would allow that"
        )
    if (
        requested.partition_by
        and requested.partition_by.lower() != (current.partition_by or "").lower()
    ):
        raise SchemaMismatchError(
            "the partitioning differs; replace_schema would allow that"
        )
