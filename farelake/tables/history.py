"""Table transaction log with one small JSON file per version. Creating the file is the commit."""

from __future__ import annotations

import json
from bisect import bisect_right
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.errors import ConcurrentWriteError, VersionNotFound
from farelake.storage import Folder

# Holds empty marker files named by version number. All versions before a marker have expired.
_RETAINED_FROM = "_kept_from"


@dataclass(frozen=True)
class Batch:
    """An idempotency key that makes a repeated write a no-op.

    A table tracks the highest `number` it has committed from each `source`.
    """

    source: str
    number: int = 0


@dataclass(frozen=True)
class Effect:
    """A write's predicate and affected row counts, excluding rows that were only rewritten."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    predicate: str | None = None


@dataclass(frozen=True)
class Version:
    """Snapshot metadata needed to read a table as of one commit.

    Attributes:
        checks: SQL condition of each check constraint, keyed by name.
        slices: Directories containing the data files; see `farelake.tables.slices`.
        whole_writes: Writes whose slices are all still referenced.
        batches: Highest batch number committed from each source.
        rows_written: Number of rows in the files added by this version.
        metrics: Additional write metrics, such as the violation count for each rule.
        name: Catalog name of the table, if any.
    """

    schema: StructType
    partition_by: str | None = None
    comment: str | None = None
    checks: dict[str, str] = field(default_factory=dict)
    slices: frozenset[str] = frozenset()
    batches: dict[str, int] = field(default_factory=dict)
    number: int = -1
    committed_at: datetime | None = None
    operation: str = ""
    rows_written: int = 0
    metrics: dict[str, int] = field(default_factory=dict)
    effect: Effect = Effect()
    row_count: int = 0
    whole_writes: frozenset[str] = frozenset()
    name: str | None = None

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch was committed in this version or an earlier one."""
        if batch is None or batch.source not in self.batches:
            return False
        return batch.number <= self.batches[batch.source]

    def to_json(self) -> str:
        """Serialise the version as a single line of JSON."""
        json_fields = {
            "schema": self.schema.jsonValue(),
            "slices": sorted(self.slices),
            "whole_writes": sorted(self.whole_writes),
            "effect": vars(self.effect),
            "committed_at": self.committed_at.isoformat(timespec="microseconds"),
        }
        return json.dumps(vars(self) | json_fields)

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialise a version from the output of `to_json`."""
        json_fields = json.loads(text)
        typed_fields = {
            "schema": StructType.fromJson(json_fields["schema"]),
            "slices": frozenset(json_fields["slices"]),
            "whole_writes": frozenset(json_fields.get("whole_writes", ())),
            "effect": Effect(**json_fields.get("effect", {})),
            "committed_at": datetime.fromisoformat(json_fields["committed_at"]),
        }
        return cls(**(json_fields | typed_fields))


class VersionHistory:
    """The versions of a table, numbered consecutively from 0 in commit time order."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._table_path = table_path
        self._folder = Folder(spark, f"{table_path}/_history")
        self._known = 0

    def latest(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed."""
        count = self._count()
        return self.get(count - 1) if count else None

    def get(self, version_number: int) -> Version:
        """Return the version with the given number."""
        if not self._has(version_number):
            raise VersionNotFound(f"{self._table_path} has no version {version_number}")
        return Version.from_json(
            self._folder.read_text(_version_file_name(version_number))
        )

    def at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before `timestamp`."""
        count = bisect_right(
            range(self._count()), timestamp, key=lambda n: self.get(n).committed_at
        )
        if not count:
            raise VersionNotFound(
                f"{self._table_path} had no version at {timestamp.isoformat()}"
            )
        return self.get(count - 1)

    def add(self, version: Version) -> None:
        """Commit a version, raising `ConcurrentWriteError` if its number is already taken."""
        try:
            self._folder.create_file(
                _version_file_name(version.number), version.to_json().encode()
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another writer published version {version.number} of {self._table_path}"
            ) from None

    def first_kept(self) -> int:
        """Return the number of the oldest version that has not expired."""
        return max(map(int, self._folder.names(_RETAINED_FROM)), default=0)

    def keep_from(self, version_number: int) -> None:
        """Permanently expire all versions before `version_number`, retaining their log entries."""
        if version_number > self.first_kept():
            self._folder.create_file(f"{_RETAINED_FROM}/{version_number}", b"")

    def released_slices(self) -> set[str]:
        """Return the slices referenced only by expired versions."""
        reader = self._folder.spark.read.schema("number bigint, slices array<string>")
        refs_df = reader.json(self._folder.path).select(
            "number", F.explode("slices").alias("slice")
        )
        latest_refs_df = refs_df.groupBy("slice").agg(F.max("number").alias("number"))
        return {
            row.slice
            for row in latest_refs_df.filter(
                F.col("number") < self.first_kept()
            ).collect()
        }

    def rows(self) -> DataFrame:
        """Return the audit log, with one row per version."""
        schema = (
            "number bigint, committed_at timestamp, operation string, rows_written bigint,"
            " slices array<string>, metrics map<string, bigint>, effect struct<predicate string,"
            " rows_inserted bigint, rows_updated bigint, rows_deleted bigint>"
        )
        return (
            self._folder.spark.read.schema(schema)
            .json(self._folder.path)
            .selectExpr(
                "number AS table_version",
                "committed_at",
                "operation",
                "effect.*",
                "rows_written",
                "bigint(size(slices)) AS slices",
                "nullif(to_json(metrics), '{}') AS metrics",
            )
        )

    def _count(self) -> int:
        """Count versions by exponential search, since streaming tables have too many to list."""
        lower_bound = self._known if self._known and self._has(self._known - 1) else 0
        step = 1
        while self._has(lower_bound + step - 1):
            lower_bound, step = lower_bound + step, 2 * step
        search_range = range(lower_bound, lower_bound + step - 1)
        self._known = lower_bound + bisect_right(
            search_range, False, key=lambda n: not self._has(n)
        )
        return self._known

    def _has(self, version_number: int) -> bool:
        return self._folder.has(_version_file_name(version_number))


def _version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
