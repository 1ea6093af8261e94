"""Merge-on-read upserts, whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farelake.operators.changes import get_latest_per_key, detect_changes
from farelake.operators.joins import join_null_safe
from farelake.storage import ScratchSpace
from farelake.tables import Batch, VersionedTable

# Fraction of superseded rows above which removing them justifies a full table rewrite.
_COMPACTION_THRESHOLD = 0.2


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends updates and deduplicates to the latest row per key on read.

    Corrections are scattered across the table, so an in-place upsert would rewrite all of it for
    every batch. For a given key, the row with the greatest `order` values is the latest, and rows
    with equal values are treated as duplicates.
    """

    table: VersionedTable
    keys: Sequence[str]
    order: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_per_key(self.table.read(), self.keys, self.order)

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows that are newer than the stored ones, comparing only key and order columns."""
        if self.table.includes(batch):
            return
        with ScratchSpace(self.table.spark, "latest") as scratch:
            incoming_df = scratch.keep(get_latest_per_key(df, self.keys, self.order))
            key_order_dfs = (
                side.select(*self.keys, *self.order)
                for side in (incoming_df, self.table.read())
            )
            changes_df = detect_changes(*key_order_dfs, self.keys, self.order)
            self.table.append(
                join_null_safe(incoming_df, changes_df, self.keys, "semi"), batch=batch
            )

    def compact(self) -> None:
        """Remove superseded rows if they exceed the threshold; otherwise compact small files.

        The threshold limits write amplification to at most four rows written per row removed.
        """
        key_count = self.table.read().select(*self.keys).distinct().count()
        if key_count < (1 - _COMPACTION_THRESHOLD) * self.table.version().row_count:
            self.table.overwrite(self.read())
        else:
            self.table.compact()
