"""Upsert source rows into a target, handling null and duplicate keys on either side."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farelake.operators.changes import assign
from farelake.storage import ScratchSpace


class MergeOutcome(NamedTuple):
    """Locations of the rows to update, with counts of updates, inserts and conflicting keys."""

    places: set
    rows_updated: int
    rows_inserted: int
    disputed_keys: int


@dataclass(frozen=True)
class Merge:
    """A plan for merging a batch of source rows into a target. Keys containing null never match.

    Both lookup DataFrames have one row per key, so joins against them cannot fan out.

    Attributes:
        wishes: per source key, the new values (`_wanted`) and whether all source rows for that
            key have the same values (`_agreed`).
        matches: per matched key, `_agreed` and the locations of the rows to update (`_places`).
    """

    keys: list[str]
    columns: list[str]
    wishes: DataFrame
    matches: DataFrame
    offered_rows: int

    @classmethod
    def match(
        cls,
        target_df: DataFrame,
        source_df: DataFrame,
        *,
        keys: Sequence[str],
        columns: Sequence[str],
        place: str,
        scratch: ScratchSpace,
    ) -> Merge:
        """Match source rows to the target, reading only its `keys`, `columns` and `place`.

        A key is conflict-free if its minimum and maximum source values are equal, treating null
        as a value. This check takes constant space regardless of the number of rows per key.
        """
        keys = list(keys)
        values = F.struct(*columns)
        observation = Observation()
        changes_by_key_df = scratch.keep(
            source_df.groupBy(*keys)
            .agg(
                F.min(values).alias("_wanted"),
                (F.min(values) == F.max(values)).alias("_agreed"),
                F.count("*").alias("_changes"),
            )
            .observe(observation, F.sum("_changes").alias("rows"))
        )
        needs_update = F.col("_agreed") & (F.col("_wanted") != values)
        matches_df = scratch.keep(
            target_df.join(changes_by_key_df, keys)
            .groupBy(*keys, "_agreed", "_changes")
            .agg(
                F.collect_set(F.when(needs_update, F.col(place))).alias("_places"),
                F.count_if(needs_update).alias("_updates"),
            )
        )
        return cls(
            keys,
            list(columns),
            changes_by_key_df.drop("_changes"),
            matches_df,
            observation.get["rows"] or 0,
        )

    def outcome(self) -> MergeOutcome:
        """Summarize the planned merge. Rows that already have the new values are not updated."""
        locations, updated_rows, matched_rows, conflict_count = (
            self.matches.select(
                "*", F.posexplode_outer("_places").alias("nth", "place")
            )
            .selectExpr(
                "collect_set(place)",
                "sum(if(nth > 0, 0, _updates))",
                "sum(if(nth > 0, 0, _changes))",
                "count_if(NOT _agreed)",
            )
            .first()
        )
        return MergeOutcome(
            set(locations),
            updated_rows or 0,
            self.offered_rows - (matched_rows or 0),
            conflict_count,
        )

    def updated(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows with conflict-free updates applied; see `assign`."""
        joined_df = target_df.join(self.wishes.filter("_agreed"), self.keys, "left")
        assignments = {name: F.col("_wanted")[name] for name in self.columns}
        return assign(joined_df, assignments, where=F.col("_agreed")).drop(
            "_wanted", "_agreed"
        )

    def unmatched(self, source_df: DataFrame) -> DataFrame:
        """Return the source rows that match no target row, including duplicates."""
        return source_df.join(self.matches, self.keys, "anti")

    def disputed(self, source_df: DataFrame) -> DataFrame:
        """Return the source rows that match a target row but conflict with each other."""
        return source_df.join(self.matches.filter("NOT _agreed"), self.keys, "semi")
