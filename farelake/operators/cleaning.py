"""Data cleaning for raw rows, with reports on the rows removed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import sum_or_zero
from farelake.functions.text import quote_name
from farelake.functions.times import Period
from farelake.operators.copies import count_copies, expand_copies


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules shared by the cleaning transformations and their reports.

    The steps, in order: keep rows whose `positive` columns are above zero, drop all-null rows,
    fill `defaults`, deduplicate, filter to `period`. Defaults are filled before deduplication, so
    rows that differ only by a null versus its default count as duplicates.

    Attributes:
        positive: maps each column that must be above zero to its rejection reason.
        defaults: maps columns to their fill values for nulls.
        period: the time range that rows must fall within.
        begins, ends: the timestamp columns compared with the period's start and end.
    """

    positive: Mapping[str, str]
    defaults: Mapping[str, int | float | str]
    period: Period
    begins: str
    ends: str

    def clean(self, df: DataFrame) -> DataFrame:
        """Apply all cleaning steps. Requires one shuffle."""
        return self.admit(df).distinct()

    def admit(self, df: DataFrame) -> DataFrame:
        """Apply all steps except deduplication. This is stateless, so it works on streams."""
        return self.repair(df.filter(self._is_positive() & self._in_period()))

    def repair(self, df: DataFrame) -> DataFrame:
        """Drop all-null rows and fill defaults in the remaining rows."""
        return df.filter(_has_value(df)).fillna(dict(self.defaults))

    def duplicate_groups(self, df: DataFrame) -> DataFrame:
        """Return duplicate groups after repair, with `copies` and how many had a default filled."""
        was_filled = reduce(
            or_, (F.isnull(name) for name in self.defaults), F.lit(False)
        )
        return (
            df.filter(_has_value(df))
            .withColumn("_was_filled", was_filled)
            .fillna(dict(self.defaults))
            .groupBy(*df.columns)
            .agg(
                F.count("*").alias("copies"),
                F.count_if("_was_filled").alias("filled_copies"),
            )
            .filter("copies > 1")
        )

    def funnel(self, df: DataFrame) -> DataFrame:
        """Count the rows remaining and removed at each cleaning step, in a single scan."""
        flag_columns = {"_positive": self._is_positive(), "_has_value": _has_value(df)}
        copies = F.col("copies")
        is_positive = F.col("_positive")
        not_empty = is_positive & F.col("_has_value")
        remaining_by_stage = {
            "raw": sum_or_zero(copies),
            "positive": sum_or_zero(F.when(is_positive, copies)),
            "not_empty": sum_or_zero(F.when(not_empty, copies)),
            "distinct": F.count_if(not_empty),
            "in_period": F.count_if(not_empty & self._in_period()),
        }
        counts = list(remaining_by_stage.values())
        stages = [
            F.struct(
                F.lit(index + 1).alias("stage_no"),
                F.lit(stage).alias("stage"),
                counts[index].alias("rows_left"),
                (counts[max(index - 1, 0)] - counts[index]).alias("rows_removed"),
            )
            for index, stage in enumerate(remaining_by_stage)
        ]
        counts_df = count_copies(
            df.withColumns(flag_columns).fillna(dict(self.defaults))
        )
        return counts_df.agg(F.array(*stages).alias("stages")).select(
            F.inline("stages")
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that cleaning removes, with the `reason` from the first failed step."""
        reasons = [
            F.when(~F.equal_null(F.col(name) > 0, F.lit(True)), reason)
            for name, reason in self.positive.items()
        ]
        first_reason = F.coalesce(*reasons, F.lit(None).cast("string"))
        non_positive_df = df.withColumn("reason", first_reason).filter(
            "reason IS NOT NULL"
        )

        out_of_period_count = F.when(self._in_period(), 0).otherwise(1)
        rejection_counts = F.stack(
            F.lit(2),
            F.lit("duplicate"),
            F.col("copies") - 1,
            F.lit("period"),
            out_of_period_count.cast("bigint"),
        )
        counts_df = count_copies(
            df.filter(self._is_positive()).fillna(dict(self.defaults))
        )
        other_rejected_df = expand_copies(
            counts_df.select(*df.columns, rejection_counts.alias("reason", "copies"))
        )
        return non_positive_df.unionByName(other_rejected_df)

    def _is_positive(self) -> Column:
        return reduce(and_, (F.col(name) > 0 for name in self.positive), F.lit(True))

    def _in_period(self) -> Column:
        return self.period.covers(self.begins, self.ends)


def _has_value(df: DataFrame) -> Column:
    """Check whether any column is non-null. Spark's `dropna` would also treat NaN as null."""
    return F.expr(" OR ".join(f"{quote_name(name)} IS NOT NULL" for name in df.columns))
