"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.storage import ScratchSpace, generate_unique_id

MAX_BROADCAST_ROWS = 500_000


class MaterializedFrame(NamedTuple):
    """A DataFrame stored in the shared checkpoint directory, with its row count."""

    rows: DataFrame
    size: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or as is for a shuffle join.

        Only the row count is checked, so the rows must be narrow.
        """
        return F.broadcast(self.rows) if self.size <= MAX_BROADCAST_ROWS else self.rows


def materialize(scratch: ScratchSpace, df: DataFrame) -> MaterializedFrame:
    """Checkpoint a DataFrame to survive executor loss, and count its rows from the file footers."""
    checkpointed_df = scratch.keep(df)
    return MaterializedFrame(checkpointed_df, checkpointed_df.count())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Spark would otherwise re-evaluate it at each reference, and per array element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any columns with the same names."""
    temp_col = f"_{generate_unique_id()}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def text_or_empty(text_col: str) -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))
