"""Build small DataFrames, such as lookup tables and literal rows, from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples with an explicit schema.

    The rows are transferred via Arrow and embedded in the query plan, so Spark knows their size
    and does not start Python workers to read them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_tuples(
    spark: SparkSession, rows: Iterable[Sequence[Any]], names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from tuples, assigning `names` by position and inferring column types.

    Columns with incompatible types, such as numbers mixed with strings, fall back to string.
    """
    columns = zip(names, *rows, strict=True)
    return spark.createDataFrame(
        pa.table({name: _to_arrow_array(values) for name, *values in columns})
    )


def _to_arrow_array(values: list[Any]) -> pa.Array:
    value_types = {type(value) for value in values if value is not None}
    if len(value_types) < 2 or value_types == {int, float}:
        with suppress(pa.ArrowInvalid, pa.ArrowTypeError, OverflowError):
            return pa.array(values)
    return pa.array([None if value is None else str(value) for value in values])
