"""Conform DataFrames to a declared schema, matching column names case-insensitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelake.errors import SchemaMismatchError
from farelake.functions.text import quote_name, quote_text
from farelake.session import UTC_SETTINGS, scoped_settings

FAILED_CAST_COLUMN = "_unfit_column"

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def get_missing_fields(
    schema: StructType, other_schema: StructType
) -> list[StructField]:
    """Return the fields of `schema` whose names are missing from `other_schema`."""
    other_names = {name.lower() for name in other_schema.names}
    return [field for field in schema if field.name.lower() not in other_names]


def get_field(schema: StructType, name: str) -> StructField:
    """Look up a field by name, raising `SchemaMismatchError` if it does not exist."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise SchemaMismatchError(f"unknown column: {name}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match `schema`, then append `FAILED_CAST_COLUMN`.

    Strings cast to any atomic type they parse as, numbers to any numeric type that holds them
    exactly, and dates or timestamps to a timestamp. For example, an integer column accepts '4' and
    4.0, but not 'four', 4.5, true or a timestamp. Timestamps without an offset are treated as UTC.

    `FAILED_CAST_COLUMN` names the first column whose cast failed in each row, preserving any
    failure from an earlier call. Missing columns are filled with null; unknown columns raise
    `SchemaMismatchError`.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    unknown_columns = [
        f.name
        for f in get_missing_fields(df.schema, schema)
        if f.name != FAILED_CAST_COLUMN
    ]
    if unknown_columns:
        raise SchemaMismatchError(f"unknown column(s): {', '.join(unknown_columns)}")

    select_exprs = []
    failure_exprs = [
        (
            FAILED_CAST_COLUMN
            if FAILED_CAST_COLUMN in source_fields
            else "CAST(NULL AS string)"
        )
    ]
    for target in schema:
        cast_sql, failure_condition = _build_cast_sql(
            source_fields.get(target.name.lower()), target
        )
        select_exprs.append(f"{cast_sql} AS {quote_name(target.name)}")
        if failure_condition:
            failure_exprs.append(
                f"if({failure_condition}, {quote_text(target.name)}, NULL)"
            )
    with scoped_settings(df.sparkSession, UTC_SETTINGS):
        return df.selectExpr(
            *select_exprs,
            f"coalesce({', '.join(failure_exprs)}) AS {FAILED_CAST_COLUMN}",
        )


def _build_cast_sql(
    source: StructField | None, target: StructField
) -> tuple[str, str | None]:
    """Return SQL for the cast and for its failure condition (None if the cast cannot fail)."""
    type_name = target.dataType.simpleString()
    if source is None:
        return f"CAST(NULL AS {type_name})", None
    source_sql = quote_name(source.name)
    if source.dataType.simpleString() == type_name:
        return source_sql, None
    cast_sql = f"try_cast({source_sql} AS {type_name})"
    source_type = source.dataType
    target_type = target.dataType
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        round_trip_sql = f"try_cast({cast_sql} AS {source_type.simpleString()})"
        return cast_sql, f"NOT ({source_sql} <=> {round_trip_sql})"
    is_temporal = isinstance(source_type, (DateType, *_TIMESTAMP_TYPES)) and isinstance(
        target_type, _TIMESTAMP_TYPES
    )
    if (
        is_temporal
        or isinstance(source_type, StringType)
        and isinstance(target_type, AtomicType)
    ):
        return cast_sql, f"{source_sql} IS NOT NULL AND {cast_sql} IS NULL"
    return f"CAST(NULL AS {type_name})", f"{source_sql} IS NOT NULL"
