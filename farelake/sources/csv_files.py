"""CSV I/O with four read modes: raw, by header, inferred schema and explicit schema.

All four skip blank lines, read empty and missing fields as null, ignore extra fields, and
record each row's source file in `file_name`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.text import (
    TYPE_PATTERNS,
    build_parse_sql,
    quote_name,
    quote_text,
)
from farelake.schemas import STRING, declare
from farelake.sources.landing import (
    create_landing_reader,
    read_first_nonblank_lines,
    source_file_name,
)
from farelake.storage import ScratchSpace

# Candidate types for schema inference, narrowest first, mapped to their bit flags.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}

# Embedded quotes are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}

# Spark's defaults would truncate timestamps to milliseconds and trim whitespace.
_CSV_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def read_text_fields(
    spark: SparkSession, path: str, names: Sequence[str], *, skip_header: bool = True
) -> DataFrame:
    """Read `file_name` and each line's leading fields as strings, mapped to `names` by position.

    Spark treats the first non-blank line as the header and skips it. That line is read separately
    and added back if `skip_header` is false or the actual header was a preceding blank line.
    """
    schema = declare(**dict.fromkeys(names, STRING))
    body = create_landing_reader(spark).csv(path, schema, header=True, **_CSV_OPTIONS)
    first_lines = read_first_nonblank_lines(spark, path).filter(
        ~F.col("is_first") | F.lit(not skip_header)
    )
    fields = F.from_csv("line", schema.toDDL(), _CSV_OPTIONS).alias("fields")
    return body.select(source_file_name().alias("file_name"), "*").union(
        first_lines.select("file_name", fields).select("file_name", "fields.*")
    )


def read_raw(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read the first `num_columns` fields of each line, including headers, as `c0`, `c1`, etc."""
    return read_text_fields(
        spark, path, _positional_names(num_columns), skip_header=False
    )


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read data rows, applying `schema` by position and appending `file_name`.

    Fields that fail to cast become null; the rest of the row is preserved.
    """
    return parse_fields(read_text_fields(spark, path, schema.names), schema)


def parse_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the output of `read_text_fields` to the types in `schema`."""
    cast_exprs = [
        f"{build_parse_sql(field.name, field.dataType.simpleString())} AS {quote_name(field.name)}"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs, "file_name")


def summarize_cast_failures(df: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's row count, cast failure count and leftmost column with a failure."""
    failure_counts = [
        F.expr(
            f"count({quote_name(field.name)})"
            f" - count({build_parse_sql(field.name, field.dataType.simpleString())}) AS unfit_{index}"
        )
        for index, field in enumerate(schema)
    ]
    total_failures = " + ".join(f"unfit_{index}" for index in range(len(schema)))
    first_failure_cases = " ".join(
        f"WHEN unfit_{index} > 0 THEN {quote_text(name)}"
        for index, name in enumerate(schema.names)
    )
    return (
        df.groupBy("file_name")
        .agg(F.count("*").alias("data_rows"), *failure_counts)
        .selectExpr(
            "file_name",
            "data_rows",
            f"{total_failures} AS unfit_values",
            f"CASE {first_failure_cases} END AS first_unfit_column",
        )
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with `file_name` and `header`, an array of column names."""
    names = F.transform(
        F.split("line", _COMMA_OUTSIDE_QUOTES),
        lambda name: F.regexp_replace(name, '^"(.*)"$', "$1"),
    )
    return (
        read_first_nonblank_lines(spark, path)
        .filter("is_first")
        .select("file_name", names.alias("header"))
    )


def read_by_header(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the named columns as strings, matching each file's header case-insensitively.

    Spark's CSV reader would apply one file's header to every file. This reads all layouts in a
    single scan and resolves column positions per file.
    """
    headers, lines = _read_headers_and_lines(spark, path)
    lower_header = "transform(header, name -> lower(name))"
    names_sql = ", ".join(quote_text(name.lower()) for name in names)
    positions = headers.selectExpr(
        "file_name",
        f"transform(array({names_sql}), name -> int(nullif(array_position({lower_header}, name), 0)))"
        " AS positions",
    )
    select_exprs = [
        f"try_element_at(fields, positions[{index}]) AS {quote_name(name)}"
        for index, name in enumerate(names)
    ]
    return lines.join(positions, "file_name", "left").selectExpr(
        "file_name", *select_exprs
    )


def infer_schemas(spark: SparkSession, path: str) -> DataFrame:
    """Infer the narrowest type compatible with all values in each column of each file."""
    headers, lines = _read_headers_and_lines(spark, path)
    return (
        headers.select(
            "file_name", F.posexplode("header").alias("position", "column_name")
        )
        .join(
            _infer_column_types(lines, "file_name"), ["file_name", "position"], "left"
        )
        .selectExpr(
            "file_name",
            "position + 1 AS column_no",
            "column_name",
            "coalesce(data_type, 'string') AS data_type",
        )
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read same-layout files using the first file's header and types inferred across all files."""
    headers, lines = _read_headers_and_lines(spark, path)
    names = headers.agg(F.min_by("header", "file_name")).first()[0] or []
    types = dict(_infer_column_types(lines).collect())
    fields = [
        f"{quote_name(name)} {types.get(i) or 'string'}" for i, name in enumerate(names)
    ]
    return read_typed(spark, path, StructType.fromDDL(", ".join(fields)))


def write_csv(df: DataFrame, path: str, *, mode: str = "error") -> None:
    """Write CSV files with headers and full precision, using the given Spark save mode."""
    df.write.mode(mode).options(**_CSV_EXPORT_OPTIONS).csv(path)


def read_exported(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return spark.read.schema(schema).options(**_CSV_EXPORT_OPTIONS).csv(path)


def _positional_names(num_columns: int) -> list[str]:
    return [f"c{position}" for position in range(num_columns)]


def _infer_column_types(lines: DataFrame, *group_by: str) -> DataFrame:
    """Infer the `data_type` of each field `position`, or null if it can only be a string.

    Each value maps to a bitmask of compatible types, which is aggregated per column with AND.
    """

    def build_type_bit_sql(type_name: str) -> str:
        return (
            f"nvl2({build_parse_sql('field', type_name)}, {_TYPE_BITS[type_name]}, 0)"
        )

    # Check regex patterns first because most casts would fail, and failed casts are slow.
    bitmask_cases = (
        f"WHEN field RLIKE '{TYPE_PATTERNS['bigint']}'"
        f" THEN {build_type_bit_sql('int')} | {build_type_bit_sql('bigint')} | {_TYPE_BITS['double']}"
        f" WHEN field RLIKE '{TYPE_PATTERNS['double']}' THEN {_TYPE_BITS['double']}"
        f" ELSE {build_type_bit_sql('timestamp')}"
    )
    type_cases = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return (
        lines.select(*group_by, F.posexplode("fields").alias("position", "field"))
        .filter("field IS NOT NULL")
        .groupBy(*group_by, "position")
        .agg(F.expr(f"bit_and(CASE {bitmask_cases} END) AS fits"))
        .selectExpr(*group_by, "position", f"CASE {type_cases} END AS data_type")
    )


def _read_headers_and_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the headers, and the data rows as `fields` arrays sized to the widest header."""
    headers = ScratchSpace(spark, "headers").keep(read_headers(spark, path))
    names = _positional_names(headers.agg(F.max(F.size("header"))).first()[0] or 1)
    lines = read_text_fields(spark, path, names)
    return headers, lines.select("file_name", F.array(*names).alias("fields"))
