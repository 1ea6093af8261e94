"""JSON Lines reader that reports malformed lines instead of failing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.session import scoped_settings

# Disable non-standard JSON syntax that Spark accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_objects(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace the string column `line` with `record` and `corrupt_line`, dropping blank lines.

    Lines with exactly one JSON object are parsed into `record`; all others go to `corrupt_line`.
    """
    # Spark's parser stops at the end of an object, so wrap the line in an array to detect
    # trailing content.
    json_array = F.concat(F.lit("["), "line", F.lit("]"))
    objects = F.from_json(json_array, "array<struct<>>", _STRICT_JSON_OPTIONS)
    is_valid = F.coalesce(
        (F.size(objects) == 1) & F.get(objects, 0).isNotNull(), F.lit(False)
    )
    return (
        lines.filter(F.trim("line") != "")
        .withColumn(
            "record",
            F.when(is_valid, F.from_json("line", schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("corrupt_line", F.when(~is_valid, F.col("line")))
        .drop("line")
    )


def read_json_lines(
    spark: SparkSession, path: str, fields: Collection[str] | None = None
) -> DataFrame:
    """Read each non-blank line as `record` or `corrupt_line`, inferring the schema from all lines.

    If `fields` is given, records include only those fields (matched case-sensitively).
    """
    lines, schema = spark.read.text(path).toDF("line"), StructType()
    if lines.inputFiles():
        # JSON field names are case-sensitive.
        with scoped_settings(spark, {"spark.sql.caseSensitive": "true"}):
            schema = (
                spark.read.options(mode="DROPMALFORMED", **_STRICT_JSON_OPTIONS)
                .json(path)
                .schema
            )
    selected_fields = [
        field for field in schema if fields is None or field.name in fields
    ]
    return parse_objects(lines, StructType(selected_fields))
