"""Load the payment type lookup table from JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schemas import PAYMENT_TYPE
from farelake.sources.json_lines import parse_objects, read_json_lines


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines into `payment_type` and `payment_label`; malformed ones go to `corrupt_line`."""
    lines = read_json_lines(spark, path, PAYMENT_TYPE.names)
    available_fields = lines.schema["record"].dataType.names

    def extract_field(name: str) -> Column:
        value = F.col("record")[name] if name in available_fields else F.lit(None)
        return value.try_cast(PAYMENT_TYPE[name].dataType)

    return lines.select(
        extract_field("payment_type").alias("payment_type"),
        extract_field("label").alias("payment_label"),
        "corrupt_line",
    )


def get_latest_payment_labels(lines: DataFrame) -> DataFrame:
    """Return the `payment_label` with the highest line number for each `payment_type`."""
    return (
        parse_objects(lines, PAYMENT_TYPE)
        .select("line_no", "record.*")
        .filter("payment_type IS NOT NULL")
        .groupBy("payment_type")
        .agg(F.max_by("label", "line_no").alias("payment_label"))
    )
