"""Read and write plain Parquet datasets."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import WRITE_SETTINGS, scoped_settings

# Spark's placeholder for null values in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_value(folder_name: str) -> str | None:
    """Decode the value in a `column=value` folder name, returning None for the null partition."""
    encoded_value = folder_name.partition("=")[2]
    return None if encoded_value == NULL_PARTITION else unquote(encoded_value)


def read_with_source(
    spark: SparkSession, *paths: str, column: str = "filename"
) -> DataFrame:
    """Read Parquet files, adding a column with each row's source file path."""
    return spark.read.parquet(*paths).withColumn(column, F.col("_metadata.file_path"))


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, mode: str = "error"
) -> None:
    """Write `df` as Parquet using the given Spark save mode; by default, fail if `path` exists.

    Overwrites are static, so they also remove partitions that have no rows in `df`.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    with scoped_settings(df.sparkSession, WRITE_SETTINGS):
        writer.partitionBy(*partition_by).parquet(path)
