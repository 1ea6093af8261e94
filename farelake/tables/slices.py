"""Physical storage layout of a versioned table.

Every write creates new directories, `_write=<id>/_chunk=<n>/<column>=<value>`. A chunk is the
output of a fixed number of tasks, and the last level exists only in partitioned tables. Each leaf
directory is a slice: the smallest unit of rewrite, bounded in size regardless of partition size.

Slices are immutable, so versions can share them. Spark treats the write ID and chunk as two extra
partition columns, so any set of slices can be read in a single Parquet scan with partition pruning.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from farelake.errors import RuleViolationError, TypeConversionError
from farelake.functions.text import quote_name, quote_text
from farelake.operators.conform import (
    FAILED_CAST_COLUMN,
    conform_to_schema,
    get_missing_fields,
)
from farelake.operators.quality import Rule
from farelake.schemas import BIGINT, STRING, TIMESTAMP, declare, select_fields
from farelake.session import WRITE_SETTINGS, scoped_settings
from farelake.sources.local import from_rows
from farelake.sources.parquet import partition_value
from farelake.storage import Folder, OwnedFolder
from farelake.tables.history import Version

WRITE_ID_COLUMN = "_write"
CHUNK_COLUMN = "_chunk"
SLICE_COLUMN = "_slice"

_SLICE_FILE_SCHEMA = declare(
    path=STRING, size_bytes=BIGINT, partition_value=STRING, slice=STRING
)
_BINARY_FILE_SCHEMA = declare(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BinaryType()
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# By default Spark sorts rows by output partition, even if a task writes only one. The sort needs
# over 10x the output file size in memory, so keep one writer open per partition instead.
# Each open writer buffers a row group; a task that hits this limit sorts its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_partition_schema(version: Version) -> StructType:
    """Return the schema of the physical partition columns, outermost first."""
    table_partition_schema = (
        select_fields(version.schema, version.partition_by)
        if version.partition_by
        else StructType()
    )
    return declare(
        declare(**{WRITE_ID_COLUMN: STRING, CHUNK_COLUMN: STRING}),
        table_partition_schema,
    )


def folder_values(slice_name: str) -> tuple[str, str, str | None]:
    """Parse a slice name, `<id>/<n>[/<value>]`, into its write ID, chunk and partition value."""
    write_id, chunk, *value = slice_name.split("/", 2)
    return write_id, chunk, value[0] if value else None


def get_partition_slices(version: Version, values: Collection[str | None]) -> set[str]:
    """Return the version's slices that match any of the given partition values."""
    return {name for name in version.slices if folder_values(name)[2] in values}


def slice_filter_sql(version: Version, slice_names: Collection[str]) -> str:
    """Build a SQL predicate for the given slices that a catalog can use for partition pruning."""
    whole_write_ids = whole_writes(version, slice_names)
    predicates = (
        [
            f"{WRITE_ID_COLUMN} IN ({', '.join(map(quote_text, sorted(whole_write_ids)))})"
        ]
        if whole_write_ids
        else []
    )
    remaining_slices = (
        parts
        for parts in map(folder_values, sorted(slice_names))
        if parts[0] not in whole_write_ids
    )
    for (write_id, chunk), group in groupby(remaining_slices, lambda parts: parts[:2]):
        predicate = f"{WRITE_ID_COLUMN} = {quote_text(write_id)} AND {CHUNK_COLUMN} = {quote_text(chunk)}"
        if version.partition_by:
            predicate += f" AND ({_partition_filter_sql(version, [value for *_, value in group])})"
        predicates.append(predicate)
    return " OR ".join(predicates) or "false"


def whole_writes(version: Version, slice_names: Collection[str]) -> frozenset[str]:
    """Return the IDs of the version's writes that are fully covered by `slice_names`."""
    return version.whole_writes - get_write_ids(version.slices.difference(slice_names))


def get_write_ids(slice_names: Collection[str]) -> set[str]:
    """Return the IDs of the writes that produced the given slices."""
    return {folder_values(name)[0] for name in slice_names}


def read_slices(
    spark: SparkSession, path: str, version: Version, slice_names: Collection[str]
) -> DataFrame:
    """Read the given slices in the version's column order, with `SLICE_COLUMN` appended."""
    if not slice_names:
        return from_rows(spark, [], declare(version.schema, **{SLICE_COLUMN: STRING}))
    df = _scan_slices(spark, path, version, slice_names, "parquet", version.schema)
    columns = map(quote_name, version.schema.names)
    return df.selectExpr(*columns, f"{_slice_name_sql(version)} AS {SLICE_COLUMN}")


def list_slice_files(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """List a version's files (`path`, `size_bytes`, `partition_value`, `slice`) without opening them."""
    if not version.slices:
        return from_rows(spark, [], _SLICE_FILE_SCHEMA)
    partition_expr = (
        quote_name(version.partition_by) if version.partition_by else "NULL"
    )
    files_df = _scan_slices(
        spark, path, version, version.slices, "binaryFile", _BINARY_FILE_SCHEMA
    )
    columns = ["path", "length", f"string({partition_expr})", _slice_name_sql(version)]
    return files_df.selectExpr(*columns).toDF(*_SLICE_FILE_SCHEMA.names)


def plan_compaction(
    files_df: DataFrame, target_bytes: int
) -> tuple[set[str], dict[str | None, int]]:
    """Return the small-file slices to compact and the target file count per partition value."""
    partitions = (
        files_df.groupBy("partition_value", "slice")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
        .filter(F.col("bytes") / F.col("files") < target_bytes / 2)
        .groupBy("partition_value")
        .agg(
            F.collect_list("slice").alias("slices"),
            F.sum("files").alias("files"),
            F.ceil(F.sum("bytes") / target_bytes).alias("wanted_files"),
        )
        .filter("wanted_files < files")
        .collect()
    )
    slice_names = {name for partition in partitions for name in partition.slices}
    return slice_names, {
        partition.partition_value: partition.wanted_files for partition in partitions
    }


def write_slices(
    df: DataFrame, version: Version, folder: OwnedFolder, tasks_per_chunk: int
) -> tuple[set[str], int]:
    """Write `df`, enforcing the version's schema and checks; return the new slices and row count.

    Validation runs during the write, so the rows are computed once and the validated data is
    exactly what is stored. If this raises, the folder must not be published.
    """
    checks = _build_check_rules(version)
    observation = Observation()
    observed_df = conform_to_schema(df, version.schema).observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"count({FAILED_CAST_COLUMN}) AS unfit_rows"),
        F.expr(f"min({FAILED_CAST_COLUMN}) AS unfit_column"),
        *(check.failures().alias(f"check {check.name}") for check in checks),
    )
    chunk_expr = f"spark_partition_id() div {tasks_per_chunk} AS {CHUNK_COLUMN}"
    chunked_df = observed_df.selectExpr(f"* EXCEPT ({FAILED_CAST_COLUMN})", chunk_expr)
    with scoped_settings(df.sparkSession, WRITE_SETTINGS | _CONCURRENT_WRITER_SETTINGS):
        chunked_df.write.parquet(
            folder.path, partitionBy=get_partition_schema(version).names[1:]
        )

    metrics = observation.get
    if metrics["unfit_rows"]:
        raise TypeConversionError(metrics["unfit_column"], metrics["unfit_rows"])
    violations = {check.name: metrics[f"check {check.name}"] for check in checks}
    if any(violations.values()):
        raise RuleViolationError(
            metrics["rows"], {name: n for name, n in violations.items() if n}
        )
    return set(list_slice_folders(folder, bool(version.partition_by))), metrics["rows"]


def list_slice_folders(
    write_folder: Folder, may_be_partitioned: bool = True
) -> dict[str, str]:
    """Map each slice name in `write_folder` to its relative path."""
    write_id = write_folder.path.rpartition("=")[2]
    slice_paths = {}
    for chunk in write_folder.names():
        entries = write_folder.names(chunk) if may_be_partitioned else []
        for subdir in [f"{chunk}/{entry}" for entry in entries if "=" in entry] or [
            chunk
        ]:
            values = filter(None, map(partition_value, subdir.split("/")))
            slice_paths["/".join([write_id, *values])] = subdir
    return slice_paths


def _build_check_rules(version: Version) -> list[Rule]:
    checks = [Rule(name, condition) for name, condition in version.checks.items()]
    if version.partition_by and version.schema[version.partition_by].dataType == STRING:
        # An empty string used as a partition value would be read back as null.
        not_empty = f"{quote_name(version.partition_by)} IS DISTINCT FROM ''"
        checks.append(Rule("partition_value_is_not_empty", not_empty))
    return checks


def _partition_filter_sql(version: Version, values: list[str | None]) -> str:
    column = quote_name(version.partition_by)
    data_type = version.schema[version.partition_by].dataType.simpleString()
    literals = ", ".join(
        f"CAST({quote_text(value)} AS {data_type})" for value in values if value
    )
    predicates = [f"{column} IN ({literals})"] if literals else []
    return " OR ".join(
        [*predicates, f"{column} IS NULL"] if None in values else predicates
    )


def _slice_name_sql(version: Version) -> str:
    parts = (
        f"string({quote_name(name)})" for name in get_partition_schema(version).names
    )
    return f"concat_ws('/', {', '.join(parts)})"


def _scan_slices(
    spark: SparkSession,
    path: str,
    version: Version,
    slice_names: Collection[str],
    file_format: str,
    schema: StructType,
) -> DataFrame:
    write_paths = [
        f"{path}/{WRITE_ID_COLUMN}={write_id}"
        for write_id in sorted(get_write_ids(slice_names))
    ]
    schema = StructType(
        [*schema, *get_missing_fields(get_partition_schema(version), schema)]
    )
    # Cap listing parallelism; by default Spark launches one task per directory.
    with scoped_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        df = spark.read.load(write_paths, file_format, schema, basePath=path)
    if whole_writes(version, slice_names) == get_write_ids(slice_names):
        return df
    return df.filter(slice_filter_sql(version, slice_names))
