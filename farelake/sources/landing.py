"""Write raw text files to the landing folder and inspect them without parsing.

A file can have only one writer and CSV files may be very large, so they always land as partitioned
folders: `trips.csv/part=0` holds the header, and `part=1` onward hold the data rows, each preceded
by a copy of the header. Any CSV reader pointed at `trips.csv` with headers enabled gets all of its
rows. The readers in this package accept both these folders and plain files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.text import decode_path
from farelake.session import get_shuffle_partitions
from farelake.sources.parquet import partition_value
from farelake.storage import Folder, OwnedFolder, ScratchSpace

LINES_PER_PART = 250_000

# Spark skips files whose names start with '_' or '.' and decompresses those with codec extensions,
# and Hadoop paths cannot contain a colon.
_VALID_FILE_NAME_PATTERN = re.compile(
    r"(?!.*[.](bz2|deflate|gz|lz4|snappy|zstd?)$)[^_./:][^/:]*"
)
_MOVE_THREADS = 8


def land_files(lines: DataFrame, folder: str) -> str:
    """Write archived lines (`file_name`, `line_no`, `line`) as UTF-8 files; return the folder.

    Each file name produces exactly one file, written by a single task. Files are staged in a hidden
    folder and then renamed into place. Raises `FileExistsError` rather than overwriting a file.
    """
    with _stage_files(lines, folder) as staging:
        files = {
            f"{entry}/{staging.names(entry)[0]}": entry for entry in staging.names()
        }
        _publish(staging, files, folder)
    return folder


def land_file(lines: DataFrame, folder: str, file_name: str) -> str:
    """Write the archived lines (`line_no`, `line`) of one small file; return the folder."""
    return land_files(lines.withColumn("file_name", F.lit(file_name)), folder)


def land_csv_files(
    lines: DataFrame, folder: str, part_lines: int = LINES_PER_PART
) -> str:
    """Like `land_files`, but write each file as a folder of part files, in parallel."""
    part = F.expr(f"greatest(line_no, 0) div {part_lines} + 1")
    with ScratchSpace(lines.sparkSession, "headers") as scratch:
        headers = scratch.keep(
            lines.groupBy("file_name").agg(
                F.min("line_no").alias("line_no"),
                F.array_append(F.collect_set(part), F.lit(0).cast("bigint")).alias(
                    "opens"
                ),
            )
        )
        # Readers skip blank lines when looking for the header, so header copies must not be blank.
        is_blank_copy = (
            F.isnotnull("opens") & (F.col("part") > 0) & (F.trim("line") == "")
        )
        parts = (
            lines.join(headers, ["file_name", "line_no"], "left")
            .withColumn("part", F.explode(F.coalesce("opens", F.array(part))))
            .withColumn("line", F.when(is_blank_copy, '""').otherwise(F.col("line")))
        )
        with _stage_files(parts, folder, "part") as staging:
            _publish(staging, {entry: entry for entry in staging.names()}, folder)
    return folder


@contextmanager
def _stage_files(lines: DataFrame, folder: str, *below: str) -> Iterator[OwnedFolder]:
    """Yield a hidden staging folder with one text file per file name and `below` subpartition."""
    # Keep this non-constant: Spark drops the sort if any partition column is a constant.
    name_col = F.concat("file_name", F.substring("line", 1, 0)).alias("name")
    with OwnedFolder(lines.sparkSession, folder, "_writing-") as staging:
        (
            lines.select("line", "line_no", name_col, *below)
            .repartition(get_shuffle_partitions(lines.sparkSession), "name", *below)
            .sortWithinPartitions("name", *below, "line_no")
            .drop("line_no")
            .write.partitionBy("name", *below)
            .option("maxRecordsPerFile", 0)
            .text(staging.path, compression="none")
        )
        yield staging


def _publish(
    staging: OwnedFolder, partition_by_path: dict[str, str], folder: str
) -> None:
    """Move each staged path into `folder`, using its partition value as the file name."""
    names = [
        partition_value(partition) or "" for partition in partition_by_path.values()
    ]
    for name in names:
        if not _VALID_FILE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"a file cannot land under the name {name!r}")
    sources = (f"_writing-{staging.id}/{path}" for path in partition_by_path)
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        list(pool.map(Folder(staging.spark, folder).move, sources, names))


def create_landing_reader(spark: SparkSession) -> DataFrameReader:
    """Create a recursive reader that finds both plain files and landed part files."""
    return spark.read.option("recursiveFileLookup", "true")


def source_file_name() -> Column:
    """Return the base name of a row's source file, resolving part files to their logical file."""
    logical_name = F.substring_index(_file_path_suffix(3), "/", 1)
    return decode_path(
        F.when(_is_part_file(), logical_name).otherwise(F.col("_metadata.file_name"))
    )


def read_first_nonblank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's first non-blank `line`, with `file_name` and an `is_first` flag.

    `is_first` is true if no blank lines precede it. For partitioned files, only part 0 is opened.
    """
    is_first_part = ~_is_part_file() | _file_path_suffix(2).startswith("part=0/")
    lines = (
        create_landing_reader(spark)
        .text(path)
        .filter(is_first_part)
        .filter("_metadata.file_block_start = 0")
    )
    numbered_lines = lines.select(
        "_metadata.file_path",
        source_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    # Spark applies the rank limit in each task first, so at most two lines per file are shuffled.
    window = Window.partitionBy("file_path", F.trim("line") == "").orderBy("position")
    first_position = F.min("position").over(Window.partitionBy("file_path"))
    return (
        numbered_lines.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .select(
            "file_name", "line", (F.col("position") == first_position).alias("is_first")
        )
        .filter(F.trim("line") != "")
    )


def read_first_lines(spark: SparkSession, path: str, num_lines: int) -> DataFrame:
    """Read the first `num_lines` lines of each plain file as `file_name`, `line_no` and `line`."""
    window = Window.partitionBy("file_name").orderBy("split", "position")
    return (
        spark.read.text(path)
        .select(
            source_file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
        .select("file_name", F.row_number().over(window).alias("line_no"), "line")
        .filter(F.col("line_no") <= num_lines)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the name, size and modification time of each non-empty file without opening it."""
    return (
        create_landing_reader(spark)
        .load(path, "binaryFile")
        .groupBy(source_file_name().alias("file_name"))
        .agg(
            F.sum("length").alias("size_bytes"),
            F.max("modificationTime").alias("modified_at"),
        )
    )


def build_file_inventory(
    spark: SparkSession, path: str, preview_lines: int = 3
) -> DataFrame:
    """List each plain file with its size, line count and a preview of its first lines."""
    line_counts = (
        spark.read.text(path)
        .groupBy(source_file_name().alias("file_name"))
        .agg(F.count("*").alias("line_count"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    previews = (
        read_first_lines(spark, path, preview_lines)
        .groupBy("file_name")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("preview"))
    )
    return (
        list_files(spark, path)
        .join(line_counts, "file_name")
        .join(previews, "file_name")
        .select("file_name", "size_bytes", "line_count", "preview", "modified_at")
    )


def _file_path_suffix(levels: int) -> Column:
    return F.substring_index("_metadata.file_path", "/", -levels)


def _is_part_file() -> Column:
    return _file_path_suffix(2).startswith("part=")
