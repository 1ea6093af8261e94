"""Helpers for running Arrow UDFs in Spark tasks, even on executors without this library."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelake.llm.batches import CHUNK_BYTES
from farelake.storage import ScratchSpace

_PACKAGE = Path(__file__).parents[1]
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str, *columns: Column | str
) -> Column:
    """Apply `func` to `columns` as a vectorised Arrow UDF."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(func, return_type)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size, unless the session already sets a limit.

    Each batch is copied several times off-heap, and can reach 64 MB by default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(CHUNK_BYTES))
    _ship_library(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Zip and ship the library to the executors once, unless it was submitted as an archive."""
    if not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    scratch = ScratchSpace(SparkSession.active(), "library")
    archive_name = f"{_PACKAGE.name}-{scratch.id}.zip"
    scratch.create_file(archive_name, buffer.getvalue())
    context.addPyFile(scratch / archive_name)
