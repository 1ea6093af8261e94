"""Read and write tokenized documents as length-delimited, checksummed records with an offset index.

A dataset contains `records/shard-<number>.rec` and a Parquet `index`. Records are little-endian:

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload: int64 document id, uint8 has-id flag, uint8 bytes per token id, token ids
    uint32  masked CRC-32 of the payload

Token ids use two bytes each if all ids in the document fit, and four otherwise. Checksums are
masked (rotated, then offset by a constant) so they stay reliable on data with embedded checksums.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.batches import CHUNK_BYTES, iter_chunk_slices
from farelake.llm.frames import text_or_empty
from farelake.llm.tasks import map_batches
from farelake.llm.tokenizer import ID_TYPE, DocumentTokenizer
from farelake.session import get_shuffle_partitions
from farelake.storage import Folder, ScratchSpace, generate_unique_id

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
# Checksum masking constant commonly used by record and log formats.
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 1 << 20
# Length of the text prefix added to the partition key to spread a skewed id across shards.
_SHARD_KEY_CHARS = 32

_INDEX_SCHEMA = "doc_id long, shard long, offset long, start long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_DOCUMENT_ROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def write_records(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    path: str,
    text_col: str = "text",
    shards: int | None = None,
) -> None:
    """Write one record per row to a new directory, sorted by `doc_id` across shards.

    The index stores each record's `doc_id`, `shard`, byte `offset`, `n_tokens` and `start` (global
    token offset). It is written last, so its presence marks the dataset as complete. Shards are
    written to temporary files and renamed when complete, so task retries are safe. Executors open
    `path` with PyArrow, which supports HDFS, S3, GCS and mounted file systems.

    A null or empty text yields a record containing only the EOS token. Null ids sort first, ties
    are ordered by text, and duplicates are preserved. Other columns are ignored. A text is never
    split across records. Empty input produces an empty index and no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(path)
    uri = folder.uri()
    text_prefix = F.substring("text", 1, _SHARD_KEY_CHARS)
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty(text_col).alias("text"))
        .repartitionByRange(
            shards or get_shuffle_partitions(spark), "doc_id", text_prefix
        )
        .sortWithinPartitions("doc_id", "text")
    )
    with ScratchSpace(spark, "records") as scratch:
        entries = scratch.keep(
            map_batches(
                sorted_docs,
                lambda batches: _write_shard(batches, tokenizer, uri),
                _INDEX_SCHEMA,
            )
        )
        # The unpartitioned window is safe because its input has only one row per shard.
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
        index = entries.join(
            F.broadcast(shard_totals.select("shard", shard_start.alias("before"))),
            "shard",
        )
        index = index.withColumn("start", F.col("before") + F.col("start"))
        index.select(entries.columns).write.parquet(folder / "index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the offset index of a record dataset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(Folder(spark, path) / "index")


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start`, `n_tokens` and `ids` (32-bit little-endian).

    Records are returned in file order, or in a deterministic random order if `shuffle_seed` is set.
    Only index rows are shuffled; tasks then seek to each record. A checksum mismatch fails the job.
    """
    uri = Folder(spark, path).uri()
    sort_keys = [F.col("start")]
    if shuffle_seed is not None:
        sort_keys.insert(0, F.xxhash64("start", F.lit(shuffle_seed)))
    entries = (
        read_index(spark, path)
        .select("shard", "offset", "start")
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(
        entries,
        lambda batches: _batch_documents(_fetch_records(batches, uri)),
        _DOCUMENTS_SCHEMA,
    )


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one tokenized document as a record."""
    bytes_per_id = 2 if ids.max(initial=0) <= 0xFFFF else 4
    header = _HEAD.pack(doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + ids.astype(f"<u{bytes_per_id}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the record at the current stream position and return its document id and token ids."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    doc_id, has_id, bytes_per_id = _HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_HEAD.size)
    return doc_id if has_id else None, ids.astype(ID_TYPE)


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size + _CHECKSUM.size)
    if data[size:] != _masked_checksum(data[:size]):
        raise CorruptRecordError(f"no matching checksum before byte {stream.tell()}")
    return data[:size]


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/records/shard-{shard:07d}.rec"


def _write_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, uri: str
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield index rows with a shard-relative `start`."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/records")
    shard = TaskContext.get().partitionId()
    temp_path = f"{root}/records/_draft-{generate_unique_id()}"
    byte_offset = tokens_written = 0
    with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        for docs in (
            b[row_slice]
            for b in chain([first_batch], batches)
            for row_slice in iter_chunk_slices(b["text"])
        ):
            ids, token_offsets = tokenizer.encode(docs["text"])
            byte_offsets = []
            for doc_id, (start, end) in zip(
                docs["doc_id"].to_pylist(), pairwise(token_offsets)
            ):
                byte_offsets.append(byte_offset)
                byte_offset += stream.write(serialize_record(doc_id, ids[start:end]))
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "shard": np.full(len(docs), shard),
                    "offset": byte_offsets,
                    "start": tokens_written + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )
            tokens_written += len(ids)
    fs.move(temp_path, _shard_path(root, shard))


def _fetch_records(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[tuple]:
    fs, root = FileSystem.from_uri(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for shard, shard_entries in groupby(entries, itemgetter("shard")):
        with fs.open_input_file(_shard_path(root, shard)) as stream:
            for entry in shard_entries:
                stream.seek(entry["offset"])
                doc_id, ids = read_record(stream)
                yield doc_id, entry["start"], len(ids), ids.tobytes()


def _batch_documents(documents: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for document in documents:
        rows.append(document)
        batch_bytes += len(document[-1])
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _DOCUMENT_ROW_TYPE))
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _DOCUMENT_ROW_TYPE))
