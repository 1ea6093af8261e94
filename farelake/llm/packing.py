"""Pack documents into fixed-length training sequences.

The packing plan is computed from the length histogram, whose size is independent of corpus size
(Krell et al., "Efficient sequence packing without cross-contamination", 2021).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import split_bytes, iter_chunk_slices
from farelake.llm.frames import text_or_empty
from farelake.llm.tasks import map_batches
from farelake.llm.tokenizer import ID_TYPE, DocumentTokenizer
from farelake.operators.running import with_running_aggregate
from farelake.sources.local import from_rows
from farelake.storage import ScratchSpace

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, ranks long, repeats long, first_sequence long, offset long"
_COMPACT_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
}


class PackingPattern(NamedTuple):
    """A combination of chunk `lengths`, totalling `filled` tokens, used by `packs` sequences."""

    filled: int
    lengths: tuple[int, ...]
    packs: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 1024,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most `capacity` tokens.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and `ids` (32-bit little-endian). A
    null or empty text yields one chunk containing only the EOS token. Duplicate rows and rows with
    a null id are processed normally, and other columns are ignored. Empty input returns no rows.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            ids, doc_offsets = tokenizer.encode(rows["text"])
            doc_tokens = np.diff(doc_offsets)
            doc_indices = np.repeat(np.arange(len(rows)), -(-doc_tokens // capacity))
            starts = capacity * (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            )
            chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": split_bytes(ids, chunk_offsets).cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(text_col).alias("text")
    )
    return map_batches(texts, tokenize_and_chunk, _PIECES_SCHEMA)


def pack(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled without gaps. Chunks are ranked within each length,
    and the n-th chunk is assigned the n-th slot of that length in the packing patterns. Ranking is
    hash-based, so the result is independent of input partitioning; duplicate chunks each get a
    slot. Other columns pass through. Raises `ValueError` if a length is null or out of range.
    """
    spark = chunks.sparkSession
    chunks = ScratchSpace(spark, "packing").keep(
        chunks.drop("sequence_id", "offset"), _COMPACT_PARQUET_CONF
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = from_rows(
        spark,
        list(_iter_slots(shortest_pack_first(histogram, capacity))),
        _SLOTS_SCHEMA,
    )
    # Limit skew: ranking n same-length chunks in blocks keeps window partitions near sqrt(n) rows.
    n_blocks = math.isqrt(max(histogram.values(), default=1))
    ranked = with_running_aggregate(
        chunks.select(
            F.struct("*").alias("piece"), "doc_id", "start", "length"
        ).withColumn("one", F.lit(1).cast("long")),
        F.sum,
        "one",
        into="rank",
        keys=["length"],
        order=["doc_id", "start"],
        block=F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_blocks)),
    )
    slot_index = F.coalesce("rank", F.lit(0)) - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("place", slot_index)
        .filter("place >= 0 AND place < ranks")
        .selectExpr(
            "piece.*",
            "first_sequence + place div repeats AS sequence_id",
            "offset + place % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed chunks into one row per `sequence_id` with `doc_ids`, `lengths` and `ids`.

    Token ids are padded to `capacity` unless `n_tokens` is a power of two, since sequences of
    those lengths can be batched separately.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(ID_TYPE.type(pad_id).tobytes().hex()), pad_length.cast("int"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        "n_tokens",
        F.concat(concatenated_ids, padding).alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with enough remaining capacity.

    Packs with the same pattern are extended together. Each length splits at most one pattern and
    creates at most two, so there are at most three patterns per length up to `capacity`.
    """
    patterns: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], n_packs: int) -> None:
        if lengths and n_packs:
            heapq.heappush(patterns, PackingPattern(sum(lengths), lengths, n_packs))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_extended = min(n_unassigned, shortest.packs)
            push_pattern((*shortest.lengths, length), n_extended)
            push_pattern(shortest.lengths, shortest.packs - n_extended)
            n_unassigned -= n_extended
        n_full_packs, remainder = divmod(n_unassigned, capacity // length)
        push_pattern((length,) * (capacity // length), n_full_packs)
        push_pattern((length,) * remainder, 1)
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of chunk ranks to sequence slots."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = next_rank.get(length, 0)
            yield length, first_rank, repeats * pattern.packs, repeats, first_sequence, offset
            next_rank[length] = first_rank + repeats * pattern.packs
            offset += repeats * length
        first_sequence += pattern.packs
