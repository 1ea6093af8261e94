"""Stupid Backoff document scoring based on corpus-wide n-gram counts.

See Brants, Popat, Xu, Och and Dean, "Large language models in machine translation", 2007. The
model is a distributed table and is never collected. Scoring takes four relational steps:

    ngrams  = explode each block of documents, group by block and n-gram
    counts  = ngrams group by n-gram                     hash-partitioned by n-gram
    matched = ngrams left join counts on the n-gram      partition-wise join
    scores  = matched join the blocks, group by document

Every word produces one n-gram per order, so one row per n-gram would make the shuffles many times
larger than the corpus. Instead, each row packs one block's n-grams for one hash partition into
compressed columns. A frequent n-gram therefore has only one entry per block, which avoids skew.

The numbers of blocks and partitions both grow with the corpus, so one row per pair would scale
quadratically. N-grams are therefore partitioned in multiple passes, as in a radix sort: each pass
aggregates a bounded range of blocks and splits it on additional hash bits. Counts are propagated
back through the same passes in reverse.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farelake.llm.batches import iter_text_bytes, find_run_boundaries
from farelake.llm.frames import text_or_empty
from farelake.llm.tasks import apply_arrow_udf
from farelake.llm.words import WORD_PATTERN, extend, hash_words

# Number of hash bits that identify an n-gram within its partition. With about a million n-grams
# per partition, one lookup in a few hundred million collides and returns another n-gram's count.
_KEY_BITS = 48

_NGRAMS_SCHEMA = "partition long, block long, ngrams binary, counts binary"
_COUNTS_SCHEMA = "partition long, ngrams binary, counts binary"
_MATCHED_SCHEMA = "partition long, block long, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, log_score double, words_by_order array<long>"
)


@dataclass(frozen=True)
class StupidBackoff:
    """Scores each word by its relative frequency given the longest matching context.

    The context starts at `order - 1` words, or fewer at the start of a text, and each backoff step
    multiplies the score by `penalty`. The unigram score is the word count (0.5 for unseen words)
    divided by the total number of words plus one. Each task processes blocks of documents with
    about `block_bytes` of text, and each pass splits a group into at most 2**`bits_per_pass` rows.
    With the defaults, 1 GB takes one pass, 256 GB two and 64 TB three. The number of passes does
    not affect the scores.
    """

    order: int = 3
    penalty: float = 0.4
    block_bytes: int = 4 << 20
    bits_per_pass: int = 8

    def score(
        self, docs_df: DataFrame, corpus_df: DataFrame | None = None, text: str = "text"
    ) -> DataFrame:
        """Score each row using counts from `corpus_df`, or leave-one-out counts if it is omitted.

        Returns `doc_id`, `n_words`, `log_score` (the sum of natural logarithms), `perplexity` and
        `words_by_order`: the number of unseen words, then the number matched at each n-gram order.
        Text is tokenized on ASCII whitespace, and only A to Z are lowercased.

        Text that is null or has no words gets a log score of 0 and a null perplexity. Duplicate
        rows are scored separately and contribute to each other's counts. IDs may be null, and other
        columns are ignored. Even a very long text is scored in a single task. Empty input returns
        no rows.
        """
        target = _Corpus.of(docs_df, text, self.block_bytes)
        reference = (
            target
            if corpus_df is None
            else _Corpus.of(corpus_df, text, self.block_bytes)
        )
        partition_bits = (max(target.n_blocks, reference.n_blocks) - 1).bit_length()
        job = _ScoringJob(
            self, partition_bits, reference.n_words, leave_own_out=corpus_df is None
        )

        *earlier_passes, ngrams_df = job.partitioned(target)
        counts_df = job.count_table(
            ngrams_df if corpus_df is None else job.partitioned(reference)[-1]
        )
        scores_df = job.summed(
            target, job.handed_back(job.joined(ngrams_df, counts_df), earlier_passes)
        )
        return scores_df.withColumn(
            "perplexity", F.exp(-F.try_divide("log_score", "n_words"))
        )


@dataclass(frozen=True)
class _Corpus:
    """Documents hashed into blocks, with their text compressed to reduce shuffle size."""

    rows: DataFrame
    n_blocks: int
    n_words: int

    @classmethod
    def of(cls, docs_df: DataFrame, text: str, block_bytes: int) -> _Corpus:
        def compress(texts: pa.Array) -> pa.Array:
            compressor = zstandard.ZstdCompressor(1)
            return pa.array(
                map(compressor.compress, iter_text_bytes(texts)), pa.binary()
            )

        docs_df = docs_df.select(
            F.col("doc_id").cast("long"), text_or_empty(text).alias("text")
        )
        total_bytes, n_words = docs_df.select(
            F.sum(F.octet_length("text") + 64),
            F.sum(F.regexp_count("text", F.lit(WORD_PATTERN))),
        ).first()
        n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        # Salt with the input partition ID to spread duplicate rows. It is stable on task retries.
        salted_hash = F.xxhash64("doc_id", "text", F.spark_partition_id())
        block_id = F.pmod(salted_hash, F.lit(n_blocks)).alias("block")
        compressed_df = docs_df.select(
            block_id,
            "doc_id",
            apply_arrow_udf(compress, "binary", "text").alias("text"),
        )
        return cls(compressed_df, n_blocks, n_words or 0)


@dataclass(frozen=True)
class _ScoringJob:
    """The steps of a single scoring run, along with their executor-side logic."""

    model: StupidBackoff
    partition_bits: int
    corpus_words: int
    leave_own_out: bool

    def partitioned(self, corpus: _Corpus) -> list[DataFrame]:
        """Return the n-grams after each pass; the last is co-partitioned with the count table."""
        passes = [self._exploded(corpus)]
        for depth, next_depth in pairwise(self._depths):
            passes.append(self._split_further(passes[-1], depth, next_depth))
        return passes

    def count_table(self, ngrams_df: DataFrame) -> DataFrame:
        """Aggregate to one row per partition, with its distinct n-grams and their corpus counts."""
        # In leave-one-out mode, prune singleton n-grams because no other document contains them.
        min_count = 2 if self.leave_own_out else 1

        def count_ngrams(batch: pa.Table) -> pa.Table:
            keys, totals = _sum_counts_by_key(batch)
            return pa.table(
                {
                    "partition": batch["partition"][:1],
                    "ngrams": [_pack_sorted(keys[totals >= min_count])],
                    "counts": [_pack(totals[totals >= min_count])],
                }
            )

        return ngrams_df.groupBy("partition").applyInArrow(count_ngrams, _COUNTS_SCHEMA)

    def joined(self, ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Look up the corpus counts for each row of n-grams."""

        def join_partition(batch: pa.Table, counts: pa.Table) -> pa.Table:
            lookup_keys = _unpack_sorted(
                next(iter_text_bytes(counts["ngrams"]), _PACKED_EMPTY)
            )
            return _lookup_counts(batch, lookup_keys, _concat_partition_counts(counts))

        cogrouped = ngrams_df.groupBy("partition").cogroup(
            counts_df.groupBy("partition")
        )
        return cogrouped.applyInArrow(join_partition, _MATCHED_SCHEMA)

    def handed_back(
        self, matched_df: DataFrame, earlier_passes: list[DataFrame]
    ) -> DataFrame:
        """Propagate matched counts from the rows of the last pass back to those of the first."""

        def propagate_counts(batch: pa.Table, matches: pa.Table) -> pa.Table:
            return _lookup_counts(
                batch, _sum_counts_by_key(batch)[0], _concat_partition_counts(matches)
            )

        for ngrams_df, (depth, next_depth) in reversed(
            list(zip(earlier_passes, pairwise(self._depths)))
        ):
            counts_df = matched_df.withColumn(
                "wider", F.shiftright("partition", next_depth - depth)
            )
            cogrouped = _group_by_block_range(ngrams_df, depth).cogroup(
                counts_df.groupBy("wider", "block")
            )
            matched_df = cogrouped.applyInArrow(propagate_counts, _MATCHED_SCHEMA)
        return matched_df

    def summed(self, corpus: _Corpus, matched_df: DataFrame) -> DataFrame:
        """Compute each document's score from the matched counts for its block."""

        def score_block(block: pa.Table, matches: pa.Table) -> pa.Table:
            keys = self._keys(block)
            _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            counts = _concat_partition_counts(matches).view(np.int64)[inverse]
            counts_by_doc = np.split(counts, np.cumsum(list(map(len, keys)))[:-1])
            columns = zip(*map(self._score_document, keys, counts_by_doc))
            names = ["doc_id", "n_words", "log_score", "words_by_order"]
            return pa.table([block["doc_id"], *map(list, columns)], names)

        cogrouped = corpus.rows.groupBy("block").cogroup(matched_df.groupBy("block"))
        return cogrouped.applyInArrow(score_block, _SCORES_SCHEMA)

    @property
    def _key_bits(self) -> int:
        return min(64, _KEY_BITS + self.partition_bits)

    @property
    def _depths(self) -> list[int]:
        """The number of leading key bits used as the partition ID after each pass."""
        n_passes = math.ceil(self.partition_bits / self.model.bits_per_pass) or 1
        return [self.partition_bits * i // n_passes for i in range(1, n_passes + 1)]

    def _exploded(self, corpus: _Corpus) -> DataFrame:
        def explode_block(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                np.concatenate(self._keys(block)), return_counts=True
            )
            return self._by_partition(keys, counts, block["block"][0], self._depths[0])

        return corpus.rows.groupBy("block").applyInArrow(explode_block, _NGRAMS_SCHEMA)

    def _split_further(
        self, ngrams_df: DataFrame, depth: int, next_depth: int
    ) -> DataFrame:
        def split_group(batch: pa.Table) -> pa.Table:
            return self._by_partition(
                *_sum_counts_by_key(batch), batch["run"][0], next_depth
            )

        return _group_by_block_range(ngrams_df, depth).applyInArrow(
            split_group, _NGRAMS_SCHEMA
        )

    def _by_partition(
        self, keys: np.ndarray, counts: np.ndarray, block_id: pa.Scalar, depth: int
    ) -> pa.Table:
        """Pack sorted keys and their counts into one row per `depth`-bit key prefix."""
        partition_ids = (keys >> np.uint64(self._key_bits - depth)).view(np.int64)
        boundaries = find_run_boundaries(partition_ids)
        slices = [slice(*bounds) for bounds in pairwise(boundaries)]
        return pa.table(
            {
                "partition": partition_ids[boundaries[:-1]],
                "block": pa.repeat(block_id, len(slices)),
                "ngrams": pa.array(
                    (_pack_sorted(keys[part]) for part in slices), pa.binary()
                ),
                "counts": pa.array(
                    (_pack(counts[part]) for part in slices), pa.binary()
                ),
            }
        )

    def _keys(self, block: pa.Table) -> list[np.ndarray]:
        """Return each document's n-gram keys, laid out by n-gram order and then by end position.

        The key is 0 at positions too close to the start of the text to complete an n-gram.
        """
        keys_by_doc = []
        decompress = zstandard.ZstdDecompressor().decompress
        for text in map(decompress, iter_text_bytes(block["text"])):
            word_hashes = hash_words(text)
            hashes = np.zeros((self.model.order, len(word_hashes)), np.uint64)
            hashes[0] = word_hashes
            for context_len in range(1, min(self.model.order, len(word_hashes))):
                prefix_hashes = hashes[context_len - 1, context_len - 1 : -1]
                hashes[context_len, context_len:] = extend(
                    prefix_hashes, word_hashes[context_len:]
                )
            keys_by_doc.append(hashes.ravel() >> np.uint64(64 - self._key_bits))
        return keys_by_doc

    def _score_document(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[int, float, list[int]]:
        order = self.model.order
        n_words = len(keys) // self.model.order
        n_corpus_words = self.corpus_words
        if self.leave_own_out:
            _, inverse, doc_counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            counts = np.maximum(counts - doc_counts[inverse], 0)
            n_corpus_words = n_corpus_words - n_words
        counts = counts.reshape(order, n_words)

        frequency = np.maximum(counts[0], 0.5) / (n_corpus_words + 1)
        matched_order = np.sign(counts[0])
        for context_len in range(1, order):
            ngram_counts = counts[context_len, context_len:]
            context_counts = counts[context_len - 1, context_len - 1 : -1]
            seen_idx = np.flatnonzero((ngram_counts > 0) & (context_counts > 0))
            frequency[seen_idx + context_len] = (
                ngram_counts[seen_idx] / context_counts[seen_idx]
            )
            matched_order[seen_idx + context_len] = context_len + 1
        backoff_steps = np.minimum(np.arange(1, n_words + 1), order) - np.maximum(
            matched_order, 1
        )
        log_score = np.log(frequency).sum() + backoff_steps.sum() * math.log(
            self.model.penalty
        )
        return (
            n_words,
            float(log_score),
            np.bincount(matched_order, minlength=order + 1).tolist(),
        )


def _group_by_block_range(ngrams_df: DataFrame, depth: int) -> GroupedData:
    """Group by partition and `run`, the first block ID in each range of 2**depth blocks."""
    range_start = F.shiftleft(F.shiftright("block", depth), depth)
    return ngrams_df.withColumn("run", range_start).groupBy("partition", "run")


def _sum_counts_by_key(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    keys = np.concatenate(list(map(_unpack_sorted, iter_text_bytes(batch["ngrams"]))))
    counts = np.concatenate(list(map(_unpack, iter_text_bytes(batch["counts"]))))
    sort_idx = np.argsort(keys)
    run_starts = find_run_boundaries(keys[sort_idx])[:-1]
    return keys[sort_idx[run_starts]], np.add.reduceat(counts[sort_idx], run_starts)


def _lookup_counts(
    batch: pa.Table, lookup_keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Look up the total count of each row's n-grams, using 0 for those not in `lookup_keys`."""
    # Append a maximum-value sentinel so that searchsorted always returns a valid index.
    lookup_keys = np.append(lookup_keys, ~np.uint64(0))
    totals = np.append(totals, np.uint64(0))
    packed_counts = []
    for keys in map(_unpack_sorted, iter_text_bytes(batch["ngrams"])):
        indices = np.searchsorted(lookup_keys, keys)
        packed_counts.append(
            _pack(np.where(lookup_keys[indices] == keys, totals[indices], 0))
        )
    return batch.select(["partition", "block"]).append_column(
        "counts", pa.array(packed_counts, pa.binary())
    )


def _concat_partition_counts(batch: pa.Table) -> np.ndarray:
    """Unpack and concatenate counts in partition order.

    Counts are shuffled without their keys, so this order is what aligns them with the sorted keys.
    """
    packed = [_PACKED_EMPTY, *iter_text_bytes(batch.sort_by("partition")["counts"])]
    return np.concatenate(list(map(_unpack, packed)))


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane: all first bytes, then all second bytes, and so on."""
    stream = zstandard.ZstdCompressor(1).compressobj(values.nbytes)
    planes = values.view(np.uint8).reshape(-1, 8).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).ravel().view(np.uint64)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed))


_PACKED_EMPTY = _pack(np.empty(0, np.uint64))
