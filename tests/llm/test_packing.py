"""Tests that sequence packing preserves all tokens, leaves no gaps and needs little padding."""

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    shortest_pack_first,
)
from tests.llm.samples import EDGE_CASE_ROWS


def check_and_count_sequence_tokens(rows):
    """Assert that sequence IDs and chunks are contiguous, and return token counts per sequence."""
    token_counts = []
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for sequence_id, chunks in groupby(sorted_rows, lambda row: row.sequence_id):
        assert sequence_id == len(token_counts)
        token_counts.append(0)
        for chunk in chunks:
            assert chunk.offset == token_counts[-1]
            token_counts[-1] += chunk.length
    return token_counts


def test_packs_sample_corpus_losslessly_and_efficiently(
    spark, data_dir, corpus, plain_ids
):
    expected = []
    for doc_id, text in sorted(corpus.items()):
        ids = np.array(plain_ids(text), "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    token_counts = check_and_count_sequence_tokens(rows)
    assert max(token_counts) == 1024 and sum(token_counts) > 0.98 * 1024 * len(
        token_counts
    )


def test_histogram_packing_matches_greedy_per_chunk_packing():
    rng = random.Random(0)
    for _ in range(300):
        histogram = {
            rng.randint(1, 32): rng.randint(1, 30) for _ in range(rng.randrange(9))
        }
        pack_sizes = []
        for length in sorted(Counter(histogram).elements(), reverse=True):
            pack_sizes.sort()
            if not pack_sizes or pack_sizes[0] + length > 32:
                pack_sizes.insert(0, 0)
            pack_sizes[0] += length
        patterns = shortest_pack_first(histogram, 32)
        assert sorted(p.filled for p in patterns for _ in range(p.packs)) == sorted(
            pack_sizes
        )
        assert (
            Counter(length for p in patterns for length in p.lengths * p.packs)
            == histogram
        )


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 + length**3 for length in range(1, 257)}
    assert len(shortest_pack_first(histogram, 256)) <= 3 * 256


def test_packs_equal_length_chunks_regardless_of_partitioning(frame):
    rows = [(n, 0, 3, "old", "kept") for n in range(100)]
    chunks_df = frame(
        "doc_id long, start long, length long, offset string, rank string", *rows
    )
    packed_rows = sorted(pack(chunks_df, capacity=10).collect())
    assert check_and_count_sequence_tokens(packed_rows) == [9] * 33 + [3]
    assert {row.rank for row in packed_rows} == {"kept"}
    assert sorted(pack(chunks_df.repartition(7), capacity=10).collect()) == packed_rows
    with pytest.raises(ValueError):
        pack(chunks_df, capacity=2)


def test_assembles_edge_case_rows_into_padded_sequences(odd_docs, plain_ids):
    packed_df = pack(chunk_documents(odd_docs, queries.load_byte_tokenizer(), 100), 100)
    actual = Counter()
    for row in assemble_sequences(packed_df, 100, pad_id=70_000).collect():
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        actual.update(zip(row.doc_ids, map(tuple, chunks)))
        pad_length = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert padding.tolist() == [70_000] * pad_length
    documents = [(doc_id, plain_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = (
        (n, tuple(ids[i : i + 100]))
        for n, ids in documents
        for i in range(0, len(ids), 100)
    )
    assert actual == Counter(expected)


def test_handles_empty_input(docs_of):
    assert (
        pack(chunk_documents(docs_of(), queries.load_byte_tokenizer())).collect() == []
    )
