"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import duckdb_sql, queries
from farelake.llm.hamming import MultiIndex
from farelake.llm.linking import components
from farelake.llm.near_duplicates import NearDuplicateDetector
from farelake.session import scoped_settings
from farelake.storage import ScratchSpace
from tests.compare import assert_matches
from tests.llm.samples import replace_random_words, prose


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts, threshold_pct=85):
    word_lists = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in word_lists
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return find_component_roots(range(len(shingle_sets)), edges)


def found(detector, docs_df):
    return dict(detector.components(docs_df).select("doc_id", "component_id").collect())


def test_sample_corpus_matches_duckdb(spark, duck, data_dir):
    duck.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result = queries.near_duplicate_groups(spark, data_dir).toArrow()
    assert_matches(result, duck, duckdb_sql.NEAR_DUPLICATE_GROUPS)


def test_threshold_is_inclusive_and_clustering_is_transitive(docs_of):
    words = prose(104).split()
    texts = [" ".join(words[: n_shingles + 4]) for n_shingles in (100, 85, 73, 62)]
    docs_df = docs_of(*texts, texts[0].upper(), "É", "é", "a B", "A\tb ")
    assert found(NearDuplicateDetector(85), docs_df) == dict(
        enumerate([0, 0, 0, 3, 0, 5, 6, 7, 7])
    )


def test_clusters_exceeding_block_size_match_brute_force(spark, docs_of):
    original = prose(300)
    texts = [replace_random_words(original, 1 + seed % 12, seed) for seed in range(120)]
    texts += [
        replace_random_words(text, 1, 1000 + seed)
        for seed, text in enumerate(texts[::5])
    ]
    texts += [original] * 30 + [prose(40, seed) for seed in range(1, 20)]
    random.Random(0).shuffle(texts)
    detector = NearDuplicateDetector(85, index=MultiIndex(block_rows=16), block_rows=8)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert found(detector, docs_of(*texts)) == brute_force_clusters(texts)


@pytest.mark.parametrize("percent", [60, 80])
def test_boundary_pairs_match_brute_force_at_lower_thresholds(docs_of, percent):
    originals = [prose(104, seed).split() for seed in range(60)]
    texts = [" ".join(words) for words in originals]
    texts += [
        " ".join(words[: percent + 4 - n % 2]) for n, words in enumerate(originals)
    ]
    assert found(
        NearDuplicateDetector(percent), docs_of(*texts)
    ) == brute_force_clusters(texts, percent)


def test_index_parameters_are_derived_from_similarity_threshold():
    assert (
        MultiIndex.for_similarity(0.85)
        == MultiIndex.for_similarity(1.0)
        == MultiIndex()
    )
    assert MultiIndex().miss_rate(0.8) == pytest.approx(1 / 700, rel=0.1)
    for similarity in (0.2, 0.5, 0.7, 0.8):
        assert MultiIndex.for_similarity(similarity).miss_rate(similarity) <= 1e-5
    for similarity in (0.05, 1.5):
        with pytest.raises(ValueError):
            MultiIndex.for_similarity(similarity)


def test_signatures_at_threshold_are_within_max_hamming_distance():
    index = MultiIndex.for_similarity(0.8)
    rng = np.random.default_rng(0)
    signatures = []
    for _ in range(10_000):
        hashes = rng.integers(2**64, size=100, dtype=np.uint64)
        signatures += [index.sign(hashes[:90]), index.sign(hashes[10:])]
    left = np.arange(0, len(signatures), 2)
    assert index.pair_test(pa.table({"signature": signatures}))(left, left + 1).all()


@pytest.mark.parametrize(
    "index",
    [
        MultiIndex(),
        MultiIndex.for_similarity(0.8),
        MultiIndex(3, symbols=7, bits=9, errors=2),
    ],
)
def test_similarity_join_respects_max_hamming_distance(spark, frame, index):
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(60):
        original = rng.integers(1 << index.bits, size=(index.chunks, index.symbols))
        # Worst case: all chunks but one exceed the mismatch limit by one. Odd-numbered pairs get
        # an extra mismatch, which puts them beyond the maximum distance.
        mismatch_counts = np.full(index.chunks, index.errors + 1)
        mismatch_counts[:2] += (-1, pair_id % 2)
        mutated = original.copy()
        for chunk, n_mismatches in zip(mutated, rng.permutation(mismatch_counts)):
            chunk[rng.permutation(index.symbols)[:n_mismatches]] ^= 1
        for symbols in (original, mutated):
            packed = (symbols << index.bits * np.arange(index.symbols)).sum(axis=1)
            rows.append((len(rows), packed.tolist()))
    signatures_df = frame("node long, signature array<long>", *rows)
    roots = dict(
        index.neighbourhoods(signatures_df, ScratchSpace(spark, "test")).collect()
    )
    assert roots == {node: node - node % 2 for node in range(120) if node % 4 < 2}


def test_signature_match_rate_estimates_jaccard_similarity():
    index = MultiIndex()
    rng = np.random.default_rng(0)
    match_counts = []
    for _ in range(2_000):
        hashes = rng.integers(2**64, size=200, dtype=np.uint64)
        differences = index.sign(hashes[:185]) ^ index.sign(hashes[15:])
        match_counts.append(
            (differences[:, None] >> 10 * np.arange(6) & 1023 == 0).sum()
        )
    assert np.mean(match_counts) == pytest.approx(96 * 0.85, abs=0.3)
    assert np.var(match_counts) == pytest.approx(96 * 0.85 * 0.15, rel=0.1)


def test_connected_components_span_multiple_tasks(spark, frame):
    nodes = random.Random(0).sample(range(1_000), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((node, nodes[100]) for node in nodes[101:]),
    ]
    components_df = components(
        frame("node long, root long", *edges), ScratchSpace(spark, "test"), 60
    )
    assert dict(components_df.collect()) == find_component_roots(nodes, edges)


def test_handles_edge_case_rows(odd_docs):
    rows = NearDuplicateDetector().components(odd_docs).sort("doc_id").collect()
    assert [tuple(row) for row in rows if row.n_shingles < 1_000] == [
        (None, 26, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 3, 5, True),
        (6, 56, 6, True),
        (6, 56, 6, True),
        (7, 56, 6, False),
    ]


def test_drop_duplicates_keeps_one_row_per_cluster_and_all_columns(odd_docs):
    docs_df = odd_docs.select("text", odd_docs.colRegex("`(?!text).*`"))
    deduplicated_df = NearDuplicateDetector().drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.sort("doc_id").collect()] == [
        None,
        -(2**62),
        *range(1, 7),
    ]


def test_handles_empty_input(docs_of):
    assert NearDuplicateDetector().drop_duplicates(docs_of()).collect() == []
