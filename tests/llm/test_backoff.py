"""Test Stupid Backoff scores against an in-memory reference implementation."""

import math
from collections import Counter

import pytest

from farelake.llm import queries
from farelake.llm.backoff import StupidBackoff, _Corpus
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, prose


def ngrams(text, order):
    words = (text or "").encode().lower().split()
    spans = ((i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
        {(): len(words)}
    )


def brute_force_log_scores(texts, corpus=None, order=3):
    counts = Counter()
    for text in texts if corpus is None else corpus:
        counts.update(ngrams(text, order))
    for text in texts:
        held_out_counts = ngrams(text, order) if corpus is None else Counter()
        words = (text or "").encode().lower().split()
        log_score = 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
                ngram = ngram[1:]
                log_score = log_score + math.log(0.4)
            context_count = (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]] + (len(ngram) == 1)
            )
            log_score += math.log(
                max(counts[ngram] - held_out_counts[ngram], 0.5) / context_count
            )
        yield log_score


def collect_log_scores(scores):
    return [row.log_score for row in scores.sort("doc_id").collect()]


def test_matches_reference_on_sample_corpus(spark, data_dir, corpus):
    expected = list(
        brute_force_log_scores([corpus[doc_id] for doc_id in sorted(corpus)])
    )
    assert collect_log_scores(
        queries.language_model_scores(spark, data_dir)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("order", [1, 4])
def test_matches_reference_across_blocks_and_partitions(docs_of, order):
    texts = [replace_random_words(prose(60), seed % 30, seed) for seed in range(60)] + [
        "the " * 500,
        "",
        "of",
    ]
    scores = StupidBackoff(order, block_bytes=1_000).score(docs_of(*texts))
    assert collect_log_scores(scores) == pytest.approx(
        list(brute_force_log_scores(texts, order=order))
    )


@pytest.mark.parametrize("bits_per_pass", [2, 3])
def test_multi_pass_scoring_matches_reference(docs_of, bits_per_pass):
    texts = [replace_random_words(prose(60), seed % 30, seed) for seed in range(60)] + [
        "the " * 500,
        "",
        None,
    ]
    model = StupidBackoff(block_bytes=1_000, bits_per_pass=bits_per_pass)
    assert collect_log_scores(model.score(docs_of(*texts))) == pytest.approx(
        list(brute_force_log_scores(texts))
    )


def test_multi_pass_scoring_handles_unequal_corpus_sizes(docs_of):
    large_corpus = [
        replace_random_words(prose(60), seed % 30, seed) for seed in range(60)
    ]
    small_corpus = [prose(70), "", "new"]
    model = StupidBackoff(block_bytes=1_000, bits_per_pass=3)
    for texts, corpus in ((small_corpus, large_corpus), (large_corpus, small_corpus)):
        scores = model.score(docs_of(*texts), docs_of(*corpus))
        assert collect_log_scores(scores) == pytest.approx(
            list(brute_force_log_scores(texts, corpus))
        )


def test_scores_against_separate_corpus(docs_of):
    corpus = ["a b c d", "x b c e"]
    texts = ["a b c e", "A b d new"]
    rows = (
        StupidBackoff()
        .score(docs_of(*texts), docs_of(*corpus))
        .sort("doc_id")
        .collect()
    )
    assert [row.log_score for row in rows] == pytest.approx(
        list(brute_force_log_scores(texts, corpus))
    )
    assert [row.words_by_order for row in rows] == [[0, 1, 1, 2], [1, 2, 1, 0]]
    assert rows[0].perplexity == pytest.approx((9 * 2) ** 0.25)
    empty_corpus_scores = StupidBackoff().score(docs_of(*texts), docs_of())
    assert collect_log_scores(empty_corpus_scores) == pytest.approx(
        list(brute_force_log_scores(texts, []))
    )


def test_texts_and_ngrams_are_each_shuffled_once(docs_of):
    scores = StupidBackoff().score(docs_of(prose(20), prose(30)))
    scores.collect()
    final_plan = (
        scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_duplicate_rows_are_distributed_across_blocks(spark):
    text = prose(20)
    docs = spark.range(0, 200, 1, 20).selectExpr(
        "bigint(NULL) AS doc_id", f"'{text}' AS text"
    )
    block_sizes = dict(
        _Corpus.of(docs, "text", 2_000).rows.groupBy("block").count().collect()
    )
    assert max(block_sizes.values()) <= 50
    scores = StupidBackoff(block_bytes=2_000).score(docs)
    assert collect_log_scores(scores) == pytest.approx(
        list(brute_force_log_scores([text] * 200))
    )


def test_handles_edge_case_rows(odd_docs, docs_of):
    rows = StupidBackoff(block_bytes=10_000).score(odd_docs).collect()
    expected = brute_force_log_scores([text for _, text in EDGE_CASE_ROWS])
    assert sorted(row.log_score for row in rows) == pytest.approx(sorted(expected))
    assert {row.doc_id for row in rows if row.perplexity is None} == {1, 2, 3}
    assert collect_log_scores(StupidBackoff().score(docs_of(None))) == [0]
    assert StupidBackoff().score(docs_of()).collect() == []
