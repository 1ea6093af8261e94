"""Tests for fingerprint feature selection and similarity scoring."""

import math
import random
from collections import Counter

import pytest

from farelake.llm.fingerprints import (
    Fingerprinter,
    compare_digests,
    fingerprint_similarity,
)
from tests.llm.samples import prose

digest = Fingerprinter().digest


def brute_force_fingerprints(text, window_size, min_votes):
    def rarity_score(start):
        probs = [
            count / window_size
            for count in Counter(text[start : start + window_size]).values()
        ]
        entropy = sum(round(-prob * math.log2(prob) * 2**20) for prob in probs)
        return abs(entropy - round(3.7 * 2**20)) if entropy >= 2**20 else -1

    scores = list(map(rarity_score, range(len(text) - window_size + 1)))
    spans = (range(i, i + window_size) for i in range(len(scores) - window_size + 1))
    vote_counts = Counter(max(span, key=scores.__getitem__) for span in spans)
    return sorted(
        start for start, n_votes in vote_counts.items() if n_votes >= min_votes
    )


@pytest.mark.parametrize(("window", "votes"), [(32, 8), (21, 1), (64, 16)])
def test_feature_selection_matches_brute_force(window, votes):
    texts = [prose(n).encode() for n in (0, 5, 11, 12, 100, 3_500)]
    texts += [b"a" * 200 + texts[4] + b"ab" * 99, random.Random(0).randbytes(500)]
    for text in texts:
        assert Fingerprinter(window, votes).feature_starts(
            text
        ) == brute_force_fingerprints(text, window, votes)


@pytest.mark.parametrize("n_words", [300, 10_000])
def test_similarity_is_symmetric_and_tracks_text_overlap(n_words):
    text_a = prose(n_words, 1).encode()
    text_b = prose(n_words, 2).encode()
    for overlap in (0, 0.33, 0.67, 1):
        prefix_len = int(overlap * len(text_a))
        digests = digest(text_a), digest(
            text_a[:prefix_len] + text_b[prefix_len : len(text_a)]
        )
        assert compare_digests(*digests) == compare_digests(*digests[::-1])
        assert compare_digests(*digests) == pytest.approx(overlap, abs=0.13)


def test_detects_passage_embedded_in_longer_document():
    passage = prose(150, 1)
    document = f"{prose(2_000, 2)} {passage} {prose(2_000, 3)}"
    assert compare_digests(digest(passage.encode()), digest(document.encode())) > 0.4
    assert (
        compare_digests(digest(prose(150, 4).encode()), digest(document.encode()))
        < 0.05
    )


def test_compares_texts_too_short_for_feature_selection():
    short_digest = digest(b"A sentence of just a few words.")
    assert (
        compare_digests(short_digest, digest(b"A sentence of just a few more.")) > 0.4
    )
    assert compare_digests(short_digest, digest(b"Something else entirely")) == 0


def test_handles_edge_case_rows(odd_docs):
    fingerprinted_df = Fingerprinter().add_to(
        odd_docs.withColumnRenamed("score", "fingerprint")
    )
    fingerprints = [row.fingerprint for row in fingerprinted_df.collect()]
    assert (
        fingerprints[0] == fingerprints[1] == ""
        and fingerprints[5] == fingerprints[6] == fingerprints[7]
    )
    assert len(set(fingerprints)) == 7
    assert Fingerprinter().add_to(odd_docs.limit(0)).collect() == []

    pairs_df = fingerprinted_df.selectExpr("fingerprint", "string(NULL) AS missing")
    scores_df = pairs_df.select(
        fingerprint_similarity("fingerprint", "fingerprint"),
        fingerprint_similarity("fingerprint", "missing"),
    )
    assert list(map(tuple, scores_df.collect())) == [(1, 1)] * 2 + [(1, 0)] * 8
