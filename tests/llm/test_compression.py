"""Test the compression classifier's accuracy and calibration on held-out data."""

import pytest

from farelake.llm import queries
from farelake.llm.compression import CompressionClassifier
from tests.llm.samples import prose


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    return "!!! ".join(prose(120, seed).upper().split())


@pytest.fixture
def labelled(frame, docs_of):
    docs = docs_of(
        *(prose(120, n) if n % 2 else make_low_quality_text(n) for n in range(80))
    )
    return docs, frame("doc_id long, quality int", *((n, n % 2) for n in range(80)))


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    scores = queries.quality_scores(spark, data_dir)
    rows = scores.join(labels, "doc_id").filter("held_out").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows)
    assert sum(row.predicted < row.quality for row in rows) <= 0.005 * len(rows)
    assert sum((row.score - row.quality) ** 2 for row in rows) <= 0.02 * len(rows)


def test_generalizes_from_small_training_set(spark, data_root, data_dir):
    model = queries.quality_classifier(
        queries.read_table(spark, data_dir, "documents"), data_dir
    )
    eval_dir = str(data_root / "sf0.1")
    docs, labels = (
        queries.read_table(spark, eval_dir, name) for name in ("documents", "labels")
    )
    rows = model.score(docs.join(labels, "doc_id")).select("score", "quality").collect()
    assert sum((row.score >= 0.3) == row.quality for row in rows) >= 0.95 * len(rows)


def test_fit_is_invariant_to_partitioning_and_duplicates(labelled):
    docs, labels = labelled
    model = CompressionClassifier.fit(docs, labels, sample_docs=25, sample_passages=20)
    refitted_model = CompressionClassifier.fit(
        docs.union(docs).repartition(5),
        labels.union(labels),
        sample_docs=25,
        sample_passages=20,
    )
    assert model == refitted_model


def test_score_uses_full_text(docs_of, labelled):
    model = CompressionClassifier.fit(*labelled)
    docs = docs_of(prose(300, 99), prose(300, 99) + make_low_quality_text(99) * 20)
    assert model.keep_good(docs, 0.3).collect() == docs.take(1)


def test_handles_edge_case_rows(odd_docs, labelled):
    model = CompressionClassifier.fit(*labelled)
    rows = model.score(odd_docs).collect()
    scores = [row.score for row in rows]
    assert scores[0] == scores[1] and scores[5] == scores[6] == scores[7]
    assert all(0.5 < score <= 1 for score in scores)
    assert {row.label for row in rows} == {"x"}
    assert model.score(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(1, 1), (6, 1), (7, None), (None, 0), (99, 0)], 3 / 4)],
)
def test_falls_back_to_prior_when_a_class_is_missing(frame, odd_docs, labels, share):
    model = CompressionClassifier.fit(
        odd_docs, frame("doc_id long, quality int", *labels)
    )
    assert [row.score for row in model.score(odd_docs).collect()] == pytest.approx(
        [share] * 10
    )
