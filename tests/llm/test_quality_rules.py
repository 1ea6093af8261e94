"""Tests that quality rules compute correct metrics, reject synthetic junk and keep clean prose."""

import random
import re
from collections import Counter

from farelake.llm import queries
from farelake.llm.quality_rules import Threshold, assess_quality, filter_by_quality
from tests.llm.samples import EDGE_CASE_ROWS, prose

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORDS = prose(80).split()
LINES = [prose(8, seed) for seed in range(10)]
JUNK = {
    "word_length": " ".join(word if len(word) < 4 else word * 3 for word in WORDS),
    "symbol_ratio": " ".join(word if len(word) < 4 else f"{word}$" for word in WORDS),
    "capital_ratio": prose(80).upper(),
    "letterless_word_ratio": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "stop_word_ratio": " ".join(word for word in WORDS if len(word) > 3),
    "duplicate_line_ratio": "\nok\n \nok\nok\n".join(LINES),
    "bullet_line_ratio": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_line_ratio": "...\n".join(LINES),
}


def brute_force(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    ]


def test_assesses_sample_corpus_without_shuffles_or_udfs(spark, data_dir, corpus):
    report_df = queries.quality_rule_report(spark, data_dir)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert {
        doc_id: [row[name] for name in BASE_COLUMNS]
        for doc_id, row in rows_by_id.items()
    } == {doc_id: brute_force(text) for doc_id, text in corpus.items()}
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Generate|Python|Arrow", plan)

    labels = queries.read_table(spark, data_dir, "labels").collect()
    labelled_rows = [(label.quality, rows_by_id[label.doc_id]) for label in labels]
    correct = [
        row.kept == quality for quality, row in labelled_rows if not row.base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_overlapping_repeated_ngrams_match_brute_force(docs_of):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    assert list(
        map(list, assess_quality(docs_of(*texts)).select(BASE_COLUMNS).collect())
    ) == list(map(brute_force, texts))


def test_each_rule_rejects_only_its_target_document(docs_of):
    docs_df = docs_of(prose(80), *JUNK.values())
    assert [row.failed_rules for row in assess_quality(docs_df).collect()] == [
        [],
        *([name] for name in JUNK),
    ]
    assert filter_by_quality(docs_df).collect() == docs_df.take(1)


def test_thresholds_are_inclusive_and_apply_from_min_word_count(docs_of):
    docs_df = docs_of(*map(prose, (9, 10, 11, 12, 13, 14)))
    thresholds = [Threshold("words", least=12, most=13, from_words=11)]
    assert [row.doc_id for row in filter_by_quality(docs_df, thresholds).collect()] == [
        1,
        3,
        4,
    ]
    assert filter_by_quality(docs_df, thresholds=[], stop_words=[]).count() == 5


def test_handles_edge_case_rows(odd_docs):
    rows = assess_quality(odd_docs).collect()
    assert [[row[name] for name in BASE_COLUMNS] for row in rows] == [
        brute_force(t) for _, t in EDGE_CASE_ROWS
    ]
    assert [(row.kept, row["a.b"]) for row in rows] == [
        (n >= 5, "x") for n in range(10)
    ]
    assert filter_by_quality(odd_docs).collect() == odd_docs.collect()[5:]
    assert assess_quality(odd_docs.limit(0)).collect() == []
