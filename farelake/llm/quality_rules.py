"""Table-driven heuristic quality rules, evaluated in a single projection without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import let, text_or_empty, with_struct_fields
from farelake.llm.words import WORD_PATTERN

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most frequent function words of English, German, Spanish and French.
STOP_WORDS = """
    a an and are as at be but by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine einen für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    au dans de des du en est et il la le les par pas pour que qui sur un une
""".split()


class Threshold(NamedTuple):
    """Inclusive bounds on a measure, applied to texts with at least `from_words` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Maps each measure to its (numerator, denominator) counts. Raw counts have no denominator.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

THRESHOLDS = (
    Threshold("word_length", least=2.0, most=12.0),
    Threshold("symbol_ratio", most=0.25),
    Threshold("capital_ratio", most=0.5),
    Threshold("letterless_word_ratio", most=0.4),
    Threshold("stop_word_ratio", least=0.05, from_words=50),
    Threshold("duplicate_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add counts computed over the full text, plus `base_failed`, `failed_rules` and `kept`.

    Regardless of `thresholds`, a text fails the base rule if it has fewer than 10 words, or if
    more than 20% of its words (`n_repeat_words`) are in repeated 5-grams.
    Words are split on ASCII whitespace, and blank lines are ignored.

    A null or empty text has all-zero counts and fails the base rule. Bounds are inclusive. Rows
    are evaluated independently, and existing columns with the output names are overwritten.
    Empty input returns no rows.
    """
    return with_struct_fields(
        docs, _build_assessment(text_or_empty(text_col), thresholds, stop_words)
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their columns unchanged."""
    return docs.filter(
        _build_assessment(text_or_empty(text_col), thresholds, stop_words)["kept"]
    )


def _build_assessment(
    text: Column, thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    def evaluate_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        base_failed = (n_words < 10) | (100 * counts["n_repeat_words"] > 20 * n_words)
        violations = F.array(
            *(
                F.when(_violates_threshold(counts, rule), rule.measure)
                for rule in thresholds
            )
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        return (
            counts.withField("base_failed", base_failed)
            .withField("failed_rules", failed_rules)
            .withField("kept", ~base_failed & (F.size(failed_rules) == 0))
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    counts = let(
        F.array(words, lines),
        lambda arrays: _compute_text_counts(text, arrays[0], arrays[1], stop_words),
    )
    return let(counts, evaluate_rules)


def _violates_threshold(counts: Column, rule: Threshold) -> Column:
    """Return whether the measure is out of bounds, or null on division by zero."""
    numerator, denominator = MEASURES[rule.measure]
    value = (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    return (counts["n_words"] >= rule.from_words) & (
        (value < rule.least) | (value > rule.most)
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    stop_word_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            _build_word_ngrams(words), _count_words_in_repeated_ngrams
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": _count_matching(
            words, lambda word: ~word.rlike(r"\p{L}")
        ),
        "n_stop_words": _count_matching(
            words, lambda word: word.isin(stop_word_variants)
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": _count_matching(
            lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": _count_matching(lines, _ends_with_ellipsis),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _build_word_ngrams(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        start_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping),
            F.lit(0),
            lambda total, n: total + n,
        )

    indexed_ngrams = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
