"""Tests for URL host and path rules and the fallback classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from farelake.llm import duckdb_sql, queries
from farelake.llm.urls import UrlModel, apply_rules, filter_urls
from tests.compare import assert_matches
from tests.llm.samples import prose

CASES = [
    (
        "https://A.Example.COM/en/1?q#f",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
    ("http://É.net/es", "É.net", "/es", None, None),
    ("example.com/en/", "", "", None, None),
    (None, "", "", None, None),
]


def generate_urls(kind, domain, count):
    rng = random.Random(f"{kind}{domain}")
    for _ in range(count):
        words = prose(3, rng.random()).split()
        if kind == "spam":
            words[rng.randrange(3)] = rng.choice(["casino", "jackpot", "cheap-pills"])
        yield f"https://{words[1]}.{domain}/{words[0]}/{words[2]}"


def test_rules_match_by_host_and_path(frame):
    matches_df = apply_rules(
        frame("url string", *(case[:1] for case in CASES)), queries.URL_RULES
    )
    assert list(map(tuple, matches_df.collect())) == CASES
    with pytest.raises(ValueError):
        apply_rules(matches_df, {"example.com": "block"})


def test_sample_pages_match_duckdb_without_python_udfs(spark, duck, data_dir):
    duck.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    matches_df = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches(matches_df.toArrow(), duck, duckdb_sql.URL_RULE_MATCHES)
    assert {row.verdict for row in verdicts_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
    assert not re.search(
        "Python|Arrow|Pandas", verdicts_df._jdf.queryExecution().toString()
    )


def test_model_generalizes_to_unseen_hosts(frame):
    rows = [(url, "block") for url in generate_urls("spam", "example.com", 300)]
    rows += [(url, "allow") for url in generate_urls("plain", "example.com", 900)]
    model = UrlModel.fit(frame("url string, verdict string", *rows))
    held_out_rows = [
        (url, kind)
        for kind in ("spam", "plain")
        for url in generate_urls(kind, "test", 100)
    ]
    scored_rows = model.score(
        frame("url string, kind string", *held_out_rows)
    ).collect()
    errors = [row.block_probability - (row.kind == "spam") for row in scored_rows]
    assert sum(abs(error) < 0.5 for error in errors) >= 190
    assert sum(error**2 for error in errors) / len(errors) < 0.05


def test_likelihood_ratio_matches_reference_witten_bell_model(frame):
    rows = [(url, "block") for url in generate_urls("spam", "example.com", 20)]
    rows += [(url, "allow") for url in generate_urls("plain", "example.com", 20)]
    counts_df = UrlModel.fit(frame("url string, verdict string", *rows), order=2).counts
    ngram_counts = {label: defaultdict(Counter) for label in ("rejected", "accepted")}
    for row in counts_df.collect():
        for label in ngram_counts:
            ngram_counts[label][row.context] += {row.outcome: row[label]}

    def mean_log_likelihood(label, text):
        total = 0.0
        for pos in range(2, len(text)):
            prob = 1 / 62
            for outcome_counts in (
                ngram_counts[label][text[pos - n : pos]] for n in range(3)
            ):
                if n_distinct := len(outcome_counts):
                    prob = (outcome_counts[text[pos]] + n_distinct * prob) / (
                        outcome_counts.total() + n_distinct
                    )
            total += math.log(prob)
        return total / (len(text) - 2)

    text = "SScasino.test/00XE"
    log_ratio = mean_log_likelihood("rejected", text) - mean_log_likelihood(
        "accepted", text
    )
    scored_df = UrlModel(counts_df, order=2).score(
        frame("url string", ("ftp://Casino.test/42é",))
    )
    assert scored_df.first().block_probability == pytest.approx(
        1 / (1 + math.exp(-log_ratio))
    )


def test_handles_edge_case_rows(frame):
    urls = [
        None,
        "",
        "http://a.net/es/",
        "http://a.net/es/",
        "http://a.org/" + "x" * 300_000,
    ]
    pages_df = frame("id int, url string", *enumerate(urls)).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS address", "4 AS block_probability"
    )
    rows = filter_urls(pages_df, queries.URL_RULES).sort("id").collect()
    assert [row.verdict for row in rows] == [
        "allow",
        "allow",
        "block",
        "block",
        "allow",
    ]
    assert [row.block_probability for row in rows] == [None, None, 0.5, 0.5, 0.5]
    assert {row.address for row in rows} == {3}
    assert filter_urls(pages_df.limit(0), {}).collect() == []
