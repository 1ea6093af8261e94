"""Tests for main text extraction, including held-out layouts. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from farelake.llm import queries
from farelake.llm.extraction import MainTextExtractor, SplitNode, labelled_pages
from farelake.llm.html_blocks import extract_text_blocks
from tests.llm.samples import prose

ARTICLE = ["A title", prose(70, 1), "Short.", prose(9, 2), prose(35, 3)]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{block}</p>" for block in ARTICLE[1:])
MENU = "<ul>" + "<li><a href='/x'>Some page</a></li>" * 5 + "</ul>"
BOILERPLATE = f"<p>{prose(25, 4)}</p>"

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE}{MENU}</header><article>{BODY}</article><aside>{BOILERPLATE}</aside>",
    "classes": f"<div id=nav>{MENU}</div><div class=mainContent>{BODY}</div><div>{BOILERPLATE}</div>",
    "unmarked": f"<div>{MENU}</div><div>{BOILERPLATE}</div><div>{BODY}</div><div>{MENU}{BOILERPLATE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{BOILERPLATE}</table>",
    "long comments": f"<main>{BODY}<div class=comments>{BOILERPLATE * 20}</div></main>",
    "advert within": f"<article>{BODY.replace('<p>', f'<div class=ad>{BOILERPLATE}</div><p>')}</article>",
    "form around": f"<form><div class=has-sidebar>{MENU}<main>{BODY}</main></div></form>",
    "misleading class": f"{MENU}<div class='page sidebar-left'>{BODY}<aside>{BOILERPLATE}</aside></div>",
    "hidden": f"<article>{BODY}<p hidden>x<p style='display: none'>y</p><script>'</p>'</script>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(labelled_pages(spark))


def test_decision_tree_reproduces_training_labels(spark, extractor):
    for row in extractor.extract(labelled_pages(spark), into="found").collect():
        assert row.found == row.text


def test_extracts_main_text_from_held_out_layouts(frame, extractor):
    pages_df = extractor.extract(frame("layout string, html string", *LAYOUTS.items()))
    assert dict(pages_df.select("layout", "text").collect()) == dict.fromkeys(
        LAYOUTS, "\n\n".join(ARTICLE)
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = {}
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    rows = queries.main_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_decision_tree_learns_from_adjacent_block_features_alone(frame):
    template = "<p>{0}</p><p>after text</p><p><a>link</a></p><p>after link</p><p><a>link</a></p>"
    rows = [(template.format(prose(n)), f"{prose(n)}\n\nafter text") for n in (20, 40)]
    extractor = MainTextExtractor.fit(frame("html string, text string", *rows))
    assert isinstance(extractor.tree, SplitNode)
    actual = (
        extractor.extract(frame("html string", (template.format(prose(30)),)))
        .first()
        .text
    )
    assert actual == f"{prose(30)}\n\nafter text"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp; b&#233;&lt;p&gt;\n\t c</p>", ["a & bé<p> c"]),
        ("<p>un<b>broken</b> <i>words<p>next", ["unbroken words", "next"]),
        ("one<br>line<br> <br>two", ["one line", "two"]),
        (
            "<title>t</title><style>p{}</style><!-- <p>c</p> -->seen<select><option>o",
            ["seen"],
        ),
        (
            "<![odd[ x ]]><p>a < b</p></div></span><p>cut off <a hre",
            ["a < b", "cut off"],
        ),
        ("<p>ends with &amp", ["ends with &"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            f"<p title='&#{'9' * 5_000};'>&#{'9' * 5_000}; &#{'0' * 5_000}65;",
            ["\ufffd A"],
        ),
        ("<div>one</br>line</p>two</div>", ["one line", "two"]),
        ("<p>ends with <", ["ends with <"]),
    ],
    ids=range(10),
)
def test_extract_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_link_density_is_fraction_of_linked_characters():
    (block,) = extract_text_blocks("<p>abc def <a href=x>gh</a></p>")
    assert (block.words, block.link_density) == (3, 0.25)


def test_handles_edge_case_pages(frame, extractor):
    long_page = "<article>" + f"<p>{prose(20)}</p>" * 5_000
    rows = [(1, None), (2, ""), (None, MENU), (4, BODY), (4, BODY), (5, long_page)]
    pages_df = frame("id int, html string", *rows).selectExpr(
        "*", "0 AS text", "'x' AS block"
    )
    actual = extractor.extract(pages_df).collect()
    article = "\n\n".join(ARTICLE)
    expected = ["", "", "", article, article, "\n\n".join([prose(20)] * 5_000)]
    assert [(row.text, row.block) for row in actual] == [
        (text, "x") for text in expected
    ]
    assert extractor.extract(pages_df.limit(0)).collect() == []
