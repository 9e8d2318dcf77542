"""Tests for min-cut optimality and main-text extraction across different HTML layouts."""

import html
import random
import re
from itertools import product

import pytest

from linemill.llm import queries
from linemill.llm.html_blocks import split_blocks
from linemill.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from linemill.llm.min_cut import min_cut_labels
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_pages_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

# The pages and user comments in this file are synthetic test data.
FIRST, SECOND, NOISE = (f"{generate_text(40, seed)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>So</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nSo\n{SECOND}"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-9, 9) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 6)) for _ in range(12)]

    def cost(labels):
        cut_weight = sum(weight for i, j, weight in edges if labels[i] != labels[j])
        return cut_weight - sum(
            gain for gain, label in zip(gains, labels) if label
        ), sum(labels)

    assert cost(min_cut_labels(gains, edges)) == min(
        map(cost, product((False, True), repeat=8))
    )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a&amp;b &#x41;&nbsp;\n c&eacute;</p>", ["a&b A cé"]),
        ("<p><b>one<br><p>two<br>lines<br> <br>three", ["one", "two lines", "three"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->o<i>n",
            ["on"],
        ),
        ("<div>a<p hidden>b</p>c</span></div>d<![bogus]>e", ["a", "c", "de"]),
        (
            "<table><tr><td>1<td>2<tr><td>3</table><select><option>x</select>",
            ["1", "2", "3"],
        ),
        ("<p>1 < 2 <span class='ad'>buy</span>&lt;b&gt;", ["1 < 2 <b>"]),
    ],
)
def test_split_blocks_handles_malformed_html(markup, texts):
    assert [block.text for block in split_blocks(markup)] == texts


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU_HTML}</header><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div>© 2020 Someone</div>{MENU_HTML}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Contact us</table>",
        f"<div id='cookieNotice'><p>{NOISE}</div><div class='content has-sidebar'>{ARTICLE_HTML}</div>",
        f"<main><article>{ARTICLE_HTML}</article><div><p>{NOISE}</div></main>",
        f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><div class=footer>{NOISE}</div></form>",
        f"<div>{ARTICLE_HTML}</div><aside><article><p>{NOISE}</article></aside>",
        f"<article>{ARTICLE_HTML}{MENU_HTML}<div id=comments>{f'<article><p>{NOISE}</article>' * 9}</div>",
        f"<article><header><h1 id=comments>Title</h1></header><p>{FIRST}<div class=ad>{NOISE}</div>"
        f"<p>So<aside>{NOISE}</aside><p>{SECOND}<form><label>Your name</label></form></article>",
    ],
)
def test_extract_page_text_removes_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_ambiguous_block_is_classified_by_its_neighbours():
    ambiguous_block = "<p>A line of middling length</p>"
    assert extract_page_text(ambiguous_block) == ""
    assert "middling" in extract_page_text(
        f"<p>{FIRST}</p>{ambiguous_block}<p>{SECOND}</p>"
    )


def test_classifier_trained_on_semantic_markup_generalizes_to_plain_pages(spark):
    short_blocks = "".join(f"<div>{generate_text(4, n)}</div>" for n in range(8))
    training_rows = [
        (n, None, f"<nav>{MENU_HTML}</nav><article>{short_blocks}</article>")
        for n in range(100)
    ]
    classifier = train_block_classifier(
        create_pages_df(spark, training_rows), max_pages=50
    )
    assert extract_page_text(MENU_HTML + short_blocks) == ""
    assert extract_page_text(MENU_HTML + short_blocks, classifier) == "\n".join(
        generate_text(4, n) for n in range(8)
    )
    assert (
        train_block_classifier(create_pages_df(spark, [(1, None, None)]))
        == BlockClassifier()
    )


def test_extract_main_text_handles_null_large_and_deeply_nested_pages(spark):
    large_page = f"<p>{FIRST}<p>Yes" * 5_000
    nested_page = "<div>" * 20_000 + ARTICLE_HTML
    rows = [(None, None, ARTICLE_HTML), (1, "u", None), (1, "u", None)]
    rows += [(2, "", ""), (3, "", large_page), (4, "", nested_page)]
    assert collect_sorted_rows(extract_main_text(create_pages_df(spark, rows))) == [
        (None, None, ARTICLE_TEXT),
        (1, "u", ""),
        (1, "u", ""),
        (2, "", ""),
        (3, "", "\n".join([FIRST, "Yes"] * 5_000)),
        (4, "", ARTICLE_TEXT),
    ]
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


def test_sample_page_texts_match_article_elements(spark):
    def extract_article_text(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    articles = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_sample_rows("pages")
    ]
    expected = sorted((*row, len(row[-1])) for row in articles)
    assert collect_sorted_rows(queries.page_texts(spark, SAMPLE_DIR)) == expected
