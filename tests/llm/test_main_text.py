"""Tests for the minimum cut (against brute force) and main text extraction on synthetic pages."""

import html
import random
import re
from itertools import combinations

import pytest

from keyloom.llm.html_blocks import parse_page
from keyloom.llm.main_text import (
    WEIGHTS,
    extract_block_features,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from keyloom.llm.min_cut import find_source_side
from keyloom.llm.queries import page_texts
from tests.llm.corpus import pages, plan_of, generate_text
from tests.support import to_multiset, load

FIRST, SECOND, OTHER = (generate_text(seed, 60) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>Big news</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Big news {FIRST} Yes. {SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>A section</a>" * 6 + "</ul>"
HEAD = "<head><title>Big news | Site</title><style>p{}</style><script>a='</p>x'</script></head>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>",
    "class names": f"<div id='topMenu'>{LINKS}</div><div class='cookie-banner'>{OTHER}</div>"
    f"<div class='post has-sidebar'>{ARTICLE_HTML}</div><div class='sidebar'><p>{OTHER}</p></div>",
    "no hints": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div></div><div><div>© Site.</div></div>",
    "comments without hints": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>"
    + f"<div><b>Someone</b><p>{OTHER}</p></div>" * 9,
    "bare comments": f"<div>{ARTICLE_HTML}</div><div>" + f"<p>{OTHER}</p>" * 9,
    "sections": f"<div>{LINKS}</div><div><h1>Big news</h1><div><p>{FIRST}</p><p>Yes.</p></div>"
    f"<div><p>{SECOND}</p></div></div><div><p>We use cookies.</p></div>",
    "header of a post": f"<header><h2>Site</h2></header><div class='post'><header><h2>Big news</h2>"
    f"</header><div><p>{FIRST}</p><p>Yes.</p></div><div><p>{SECOND}</p></div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "long comments": f"<article>{ARTICLE_HTML}<section id='comments'>"
    + f"<article><p>{OTHER}</p></article>" * 9
    + "</section></article>",
    "advert and form inside": f"<article><header><h1>Big news</h1></header><p>{FIRST}</p>"
    f"<div class='ad'><p>{OTHER}</p></div><p>Yes.<p>{SECOND}<form><label>Mail</label></form>"
    f"<p hidden>{OTHER}</p><p style='display: none'>x</p></article>",
    "page in a form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "heading apart": f"<div>{LINKS}</div><h1>Big news</h1>"
    f"<div><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div><div>{LINKS}</div>",
    "cut short": f"<nav>{LINKS}</nav></div></b><article>{ARTICLE_HTML.removesuffix('</p>')}",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<section><h3>Two thoughts</h3>"
    + f"<article><p>{OTHER}</p></article>" * 2,
    "body as an inner article": f"<article><h1>Big news</h1><p>{FIRST}</p><article><p>Yes.</p>"
    f"<p>{SECOND}</p></article><article class='comment'><p>{OTHER}</p></article></article>",
}


@pytest.mark.parametrize("seed", range(60))
def test_finds_min_cut_with_smallest_source_side(seed):
    rng, nodes = random.Random(seed), range(seed % 9)
    preferences = [rng.randint(-6, 6) for _ in nodes]
    edges = [
        (a, b, rng.randint(0, 5))
        for a, b in combinations(nodes, 2)
        if rng.random() < 0.4
    ]

    def compute_cut_cost(side):
        unary_cost = sum(
            max(0, -p if n in side else p) for n, p in enumerate(preferences)
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if (a in side) != (b in side)
        )

    candidate_sides = (
        set(side)
        for size in range(len(nodes) + 1)
        for side in combinations(nodes, size)
    )
    assert find_source_side(preferences, edges) == min(
        candidate_sides, key=compute_cut_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(f"<html>{HEAD}<body>{LAYOUTS[layout]}") == EXPECTED_TEXT


@pytest.mark.parametrize(
    "opening",
    [
        "<article class='post comments-open'>",
        "<div class='content-sidebar-wrap'><article>",
        "<body style='display: none'><article>",
    ],
)
def test_layout_attributes_do_not_exclude_article(opening):
    assert (
        extract_page_text(f"{opening}<p>{FIRST}</p></article><aside>{OTHER}</aside>")
        == FIRST
    )


def test_anchors_and_highlighted_code_are_not_boilerplate():
    code = "<pre>x = 1 <span class='comment'># one</span></pre>"
    page = f"<article>{ARTICLE_HTML}<h2 id='related-work'>Related work</h2>{code}</article>"
    assert extract_page_text(page) == f"{EXPECTED_TEXT} Related work x = 1 # one"


def test_retains_negative_score_block_between_content_blocks():
    page = f"<article><p>{FIRST}</p><p><a href='/'>The report</a></p><p>{SECOND}</p>{LINKS}"
    link_features = list(extract_block_features(parse_page(page)))[1]
    assert sum(WEIGHTS[name] * value for name, value in link_features.items()) < 0
    assert extract_page_text(page) == f"{FIRST} The report {SECOND}"


def test_fitted_weights_generalize_to_unseen_layouts(spark):
    html_pages = [f"{HEAD}<body>{layout}" for layout in LAYOUTS.values()]
    training_rows = [(page, EXPECTED_TEXT) for page in html_pages[::2]] * 5 + [
        (None, None)
    ]
    weights = fit_weights(
        spark.createDataFrame(training_rows, "html string, text string")
    )
    assert weights["in_core"] > 0 > weights["link_share"]
    assert [extract_page_text(page, weights) for page in html_pages[1::2]] == [
        EXPECTED_TEXT
    ] * len(html_pages[1::2])
    assert fit_weights(spark.createDataFrame([], "html string, text string")) == WEIGHTS


def test_decodes_entities_strips_markup_and_normalizes_whitespace():
    page = "<article><p> A&amp;B\n\t&lt;p&gt; un<b>break</b>able<br>&#233;&#x1F600;<!-- no --></p>"
    assert extract_page_text(page) == "A&B <p> unbreakable é😀"


def test_malformed_html_yields_normalized_text():
    # Fuzz the parser with synthetic malformed markup.
    tags = "a br h1 li nav p script td title".split()
    fragments = [*"<>&\"'/=! x\x00", "<![", "<!--", "-->", "<?", "&#", "9" * 5000]
    fragments += [f"<{slash}{tag}>" for slash in ("", "/") for tag in tags]
    rng = random.Random(0)
    for _ in range(3000):
        text = extract_page_text("<article>" + "".join(rng.choices(fragments, k=30)))
        assert text == " ".join(text.split())


def test_edge_case_pages(spark):
    paragraphs = [f"{generate_text(n, 12)}." for n in range(20_000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS}</nav>", ""),
        (None, "u", FIRST, FIRST),
        *[(4, "u", ARTICLE_HTML, EXPECTED_TEXT)] * 2,
        (5, "u", "<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
        (6, "u", "<div>" * 20_000 + FIRST + "<![x]><?y><a", FIRST),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert to_multiset(result_df) == to_multiset((*case[:2], case[3]) for case in cases)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    result_df = page_texts(spark, sample_dir)
    expected = [
        (p["page_id"], p["url"], extract_article_text(p["html"]))
        for p in load(sample_dir, "pages")
    ]
    assert to_multiset(result_df) == to_multiset(
        (*page, len(page[2])) for page in expected
    )
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert "Exchange" not in plan_of(extract_main_text(pages_df))
