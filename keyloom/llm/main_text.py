"""Main text extraction from web pages, using a minimum cut to label text blocks.

A linear classifier scores each block with its log-odds of being content, which sets the capacity of
its edge to the source or sink. Smoothness edges connect blocks that are adjacent or close together
in the DOM tree. The minimum cut then separates content from boilerplate, so a short line surrounded
by prose is kept and an isolated sentence surrounded by menus is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import as_bytes, apply_text_udf
from keyloom.llm.columns import null_to_empty
from keyloom.llm.html_blocks import HEADING_TAGS, Block, Element, Page, parse_page
from keyloom.llm.linear import SparseMatrix, fit_logistic
from keyloom.llm.min_cut import find_source_side

# Default feature weights (log-odds that a block is content), for use without labelled pages.
WEIGHTS = {
    "bias": -3.0,
    "in_furniture": -16.0,
    "in_content": 1.0,
    "in_core": 5.0,
    "beside_article": -4.0,
    "is_headline": 9.0,
    "is_paragraph": 0.5,
    "ends_sentence": 0.5,
    "length": 0.6,
    "link_share": -5.5,
    "reads_like_notice": -3.0,
}
ADJACENCY_WEIGHT = 3.0
SIBLING_WEIGHT = 0.5

_CAPACITY_PER_UNIT = 100
_LINE_CHARS, _LONG_CHARS = 40, 1200
_SHARE_OF_PARENT = 0.6
_OPENING_FACTOR = 8
_TEXT_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "li", "dd", "dt"}
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookies|subscribe|sign up|log in", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return ``page_id, url, text`` per page, with content blocks joined in order by one space.

    Parses the full HTML in a single pass with no shuffle. Null or empty HTML and boilerplate-only
    pages produce an empty string. Ties between labellings are broken in favour of fewer blocks.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(html.decode(errors="replace"), weights)
            for html in as_bytes(htmls)
        )
        return pa.array(texts, pa.string())

    return pages.select(
        "page_id", "url", apply_text_udf(extract_batch, "string", "html").alias("text")
    )


def fit_weights(pages: DataFrame, *, max_blocks: int = 100_000) -> dict[str, float]:
    """Fit the classifier weights on ``html`` labelled with its main ``text``.

    A block is labelled as content if it appears in ``text``. Collects a hash-based sample of at
    most ``max_blocks`` blocks. Nulls in either column are treated as empty strings, and unseen
    features keep their default weights.
    """

    def build_examples(html: str, text: str) -> list[tuple]:
        page = parse_page(html)
        pairs = zip(page.blocks, extract_block_features(page))
        return [
            (f" {b.text} " in f" {text} ", [float(x[n]) for n in WEIGHTS])
            for b, x in pairs
        ]

    examples_udf = F.udf(
        build_examples,
        "array<struct<label: boolean, values: array<double>>>",
        useArrow=True,
    )
    exploded_examples = F.posexplode(
        examples_udf(null_to_empty("html"), null_to_empty("text"))
    )
    sample = (
        pages.select(F.xxhash64("html").alias("page"), exploded_examples)
        .orderBy(F.xxhash64("page", "pos"))
        .limit(max_blocks)
        .select("col.*")
        .toArrow()
    )
    values = np.reshape(sample["values"].to_pylist(), (-1, len(WEIGHTS)))
    features = SparseMatrix(values.shape, *np.nonzero(values), values[values != 0])
    labels = sample["label"].to_numpy()
    defaults = np.fromiter(WEIGHTS.values(), float)
    model = fit_logistic(
        features, labels, np.ones(len(labels), bool), penalty=1.0, prior=defaults
    )
    weights = dict(zip(WEIGHTS, model.weights.tolist()))
    return weights | {"bias": weights["bias"] + model.bias}


def extract_page_text(html: str, weights: Mapping[str, float] = WEIGHTS) -> str:
    """Extract the main text from a single page."""
    page = parse_page(html)
    log_odds = (
        sum(weights[name] * x for name, x in features.items())
        for features in extract_block_features(page)
    )
    content_indices = find_source_side(
        [round(_CAPACITY_PER_UNIT * x) for x in log_odds],
        _build_smoothness_edges(page.blocks),
    )
    return " ".join(page.blocks[index].text for index in sorted(content_indices))


def extract_block_features(page: Page) -> Iterator[dict[str, float]]:
    """Yield a feature dict for each block, with the same keys as ``WEIGHTS``."""
    content = _find_descendants(
        page, {e for e in page.elements if e.role in ("article", "content")}
    )
    boilerplate = _find_descendants(page, _find_boilerplate_elements(page))
    candidates = [block for block in page.blocks if block.element not in boilerplate]
    headline = _find_headline(candidates, page.title)
    content_root = _find_content_root(candidates, headline)
    content_subtree = _find_descendants(page, {content_root})
    root_is_article = content_root is not None and content_root.role == "article"
    for block in page.blocks:
        element, text = block.element, block.text
        is_outside_root = element not in content_subtree
        yield {
            "bias": 1,
            "in_furniture": element in boilerplate,
            "in_content": element in content,
            "in_core": not is_outside_root,
            "beside_article": is_outside_root and root_is_article,
            "is_headline": block is headline
            and (not is_outside_root or text in page.title),
            "is_paragraph": element.tag == "p",
            "ends_sentence": text[-1] in ".!?。",
            "length": math.log1p(min(len(text), _LONG_CHARS) / _LINE_CHARS),
            "link_share": block.link_share,
            "reads_like_notice": is_outside_root
            and bool(_BOILERPLATE_PATTERN.search(text)),
        }


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block (decaying with distance) and to the previous sibling."""
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            decay = max(2, block.steps) ** -1.5
            yield index - 1, index, round(_CAPACITY_PER_UNIT * ADJACENCY_WEIGHT * decay)
        if block.element.parent in last_index_by_parent:
            yield last_index_by_parent[block.element.parent], index, round(
                _CAPACITY_PER_UNIT * SIBLING_WEIGHT
            )
        last_index_by_parent[block.element.parent] = index


def _find_descendants(page: Page, roots: set[Element | None]) -> set[Element]:
    descendants = roots - {None}
    for element in page.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_ancestors(page: Page, elements: Iterable[Element]) -> set[Element | None]:
    ancestors = set(elements)
    for element in reversed(page.elements):
        if element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _find_elements_by_tag(page: Page, *tags: str) -> set[Element]:
    return {element for element in page.elements if element.tag in tags}


def _is_title_heading(block: Block, title: str) -> bool:
    return block.element.tag in ("h1", "h2") and block.text in title


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the boilerplate elements, excluding false positives from misleading markup.

    The header of an article or post counts as content. Page-level wrappers (sometimes a form) are
    also excluded: these contain either the ``main`` element, or a top-level heading, a paragraph
    and most of the non-link text.
    """
    text_lengths: Counter[Element | None] = Counter()
    for block in page.blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
    title_ancestors = _find_ancestors(
        page, (b.element for b in page.blocks if _is_title_heading(b, page.title))
    )
    candidates = (
        title_ancestors | _find_ancestors(page, _find_elements_by_tag(page, "h1"))
    ) & _find_ancestors(page, _find_elements_by_tag(page, "p"))
    wrappers = {
        element
        for element in candidates
        if 2 * text_lengths[element] > text_lengths[None]
    }
    wrappers |= _find_ancestors(page, _find_elements_by_tag(page, "main"))

    headers = {element for element in page.elements if element.role == "header"}
    headers -= {
        header
        for header in headers & title_ancestors
        if header.parent.role == "content"
    }
    headers -= _find_descendants(page, _find_elements_by_tag(page, "article", "main"))
    marked_boilerplate = {
        element for element in page.elements if element.role == "furniture"
    }
    return headers | (marked_boilerplate | _find_comment_elements(page)) - wrappers


def _find_comment_elements(page: Page) -> set[Element]:
    """Find user comments, which HTML marks up as nested articles after the outer article's text.

    Their container is also returned. A single nested article is skipped, as it may be the body.
    """
    article_by_element: dict[Element | None, Element | None] = {None: None}
    nested_articles: dict[Element, set[Element]] = {}
    for element in page.elements:
        outer_article = article_by_element[element.parent]
        article_by_element[element] = (
            element if element.tag == "article" else outer_article
        )
        if element.tag == "p" and outer_article:
            nested_articles.setdefault(outer_article, set())
        elif element.tag == "article" and outer_article in nested_articles:
            nested_articles[outer_article].add(element)
    candidate_groups = (
        {e for e in articles if e.role == "article"}
        for articles in nested_articles.values()
    )
    comments = set().union(
        *(articles for articles in candidate_groups if len(articles) > 1)
    )
    if not comments:
        return comments
    body_ancestors = _find_ancestors(
        page, _find_elements_by_tag(page, "p") - _find_descendants(page, comments)
    )
    return comments | {comment.parent for comment in comments} - body_ancestors


def _find_headline(blocks: list[Block], title: str) -> Block | None:
    """Return the longest heading contained in the title, falling back to the first ``h1``."""
    title_headings = [block for block in blocks if _is_title_heading(block, title)]
    first_h1 = next((block for block in blocks if block.element.tag == "h1"), None)
    return max(title_headings, key=lambda block: len(block.text), default=first_h1)


def _find_content_root(blocks: list[Block], headline: Block | None) -> Element | None:
    """Return the headline's article, or else the element directly containing the most text.

    Comments can be longer than the article, so the container of the lead paragraph is boosted. Its
    parent is also boosted if that container may be only the first of several sections.
    """
    if headline and (article := _find_enclosing_article(headline.element)):
        return article
    scores: Counter[Element] = Counter()
    lead_container, is_past_headline = None, False
    for block in blocks:
        container = (
            block.element.parent if block.element.tag in _TEXT_TAGS else block.element
        )
        scores[container] += _non_link_text_length(block)
        if container.parent:
            scores[container.parent] += _SHARE_OF_PARENT * _non_link_text_length(block)
        if (
            is_past_headline
            and not lead_container
            and _non_link_text_length(block) >= 2 * _LINE_CHARS
        ):
            lead_container = container
        is_past_headline |= block is headline
    if lead_container:
        scores[lead_container] *= _OPENING_FACTOR
        if lead_container.parent and lead_container is not headline.element.parent:
            scores[lead_container.parent] *= _OPENING_FACTOR
    best_container = max(scores, key=scores.get, default=None)
    return _find_enclosing_article(best_container) or best_container


def _find_enclosing_article(element: Element | None) -> Element | None:
    while element and element.role != "article":
        element = element.parent
    return element
