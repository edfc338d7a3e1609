"""Parse a web page into visible text blocks and their containing elements.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark math mi mn mo nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, {"td", "th"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_MAX_IMPLIED_DEPTH = 16

# Tags and class, id or role keywords that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select textarea".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright crumbs dialog disclaimer discussion disqus foot footer gdpr legal login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar trending widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

# Classes such as has-sidebar or comments-open describe an element's context, not its own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]|content[-_]sidebar"
    r"|comments[-_](?:open|closed|enabled|disabled))\S*"
)
_IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile("<[A-Za-z!?/]")

# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element and the role inferred from its markup.

    ``role`` is ``"furniture"`` (boilerplate), ``"header"``, ``"article"``, ``"content"`` or None.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    role: str | None = None


@dataclass
class Block:
    """A contiguous block of text. ``steps`` is the DOM tree distance from the previous block."""

    text: str
    element: Element
    link_share: float
    steps: int


@dataclass
class Page:
    """A parsed page: its title, elements (parents before children) and blocks in reading order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Split a page into text blocks, decoding character references and collapsing whitespace.

    An unterminated tag or comment at the end of the page is discarded.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return Page(" ".join("".join(parser.title).split()), parser.elements, parser.blocks)


class _BlockParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.title: list[str] = []
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._open = list(self.elements)
        self._holders = list(self.elements)
        self._open_tags: Counter[str] = Counter()
        self._unseen: Element | None = None
        self._pieces: list[str] = []
        self._link_length = 0
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if self._holders[-1].tag == "p" and not (
            tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS or self._unseen
        ):
            self._close_through("p")
        parent = self._open[-1]
        # Ignore these attributes: classes inside code are for syntax highlighting, and a hidden
        # html or body element is made visible by a script.
        is_code = tag in _INLINE_TAGS and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        if is_code or tag in ("html", "body"):
            attrs = []
        element = Element(tag, parent, parent.depth + 1, _infer_role(tag, attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if not self._unseen and (tag in _NON_TEXT_TAGS or _is_hidden(attrs)):
            self._unseen = element
        if not self._unseen:
            self.elements.append(element)
            if tag not in _INLINE_TAGS or element.role == "furniture":
                self.end_block()
                self._holders.append(element)

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in HEADING_TAGS
            and self._holders[-1].tag in HEADING_TAGS
            and not self._unseen
        ):
            tag = self._holders[-1].tag
        if self._open_tags[tag]:
            self._close_through(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._unseen:
            return
        if self._open[-1].tag == "title":
            self.title.append(data)
            return
        self._pieces.append(data)
        if self._open_tags["a"]:
            self._link_length += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on most forms of it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._holders[-1]
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = (
                prev_depth + element.depth - 2 * min(self._shallowest, element.depth)
            )
            self.blocks.append(
                Block(text, element, min(1, self._link_length / len(text)), distance)
            )
            self._shallowest = element.depth
        self._pieces, self._link_length = [], 0

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        for element in reversed(self._open[-_MAX_IMPLIED_DEPTH:]):
            if element.tag in tags_to_close:
                self._close_through(element.tag)
            if element.tag in tags_to_close or element.tag in boundary_tags:
                return

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._unseen:
                self._unseen = None
            elif element is self._holders[-1]:
                self.end_block()
                self._holders.pop()
            self._shallowest = min(self._shallowest, element.depth - 1)
            if element.tag == tag:
                return


def _infer_role(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    words = {tag}
    if attrs:
        # Skip a heading's id, which is an anchor generated from the heading text.
        role_attrs = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        values = (value for name, value in attrs if value and name in role_attrs)
        words.update(
            map(
                str.lower,
                _IDENTIFIER_WORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", " ".join(values))
                ),
            )
        )
    if not words.isdisjoint(_BOILERPLATE_KEYWORDS):
        return "furniture"
    is_content = not words.isdisjoint(_CONTENT_KEYWORDS)
    if "header" in words and words.isdisjoint(("article", "entry", "post", "story")):
        return "header"
    return "article" if tag == "article" else "content" if is_content else None


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden" or (name, value) == ("aria-hidden", "true"):
            return True
        if name == "style" and value and _HIDDEN_STYLE_PATTERN.search(value):
            return True
    return False
