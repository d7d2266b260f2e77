"""Split HTML into text blocks and compute shallow text features (Kohlschütter et al., 2010)."""

import re
from collections import Counter
from collections.abc import Sequence, Set
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose_tag",
    "in_article",
    "in_furniture",
    "beside_article",
)
MARKUP_FLAG_INDICES = [
    FEATURES.index(name)
    for name in (
        "in_furniture",
        "beside_article",
        "in_article",
        "is_heading",
        "is_prose_tag",
    )
]

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p blockquote pre".split())

# Inline elements don't split a block, void elements are empty, and ignored ones hold no body text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas video audio"
    " button select textarea".split()
)
# A start tag closes these elements if one of them is the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class or id keywords that identify the article or the surrounding boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead banner footer"
    " contentinfo sidebar aside complementary widget related recommended share sharing social"
    " ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice"
    " alert popup modal dialog newsletter subscribe signup login search comment comments reply"
    " replies discussion copyright".split()
)
_ARTICLE_WORDS = frozenset("article articlebody post entry story".split())
_MAIN_WORDS = frozenset("main content".split())
_CONTENT_ZONES = ("article", "main")
# Class names with these words, such as "has-sidebar", describe the layout and not the element.
_MODIFIERS = frozenset("has with no without category tag".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNSPACED_SCRIPT = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")


class Block(NamedTuple):
    """Text between two block-level tags.

    ``zone`` is "article", "main", "furniture" (boilerplate) or empty.
    """

    tag: str
    zone: str
    n_words: int
    n_link_words: int
    text: str = ""


class _Element(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors.

    ``inner_zone`` is what ``zone`` would be if nested markup could override enclosing boilerplate.
    """

    tag: str = ""
    block_tag: str = ""
    zone: str = ""
    inner_zone: str = ""
    is_link: bool = False
    is_unseen: bool = False
    position: tuple[int, int] = (0, 0)


def parse_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. One ``<br>`` is a space; two in a row end a block.
    Some sites wrap the whole page in a form or a "sidebar" layout. If the only article with an
    ``<h1>`` is inside such wrappers and is longer than all text outside them, the wrappers are not
    treated as boilerplate.
    """
    splitter = _BlockSplitter()
    blocks = splitter.split(html)
    if not splitter.around_headline or _count_zone_words(blocks, _CONTENT_ZONES):
        return blocks
    unwrapped = _BlockSplitter(splitter.around_headline).split(html)
    return (
        unwrapped
        if _count_zone_words(unwrapped, _CONTENT_ZONES)
        > _count_zone_words(blocks, [""])
        else blocks
    )


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a row of ``FEATURES`` for each block of a page. Missing neighbours are zero-padded."""
    zones = {block.zone for block in blocks}
    content_zone = next((zone for zone in _CONTENT_ZONES if zone in zones), None)
    word_counts = [0, *(block.n_words for block in blocks), 0]
    link_densities = [0, *(block.n_link_words / block.n_words for block in blocks), 0]
    rows = [
        (
            *(
                value
                for j in (i, i - 1, i + 1)
                for value in (word_counts[j], link_densities[j])
            ),
            block.tag in HEADINGS,
            block.tag in PROSE_TAGS,
            block.zone == content_zone,
            block.zone == "furniture",
            content_zone is not None and block.zone != content_zone,
        )
        for i, block in enumerate(blocks, 1)
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


class _BlockSplitter(HTMLParser):
    def __init__(self, wrapper_positions: Set[tuple[int, int]] = frozenset()):
        super().__init__()
        self.wrappers = wrapper_positions
        self.around_headline = set()
        self.blocks: list[Block] = []
        self.open, self.n_open = [_Element()], Counter()
        self.parts: list[str] = []
        self.link_parts: list[str] = []
        self.first: _Element | None = None
        self.after_break = False

    def split(self, html: str) -> list[Block]:
        # Some Python versions reject marked sections such as "<![if IE]>"; browsers skip them.
        self.feed(html.replace("<![", "<!_["))
        self.close()
        self.end_block()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self.after_break:
            self.parts.append(" ")
            self.after_break = True
            return
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if is_block:
            while self.open[-1].block_tag == "p" or self.open[
                -1
            ].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.open[-1].block_tag)
            if not self.open[-1].is_unseen:
                self.end_block()
        if tag == "a" and self.open[-1].tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self.enter(tag, dict(attrs))
        if tag == "h1" and not self.around_headline and self.may_be_wrapped():
            self.around_headline = {element.position for element in self.open}

    def enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.open[-1]
        zone = inner_zone = _classify_zone(
            tag, attributes, parent.zone, self.getpos() in self.wrappers
        )
        if zone == "furniture":
            parent_zone = (
                parent.inner_zone if parent.inner_zone in _CONTENT_ZONES else ""
            )
            inner_zone = _classify_zone(
                tag, attributes, parent_zone, is_wrapper=tag == "article"
            )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        self.n_open[tag] += 1
        self.open.append(
            _Element(
                tag,
                parent.block_tag if tag in _INLINE_TAGS else tag,
                zone,
                inner_zone,
                parent.is_link or (tag == "a" and "href" in attributes),
                parent.is_unseen or tag in _IGNORED_TAGS or bool(is_hidden),
                self.getpos(),
            )
        )

    def may_be_wrapped(self) -> bool:
        """Check whether the current element is boilerplate only because of a form or class name."""
        element = self.open[-1]
        return (
            element.zone == "furniture"
            and element.inner_zone in _CONTENT_ZONES
            and not element.is_unseen
            and not any(self.n_open[tag] for tag in _BOILERPLATE_TAGS - {"form"})
        )

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            # Treat an unmatched "</p>" as an empty paragraph, as browsers do.
            if tag == "p" and not self.open[-1].is_unseen:
                self.end_block()
            return
        while True:
            closed = self.open.pop()
            self.n_open[closed.tag] -= 1
            if closed.tag not in _INLINE_TAGS and not closed.is_unseen:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.is_unseen:
            return
        self.parts.append(data)
        if data.strip():
            self.first, self.after_break = self.first or element, False
            if element.is_link:
                self.link_parts.append(data)

    def end_block(self) -> None:
        if self.first:
            text = " ".join("".join(self.parts).split())
            n_words = _count_words(text)
            n_link_words = min(n_words, _count_words(" ".join(self.link_parts)))
            tag, zone = self.first.block_tag, self.first.zone
            self.blocks.append(Block(tag, zone, n_words, n_link_words, text))
        self.parts, self.link_parts, self.first = [], [], None


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: str, is_wrapper: bool
) -> str:
    """Determine an element's zone from its tag, attributes and parent zone.

    Descendants of boilerplate are also boilerplate, e.g. an ``<article>`` in a comments section.
    Only ``<main>`` overrides this. A known wrapper is not itself classified as boilerplate.
    """
    if tag == "main" or attributes.get("role") == "main":
        return "article" if parent_zone == "article" else "main"
    if parent_zone == "furniture" or tag in _INLINE_TAGS or tag in ("html", "body"):
        return parent_zone
    keywords = _attribute_keywords(attributes) if attributes else set()
    if not is_wrapper and (tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS):
        return "furniture"
    if tag == "article" or keywords & _ARTICLE_WORDS:
        return "article"
    if not parent_zone and (tag == "header" or "header" in keywords):
        return "furniture"
    return parent_zone or ("main" if keywords & _MAIN_WORDS else "")


def _attribute_keywords(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    name_parts = (re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name) for name in names.split())
    word_sets = ({word.lower() for word in parts} for parts in name_parts)
    return {word for words in word_sets if not words & _MODIFIERS for word in words}


def _count_zone_words(blocks: Sequence[Block], zones: Sequence[str]) -> int:
    return sum(block.n_words for block in blocks if block.zone in zones)


def _count_words(text: str) -> int:
    """Count words, assuming about two characters per word for scripts written without spaces."""
    n_unspaced = 0 if text.isascii() else len(_UNSPACED_SCRIPT.findall(text))
    return len(text.split()) + n_unspaced // 2
