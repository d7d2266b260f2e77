"""A small labelled training set for the default block classifier.

Each layout is a hand-written example of a common page type, given as groups of consecutive blocks.
A group has a label (whether it is main content), a markup zone, and block specs in the form
``tag:words`` or ``tag:words/linked``.
"""

from collections.abc import Iterator
from itertools import cycle

from basketmill.llm.html_blocks import Block

KEEP, DROP = True, False

LAYOUTS = {
    "news story": [
        (DROP, "furniture", "div:2/2 li:1/1 li:1/1 li:2/2 li:1/1 p:31/2 div:9"),
        (KEEP, "article", "h1:9 p:46 p:71/3 p:38 h2:4 p:55/6 blockquote:22"),
        (DROP, "furniture", "div:1 div:14/4"),
        (KEEP, "article", "p:63 p:27 p:12"),
        (DROP, "furniture", "h3:2 li:8/8 li:11/11 li:7/7 div:12/3"),
    ],
    "blog post with comments": [
        (DROP, "furniture", "h1:3/3 div:6 li:1/1 li:1/1 li:1/1"),
        (
            KEEP,
            "article",
            "h1:6/6 p:88/4 p:9 pre:31 p:17/2 h2:3 p:120 li:14 li:9 li:18/2 p:41",
        ),
        (DROP, "article", "div:5/4 li:1/1 li:1/1"),
        (
            DROP,
            "furniture",
            "h2:2 div:5/2 p:34 div:5/2 p:8 div:6/2 p:67 h3:3 div:2 div:8/1",
        ),
    ],
    "short note": [
        (DROP, "furniture", "li:1/1 li:1/1 li:1/1 div:7"),
        (KEEP, "article", "h1:2 p:1 p:4 p:2 p:19 p:1"),
        (DROP, "furniture", "div:10"),
    ],
    "manual page": [
        (DROP, "", "div:3/3"),
        (DROP, "furniture", "li:2/2 li:3/3 li:2/2 li:4/4 div:6/4"),
        (
            KEEP,
            "main",
            "h1:3 p:34/5 h2:1 pre:6 p:22/8 dt:1 dd:13 dt:2 dd:21/3 h2:2 p:58 p:7/3",
        ),
        (DROP, "main", "div:4/4 div:3/3"),
        (DROP, "", "div:11/2"),
    ],
    "recipe": [
        (DROP, "furniture", "div:1/1 li:1/1 li:2/2"),
        (DROP, "", "div:13/3"),
        (
            KEEP,
            "article",
            "h1:4 p:52 h2:1 li:3 li:4 li:2 h2:1 li:24 li:33 td:1 td:2 p:15",
        ),
        (DROP, "", "h3:4 div:5/5 div:4/4 p:26/2"),
        (DROP, "furniture", "li:1/1 li:2/2 p:8"),
    ],
    "essay beside a sidebar": [
        (DROP, "", "p:38/3 div:2/2 li:1/1 li:1/1"),
        (KEEP, "article", "h1:12/12 p:210 p:164/9 p:6 p:305 div:96 div:44/2 p:131"),
        (DROP, "main", "h2:3 div:9/9 p:18/2 div:7/7 p:21/2"),
        (DROP, "furniture", "h3:2 p:57/2 h3:1 li:2/2 li:2/2 div:15/5"),
    ],
    "encyclopedia entry": [
        (DROP, "furniture", "li:2/2 li:1/1 li:2/2 div:1"),
        (
            KEEP,
            "main",
            "h1:1 p:74/19 p:49/15 h2:1 p:102/24 p:15/7 h3:2 p:66/11 p:5/3 p:29/4",
        ),
        (DROP, "furniture", "div:7/6 p:14 p:24/6 li:2/2 li:1/1"),
    ],
    "page built from tables": [
        (DROP, "", "td:3 td:1/1 td:1/1 td:2/2 td:6/5"),
        (KEEP, "", "h2:7 td:83 td:47/2 td:112 td:25"),
        (DROP, "", "td:3/3 td:9/1 td:4"),
    ],
    "page built from divs": [
        (DROP, "", "div:2 div:7/7 div:8 div:4/3"),
        (KEEP, "", "h1:8 div:64 div:37/3 div:11 div:90 div:29"),
        (DROP, "", "div:2 div:6/6 div:8/8 div:5 div:16/9 div:12"),
    ],
    "plain letter": [
        (KEEP, "", "h1:3 p:2 p:43 p:8 p:61 li:7 li:5 p:33 p:3 p:1"),
    ],
    "one paragraph": [(KEEP, "", "p:4")],
    "text without markup": [(KEEP, "", ":6")],
    "list of links": [
        (
            DROP,
            "",
            "div:2/2 h2:2 li:6/6 li:9/8 li:5/5 p:12/10 p:3/3 p:2/2 div:3 div:7/2",
        ),
    ],
}

_MENU_ITEMS = [(Block("li", "furniture", n, n), DROP) for n in (1, 2, 3, 5, 8)]


def labelled_pages() -> Iterator[tuple[list[Block], list[bool]]]:
    """Yield ``(blocks, labels)`` for each layout and for augmented variants that mimic other sites.

    Variants are the page with some or all zones removed, the main content without zones, and each
    zoned content block on its own. The last two appear both with and without surrounding menus.
    """
    menus = cycle(_MENU_ITEMS)
    for layout in LAYOUTS.values():
        page = [
            (_parse_block_spec(spec, zone), is_content)
            for is_content, zone, specs in layout
            for spec in specs.split()
        ]
        article = [(block, is_content) for block, is_content in page if is_content]
        zoned_blocks = [
            (block, is_content) for block, is_content in article if block.zone
        ]
        base_pages = (page, article, [next(menus), *article, next(menus)])
        variants = [
            page,
            _strip_zones(page, {"furniture"}),
            _strip_zones(page, {"article", "main"}),
            *(
                _strip_zones(base, {"furniture", "article", "main"})
                for base in base_pages
                if base
            ),
            *([labelled_block] for labelled_block in zoned_blocks),
            *(
                [next(menus), labelled_block, next(menus)]
                for labelled_block in zoned_blocks
            ),
        ]
        for variant in dict.fromkeys(map(tuple, variants)):
            yield [block for block, _ in variant], [
                is_content for _, is_content in variant
            ]


def _strip_zones(
    page: list[tuple[Block, bool]], zones: set[str]
) -> list[tuple[Block, bool]]:
    """Clear ``zones`` and drop boilerplate paragraphs left indistinguishable from content."""
    page = [
        (b._replace(zone="") if b.zone in zones else b, is_content)
        for b, is_content in page
    ]
    if any(is_content and block.zone for block, is_content in page):
        return page
    return [
        (block, is_content)
        for block, is_content in page
        if is_content
        or block.zone
        or block.tag != "p"
        or 2 * block.n_link_words > block.n_words
    ]


def _parse_block_spec(spec: str, zone: str) -> Block:
    tag, _, counts = spec.partition(":")
    n_words, _, n_link_words = counts.partition("/")
    return Block(tag, zone, int(n_words), int(n_link_words or 0))
