from collections import Counter
from itertools import product

import numpy as np
import pytest

from basketmill.llm import extract, page_layouts
from basketmill.llm.html_blocks import (
    MARKUP_FLAG_INDICES,
    Block,
    block_features,
    parse_text_blocks,
)
from basketmill.llm.tree import fit_tree
from basketmill.plans.sizing import create_local_df
from tests.llm.helpers import (
    LONG_TEXT,
    collect_row_counts,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, OTHER = (
    " ".join(generate_text(n, seed=n).split()) for n in (48, 70, 40)
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
ARTICLE_HTML = f"<h1>A day out</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"

# Synthetic pages that wrap the same article in different layouts.
LAYOUTS = [
    f"<title>Site</title><header>Site name</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{OTHER}</aside><footer>&copy; Site</footer>",
    f"<body class='has-sidebar'><div id=cookieNotice><p>{OTHER}</div><main>{ARTICLE_HTML}"
    f"<section class='comment-list'><article><p>{OTHER}</article></section>"
    "<form><label>Name</label><textarea>Write</textarea></form></main>",
    f"<div class='page with-ads'><div class=post>{ARTICLE_HTML}<div class=ad>Buy it</div>"
    f"<div><a href=/s>Share</a> <a href=/p>Print</a></div><p hidden>{OTHER}</div><p>{OTHER}</div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Made by us</div>",
    f"<form id=page><div class=sidebar-layout><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main></div></form>",
    f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML.replace('<h1>', '<h1><a href=/story>')}</article>",
    f"<form id=page><div class=menu>{MENU_HTML}</div><div id=content>{ARTICLE_HTML}</div>"
    f"<div class=sidebar><p>{OTHER}</div></form>",
    f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}<div class=ad><p>{OTHER}</div></article>"
    f"<aside><article><h1>Teaser</h1><p>{OTHER}</article></aside></div>",
    f"<main><article class='post comments-open'>{ARTICLE_HTML}<div id=comments><p>{OTHER}</div></article>",
    f"<div class=cookies><div class=content><h1>Cookies</h1><p>{OTHER}</div></div>"
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def tree(spark):
    return extract.train_block_tree(
        extract.labelled_blocks(spark, page_layouts.labelled_pages())
    )


def test_extracts_main_text_from_every_layout(spark):
    pages = create_local_df(
        spark, [(i, "u", html) for i, html in enumerate(LAYOUTS)], PAGE_SCHEMA
    )
    actual = dict(extract.extract_main_text(pages).select("page_id", "text").collect())
    assert actual == dict.fromkeys(
        range(len(LAYOUTS)), f"A day out\n{FIRST}\nYes.\n{SECOND}"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;amp; b&#233;&#x41;&nbsp;\n c &lt;i&gt;", ["a &amp; béA c <i>"]),
        (
            "<p>o<b>n</b>e<br>line<br> <br>two<p><b>open<p>end",
            ["one line", "two", "open", "end"],
        ),
        (
            "<script>x='</p><p>'</script><style>p{}</style><!-- <p>no --><p>a</div>b",
            ["ab"],
        ),
        (
            "<![if IE]>a < b<![endif]><table><tr><td>c<td>d<tr><td>e",
            ["a < b", "c", "d", "e"],
        ),
        (
            "<p>a<svg><title>no</title></svg>b<span style='display: none'>no</span>c",
            ["abc"],
        ),
        ("<p>a<div>b</div>c</p>d", ["a", "b", "c", "d"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=["references", "breaks", "scripts", "tables", "unseen", "stray", "deep"],
)
def test_parses_text_blocks(html, expected):
    assert [block.text for block in parse_text_blocks(html)] == expected


def test_new_anchor_closes_unclosed_anchor():
    [block] = parse_text_blocks("<p><a href=x>a <a href=y>b</a> c d")
    assert (block.n_words, block.n_link_words) == (4, 2)


def test_article_in_aside_is_boilerplate_even_without_main_article():
    blocks = parse_text_blocks(f"<aside><article>{ARTICLE_HTML}</article></aside>")
    assert {block.zone for block in blocks} == {"furniture"}


def test_features_describe_block_and_its_neighbours():
    blocks = parse_text_blocks(
        "<li><a href=x>a b</a></li><p>c <a href=y>d</a> e f</p><h2>g</h2>"
    )
    assert block_features(blocks)[1].tolist() == [4, 0.25, 2, 1, 1, 0, 0, 1, 0, 0, 0]


def test_keeps_article_blocks_and_drops_boilerplate_regardless_of_neighbours(tree):
    boilerplate = [
        Block("li", "furniture", n, is_link * n)
        for n in (1, 9, 80)
        for is_link in (0, 1)
    ]
    for tag, n_words, *neighbours in product(
        ["p", "h1", "li"], [1, 3, 8, 500], *[[None, *boilerplate]] * 2
    ):
        page = [
            *filter(
                None, [neighbours[0], Block(tag, "article", n_words, 0), neighbours[1]]
            )
        ]
        assert list(tree.predict(block_features(page))) == [
            b.zone == "article" for b in page
        ]


def test_leave_one_layout_out_accuracy(monkeypatch):
    def build_dataset(layouts: dict) -> tuple[np.ndarray, np.ndarray]:
        monkeypatch.setattr(page_layouts, "LAYOUTS", layouts)
        pages, labels = zip(*page_layouts.labelled_pages())
        return np.concatenate([block_features(page) for page in pages]), np.concatenate(
            labels
        )

    all_layouts, is_correct = page_layouts.LAYOUTS, []
    for name, layout in all_layouts.items():
        train_set = build_dataset(
            {other: runs for other, runs in all_layouts.items() if other != name}
        )
        model = fit_tree(
            *train_set, max_depth=10, min_leaf=2, flags=MARKUP_FLAG_INDICES
        )
        features, labels = build_dataset({name: layout})
        is_correct += list(model.predict(features) == labels)
    assert np.mean(is_correct) > 0.93


def test_handles_edge_case_rows_and_empty_input(spark, tree):
    long_page = (4, "u", f"<article><p>{LONG_TEXT}</article>")
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<nav>{MENU_HTML}"),
        long_page,
        long_page,
    ]
    extracted_df = extract.extract_main_text(
        with_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)), tree
    )
    assert collect_row_counts(extracted_df.select("page_id", "url", "text")) == Counter(
        (i, url, " ".join(LONG_TEXT.split()) if i == 4 else "") for i, url, _ in rows
    )
    assert (
        extract.extract_main_text(create_local_df(spark, [], PAGE_SCHEMA), tree).count()
        == 0
    )
