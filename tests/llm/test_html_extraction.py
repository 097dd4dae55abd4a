"""Tests for HTML main-text extraction. All pages are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import html_extraction
from tastemill.llm.html_extraction import (
    TokenWeights,
    best_region,
    extract_main_text,
    fit_token_weights,
)
from tastemill.llm.html_tokens import parse_page
from tastemill.llm.tables import read_table
from tests.llm.texts import make_prose
from tests.support import data_folder, collect_sorted

PAGE_SCHEMA = "page_id bigint, html string, text string"
UNTRAINED_WEIGHTS = TokenWeights()

HEAD = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>let t = "</p><p>no";</script></head>'
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}?a>b">Link {n}</a>' for n in range(6)) + "</ul>"
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{other}</header><nav>{menu}</nav><main><article>{title}<aside>{other}</aside>
        {body}<footer>By us</footer></article><section id="comments"><article>{other}</article></section>
        <article><p>A teaser</p></article></main><footer>{other}</footer>""",
    "classes": """<body class="has-sidebar"><div class="cookieNotice">{other}</div><div id="menu">{menu}</div>
        <div class="post">{title}<div class="ad"><a href="x">Buy now</a></div>{body}</div>
        <div class="sidebar"><p>{other}</div><form><label>Name</label><textarea>{other}</textarea></form>""",
    "wrapped in a form": "<form><div>{menu}</div><article>{title}{body}</article><p hidden>{other}</form>",
    "bare": """<div><div>{menu}</div><div>Our motto</div></div><div><div>{title}{body}</div></div>
        <div><div>{menu}</div><div>All rights reserved</div></div>""",
    "wrapper named after its sidebar": """<div class="layout sidebar-left"><div class="sidebar"><p>{other}</div>
        <article>{title}<div class="share">Share this</div>{body}</article><div id="comments">{other}</div></div>""",
    "articles only as teasers": """<div class="post">{title}{body}</div>
        <div><div>{menu}</div><div><article><h3>Next</h3><p>A teaser for it</p></article></div></div>""",
    "table": "<table><tr><td>{menu}<td>{title}{body}<tr><td>{menu}</table>",
}


def page(seed, layout):
    blocks = [
        make_prose(seed * 10 + i, n_words)
        for i, n_words in enumerate([9, 40, 2, 55, 1])
    ]
    body = f"<p><b>{blocks[1]}<br><p>{blocks[2]}</p>\n<!-- <p>no</p> --><p>\n{blocks[3]} </p><p>{blocks[4]}</p>"
    html = LAYOUTS[layout].format(
        menu=MENU, other=make_prose(-seed, 70), title=f"<h1>{blocks[0]}</h1>", body=body
    )
    return HEAD + html, "\n".join(blocks)


@pytest.fixture(scope="module")
def learned(spark) -> TokenWeights:
    """Fit token weights on pages that share one layout, using labels derived from their markup."""
    return fit_token_weights(read_table(spark, data_folder("sf0.001"), "pages"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_best_region_finds_maximum_subarray(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[best_region(scores)]) == max_sum


@pytest.mark.parametrize(
    "label_column", ["text", None], ids=["given labels", "labels from markup"]
)
def test_extracts_exact_article_text_from_held_out_pages(
    frame, documents, label_column
):
    def make_pages(seeds):
        return [(seed, *page(seed, layout)) for seed in seeds for layout in LAYOUTS]

    weights = fit_token_weights(
        frame([*make_pages(range(1, 30)), (None, None, None)], PAGE_SCHEMA),
        label_column,
        most_pages=100,
    )
    parsed = parse_page(page(50, "semantic")[0])
    signs = {
        (bool(token.text), score > 0)
        for token, (score, _) in zip(parsed.tokens, weights.scores(parsed))
        if score
    }
    assert signs == {(True, True), (False, False)}
    held_out = [*make_pages([50, 51]), *make_pages([51]), (None, None, ""), (2, "", "")]
    unlabelled_df = documents(
        [(page_id, html, "old") for page_id, html, _ in held_out], PAGE_SCHEMA
    )
    assert collect_sorted(extract_main_text(unlabelled_df, weights)) == collect_sorted(
        documents(held_out, PAGE_SCHEMA)
    )


def test_learns_end_of_content_tag_from_labels(frame):
    pages = [
        (
            i,
            f"<p>{make_prose(i, 30)}</p><section><section>Read more here",
            make_prose(i, 30),
        )
        for i in range(60)
    ]
    weights = fit_token_weights(frame(pages[1:], PAGE_SCHEMA), "text")
    assert weights.weights["<section>"] < UNTRAINED_WEIGHTS.weights["<section>"]
    assert (
        weights.main_text(pages[0][1])
        == pages[0][2]
        != UNTRAINED_WEIGHTS.main_text(pages[0][1])
    )


def test_learns_inline_ad_class_from_sparse_labels(frame):
    def make_ad_page(i):
        return f"<div><p>{make_prose(i, 30)}<div class=reklama>{make_prose(-i, 20)}</div><p>{make_prose(i + 1, 30)}</div>"

    rows = [
        (
            i,
            make_ad_page(i),
            None if i % 200 else f"{make_prose(i, 30)}\n{make_prose(i + 1, 30)}",
        )
        for i in range(1, 4001)
    ]
    weights = fit_token_weights(frame(rows, PAGE_SCHEMA), "text", most_pages=50)
    assert weights == fit_token_weights(frame(rows, PAGE_SCHEMA), "text")
    assert (
        weights.main_text(make_ad_page(7))
        == f"{make_prose(7, 30)}\n{make_prose(8, 30)}"
        != UNTRAINED_WEIGHTS.main_text(make_ad_page(7))
    )


def test_plain_div_pages_require_training_and_region_selection(
    spark, learned, monkeypatch
):
    def exact_match_rate(weights):
        return sum(weights.main_text(html) == text for html, text in div_pages) / len(
            div_pages
        )

    semantic_pages = [
        html
        for (html,) in read_table(spark, data_folder("sf0.01"), "pages")
        .select("html")
        .collect()
    ]
    section_tag_pattern = re.compile("(</?)(?:article|nav|footer|div)[^>]*")
    div_pages = [
        (section_tag_pattern.sub(r"\1div", html), learned.main_text(html))
        for html in semantic_pages
    ]
    assert not [name for name in learned.weights if "article" in name]
    assert exact_match_rate(learned) > 0.95 > 0.5 > exact_match_rate(UNTRAINED_WEIGHTS)
    monkeypatch.setattr(html_extraction, "best_region", lambda _: slice(None))
    assert exact_match_rate(learned) == 0


def test_best_region_returns_first_on_tie():
    assert best_region([-1, 2, 1, -9, 3, -9, 1, 2]) == slice(1, 3)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just text", "just text"),
        (
            "<P>caf&eacute; &amp;amp; &#x1F600;&nbsp;&lt;b&gt; 1 < 2",
            "café &amp; 😀 <b> 1 < 2",
        ),
        (
            "<article><p>un<i>break</i>able\n\t<a href=x>link</a></p><p> </p>tail</article>",
            "unbreakable link\ntail",
        ),
        (
            "<article><header><h1>Head</h1></header><ul><li>a<li>b</ul></article>",
            "Head\na\nb",
        ),
        (
            "<header>Site</header><main><header>A head</header><h2 id=side-effects>Its effects",
            "A head\nIts effects",
        ),
        ("<p class=ad>Buy<p>The story</p><di", "The story"),
        ("<p>The story<script>never closed", "The story"),
        ("<p>The story<!-- never closed", "The story"),
        ("<div id=comments><article><h3>A reader</h3>Nice</article></div>", ""),
        ("<aside><article><h1>Elsewhere</h1>A teaser</article></aside>", ""),
        ("<nav>Home</nav><footer>Contact</footer>", ""),
        ("<p>a &#" + "9" * 5000 + "; b", "a � b"),
        (
            '<article class="post comments-open"><h2>Tea</h2><p>We like it.</p></article>',
            "Tea\nWe like it.",
        ),
        (
            '<nav>Home</nav><div class="layout sidebar-right"><div>We like tea.</div></div>',
            "We like tea.",
        ),
        (
            "<form><nav>Home</nav><div><p>We like tea.</p></div><button>Send</button></form>",
            "We like tea.",
        ),
        (
            '<p>Hi<div class="content-sidebar-wrap"><article><p>We like tea.</article></div>',
            "Hi\nWe like tea.",
        ),
        (
            '<article><p>Tea<section id="related-work"><p>Coffee</section><p id="side-effects">Joy',
            "Tea\nCoffee\nJoy",
        ),
        (
            '<article><p>We like <span class="search-highlight">green</span> tea</article>',
            "We like green tea",
        ),
        (
            '<article><h1>Tea</h1><p>A <a class="search">link</a><table><tr><td>1<td>2</table>',
            "Tea\nA link\n1\n2",
        ),
    ],
    ids=range(19),
)
def test_handles_short_pages_misleading_attributes_and_malformed_html(
    learned, html, text
):
    assert learned.main_text(html) == UNTRAINED_WEIGHTS.main_text(html) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<p>some words</p>",
        "<div>",
        "<h1 id=a class=b>x",
        "</div>",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "&",
    ],
)
def test_long_and_adversarial_pages_take_linear_time(piece):
    start_time = time.process_time()
    text = UNTRAINED_WEIGHTS.main_text(piece * 30_000)
    assert time.process_time() - start_time < 10
    assert text.count("some words") == 30_000 * piece.count("some")


def test_empty_table_keeps_prior_weights(frame):
    assert fit_token_weights(frame([], PAGE_SCHEMA)) == UNTRAINED_WEIGHTS
    assert extract_main_text(frame([], PAGE_SCHEMA), UNTRAINED_WEIGHTS).count() == 0
