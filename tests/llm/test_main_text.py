"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    make_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tidebook.llm.main_text import extract_main_text, extract_page_text, run_main_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 25)
BODY = f"<h1>Title</h1><p>Short.</p><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\nShort.\n{FIRST}\nPart\none\ntwo\n{SECOND}\nEnd."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/a?x>y">About us</a></li></ul>'
BODY_WITH_BOILERPLATE = BODY.replace(
    "<h2>", f'<div class="ad-slot">{NOISE}</div><form><p>{NOISE}</p></form>{MENU}<h2>'
)
LAYOUTS = {
    "bare": BODY,
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{NOISE * 9}</aside></main>"
    f"<footer>{NOISE}</footer>",
    "named boxes": f'<div id="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div class="post">{BODY}</div>'
    f'<div class="sidebar">{NOISE}</div><div id="comments"><article><p>{NOISE * 9}</p></article></div></div>',
    "unnamed boxes": f"<div>{MENU}</div><div>{NOISE}</div><div><div>{BODY}</div><div><div><p>{NOISE}</p></div>"
    f"<div><p>{NOISE}</p></div></div></div><div>All rights reserved</div>",
    "one box": f"<div>{NOISE}</div><div>{BODY}</div><div>{NOISE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{NOISE}</tr></table><p>Imprint</p>",
    "interrupted": f"<article>{BODY_WITH_BOILERPLATE}</article>",
    "inside a form": f'<form action="/"><nav>{MENU}</nav><div>{BODY}</div><button>Send</button></form>',
    "teasers": f"<article><h2>Other</h2><p>{NOISE * 9}</p></article><article>{BODY}</article>",
    "sections": "<div>"
    + BODY.replace("</h1>", "</h1><section>").replace("<h2>", "</section><section><h2>")
    + "</div>",
    "own header": "<article><header>"
    + BODY.replace("</h1>", "</h1></header><div><div>")
    + "</article>",
    "paragraphs as boxes": f"<nav>{NOISE}</nav><div>{BODY.replace('p>', 'div>')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>{NOISE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_extracts_paragraphs_wrapped_in_separate_divs(heading):
    divs = "".join(
        f"<div><p>{text}</p></div>"
        for text in (SECOND, "Short.", "Brief.", FIRST, SECOND)
    )
    page = f"<div><p>{NOISE}</p></div><div><{heading}>Title</{heading}>{divs}</div><div><p>{NOISE}</p></div>"
    assert (
        extract_page_text(page).removeprefix("Title\n")
        == f"{SECOND}\nShort.\nBrief.\n{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div><p>{}</p></div>"])
def test_prefers_long_story_over_short_teaser_with_headline(paragraph):
    texts = [generate_text(n, 60) for n in range(8)]
    teaser = f"<article><h1>Other</h1><p>{NOISE}</p></article>"
    story = f"<div>{''.join(map(paragraph.format, texts))}</div>"
    assert (
        extract_page_text(teaser + story)
        == extract_page_text(story + teaser)
        == "\n".join(texts)
    )


@pytest.mark.parametrize("last", [SECOND, generate_text(4, 900)], ids=len)
def test_merges_story_split_across_sibling_articles(last):
    story_parts = [
        f"<h1>Title</h1><p>{FIRST}</p>",
        f"<h2>Part</h2><p>{SECOND}</p>",
        f"<p>{last}</p>",
    ]
    unrelated_parts = [
        f'<h2><a href="/next">Next</a></h2><p>{NOISE}</p>',
        f"<h1>Other</h1><p>{NOISE}</p>",
    ]
    page = "".join(
        f"<article>{part}</article>" for part in story_parts + unrelated_parts
    )
    assert extract_page_text(page) == f"Title\n{FIRST}\nPart\n{SECOND}\n{last}"


def test_applies_text_density_boundaries_within_article():
    page = f"<article>a<br>b<br>c<br>d<br>{FIRST}<br>e<div><div><p>f</p></div></div></article>"
    assert extract_page_text(page) == f"c\nd\n{FIRST}\ne"


def test_uses_text_density_boundaries_without_markup_hints():
    page = f"a<br>b<br>c<br>d<br>{FIRST}<br>e<div><div><p>f</p></div></div>"
    assert extract_page_text(page) == f"c\nd\n{FIRST}\ne"
    assert extract_page_text(page, block_lines=1) == f"{FIRST}\ne"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("a &amp;lt; &#233;&#x1F331; &copy", "a &lt; é🌱 ©"),
        (" one\n\t two&nbsp; <b>th</b>ree ", "one two three"),
        ('x<script>var t="</p>";</script><STYLE>p{}</STYLE><!-- <p>no --> y', "x y"),
        ("1 < 2 <3 and a > b", "1 < 2 <3 and a > b"),
        ("<p><b>bold<br><p>next</i></div>", "bold\nnext"),
        ('<p class="promo">buy<p>text<span hidden>no</span>', "text"),
        ('<p>see</p><p><a href="/x">one link</a></p>', "see\none link"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(f"<article>{markup}</article>") == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<!--", "<a b='", "<script>", "</b>", "<div><p>x</p>", "<"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert (
        extract_page_text(f"<article><h1>Title</h1></article>{piece * 30_000}")
        == "Title"
    )


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + LONG_TEXT.replace("\n", "<p>")
    pages = [
        (1, None),
        (None, ""),
        (2, "plain"),
        (2, "plain"),
        (3, f"<nav>{MENU}</nav>"),
        (4, "🌱"),
        (5, long_page),
    ]
    expected_texts = ["", "", "plain", "plain", "", "🌱", LONG_TEXT]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, page_id=pa.int64(), html=pa.string())
    )
    result = extract_main_text(pages_df.selectExpr("*", "1 AS text"))
    assert_same_rows(
        result.select("page_id", "text", "n_chars"),
        [(p[0], t, len(t)) for p, t in zip(pages, expected_texts)],
    )
    assert_extra_columns_preserved(result)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_text_from_every_sample_page(spark, small_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        small_dir, "pages", ["page_id", "url", "html"]
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(run_main_text(spark, small_dir), expected)
