"""Tests for HTML main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.html_extraction import extract_text, extract_main_text
from tests.llm.corpus import (
    collect_sorted,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ONE, TWO, CHATTER = (
    ", ".join(generate_text((n, m), 8) for m in range(6)) + "." for n in range(3)
)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}<ul><li>this<li>that</ul><h2>More</h2><p>{TWO}</p>"
)
ARTICLE_TEXT = "\n".join(["Title", ONE, "this", "that", "More", TWO])
LINKS_HTML = "<ul>" + "<li><a href='/x'>Elsewhere, today</a>" * 30 + "</ul>"

LAYOUTS = {
    "no hints at all": f"""<div class=a>{LINKS_HTML}</div><div class=b><div>{ARTICLE_HTML}</div></div>
        <div class=c><p>Buy now!</p></div><div class=d>© 2020, Nobody.</div>""",
    "a table": f"<table><tr><td class=l>{LINKS_HTML}<td>{ARTICLE_HTML}<tr class=z><td>Made by hand.</table>",
    "semantic tags": f"""<header><h1>Site</h1><p>{CHATTER}</header><nav>{LINKS_HTML}</nav>
        <main><article>{ARTICLE_HTML}<aside>{CHATTER}</aside><form><p>{CHATTER}</form></article></main>
        <div>{CHATTER}</div><footer>{CHATTER}</footer>""",
    "long comments": f"""<div class="cookie-notice">{CHATTER}</div><div class=post>{ARTICLE_HTML}
        <div id="userComments">{f"<article><p>{CHATTER}</article>" * 40}</div></div>""",
    "a frame named like furniture": f"""<body class="has-sidebar"><form><div class="with-sidebar">
        <div>{ARTICLE_HTML}</div><div class="sidebar"><p>{CHATTER}</div></div></form>""",
    "links and hidden text within": f"<article>{ARTICLE_HTML}<div>{LINKS_HTML}</div><p hidden>{CHATTER}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(f"<html><head><title>Site</title></head>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b \n\t&#233;<b>c</b> &lt;p&gt; &amp;lt;", "a&b éc <p> &lt;"),
        (
            "<p>a<script>x = '</p><p>'</script>b<!-- <p>c --><style>p {}</style><br>d",
            "ab\nd",
        ),
        ("<p><b>never closed<br><p>next</i></div>", "never closed\nnext"),
        ("<p>See <a href=x>this</a> for more.", "See this for more."),
        ("<nav><a href=x>never closed</nav><p>Text", "Text"),
        (f"<div class=ad>{CHATTER}</div><article><h1>Hi</h1><p>Hi</article>", "Hi\nHi"),
        (f"<div class=ad>{CHATTER}</div><article></article><footer>x</footer>", ""),
        ("<article><header><h1>Title</h1></header><p>Text.</article>", "Title\nText."),
        ("<![if x]><p>cut &amp<![ odd><a href='/o", "cut &"),
        ("plain & 1 < 2", "plain & 1 < 2"),
    ],
)
def test_blocks_are_decoded_and_trimmed(page, text):
    assert extract_main_text(page) == text


TAGS = "p div li td tr h1 a span script svg nav br".split()
HTML_FRAGMENTS = [f"<{prefix}{tag}>" for tag in TAGS for prefix in ("", "/")]
HTML_FRAGMENTS += [
    "<![",
    "<!--",
    "<",
    "&#",
    " x ",
    "<p hidden>",
    "<a href>",
    "</>",
    "9" * 5000,
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    texts = {None: "", "": "", "<p>twice": "twice", "<div>" * 20_000 + "deep": "deep"}
    texts |= {f"<p>{ONE}" * 5000: "\n".join([ONE] * 5000), f"&#{'9' * 5000};": "\ufffd"}
    input_rows = [*enumerate(texts), (None, "<p>twice"), (None, "<p>twice")]
    pages_df = with_conflicting_columns(
        table(spark, input_rows, "page_id long, html string, text int")
    )
    assert_same_rows(
        extract_text(pages_df)["page_id", "text"],
        [(n, texts[p]) for n, p in input_rows],
    )


def test_sample_extraction_matches_article_elements(spark, sample):
    def extract_article(page: str) -> tuple[str, int]:
        inner_html = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return (text := "\n".join(filter(None, blocks))), len(text)

    expected = [
        extract_article(row["html"]) for row in read_sample_rows(sample, "pages")
    ]
    assert (
        collect_sorted(
            jobs.html_main_text(spark, sample), "text", "n_chars", by="page_id"
        )
        == expected
    )
