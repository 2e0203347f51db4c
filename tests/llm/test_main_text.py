"""Tests for article extraction, using synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlake.llm.main_text import extract_main_text, extract_article_text
from tests.llm.corpus import sort_rows, make_pages, generate_text

A, B, C, NOISE = (
    " ".join(generate_text(seed, 45).replace(".", ",", 2).split()) for seed in range(4)
)
MENU = "".join(
    f'<li><a href="/{n}">Another page of this site, number {n}</a>' for n in range(12)
)
BODY = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
ARTICLE = f"Title\n{A}\nShort.\n{B}\n{C}"
COMMENTS = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 9
UNMARKED_COMMENTS = f"<div><b>A reader</b><p>{NOISE}</p></div>" * 9

LAYOUTS = {
    "semantic tags": (
        f"<head><title>T</title><style>p {{}}</style><script>x = '</p>'</script></head><header><h1>Site</h1></header>"
        f"<nav><ul>{MENU}</ul></nav><main><article>{BODY}</article></main><aside><p>{NOISE}</aside><footer>{NOISE}"
    ),
    "class names": (
        f'<div class="cookie-notice"><p>{NOISE}</p></div><div id="mainContent">{BODY}</div>'
        f'<div class="sidebar"><p>{NOISE}</p></div><div class="site_footer">{NOISE}</div>'
    ),
    "no hints": f"<div><ul>{MENU}</ul></div><div><div>{BODY}</div></div><div>All rights reserved by the owner.</div>",
    "tables": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<tr><td>All rights reserved by the owner.</table>",
    "long comments": f'<main><div class="post">{BODY}</div><section id="comments">{COMMENTS}</section></main>',
    "unmarked comments": f"<div class='c1'>{BODY}</div><div class='c2'>{UNMARKED_COMMENTS}</div>",
    "marked article": f"<article class='has-comments'>{BODY}</article><div id='comments'>{COMMENTS}</div>",
    "named headers": (
        f"<div class='post'><div class='post-header'><h1>Title</h1></div><p>{A}<h2 class='sub-header'>Short.</h2>"
        f"<p>{B}<p>{C}</div>"
    ),
    "clutter inside": (
        f"<article><header><h1>Title</h1><p>By someone</p></header><p>{A}</p><div class='ad'>{NOISE}</div>"
        f"<p>Short.<span hidden>no</span><form><p>{NOISE}<button>Go</button></form><p style='display: none'>{NOISE}"
        f"<p>{B}<!-- {NOISE} --><p>{C}</p><ul>{MENU}</ul><div class='comments'>{COMMENTS}</div></article>"
    ),
    "marked wrappers": f'<form><div class="page has-sidebar"><ul>{MENU}</ul><div>{BODY}</div></div></form>',
    "siblings": (
        f"<div><h1>Title</h1><div class='part'><p>{A}<p>Short.<p>{B}</div><div class='promo'>{NOISE}</div>"
        f"<div class='part'><p>{C}</div></div><div><ul>{MENU}{MENU}{MENU}</ul></div>"
    ),
    "sections": f"<article><h1>Title</h1><section><p>{A}<p>Short.<p>{B}</section><section><p>{C}</section></article>",
    "line breaks": f"<ul>{MENU}</ul><div>Title<br>{A}<br><br>Short.<hr>{B}<br/>{C}</div>",
    "lists": f"<div><h2>Title</h2><ul><li>{A}<li>Short.</ul><blockquote><p>{B}</blockquote><pre>{C}</pre></div>",
    "unclosed tags": f"<nav><a href=x>Home</nav><article><h1>Title<p><b>{A}<p><i>Short.</b></div><p>{B}</span><p>{C}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


def test_extracts_short_articles_and_individually_wrapped_paragraphs():
    assert (
        extract_article_text(
            f"<div><p>{NOISE}</div><article><h1>Title</h1><p>Short.</article>"
        )
        == "Title\nShort."
    )
    assert (
        extract_article_text(
            f"<ul>{MENU}</ul><div><div>{A} {B}</div><div>Short.</div></div>"
        )
        == f"{A} {B}\nShort."
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a&amp;lt;b \n\t &#x1F600;&#233;&nbsp;c<b>d</b> <a href=x>e</a>, 1 < 2 and enough further words </p>"
    assert (
        extract_article_text(page) == "a&lt;b 😀é cd e, 1 < 2 and enough further words"
    )


@pytest.mark.parametrize(
    "page",
    ["", "<html></html>", f"<nav>{A}</nav><footer>{B}</footer>", f"<ul>{MENU}</ul>"],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_article_text(page) == ""


@pytest.mark.parametrize("cut_off", ["<a ", '<a href="', "<!-- ", "</p"])
def test_ignores_truncated_markup(cut_off):
    assert extract_article_text(f"<p>{A}" + cut_off * 100_000) == A


def test_parses_deeply_nested_and_long_pages_in_full():
    assert extract_article_text("<div>" * 20_000 + BODY) == ARTICLE
    assert extract_article_text(f"<p>{A}" * 20_000) == "\n".join([A] * 20_000)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ ]]> <? &# ; ' <p> </p> <li> <td> <svg> <a x 99999999999 -->".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(extract_article_text("".join(fragments)), str)


def test_extracts_text_for_every_row(spark):
    rows = [
        (1, "u", LAYOUTS["tables"]),
        (1, "u", LAYOUTS["tables"]),
        (2, None, None),
        (None, "", "just 😀 text"),
    ]
    expected = [(1, "u", ARTICLE, len(ARTICLE))] * 2 + [
        (2, None, "", 0),
        (None, "", "just 😀 text", 11),
    ]
    assert sort_rows(extract_main_text(make_pages(spark, rows)).collect()) == sort_rows(
        expected
    )
    assert extract_main_text(make_pages(spark, [])).isEmpty()
