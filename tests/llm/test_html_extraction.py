"""Tests for main text extraction across a range of HTML layouts. All pages are synthetic."""

import html
import re
from itertools import product

import pytest

from tests.llm.corpus import read_rows
from tests.support import collect_sorted_rows, table
from tillstar.llm import jobs
from tillstar.llm.html_extraction import extract_main_text, select_template_paths
from tillstar.llm.page_outline import BODY_PATH_ID, Outline

BOILERPLATE_TEXT = "Something that goes on far longer than the article does. " * 9
ARTICLE_HTML = "<h1>Title</h1><p>Fir<b>st</b> &amp;\n  <a href='/x?a>b'>linked</a><br>line<p>Second &lt;p&gt; caf&#233;"
ARTICLE_TEXT = "Title First & linked line Second <p> café"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "classes": f'<div id="topNav">{MENU_HTML}</div><div class="cookie-bar">{BOILERPLATE_TEXT}</div><div class="post p-17">{ARTICLE_HTML}'
    f'<div class="ad-slot">{BOILERPLATE_TEXT}</div></div><div id=comments><article><p>{BOILERPLATE_TEXT}</article></div>',
    "inside": f"<article><header>{ARTICLE_HTML}</header><form><p>{BOILERPLATE_TEXT}</form><span hidden>no</span>{MENU_HTML}"
    '<script>var end = "</article>";</script><!-- <p>no -->'
    f'<section class="comment-list">{BOILERPLATE_TEXT}</section></article>',
    "table": f"<title>Tab</title><TABLE><TR><TD class=left>{MENU_HTML}<TD class=middle>{ARTICLE_HTML}<TD class=sidebar>{BOILERPLATE_TEXT}",
    "wrapped": f'<form><div class="layout sidebar-left"><article class="tag-ads">{ARTICLE_HTML}</article></div></form>',
    "nameless": f"<div class=c1>{MENU_HTML}</div><div class=c2>{ARTICLE_HTML}</div><div class=c3><div>Well said</div></div>",
    "sections": "<div class=x><h1>Title</h1><section>First &amp; linked line</section>"
    "<section><div>Second &lt;p&gt; café</div></section></div></span></div>",
}
SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize("shape", PAGES)
def test_extracts_article_from_single_page(shape):
    outline = Outline(PAGES[shape])
    assert outline.text(outline.candidates()[0]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a ", "</b>", "<!--", '<p a="', "<b><p>", "&#1", "<script>", "<a>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    outline = Outline("<p>kept</p>" + piece * 100_000)
    assert outline.text(outline.find(BODY_PATH_ID)).startswith("kept")


def test_host_template_overrides_page_level_boilerplate_candidate(spark, as_if_large):
    def render_page(page_id: int, article: str) -> str:
        return f'<div class="top">A notice of middling length</div><div class="body n{page_id}"><p>{article}</div>'

    rows = [
        (n, f"https://Site.example:8/{n}", render_page(n, BOILERPLATE_TEXT))
        for n in range(4)
    ]
    rows += [
        (4, "http://site.example", render_page(4, "Short")),
        (5, "http://site.example", render_page(5, "")),
    ]
    rows += [
        (6, "http://site.example/other", PAGES["semantic"]),
        (7, "http://lone.example", render_page(7, "Short")),
    ]
    rows += [
        (8, None, PAGES["classes"]),
        (8, None, PAGES["classes"]),
        (9, "no url", None),
        (None, "", MENU_HTML),
    ]
    result_df = extract_main_text(
        table(spark, SCHEMA, rows).selectExpr(
            "*", "1 AS _host", "2 AS host", "3 AS text"
        )
    )
    expected = [
        *[BOILERPLATE_TEXT.strip()] * 4,
        "Short",
        "",
        ARTICLE_TEXT,
        "A notice of middling length",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
    ]
    assert [text for _, text in collect_sorted_rows(result_df, "page_id", "text")] == [
        "",
        *expected,
    ]
    assert collect_sorted_rows(result_df.select("_host", "host").distinct()) == [(1, 2)]
    assert extract_main_text(table(spark, SCHEMA, [])).isEmpty()


def test_templates_per_host_are_not_capped(spark):
    class_names = ["".join(letters) for letters in product("klmnq", repeat=3)]
    articles = [BOILERPLATE_TEXT.strip(), BOILERPLATE_TEXT.strip(), "Short"]
    render_page = "<div class=top>A notice of middling length</div><div class={}><p>{}</div>".format
    rows = [
        (n, f"//site.example/{n}", render_page(*page_args))
        for n, page_args in enumerate(product(class_names, articles))
    ]
    pages = table(spark, SCHEMA, rows)
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == list(
        enumerate(articles * len(class_names))
    )
    assert collect_sorted_rows(select_template_paths(pages)) == [
        ("site.example", f"body > div.{name}", 2, 3) for name in class_names
    ]


def test_template_selection_counts_losses_for_low_ranked_paths(spark):
    sidebar_html = "".join(
        f"<div class={name}>A box beside the story</div>" for name in "bcdefghijklmnopq"
    )
    full_page = f"<div class=top>Hi</div>{sidebar_html}<article><h1>Title</h1><p>{BOILERPLATE_TEXT}</article>"
    rows = [
        (n, "//site.example", full_page if n < 5 else "<div class=top>Hi</div>")
        for n in range(7)
    ]
    assert collect_sorted_rows(select_template_paths(table(spark, SCHEMA, rows))) == [
        ("site.example", "body > article", 5, 5)
    ]


def test_page_articles_job_matches_reference_extraction(spark, small_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_rows(small_dir, "SELECT page_id, url, html FROM pages ORDER BY 1")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(jobs.page_articles(spark, small_dir)) == expected
