"""Test main-text extraction on synthetic HTML pages."""

import html
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, read_rows
from wattledger.llm.main_text import (
    page_main_text,
    select_content_paths,
    with_main_text,
)
from wattledger.llm.page_layout import PageLayout

ARTICLE_HTML = "<h1>Title</h1><p>One fine day.<p>The end."
NAV_LINKS_HTML = "<a href=/>Home</a> | <a href=/a>About us</a> | <a href=/c>Contact</a>"
COMMENTS_HTML = "<p>" + "Readers say many things. " * 20


@pytest.mark.parametrize(
    "page",
    [
        f"﻿<!DOCTYPE html><title>Site</title>{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>c</footer>",
        f"<div>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div><div class=sideBar-widget>{COMMENTS_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section id='comments'><article>{COMMENTS_HTML}</article></section></article>",
        f'<div class="cookie-notice">OK</div><ARTICLE>{ARTICLE_HTML}<div class="ad">Buy</div></ARTICLE>',
        f"<form><div class='content-sidebar-wrap has-ads'>{ARTICLE_HTML}<aside>More</aside></div></form>",
        f"<article>{ARTICLE_HTML}<form><label>Mail</label><input>Sign up</form><p hidden>No</article>",
        f'<script>x = "</p><p>no"</script><!-- <p>no --><div title="a > b">{ARTICLE_HTML}<style>p{{}}',
        "<article><header><h1>Title</h1>By Ann</header><div>One fine day.<br>The end.</article>",
        "<div class=post><h1>Title</h1><div class=text><p><b>One f<i>in</i>e\n day.<p>The end.",
        "<table><tr><td class=menu>Home<td><h1>Title</h1><ul><li>One fine day.<li>The end.</table>",
        f"<main><article>{ARTICLE_HTML}<div class=adbox>Buy</div></article><section>{COMMENTS_HTML}</section>",
        f"<div class=layout-sidebar><div>{ARTICLE_HTML}</div></div><div class=commentlist>{COMMENTS_HTML}</div>",
        f"<form><div class=logo>Site</div><div class=content>{ARTICLE_HTML.replace('h1', 'h2')}</form>",
        "<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000,
        f"<article class='post topic-social'>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
        f"<header><h1>Site</h1></header><article class='post comments-enabled'>{ARTICLE_HTML}</article>",
        f"<div class=comments-open><main>{ARTICLE_HTML}</main><div class=comments>{COMMENTS_HTML}</div></div>",
        f"<form><article>{ARTICLE_HTML}</article></form><div>{COMMENTS_HTML}</div>",
        f"<article>{ARTICLE_HTML}<div aria-label=Advertisement>Buy</div><ins data-ad-slot=1>Buy</ins>",
        f"<div class=post>{ARTICLE_HTML}<div class=related><article><h1>Other</h1>Teaser</article></div>",
        f"<article>{ARTICLE_HTML}<h2 id=comments>One comment</h2><ol class=commentlist>{COMMENTS_HTML}</ol>",
    ],
    ids=range(22),
)
def test_extracts_article_without_boilerplate(page):
    assert PageLayout(page).extract([])[0] == "Title One fine day. The end."


def test_decodes_html_entities_once_and_preserves_other_text():
    page = f"<p>a&nbsp;&lt;b&gt; &amp;amp; 1 < 2 &#x1F642;&#{'9' * 5000};<p><a href=x>link</a><p>."
    assert PageLayout(page).extract([])[0] == "a <b> &amp; 1 < 2 🙂� link ."


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    page = f"""<article>{ARTICLE_HTML}<h2 id=related-work>Related work</h2>
        <pre><code>x = 1 <span class="hljs-comment"># note</span></code></pre></article>"""
    assert (
        PageLayout(page).extract([])[0].endswith("The end. Related work x = 1 # note")
    )


def test_host_content_path_overrides_page_heuristic(spark):
    def make_page(page_number, article_text, comment_text):
        return f"<div class='a a-{page_number}'><p>{article_text}</div><div class=b><p>{comment_text}</div>"

    long_text = "Many words. " * 30 + "End."
    rows = [
        (i, f"https://www.Site.example/{i}", make_page(i, long_text, "Hm."))
        for i in range(5)
    ]
    outlier_page = make_page(77, "Short.", long_text)
    rows += [
        (5, "http://ann@site.example:80/x", outlier_page),
        (6, "http://other.example/x", outlier_page),
        (7, None, outlier_page),
        (8, "https://site.example/", "<main>Another template.</main>"),
        *[(None, "https://site.example/", None)] * 2,
        (9, "::", ""),
    ]
    pages_df = make_dataframe(spark, "pages", rows, "text", "host", "path")
    expected_texts = [
        *[long_text] * 5,
        "Short.",
        long_text,
        long_text,
        "Another template.",
        "",
        "",
        "",
    ]
    assert_same_rows(
        select_content_paths(pages_df), [("site.example", ["body div.a.a-*"])]
    )
    assert_same_rows(
        with_main_text(pages_df).select("page_id", "text", "host"),
        [(row[0], text, "own") for row, text in zip(rows, expected_texts)],
    )


def test_prefers_headline_container_over_path_from_other_template():
    layout = PageLayout(
        f"<div>Notice</div><main><article>{ARTICLE_HTML}</article><div>More</div></main>"
    )
    for paths in (["body div"], ["body main", "body main article"]):
        assert layout.extract(paths) == (
            "Title One fine day. The end.",
            "body main article",
        )


def test_returns_tied_paths_in_alphabetical_order(spark):
    rows = [(0, "//h", f"<{tag}>Text</{tag}>") for tag in ("main", "article") * 2]
    result_df = select_content_paths(make_dataframe(spark, "pages", rows))
    assert_same_rows(result_df, [("h", ["body article", "body main"])])


def test_extracts_articles_from_realistic_pages(spark, medium_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert_same_rows(page_main_text(spark, medium_dir).drop("content_path"), expected)
