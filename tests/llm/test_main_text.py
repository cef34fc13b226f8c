"""Main text of pages: held-out pages, other layouts and broken markup."""

import re
from html import unescape

import pytest

from sparkglm.llm.labelled_pages import labelled_pages
from sparkglm.llm.main_text import blocks, extract_main_text, main_text, train


def article_of(html):
    """The article element's blocks, for pages whose articles hold headings and paragraphs only."""
    inside = html[html.index("<article") :].split(">", 1)[1].split("</article>")[0]
    parts = re.split(r"</?(?:h1|p)[^>]*>", inside)
    texts = (" ".join(unescape(re.sub(r"<br[^>]*>", " ", p).replace("<b>", "").replace("</b>", "")).split()) for p in parts)
    return "\n".join(t for t in texts if t)


def test_held_out_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got.keys() == html.keys()
    right = sum(got[i] == article_of(html[i]) for i in html)
    assert right >= 0.995 * len(html), [i for i in html if got[i] != article_of(html[i])][:5]


PAGE = """<html><head><title>no</title><style>p{}</style></head><body><div id="top-menu"><a href="/">Start</a><a href="/x">Shop</a></div>
<div class="cookie-banner">We use cookies, accept them to go on.</div>
<div class="content"><h1>On the&nbsp;tides</h1><p>The moon pulls the water, and   the water follows &amp; returns twice a day.<p>Sailors <b>kn</b>ow that well.
<script>if (a < b) { document.write("<p>no</p>") }</script></div>
<div class="comments"><p>Nice text, I learned a lot from it today, thank you.</p></div><div class="footer">© 2020</div></body></html>"""


def test_page_without_semantic_tags():
    assert main_text(PAGE, train()) == "On the tides\nThe moon pulls the water, and the water follows & returns twice a day.\nSailors know that well."


@pytest.mark.parametrize("icon", ["<svg/>", '<svg class="icon" title="a > b" />', "<SVG hidden/>", "<svg><title>no</title></svg>", "<svg width=5/>no</svg>", "<svg a='/'>no<path d='x'/></svg>"])
def test_text_after_an_icon(icon):
    assert [text for *_, text in blocks(f"<p>One {icon}two</p><p>three</p><svg>no</svg><p>four</p>")] == ["One two", "three", "four"]


@pytest.mark.parametrize("html", ["", " ", "<", "<p", "<!-- x", "<script>a", "</p></div>", "<p class='a>b", "&", "<" * 5000, "<div>" * 20000, "<p>" * 20000 + "x", "</a>" * 9])
def test_broken_markup(html):
    assert all(text.strip() for *_, text in blocks(html))
    main_text(html, train())


def test_labelled_pages_are_learned():
    field = train()
    for page in labelled_pages():
        assert {label for label, *_ in page} == {0, 1}
    assert field.change[0][0] + field.change[1][1] > field.change[0][1] + field.change[1][0]


def test_odd_rows(spark):
    rows = [(1, "u", None, 5), (1, None, "", 5), (None, "u", "<article><p>One sentence, whole and long enough.</p></article>", 5)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, "One sentence, whole and long enough."), (1, ""), (1, "")]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
