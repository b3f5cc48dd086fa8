"""Pages made up for the test, in several layouts: only the article's text comes out."""

from __future__ import annotations

import pytest

from screenwise.llm import page_wrappers

FILL = "Long enough to be the article of this page, and not a menu. " * 4
BLOG = """<html><body class="page with-sidebar"><header id="masthead"><h1>My Site</h1><nav><a href=/>Home</a></nav></header>
<div class="cookie-notice">We use cookies <button>OK</button></div>
<div id="content"><div class="post"><header class="entry-header"><h1>Title {i}</h1></header><p>{fill}{i}</p>
<p>Second  <a href="a>b">link</a> &lt;tag&gt; &amp;amp; caf&eacute;<br>line</p><ul><li>one<li>two</ul>{extra}
<form><p>Name <input></p></form><div class="share-buttons">Share this</div></div>
<div id="comments"><h3>3 comments</h3><article class="comment"><p>{fill}{fill}{fill} nice {i}</p></article></div></div>
<aside><p>Related</p></aside><div class="sidebar"><ul><li><a href=1>Recent {i}</a></ul></div><footer>(c)</footer></body></html>"""
NEWS = """<!doctype html><title>Not this</title><main><article><header><h1>Head {i}</h1></header><style>p{{}}</style><!-- ad -->
<p>{fill}<p>Open paragraph<script>if (a < b) "</p>"</script><aside>pull</aside><footer>tags</footer></article>
<section class="comments"><article><p>{fill}{fill}</p></article></section></main><div role=dialog>Popup</div>tail"""


def blog(i: int, extra: str = "") -> str:
    return BLOG.format(i=i, fill=FILL, extra=extra)


def test_layouts(spark):
    text = FILL.strip()
    rows = [(i, f"http://Blog.example.com/{i}", blog(i, "<blockquote>Cited</blockquote>" * (i % 2))) for i in range(8)]
    rows += [(100 + i, f"https://news.example.com?{i}", NEWS.format(i=i, fill=FILL)) for i in range(3)]
    rows += [(200, None, None), (201, "", ""), (202, "nonsense", "just text"), (203, "http://blog.example.com/x", f"<p>{FILL * 3000}</p>"), (0, *rows[0][1:])]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    out = page_wrappers.extract_text(pages)
    found = {r["page_id"]: r["text"] for r in out.collect()}
    assert out.count() == len(rows)
    for i in range(8):
        cited = ["Cited"] * (i % 2)
        assert found[i].split("\n\n") == [f"Title {i}", f"{text} {i}", "Second link <tag> &amp; café line", "one", "two", *cited]
    for i in range(3):
        assert found[100 + i].split("\n\n") == [f"Head {i}", text, "Open paragraph"]
    assert (found[200], found[201], found[202], found[203]) == ("", "", "just text", (FILL * 3000).strip())


def test_wrapper_has_slots_repeats_and_options():
    wrapper = page_wrappers.Wrapper()
    for i in range(4):
        wrapper = wrapper.merged(page_wrappers.Wrapper.of_page(blog(i, "<blockquote>Cited</blockquote>" * (i % 2))))
    shown = {part.rpartition("/")[2] for part in wrapper.expression().split()}
    assert {"h1#", "p#+", "li#+", "blockquote?", "-footer"} <= shown
    assert page_wrappers.Wrapper.from_json(wrapper.to_json()) == wrapper


@pytest.mark.parametrize("order", [1, -1])
def test_merging_partial_wrappers_finds_the_same_element(order):
    parts = [page_wrappers.Wrapper.of_page(blog(i)) for i in range(6)][::order]
    left = parts[0].merged(parts[1]).merged(parts[2])
    right = parts[3].merged(parts[4].merged(parts[5]))
    assert left.merged(right).main_element() == "html/body/div.content/div.post"


@pytest.mark.parametrize("page", [
    '<form id="aspnetForm"><div id="header">Site</div><nav><p>Menu</p></nav><div class="post"><h1>Title {i}</h1><p>{fill}{i}</p></div>'
    '<div class="footer"><p>(c)</p></div></form>',
    '<form><main><h1>Title {i}</h1><p>{fill}{i}</p><form><p>Name</p></form></main><footer>(c)</footer></form>',
    '<p>Skip</p><div class="content-sidebar-wrap"><main class="content"><h1>Title {i}</h1><p>{fill}{i}</p></main><aside>Recent</aside></div>',
    '<form><div class="content-sidebar-wrap"><article><h1>Title {i}</h1><p>{fill}{i}</p></article><div class="sidebar">Recent</div></div></form>',
])
@pytest.mark.parametrize("pages", [1, 4])
def test_set_aside_elements_around_the_article(page, pages):
    texts = [f"<html><body>{page.format(i=i, fill=FILL)}</body></html>" for i in range(pages)]
    wrapper = page_wrappers.Wrapper()
    for text in texts:
        wrapper = wrapper.merged(page_wrappers.Wrapper.of_page(text))
    for i, text in enumerate(texts):
        assert page_wrappers.main_text(text, wrapper.main_element()).split("\n\n") == [f"Title {i}", f"{FILL}{i}"]


def test_comments_and_notices_are_not_the_article():
    page = f"<body><div class=post><p>Short</p></div><section class=comments><article><p>{FILL * 9}</p></article></section></body>"
    assert page_wrappers.main_text(page, None) == "Short"
    assert page_wrappers.main_text(f"<body><div class=cookie-notice><p>{FILL}</p></div></body>", None) == ""


def test_empty_table(spark):
    assert page_wrappers.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
