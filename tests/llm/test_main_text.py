"""Articles on page layouts that are common or broken. All pages are made up for the tests."""

import time

import pytest

from quarry.llm import main_text

STORY = "<h1>Head</h1><p>First part</p><p>Second part</p>"
TEXT = "Head\nFirst part\nSecond part"


def text_of(html):
    page = main_text.Page(html)
    tree, nodes = page.tree()
    kinds = main_text._slots(tree)
    return main_text.article(page, [kinds[id(n)] for n in nodes])


@pytest.mark.parametrize("html", [
    f"<div class='layout with-sidebar'><article>{STORY}</article><div class=sidebar>Links</div></div>",
    f"<div class='no-sidebar has-comments'><article class='post has-comments nav-closed'>{STORY}</article></div>",
    f"<div class=content-sidebar><main>{STORY}</main><div class=left-sidebar>Links</div></div>",
    f"<div class=page-sidebar><article>{STORY}</article></div><p>(c)</p>",
    "<article><h1 class=article-header>Head</h1><p>First part</p><section id=footer-design>Second part</section></article>",
    "<article><header class=entry-header><h1 id=search>Head</h1></header><p>First part</p><p>Second part</article>",
    f"<title>Name < of the page</title><article>{STORY}</article>",
    f"<head><title>Name</title><meta charset=utf-8><body>{STORY}",
    f"<title>Name</title>{STORY}",
    f"<article>{STORY}<div class='comment-list'><article class=comment>Nice</article></div><div class=ad-slot>Buy</div></article>",
    f"<div class=related-posts><article>Other story that is longer than this one, by far</article></div><div>{STORY}</div>",
    f"<div class=site-footer>(c) us</div><ul class=nav-links><li>Home</ul><div class=cookie-banner>Cookies</div>{STORY}",
])
def test_articles_are_whole(html):
    assert text_of(html) == TEXT


def test_depth_of_pages_does_not_matter(spark):
    deep = "<div>" * 5000 + "Deep story {}" + "</div>" * 5000
    fonts = "<article>" + "<font size=2>word " * 1500 + "{}</article>"
    rows = [(i, "http://a.example/", (deep if i % 2 else fonts).format(i)) for i in range(6)]
    texts = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in texts] == [f"Deep story {i}" if i % 2 else "word " * 1500 + str(i) for i in range(6)]


@pytest.mark.parametrize("broken", ["<a href=\"x ' ", "<p title='", "<script ", "<! "])
def test_broken_tags_take_linear_time(broken):
    start = time.monotonic()
    text_of(f"<article>{STORY}</article>" + broken * 40_000)
    assert time.monotonic() - start < 5


def test_text_after_an_open_quote_is_kept():
    assert text_of(f"<article>{STORY}<p title=\"open>Third part</p></article>") == TEXT + "\nThird part"


def test_stored_trees_come_back():
    tree, _ = main_text.Page("<div class=a><p>x<b>y</b></p><ul><li>z</ul></div><p>w").tree()
    assert main_text.unpacked(main_text.packed(tree)) == tree
