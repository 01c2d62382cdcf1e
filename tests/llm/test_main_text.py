import html
import re
import time

import pytest

from mendspark.llm import main_text
from mendspark.llm.page_blocks import blocks

# Pages made up for the tests.
NEWS = """<html><head><title>Not shown</title><style>p{}</style></head><body>
<div class="menu"><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></div>
<div id="content" class="post-content"><h1>Big news &amp; more</h1><p>The first paragraph,   with <b>bold</b> text<br>and a break.
<p>Second paragraph<script>var t = "</p>";</script></div>
<div class="cookie-notice">We use cookies.</div><section class="comments"><div class="comment"><p>Great article!</p></div></section>
<footer>&copy; 2020</footer>"""


@pytest.fixture(scope="module")
def model(spark, sf001):
    return main_text.fit(spark.read.parquet(f"{sf001}/pages.parquet"))


def test_blocks():
    found = blocks('<ul class="navBar main"><li><a href="x>y">One</a> two<li>&lt;3&nbsp;</ul>free <!-- <p>no</p> --> text<p/>end &am')
    assert [(b.path, b.text, b.linked) for b in found] == [
        ("ul .nav .bar .main li", "One two", 3), ("ul .nav .bar .main li", "<3", 0), ("", "free text", 0), ("", "end &am", 0)]
    assert blocks("") == blocks("<p> </p><!-- open") == blocks("<script>never closed") == []


@pytest.mark.parametrize("before", [
    "<head><meta charset=utf-8><title>Hidden</title><style>p{}</style><body>", "<head><title>Hidden</title>",
    "<head><title>Hidden</title></head><body>", "<svg class='icon' />", "<svg><path d='M0 0'/><text>Hidden</text>",
    "<svg><text>Hidden</text><foreignObject><p>Hidden</p></foreignObject></svg>"])
def test_hidden_elements_end_before_the_text(before):
    assert [b.text for b in blocks(f"<html>{before}<p>Shown</p><svg><text>Hidden</text></svg><p>Too</p>")] == ["Shown", "Too"]


def test_articles_of_the_sample_pages(spark, sf001, model):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = main_text.extract(pages, model).join(pages.select("page_id", "html"), "page_id").collect()
    right = 0
    for row in rows:
        article = re.search(r"<article>(.*?)(</article>|\Z)", row.html, re.S)[1]
        parts = (" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article))
        right += row.text == "\n\n".join(part for part in parts if part)
    assert right >= 0.99 * len(rows)


def test_an_unseen_layout(spark, model):
    page = spark.createDataFrame([(1, "http://a", NEWS)], "page_id long, url string, html string")
    assert main_text.extract(page, model).first().text == (
        "Big news & more\n\nThe first paragraph, with bold text and a break.\n\nSecond paragraph")


PARAGRAPHS = ["The river rose again last night and flooded two streets near the old market.",
              "Nobody was hurt, but the fire brigade had to carry several people out of their houses by boat."]


@pytest.mark.parametrize("page", [
    "<body><div class=a1><a href=/>Home</a> <a href=/n>News</a></div><div class=b2><h1>River floods the market</h1><p>{}</p><p>{}</p></div>"
    "<div class=c3><a href=/terms>Terms</a></div>",
    "<body><article><h1>River floods the market</h1><p>{}</p><p>{}</p><div id=disqus_thread><p>I live there and it was terrible.</p></div></article>",
    "<body><div class=x9><p>{}</p><p>{}</p></div>"])
def test_articles_without_telling_names_and_with_comments(spark, model, page):
    rows = [(1, "u", page.format(*PARAGRAPHS))]
    text = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), model).first().text
    assert text.split("\n\n") == ["River floods the market"] * ("h1" in page) + PARAGRAPHS


def test_tags_that_never_end():
    start = time.perf_counter()
    assert len(blocks("<div class='deep down'>text" * 100_000)) == 100_000
    assert len(blocks("<p>a<select><option>b" * 20_000)) == 40_000
    assert time.perf_counter() - start < 20
    assert [b.text for b in blocks("<p>Shown<select><option>Hidden</select> too<object><p>Fallback")] == ["Shown", "too", "Fallback"]


def test_odd_pages(spark, model):
    rows = [(1, None, None), (1, None, None), (2, "u", ""), (None, "u", "<p>" * 3000), (4, "u", "<div>" * 500 + "deep"), (5, "u", "a < b & c")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = main_text.extract(pages, model).collect()
    assert len(found) == len(rows) and [r.text for r in found][:4] == [""] * 4
    assert main_text.extract(pages.limit(0), main_text.fit(pages.limit(0))).count() == 0
