"""Web pages, URLs and conversations, made up for the tests."""

import time

import pytest

import plain
from wordloom.llm import chat_format, html_extraction, url_filter

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><div class="layout12">
<article><h1>Old &amp; new</h1><p><b>First   part&nbsp;here.<br>More<p>Second &lt;part&gt;, which is longer.
<section class="comments"><p>Nice!</p></section></article><aside>Read also</aside></div>
<footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    rows = [(1, "http://a.com/1", PAGE), (2, "http://a.com/2", PAGE.replace("article", "div")), (3, None, None), (4, "x", ""), (5, "http://b.org", "only words")]
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    text = "Old & new\nFirst part here. More\nSecond <part>, which is longer."
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "only words"}


NESTED = """<body><nav>Home</nav><div class="page"><article><div class="entry-header"><h1>Heading</h1></div>
<div class="entry"><div class="text"><p>A long first paragraph.<p>And a second one.</div></div><aside>More</aside></article>
<div class="sidebar">Read also</div></div></body>"""
SPLIT = """<body><div class="header">Site</div><div class="post"><div class="lead"><p>The lead.</div>
<div class="body"><p>A much longer text that follows the lead.</div><div class="share">Share</div></div><footer>us</footer></body>"""


def test_main_text_of_nested_and_split_articles(spark):
    rows = [(1, "http://a.com/1", NESTED), (2, "http://b.com/1", SPLIT)]
    got = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {
        1: "Heading\nA long first paragraph.\nAnd a second one.",
        2: "The lead.\nA much longer text that follows the lead.",
    }


BODY = "<p>The first of two paragraphs.<p>And the second one, which is longer."
TEXT = "The first of two paragraphs.\nAnd the second one, which is longer."


@pytest.mark.parametrize("page", [
    f'<div class="content with-sidebar">{BODY}</div><div class="sidebar-left">Read also</div>',
    f'<div class="post category-food tag-cookies">{BODY}</div><div class="cookieNotice">We use cookies</div>',
    f'<div class="no-sidebar has-footer">{BODY}</div><div id="site-footer">us</div>',
    f'<article><section>{BODY[:34]}</section><section class="related-work">{BODY[34:]}</section><div class="related-posts">More</div></article>',
    f'<div class="post">{BODY}<div class="post-comments">Nice!</div></div>',
    f'<div class="a"">{BODY}</div>', f"<div title=don't>{BODY}</div><p hidden>it's</p>", f'<div title="a > b" data-x=\'"\'>{BODY}</div>',
    f"<table><tr><td>{BODY[3:31]}<tr><td>{BODY[34:]}</table>",
])
def test_common_layouts(page):
    page = f"<body><nav>Home</nav>{page}<footer>us</footer></body>"
    assert html_extraction.main_text(page, None) == TEXT


@pytest.mark.parametrize("page, blocks", [
    ("<a " * 300_000, 1), ("<table>" + "<tr><td>x<td>y" * 70_000, 140_000), ("<div>x" * 150_000, 150_000),
    ("<div>x</b></section>" * 50_000, 50_000), ("<p x='" * 160_001, 1), ("<!-- " * 200_000, 0), ("<i>x" * 250_000, 1), ("x</td>" * 150_000, 150_000),
])
def test_unclosed_markup_takes_seconds(page, blocks):
    """Pages of about a megabyte, made up for the test."""
    began = time.monotonic()
    assert sum(bool(text) for _, text, _ in html_extraction.text_blocks(page)) == blocks
    assert time.monotonic() - began < 15


def test_columns_with_the_names_of_results(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "old", BODY)], "page_id int, url string, text string, html string")
    got = html_extraction.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text"] and got.first().text == TEXT
    assert not html_extraction.extract_main_text(pages.limit(0)).collect()
    urls = pages.selectExpr("page_id", "url", "text AS verdict", "text AS rule", "text AS host", "text AS path")
    rules = spark.createDataFrame([("block", "com", "/")], "action string, host string, path string")
    judged = url_filter.judge_urls(urls, rules)
    assert sorted(judged.columns) == sorted(set(judged.columns)) and judged.first().verdict == "block"
    assert not url_filter.judge_urls(urls.limit(0), rules).collect()


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/a/")]
    urls = [
        None, "", "no scheme", "http://example.com", "http://EXAMPLE.com/en/1?q", "https://www.example.com/en/", "http://a.b.net/es/a/b#x",
        "http://net/es/a", "x://notexample.com/en/", "http://example.com/en", "http://example.com/en/1?q", "a://b://c", "http://" + "a." * 3000 + "net/es/a/" + "b/" * 3000,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "action string, host string, path string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {i: plain.url_verdict(u, rules) for i, u in enumerate(urls)}


def test_conversations_read_back(spark):
    tricky = "\\l <|end|><|turn|>user<|text|> \\e<"
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (2, 1, "assistant", None),
        (2, 0, "user", "hi"), (2, 1, "assistant", None), (3, None, None, "x"), (4, 0, "user", "only a question"), (5, 0, "<b>", "\n"),
    ]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    for conv in range(1, 6):
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].turns_sha256 == plain.sha("".join(f"{r}\n{x}\n" for _, r, x in own))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(own), len(learned), plain.sha(learned))
    assert [got[i].in_order for i in range(1, 6)] == [True, False, False, False, False]
