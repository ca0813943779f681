"""Extraction and batch builds on small hand-made pages (all page content is made up for the test)."""

from __future__ import annotations

import datetime as dt
import gc

import pyarrow as pa
import pytest

from ledgerline.operators.extract import _parse_batches
from ledgerline.operators.html import Element, parse_html, select_all, select_first, visible_text
from ledgerline.plans import extraction
from ledgerline.plans.extraction import _text_batches
from ledgerline.schemas import CRAWLED_PAGES, FEEDS

FORUM_LISTING = """<table id="boardlist"><tbody>
<tr class="best"><td class="pl14"><a class="bsubject" href="/0">x</a></td></tr>
<tr><td class="pl14"><a class="bsubject" href="/1">x</a></td></tr>
<tr class="best x"><td class="pl14"><a class="bsubject" href="/2?a=1&amp;b=2">x</a></td></tr>
</tbody></table>"""

FORUM_POST = """<body><div class="writerProfile"><dl><dt title="Full title">Short</dt>
<dd><span class="countGroup">views 5 | likes 1 | 2024.02.17 09:12 </span></dd></dl></div>
<div class="bodyCont"><p>one</p><p>two</p></div>
<div class="commenticontype"><div><ul class="basiclist">
<li><dl><dt><span class="name">ann</span><span class="date">24.02.17 10:00</span></dt><dd>hi<br/>there</dd></dl></li>
<li><dl><dd>removed</dd></dl></li>
</ul></div></div></body>"""

NEWS_LISTING = """<div class="section_latest"><div><div><div><ul><li><div><div class="sa_text">
<a href="https://news.example/1">x</a></div></div></li></ul></div></div></div></div>"""

NEWS_ARTICLE = """<body><div class="media_end_head_title"><h2><span>Headline</span></h2></div>
<div class="media_end_head_info_datestamp_bunch"><span>first</span></div>
<div class="media_end_head_info_datestamp_bunch"><span>edited</span></div>
<div class="newsct_article _article_body">A &amp; B<script>x()</script></div>
<div class="u_cbox_comment_box u_cbox_type_profile"><span class="u_cbox_nick">bo</span>
<span class="u_cbox_date">today</span><span class="u_cbox_contents">ok</span></div></body>"""

NO_BODY_POST = """<body><div class="writerProfile"><dl><dt title="t">t</dt>
<dd><span class="countGroup">2024.02.17 09:12</span></dd></dl></div></body>"""

DIRTY_POST = """<body><div class="writerProfile"><dl><dt>no title attribute</dt>
<dd><span class="countGroup">　 2024.02.18 10:00\t</span></dd></dl></div>
<div class="bodyCont"><p>a  b<p>c</p><script>var s = "</p>";</script><div style="display:none">hidden</div>
<!-- note --><b>d</div>
<div class="commenticontype"><div><ul class="basiclist">
<li><dl><dt><span class="name">x</span></dt><dd>no date</dd></dl></li>
<li><dl><dt><span class="name">y</span><span class="date">24.02.18 11:00</span></dt><dd>fine</dd></dl></li>
</ul></div></div></body>"""

FEED_ROWS = [
    ("forum", "https://forum.example", ["https://forum.example/list?code=a", "https://forum.example/list?code=b"], 0, "forum_history"),
    ("news", "https://news.example", ["https://news.example/latest?date={key}"], 1, "news_history"),
]

DAY = dt.datetime(2024, 2, 17, 3, 0)  # 12:00 on 2024-02-17 in UTC+9


def _pages():
    return [
        (1, "forum", "https://forum.example/list?code=a&page=1", DAY, 200, FORUM_LISTING),
        (2, "forum", "https://forum.example/1", DAY, 200, FORUM_POST),
        (3, "forum", "https://forum.example/2?a=1&b=2", DAY, 200, NO_BODY_POST),
        (4, "news", "https://news.example/latest?date=20240216&page=1", DAY, 200, NEWS_LISTING),
        (5, "news", "https://news.example/1", DAY, 200, NEWS_ARTICLE),
        (6, "forum", "https://forum.example/9", DAY, 404, None),
        (7, "forum", "https://forum.example/list?code=b&page=1", DAY, 200, FORUM_LISTING),
        (8, "forum", "https://forum.example/dirty", DAY, 200, DIRTY_POST),
    ]


@pytest.fixture(scope="module")
def page_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(_pages(), CRAWLED_PAGES).write.parquet(f"{d}/crawled_pages.parquet")
    spark.createDataFrame(FEED_ROWS, FEEDS).write.parquet(f"{d}/feeds.parquet")
    return d


def test_visible_text_rules():
    root = parse_html(DIRTY_POST)
    body = select_first(root, "div.bodyCont")
    assert visible_text(body) == "a b\nc\nd"
    assert select_first(root, "div.writerProfile > dl > dt").get("title") is None
    assert len(select_all(root, "div.commenticontype > div > ul.basiclist > li")) == 2
    item = select_first(parse_html(FORUM_POST), "ul.basiclist > li")
    assert visible_text(select_first(item, "dl > dd")) == "hi\nthere"


def test_forum_links_skip_featured_and_prefix_origin(spark, page_dir):
    rows = sorted(tuple(r) for r in extraction.forum_links(spark, page_dir).collect())
    assert rows == [
        (1, 1, "https://forum.example/1"), (1, 2, "https://forum.example/2?a=1&b=2"),
        (7, 1, "https://forum.example/1"), (7, 2, "https://forum.example/2?a=1&b=2"),
    ]


def test_news_links_unchanged(spark, page_dir):
    assert [tuple(r) for r in extraction.news_links(spark, page_dir).collect()] == [(4, "20240216", 1, "https://news.example/1")]


def test_posts_and_comments(spark, page_dir):
    posts = {r["page_id"]: tuple(r)[1:] for r in extraction.forum_posts(spark, page_dir).collect()}
    assert posts[2] == ("Full title", "https://forum.example/1", "2024.02.17 09:12", "onetwo")
    assert posts[8] == ("", "https://forum.example/dirty", "2024.02.18 10:00", "a bcd")
    assert 3 not in posts
    comments = sorted(tuple(r) for r in extraction.forum_comments(spark, page_dir).collect())
    assert comments == [
        (2, 1, "https://forum.example/1", "ann", "24.02.17 10:00", "hi\nthere"),
        (8, 2, "https://forum.example/dirty", "y", "24.02.18 11:00", "fine"),
    ]
    news = [tuple(r) for r in extraction.news_posts(spark, page_dir).collect()]
    assert news == [(5, "Headline", "https://news.example/1", "first", "A & B")]
    assert [tuple(r) for r in extraction.news_comments(spark, page_dir).collect()] == [
        (5, 1, "https://news.example/1", "bo", "today", "ok")
    ]


def test_bad_pages_and_stats(spark, page_dir):
    bad = sorted(tuple(r) for r in extraction.bad_pages_report(spark, page_dir).collect())
    assert bad == [(3, "forum", "https://forum.example/2?a=1&b=2", "no_body"), (6, "forum", "https://forum.example/9", "fetch_failed")]
    stats = {r["feed"]: r.asDict() for r in extraction.extraction_stats(spark, page_dir).collect()}
    assert stats["forum"]["pages"] == 4 and stats["forum"]["posts"] == 2
    assert stats["forum"]["comments"] == 2 and stats["forum"]["skipped_pages"] == 2 and stats["forum"]["skipped_comments"] == 2


def test_element_text_first_match(spark, page_dir):
    got = {r["page_id"]: r["text"] for r in extraction.element_text(spark, page_dir, "div.newsct_article _article_body").collect()}
    assert got == {}
    got = {r["page_id"]: r["text"] for r in extraction.element_text(spark, page_dir, "div.{newsct_article _article_body}").collect()}
    assert got == {5: "A & B"}


def test_a_worker_holds_the_results_of_few_pages_at_a_time():
    n = 1000
    columns = {"page_id": list(range(n)), "feed": ["forum"] * n, "url": ["u"] * n, "is_listing": [False] * n, "html": [FORUM_POST] * n}
    for run in (_parse_batches, _text_batches("body")):
        gc.disable()
        try:
            parts = run(iter([pa.record_batch(columns)]))
            first = next(parts)
            # Parsed pages are freed without waiting for the garbage collector: at most the last one is left.
            assert sum(isinstance(o, Element) for o in gc.get_objects()) < 50
        finally:
            gc.enable()
        assert first.num_rows <= 100
        assert first["page_id"].to_pylist() + [i for part in parts for i in part["page_id"].to_pylist()] == columns["page_id"]
