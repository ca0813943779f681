"""Comments from a stream of pages: any order and split of arrivals, restarts and merged totals.  All pages are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.feeds import load_feeds
from ledgerline.plans import extraction
from ledgerline.schemas import CRAWLED_PAGES, FEEDS
from ledgerline.session import work_folder
from ledgerline.streaming import totals
from ledgerline.streaming.live import LiveComments, stream_live_comments
from tests.test_extraction import DAY, FEED_ROWS, FORUM_LISTING, FORUM_POST, NEWS_ARTICLE, NO_BODY_POST

URL, NEWS = "https://forum.example/1", "https://news.example/1"
HOUR = dt.timedelta(hours=1)
ITEM = FORUM_POST[FORUM_POST.index("<li>") : FORUM_POST.index("</li>") + 5]

PAGES = [
    (1, "forum", URL, DAY, 200, FORUM_POST.replace("</ul>", ITEM + "</ul>")),  # shows ann's comment twice
    (2, "forum", URL, DAY + HOUR, 200, FORUM_POST.replace("ann", "ben")),
    (3, "forum", URL, DAY + HOUR, 200, FORUM_POST),  # fetched with page 2; the larger id is the latest
    (4, "forum", URL, DAY + 2 * HOUR, 200, NO_BODY_POST),  # later pages without a post change nothing
    (5, "forum", URL, DAY + 3 * HOUR, 404, None),
    (6, "news", NEWS, DAY, 200, NEWS_ARTICLE),
    (7, "news", NEWS, DAY + HOUR, 200, NEWS_ARTICLE.replace("u_cbox_nick", "other")),  # its only comment is gone
    (8, "forum", "https://forum.example/list?code=a", DAY, 200, FORUM_LISTING),
]
EXPECTED = {
    ("forum", URL, "ann", "24.02.17 10:00", "hi\nthere", 2, DAY, DAY + HOUR, True),
    ("forum", URL, "ben", "24.02.17 10:00", "hi\nthere", 1, DAY + HOUR, DAY + HOUR, False),
    ("news", NEWS, "bo", "today", "ok", 1, DAY, DAY, False),
}


def land(spark, folder, pages):
    spark.createDataFrame(pages, CRAWLED_PAGES).coalesce(1).write.mode("append").parquet(f"{folder}/crawled_pages.parquet")


def new_folder(spark):
    folder = work_folder(spark, "live-input")
    spark.createDataFrame(FEED_ROWS, FEEDS).write.parquet(f"{folder}/feeds.parquet")
    return folder


@pytest.mark.parametrize("arrivals", [[PAGES], [PAGES[4:], PAGES[2:4], PAGES[:2]], [PAGES[1::2], PAGES[::2]]])
def test_result_does_not_depend_on_arrivals(spark, monkeypatch, arrivals):
    monkeypatch.setattr(totals, "MERGE_EVERY", 2)
    folder, root = new_folder(spark), work_folder(spark, "live")
    for pages in arrivals:
        land(spark, folder, pages)
        found = stream_live_comments(spark, folder, root)
    assert sorted(map(tuple, found.collect())) == sorted(EXPECTED)
    # A restart without new pages repeats nothing.
    assert sorted(map(tuple, stream_live_comments(spark, folder, root).collect())) == sorted(EXPECTED)
    bad = LiveComments(spark, root, load_feeds(spark, folder)).quarantine().collect()
    assert sorted((r.page_id, r.reason) for r in bad) == [(4, "no_body"), (5, "fetch_failed")]


def test_replayed_micro_batches_replace_their_totals(spark, monkeypatch):
    monkeypatch.setattr(totals, "MERGE_EVERY", 2)
    folder = new_folder(spark)
    job = LiveComments(spark, work_folder(spark, "live"), load_feeds(spark, folder))
    for batch, part in ((0, PAGES[:2]), (1, PAGES[2:]), (1, PAGES[2:])):
        job.process(spark.createDataFrame(part, CRAWLED_PAGES), batch)
    assert sorted(map(tuple, job.comments().collect())) == sorted(EXPECTED)


def test_stored_pages_give_the_comments_of_the_batch_extraction(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r.url, r.c_author, r.c_datetime, r.c_content): r.pages for r in stream_live_comments(spark, folder).collect()}
    pages = {}
    for job in (extraction.forum_comments, extraction.news_comments):
        for r in job(spark, folder).collect():
            pages.setdefault((r.url, r.c_author, r.c_datetime, r.c_content), set()).add(r.page_id)
    assert found == {comment: len(ids) for comment, ids in pages.items()} and found
