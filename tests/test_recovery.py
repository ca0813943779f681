"""Late pages and page parity on hand-made pages (all page content is made up for the test)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from ledgerline.plans import loads, recovery
from ledgerline.schemas import ARCHIVED_PAGES, CRAWLED_PAGES, DAILY_BATCHES, FEEDS
from tests.test_extraction import DAY, FEED_ROWS, FORUM_LISTING, FORUM_POST, NEWS_ARTICLE, NO_BODY_POST

URL, OTHER = "https://forum.example/1", "https://forum.example/2?a=1&b=2"


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_late_pages_are_recovered_once(spark, tmp_path):
    days = [DAY + dt.timedelta(days=n) for n in range(4)]
    board = "https://forum.example/list?code="
    pages = [
        (1, "forum", f"{board}a", days[0], 200, FORUM_LISTING),
        (2, "forum", f"{board}b", days[0], 200, FORUM_LISTING),
        (3, "forum", OTHER, days[0], 200, NO_BODY_POST),
        (4, "forum", URL, days[0] + dt.timedelta(hours=1), 404, None),
        # A day later: usable pages of the first URL only, the earlier one with the larger id.
        (6, "forum", URL, days[1], 200, FORUM_POST),
        (5, "forum", URL, days[1] + dt.timedelta(hours=2), 200, FORUM_POST.replace("hi<br/>there", "later")),
        (7, "forum", OTHER, days[1], 200, NO_BODY_POST),
        # Listed again when its page is stored the same day: nothing is missed.
        (8, "forum", f"{board}a", days[2], 200, FORUM_LISTING),
        (9, "forum", URL, days[2], 200, FORUM_POST),
        (10, "forum", URL, days[3], 200, FORUM_POST.replace("ann", "ben")),
    ]
    write(spark, tmp_path, crawled_pages=(pages, CRAWLED_PAGES), feeds=(FEED_ROWS, FEEDS))
    stores = {feed: loads.default_warehouse(spark, str(tmp_path), feed, f"{tmp_path}/warehouse") for feed in loads.FEEDS}
    found = recovery.late_page_recovery(spark, str(tmp_path), f"{tmp_path}/work", stores).collect()
    # Listed on two boards with one complete comment: 2 * 2 * 1 rows.
    assert Counter((r.feed, r.batch_key, r.page_id, r.url, r.c_author, r.c_content) for r in found) == {
        ("forum", "20240217", 6, URL, "ann", "hi\nthere"): 4
    }
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/work/refetch").collect()} == {("forum", "20240217", OTHER), ("forum", "20240219", OTHER)}
    assert stores["forum"].read().count() == 4
    assert len(recovery.late_page_recovery(spark, str(tmp_path), f"{tmp_path}/work", stores).collect()) == 4
    assert stores["forum"].read().count() == 4


def test_parity_lists_rows_of_one_side(spark, tmp_path):
    forum = ("Full title", URL, "2024.02.17 09:12", "onetwo", "ann", "24.02.17 10:00", "hi\nthere")
    news = ("Headline", "https://news.example/1", "first", "A & B", "bo", "today", "ok")
    landed = [("20240217", "forum", DAY, *forum)] * 2
    landed += [("20240217", "forum", DAY, *forum[:4], None, "24.02.17 11:00", "gone from the page")]
    landed += [("20240216", "news", DAY, *news), ("20240216", "news", DAY + dt.timedelta(hours=1), None, *news[1:])]
    pages = [
        (1, "forum", "20240217", URL, DAY, FORUM_POST),
        (2, "news", "20240216", news[1], DAY, NEWS_ARTICLE),
        (3, "forum", "20240217", OTHER, DAY, NO_BODY_POST),
    ]
    write(spark, tmp_path, daily_batches=(landed, DAILY_BATCHES), archived_pages=(pages, ARCHIVED_PAGES), feeds=(FEED_ROWS, FEEDS))
    found = recovery.extraction_parity(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {
        (1, "landed", *forum[:4], None, "24.02.17 11:00", "gone from the page"),
        (2, "page", *news),
        (2, "landed", None, *news[1:]),
    }
    assert {tuple(r) for r in recovery.parity_summary(spark, str(tmp_path), found).collect()} == {("forum", 1, 1), ("news", 0, 1)}


def test_stored_pages(spark, data_root):
    assert recovery.late_page_recovery(spark, f"{data_root}/sf0.1").count() > 0
    for sub in ("sf0.01", "odd"):
        assert recovery.extraction_parity(spark, f"{data_root}/{sub}").count() > 0
