"""Per-feed settings: where listings are, how to read pages, how days map to batches.

The site-specific part (origin, listing URLs, day offset, warehouse table)
comes from the ``feeds`` table; the page selectors are fixed per feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .sources.tables import read_table


@dataclass(frozen=True)
class PageSelectors:
    """Where each field sits in a feed's pages (see ``operators.html`` for the syntax)."""

    link: str
    featured_row_class: str | None
    title: str
    title_attribute: str | None  # read this attribute instead of the element's text
    datetime: str
    content: str
    comment_item: str
    c_author: str
    c_datetime: str
    c_content: str


# Forum board listing rows, post header, body and comment list.
FORUM_SELECTORS = PageSelectors(
    link="table#boardlist > tbody > tr > td.pl14 > a.bsubject",
    featured_row_class="best",
    title="div.writerProfile > dl > dt",
    title_attribute="title",
    datetime="div.writerProfile span.countGroup",
    content="div.bodyCont",
    comment_item="div.commenticontype > div > ul.basiclist > li",
    c_author="span.name",
    c_datetime="span.date",
    c_content="dl > dd",
)

# News "latest" section, article header, body and comment boxes.
NEWS_SELECTORS = PageSelectors(
    link="div.section_latest > div > div > div > ul > li div.sa_text > a",
    featured_row_class=None,
    title="div.media_end_head_title > h2 > span",
    title_attribute=None,
    datetime="div.media_end_head_info_datestamp_bunch > span",
    content="div.{newsct_article _article_body}",
    comment_item="div.{u_cbox_comment_box u_cbox_type_profile}",
    c_author="span.u_cbox_nick",
    c_datetime="span.u_cbox_date",
    c_content="span.u_cbox_contents",
)

SELECTORS = {"forum": FORUM_SELECTORS, "news": NEWS_SELECTORS}


@dataclass(frozen=True)
class Feed:
    name: str
    origin: str
    listing_urls: tuple[str, ...]
    day_offset: int
    history_table: str

    @property
    def selectors(self) -> PageSelectors:
        return SELECTORS[self.name]

    @property
    def listing_prefixes(self) -> tuple[str, ...]:
        """URL prefixes of listing pages: each entry up to its ``{key}`` placeholder."""
        return tuple(u.split("{key}", 1)[0] for u in self.listing_urls)

    @property
    def prefixes_absolute_links(self) -> bool:
        """Forum hrefs are site-relative and get the origin in front; news hrefs are used as-is."""
        return self.name == "forum"


def load_feeds(spark: SparkSession, data_dir: str) -> dict[str, Feed]:
    """The feeds table (one row per feed, a handful of rows) as settings objects."""
    rows = read_table(spark, data_dir, "feeds").collect()
    return {
        r["feed"]: Feed(r["feed"], r["origin"], tuple(r["listing_urls"] or ()), int(r["day_offset"]), r["history_table"])
        for r in rows
    }


def is_listing(feeds: dict[str, Feed], feed_col: str = "feed", url_col: str = "url") -> Column:
    """Column: the page is a listing page of its feed (its URL starts with a listing prefix)."""
    cond = F.lit(False)
    for feed in feeds.values():
        starts = F.lit(False)
        for prefix in feed.listing_prefixes:
            starts = starts | F.col(url_col).startswith(prefix)
        cond = cond | ((F.col(feed_col) == feed.name) & starts)
    return cond
