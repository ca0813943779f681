"""Extraction reports over ``crawled_pages``: links, posts, comments, element text, bad pages.

Listing pages are those whose URL starts with a listing prefix of their feed
(the forum's listing URLs; the news listing URL up to its ``{key}``); the
other pages of a feed are detail pages.  Each job filters the pages it needs
before the parsing pass, so only those pages reach Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import Feed, is_listing, load_feeds
from ..operators.extract import comments_of, crawl_day, few_pages, links_of, ok_pages, parse_pages, posts_of, skipped_items
from ..operators.html import discard, parse_html, parse_selector, select_first, visible_text
from ..sources.tables import crawled_pages

# Selector of the element_text report when none is given: the whole visible page.
DEFAULT_TEXT_SELECTOR = "body"


def _text_batches(selector: str):
    steps = parse_selector(selector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_pages(batches):
            string_type = batch.schema.field("url").type
            texts, found = [], []
            for html in batch.column("html").to_pylist():
                root = parse_html(html or "")
                node = select_first(root, steps)
                found.append(node is not None)
                texts.append(visible_text(node) if node is not None else None)
                discard(root)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, type=string_type), pa.array(found, type=pa.bool_())],
                names=["page_id", "url", "text", "_found"],
            )

    return run


def element_text(spark: SparkSession, data_dir: str, selector: str = DEFAULT_TEXT_SELECTOR) -> DataFrame:
    """Visible text of the first element matching ``selector`` in every stored page (no match, no row)."""
    pages = crawled_pages(spark, data_dir).filter(F.col("html").isNotNull()).select("page_id", "url", "html")
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores)
    schema = T.StructType(
        [pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("_found", T.BooleanType())]
    )
    return pages.mapInArrow(_text_batches(selector), schema).filter(F.col("_found")).drop("_found")


def _feed_pages(spark: SparkSession, data_dir: str, feed: str, listing: bool):
    feeds = load_feeds(spark, data_dir)
    pages = ok_pages(crawled_pages(spark, data_dir)).filter(F.col("feed") == feed)
    flag = is_listing(feeds)
    pages = pages.filter(flag if listing else ~flag)
    return parse_pages(spark, pages, feeds), feeds


def forum_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post links of every stored forum board listing: featured rows skipped, origin prefixed."""
    parsed, feeds = _feed_pages(spark, data_dir, "forum", listing=True)
    return links_of(parsed, feeds).select("page_id", "position", "url")


def news_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article links of every stored news 'latest' listing, hrefs unchanged, with the listing's date key."""
    parsed, feeds = _feed_pages(spark, data_dir, "news", listing=True)
    links = links_of(parsed, feeds)
    key = F.regexp_extract("listing_url", r"[?&]date=([^&#]*)", 1)
    return links.select("page_id", key.alias("batch_key"), "position", "url")


def forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, display date and body of every stored forum post page with all three elements."""
    parsed, _ = _feed_pages(spark, data_dir, "forum", listing=False)
    return posts_of(parsed).select("page_id", "title", "url", "datetime", "content")


def news_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline, first date stamp and body of every stored news article page with all three."""
    parsed, _ = _feed_pages(spark, data_dir, "news", listing=False)
    return posts_of(parsed).select("page_id", "title", "url", "datetime", "content")


def forum_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, date and text of each complete comment item on every valid forum post page."""
    parsed, _ = _feed_pages(spark, data_dir, "forum", listing=False)
    return comments_of(posts_of(parsed)).select("page_id", "position", "url", "c_author", "c_datetime", "c_content")


def news_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nickname, date and text of each complete comment box on every valid news article page."""
    parsed, _ = _feed_pages(spark, data_dir, "news", listing=False)
    return comments_of(posts_of(parsed)).select("page_id", "position", "url", "c_author", "c_datetime", "c_content")


def parse_details(spark: SparkSession, pages: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """The detail pages among ``pages`` parsed in one pass, with ``_fetched`` false for failed fetches.

    One scan serves failed and fetched pages alike: the HTML of a failed
    fetch is blanked before the parsing pass, which then yields no fields.
    """
    fetched = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    details = pages.filter(~is_listing(feeds)).withColumn("_fetched", fetched)
    return parse_pages(spark, details.withColumn("html", F.when(F.col("_fetched"), F.col("html"))), feeds, extra=("_fetched",))


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Parsed detail pages with the reason each gives no post (or null), comments kept and skipped."""
    reason = (
        F.when(~F.col("_fetched"), "fetch_failed")
        .when(~F.col("has_title"), "no_title")
        .when(~F.col("has_date"), "no_date")
        .when(~F.col("has_body"), "no_body")
    )
    valid = F.col("_fetched") & F.col("has_title") & F.col("has_date") & F.col("has_body")
    items = F.coalesce(F.col("items"), F.array().cast("array<struct<c_author:string,c_datetime:string,c_content:string>>"))
    kept = F.size(F.filter(items, lambda i: i["c_author"].isNotNull() & i["c_datetime"].isNotNull() & i["c_content"].isNotNull()))
    return parsed.select(
        "page_id", "feed", "url", "fetched_at", reason.alias("reason"),
        F.when(valid, kept).otherwise(0).cast("long").alias("comments"),
        F.when(valid, skipped_items(parsed)).otherwise(0).cast("long").alias("skipped_comments"),
    )


def detail_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored detail page with its outcome."""
    return with_outcome(parse_details(spark, crawled_pages(spark, data_dir), load_feeds(spark, data_dir)))


def bad_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored detail page that yields no post, with the first reason that applies."""
    return detail_page_outcomes(spark, data_dir).filter(F.col("reason").isNotNull()).select("page_id", "feed", "url", "reason")


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and crawl day (UTC+9): detail pages, accepted posts and comments, skipped pages and items."""
    o = detail_page_outcomes(spark, data_dir)
    return o.groupBy("feed", crawl_day().alias("crawl_day")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNull()).alias("posts"),
        F.sum("comments").cast("long").alias("comments"),
        F.count_if(F.col("reason").isNotNull()).alias("skipped_pages"),
        F.sum("skipped_comments").cast("long").alias("skipped_comments"),
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For post pages fetched more than once: first and last fetch, their comment counts and what changed."""
    feeds = load_feeds(spark, data_dir)
    pages = ok_pages(crawled_pages(spark, data_dir)).filter(~is_listing(feeds))
    posts = posts_of(parse_pages(spark, pages, feeds))
    items = F.coalesce(F.col("items"), F.array().cast("array<struct<c_author:string,c_datetime:string,c_content:string>>"))
    n_comments = F.size(F.filter(items, lambda i: i["c_author"].isNotNull() & i["c_datetime"].isNotNull() & i["c_content"].isNotNull()))
    fetch = F.struct("fetched_at", "page_id", n_comments.cast("long").alias("n"), "title", "content")
    g = posts.groupBy("feed", "url").agg(
        F.count(F.lit(1)).alias("fetches"), F.min(fetch).alias("_first"), F.max(fetch).alias("_last")
    )
    return g.filter(F.col("fetches") >= 2).select(
        "feed",
        "url",
        "fetches",
        F.col("_first.page_id").alias("first_page_id"),
        F.col("_last.page_id").alias("last_page_id"),
        F.col("_first.n").alias("first_comments"),
        F.col("_last.n").alias("last_comments"),
        (~F.col("_first.title").eqNullSafe(F.col("_last.title"))).alias("title_changed"),
        (~F.col("_first.content").eqNullSafe(F.col("_last.content"))).alias("content_changed"),
    )
