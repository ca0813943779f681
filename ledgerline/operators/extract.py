"""Extraction jobs over stored pages: one parsing pass, then native DataFrame steps.

Each fetched page is parsed exactly once, inside ``mapInArrow`` on the
executors, into raw fields: the links of a listing page, or the title, date
and body of a detail page with its comment items.  Everything after that
(featured-row filter, origin prefix, date segment, trimming, line-feed
removal, item validation, positions) is a native Spark expression.

Only ``page_id, feed, url, fetched_at, is_listing, html`` reach Python; the
HTML column is dropped by the pass, so nothing downstream carries it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import SELECTORS, Feed, is_listing, load_feeds
from ..functions.dates import display_day
from ..functions.text import absolute_url, last_segment, remove_newlines, strip_space
from ..sources.tables import crawled_pages
from .html import ancestor, discard, parse_html, parse_selector, select_all, select_first, visible_text

LINK = T.StructType([T.StructField("href", T.StringType()), T.StructField("row_class", T.StringType())])
ITEM = T.StructType(
    [
        T.StructField("c_author", T.StringType()),
        T.StructField("c_datetime", T.StringType()),
        T.StructField("c_content", T.StringType()),
    ]
)

# Fields the parsing pass adds to each page.
PARSED_FIELDS = [
    T.StructField("links", T.ArrayType(LINK)),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("has_date", T.BooleanType()),
    T.StructField("has_body", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("datetime_raw", T.StringType()),
    T.StructField("content_raw", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
]

PASS_THROUGH = ["page_id", "feed", "url", "fetched_at", "is_listing"]

# Pages whose results a Python worker holds at a time, however many arrive in one Arrow batch.
PAGES_AT_ONCE = 100


def _compiled_selectors():
    out = {}
    for feed, s in SELECTORS.items():
        out[feed] = {
            "link": parse_selector(s.link),
            "title": parse_selector(s.title),
            "datetime": parse_selector(s.datetime),
            "content": parse_selector(s.content),
            "item": parse_selector(s.comment_item),
            "c_author": parse_selector(s.c_author),
            "c_datetime": parse_selector(s.c_datetime),
            "c_content": parse_selector(s.c_content),
            "title_attribute": s.title_attribute,
            "featured": s.featured_row_class is not None,
        }
    return out


def _text(node) -> str | None:
    return None if node is None else visible_text(node)


def parse_page(feed: str, listing: bool, html: str, sel: dict) -> dict:
    """Raw fields of one page (the per-row step of the extraction pass)."""
    out = {"links": None, "has_title": False, "has_date": False, "has_body": False, "title": None,
           "datetime_raw": None, "content_raw": None, "items": None}
    s = sel.get(feed)
    if s is None or html is None:
        return out
    root = parse_html(html)
    if listing:
        links = []
        for a in select_all(root, s["link"]):
            row = ancestor(a, "tr") if s["featured"] else None
            links.append({"href": a.get("href"), "row_class": row.get("class") if row is not None else None})
        out["links"] = links
        discard(root)
        return out
    t = select_first(root, s["title"])
    d = select_first(root, s["datetime"])
    b = select_first(root, s["content"])
    out["has_title"], out["has_date"], out["has_body"] = t is not None, d is not None, b is not None
    if t is not None:
        out["title"] = (t.get(s["title_attribute"]) or "") if s["title_attribute"] else visible_text(t)
    out["datetime_raw"] = _text(d)
    out["content_raw"] = _text(b)
    items = []
    for item in select_all(root, s["item"]):
        items.append(
            {
                "c_author": _text(select_first(item, s["c_author"])),
                "c_datetime": _text(select_first(item, s["c_datetime"])),
                "c_content": _text(select_first(item, s["c_content"])),
            }
        )
    out["items"] = items
    discard(root)
    return out


def _arrow_type(field: T.StructField, string_type: pa.DataType) -> pa.DataType:
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return string_type
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        inner = dt.elementType
        return pa.list_(pa.struct([pa.field(f.name, string_type) for f in inner.fields]))
    raise TypeError(dt)


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PAGES_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sel = _compiled_selectors()
    for batch in few_pages(batches):
        string_type = batch.schema.field("url").type
        feeds = batch.column("feed").to_pylist()
        listing = batch.column("is_listing").to_pylist()
        htmls = batch.column("html").to_pylist()
        cols: dict[str, list] = {f.name: [] for f in PARSED_FIELDS}
        for feed, lst, html in zip(feeds, listing, htmls):
            try:
                parsed = parse_page(feed, bool(lst), html, sel)
            except Exception:  # a page the parser cannot read yields no fields and is reported as bad
                parsed = parse_page(None, False, None, sel)
            for name in cols:
                cols[name].append(parsed[name])
        names = [name for name in batch.schema.names if name != "html"]
        arrays = [batch.column(name) for name in names]
        for f in PARSED_FIELDS:
            arrays.append(pa.array(cols[f.name], type=_arrow_type(f, string_type)))
            names.append(f.name)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def ok_pages(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and stored HTML."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def parse_pages(spark: SparkSession, pages: DataFrame, feeds: dict[str, Feed], extra: tuple[str, ...] = ()) -> DataFrame:
    """Run the parsing pass over ``pages``; a page whose ``html`` is null yields no fields.

    ``extra`` columns of ``pages`` are carried through unchanged.  When the
    scan yields fewer partitions than the cluster has cores (small tables
    stored as one row group), the pages are spread round-robin first so the
    Python work runs in parallel; large inputs keep their file splits.
    """
    keep = [c for c in PASS_THROUGH if c != "is_listing"] + [c for c in extra if c not in PASS_THROUGH]
    cols = pages.select(*keep, "html").withColumn("is_listing", is_listing(feeds))
    cores = spark.sparkContext.defaultParallelism
    if cols.rdd.getNumPartitions() < cores:
        cols = cols.repartition(cores)
    passed = [c for c in cols.columns if c != "html"]
    schema = T.StructType([cols.schema[c] for c in passed] + PARSED_FIELDS)
    return cols.mapInArrow(_parse_batches, schema)


def parsed_crawl(spark: SparkSession, data_dir: str, feeds: dict[str, Feed] | None = None) -> DataFrame:
    """Every fetched page of ``crawled_pages`` parsed once."""
    feeds = feeds or load_feeds(spark, data_dir)
    return parse_pages(spark, ok_pages(crawled_pages(spark, data_dir)), feeds)


# ---------------------------------------------------------------------------
# Native steps over the parsed pages
# ---------------------------------------------------------------------------


def links_of(parsed: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """One row per kept link of each listing page: position (1-based, in page order) and URL.

    Forum rows whose ``tr`` class is exactly the featured class are dropped
    (no class, or a class with more words, stays) and the origin is put in
    front of the href; news hrefs are used unchanged.
    """
    listing = parsed.filter(F.col("is_listing"))
    origin = F.lit(None).cast("string")
    featured = F.lit(None).cast("string")
    for feed in feeds.values():
        if feed.prefixes_absolute_links:
            origin = F.when(F.col("feed") == feed.name, F.lit(feed.origin)).otherwise(origin)
        cls = SELECTORS[feed.name].featured_row_class if feed.name in SELECTORS else None
        if cls is not None:
            featured = F.when(F.col("feed") == feed.name, F.lit(cls)).otherwise(featured)
    kept = listing.withColumn("_featured", featured).withColumn("_links", drop_featured("links", F.col("_featured")))
    exploded = kept.select(
        "page_id", "feed", F.col("url").alias("listing_url"), "fetched_at", F.posexplode("_links").alias("_pos", "_link"),
        origin.alias("_origin"),
    )
    url = F.when(F.col("_origin").isNotNull(), absolute_url("_origin", "_link.href")).otherwise(F.col("_link.href"))
    return exploded.select(
        "page_id", "feed", "listing_url", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"), url.alias("url")
    )


def drop_featured(links: str | F.Column, featured: F.Column) -> F.Column:
    """Listing rows whose class is exactly ``featured`` removed; rows with no class or other classes stay."""
    return F.filter(links, lambda link: featured.isNull() | ~link["row_class"].eqNullSafe(featured))


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Detail pages that hold their title, date and body elements (the others are bad pages)."""
    return parsed.filter(~F.col("is_listing") & F.col("has_title") & F.col("has_date") & F.col("has_body"))


def complete_item(item: F.Column) -> F.Column:
    """A comment item carries author, date and text."""
    return item["c_author"].isNotNull() & item["c_datetime"].isNotNull() & item["c_content"].isNotNull()


def valid_comments(exploded: DataFrame, item: str = "_item") -> DataFrame:
    """Comment rows whose item has all three fields; siblings of a skipped item stay."""
    return exploded.filter(complete_item(F.col(item)))


def flatten_comments(posts: DataFrame, keys=()) -> DataFrame:
    """The post columns repeated on each complete comment of the post (positions dropped)."""
    items = posts.select(*keys, "title", "url", "datetime", "content", F.explode("items").alias("_item"))
    return valid_comments(items).select(
        *keys, "title", "url", "datetime", "content",
        F.col("_item.c_author").alias("c_author"), F.col("_item.c_datetime").alias("c_datetime"),
        F.col("_item.c_content").alias("c_content"),
    )


def posts_of(parsed: DataFrame) -> DataFrame:
    """One post row per detail page holding its title, date and body elements."""
    details = valid_posts(parsed)
    forum_date = strip_space(last_segment("datetime_raw"))
    datetime = F.when(F.col("feed") == "forum", forum_date).otherwise(F.col("datetime_raw"))
    return details.select(
        "page_id", "feed", "fetched_at", "title", "url", datetime.alias("datetime"), remove_newlines("content_raw").alias("content"),
        "items",
    )


def comments_of(posts: DataFrame) -> DataFrame:
    """Comment rows of the valid pages: items lacking a field are skipped, positions keep counting them."""
    exploded = posts.select(
        "page_id", "feed", "fetched_at", "url", F.posexplode("items").alias("_pos", "_item")
    )
    return valid_comments(exploded).select(
        "page_id", "feed", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"), "url",
        F.col("_item.c_author").alias("c_author"), F.col("_item.c_datetime").alias("c_datetime"),
        F.col("_item.c_content").alias("c_content"),
    )


def skipped_items(posts: DataFrame) -> F.Column:
    """Column over ``posts_of`` rows: number of comment items skipped for a missing field."""
    return F.size(
        F.filter(
            F.coalesce("items", F.array().cast(T.ArrayType(ITEM))),
            lambda i: i["c_author"].isNull() | i["c_datetime"].isNull() | i["c_content"].isNull(),
        )
    )


def crawl_day(col: str = "fetched_at") -> F.Column:
    """UTC+9 calendar day of a fetch."""
    return display_day(col)
