"""Declared schemas of every table the library reads or writes.

Data is always read with these schemas, never inferred, so a file whose
column has another type fails at read time instead of silently changing
the result.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The seven content columns of a batch row, in stored order.
CONTENT_COLUMNS = ["title", "url", "datetime", "content", "c_author", "c_datetime", "c_content"]

# The four post columns that every comment row repeats.
POST_COLUMNS = ["title", "url", "datetime", "content"]

# Comment identity used by the analytics: a comment is a distinct value of these.
COMMENT_KEY = ["feed", "url", "c_author", "c_datetime", "c_content"]

BATCH = T.StructType([T.StructField(c, S, True) for c in CONTENT_COLUMNS])

POST = T.StructType([T.StructField(c, S, True) for c in POST_COLUMNS])

DAILY_BATCHES = T.StructType(
    [
        T.StructField("batch_key", S, True),
        T.StructField("feed", S, True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, S, True) for c in CONTENT_COLUMNS]
)

# Landed batch objects of many days, read with their partition columns as strings.
LANDED_BATCHES = T.StructType(
    [T.StructField(c, S, True) for c in CONTENT_COLUMNS]
    + [T.StructField("feed", S, True), T.StructField("batch_key", S, True)]
)

WAREHOUSE_COLUMNS = ["dup_hash"] + CONTENT_COLUMNS + ["concatenated"]

WAREHOUSE = T.StructType([T.StructField(c, S, True) for c in WAREHOUSE_COLUMNS])

# What one load run did; rows_read = dropped + known + appended.
LOAD_LOG = T.StructType(
    [
        T.StructField("feed", S, True),
        T.StructField("batch_key", S, True),
        T.StructField("run_time", T.TimestampType(), True),
        T.StructField("status", S, True),
        *[T.StructField(c, T.LongType(), True) for c in ("rows_read", "dropped", "known", "appended")],
    ]
)

CRAWLED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("feed", S, True),
        T.StructField("url", S, True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("html", S, True),
    ]
)

ARCHIVED_PAGES = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), True),
        *[T.StructField(c, S, True) for c in ("feed", "batch_key", "url")],
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", S, True),
    ]
)

FEEDS = T.StructType(
    [
        T.StructField("feed", S, True),
        T.StructField("origin", S, True),
        T.StructField("listing_urls", T.ArrayType(S, True), True),
        T.StructField("day_offset", T.IntegerType(), True),
        T.StructField("history_table", S, True),
    ]
)

URL_LIST = T.StructType([T.StructField("url", S, True)])

# Declared schema of each named input table.
TABLES = {
    "daily_batches": DAILY_BATCHES,
    "forum_history": WAREHOUSE,
    "news_history": WAREHOUSE,
    "crawled_pages": CRAWLED_PAGES,
    "archived_pages": ARCHIVED_PAGES,
    "feeds": FEEDS,
}
