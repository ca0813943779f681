"""Assembling comment batches: links to pages, posts to comments.

* ``union_links``       concatenates link lists, keeping duplicates.
* ``attach_pages``      finds, per listed URL, the stored page of that URL
  fetched last (ties by larger page id), once per listing occurrence.
* ``assemble_threads``  the natural join of posts and comments on title, url,
  datetime and content, with nulls matching nulls.  Joining every post row
  to every comment row of the same key gives each comment row once per post
  row, so the join is computed as the comment rows times the number of post
  rows of their key: one grouped count and a join against it (one row per
  key, so a hot key never pairs rows with each other) instead of a join that
  emits all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CONTENT_COLUMNS, POST_COLUMNS


def union_links(*links: DataFrame) -> DataFrame:
    """All rows of all link lists, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), links)


def occurrences(links: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number each URL's listing occurrences 1..n in ``order`` within ``keys``."""
    w = Window.partitionBy(*keys, "url").orderBy(*order)
    return links.withColumn("occurrence", F.row_number().over(w))


def latest_pages(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys`` + url, the page fetched last, ties broken by the larger page id."""
    pick = pages.groupBy(*keys, "url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_p"))
    return pick.select(*keys, "url", F.col("_p.page_id").alias("page_id"))


def attach_pages(listed: DataFrame, pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each listed URL occurrence with the page id of its latest stored page (null when none)."""
    keys = list(keys)
    return listed.join(latest_pages(pages, keys), [*keys, "url"], "left")


def assemble_threads(posts: DataFrame, comments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Inner join of post rows and comment rows on ``keys`` + the four post columns, nulls equal.

    A post without comments gives nothing; a post row repeated n times with
    m comment rows per copy gives n * (n * m) rows, as the join would.
    """
    on = [*keys, *POST_COLUMNS]
    counts = posts.groupBy(*on).agg(F.count(F.lit(1)).alias("_posts"))
    counts = counts.select(*[F.col(c).alias(f"_k_{c}") for c in on], "_posts")
    cond = [comments[c].eqNullSafe(counts[f"_k_{c}"]) for c in on]
    joined = comments.join(counts, cond, "inner")
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_posts"))))
    return repeated.select(*keys, *CONTENT_COLUMNS)
