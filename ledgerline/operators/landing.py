"""Landings: which rows of the landed batch objects count.

A landing is all rows of one (feed, batch_key, landed_at).  A day may land
more than once; the later landing is a rerun that replaces the earlier
object, so "the batch" of a day is its latest landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDING = ["feed", "batch_key", "landed_at"]


def latest_landing(batches: DataFrame, feed: str | None = None, batch_key: str | None = None) -> DataFrame:
    """Rows whose ``landed_at`` is the greatest of their (feed, batch_key).

    The latest time per day is a tiny aggregate (one row per feed and day),
    computed with map-side partial aggregation and broadcast, so the rows
    are not shuffled.  A window over (feed, batch_key) would instead put a
    whole day in one task.

    With ``feed`` and ``batch_key`` the result is restricted to that day and
    the filter reaches the Parquet scan; a requested day with no rows raises.
    """
    if feed is not None:
        batches = batches.filter(F.col("feed") == feed)
    if batch_key is not None:
        batches = batches.filter(F.col("batch_key") == batch_key)
    last = batches.groupBy("feed", "batch_key").agg(F.max("landed_at").alias("landed_at"))
    result = batches.join(F.broadcast(last), LANDING, "left_semi").select(*batches.columns)
    if feed is not None and batch_key is not None and result.isEmpty():
        raise LookupError(f"no landed batch for feed {feed!r} and batch key {batch_key!r}")
    return result
