"""Comments, posts and rankings derived from batch rows.

A comment is a distinct (feed, url, c_author, c_datetime, c_content) with
none of them null, compared byte for byte.  The same comment repeats in
later batches while its post is listed again; its day is the smallest
batch key holding it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import DISPLAY_OFFSET_SECONDS

COMMENT_KEY = ["feed", "url", "c_author", "c_datetime", "c_content"]


def comment_rows(batches: DataFrame) -> DataFrame:
    """Batch rows that carry a whole comment identity."""
    return batches.dropna(how="any", subset=COMMENT_KEY)


def distinct_comments(batches: DataFrame) -> DataFrame:
    """One row per comment with ``first_key``, the smallest batch key holding it.

    A grouped minimum: partial aggregation runs before the shuffle, so a
    comment repeated on every day of a hot thread costs one row per task.
    """
    return comment_rows(batches).groupBy(*COMMENT_KEY).agg(F.min("batch_key").alias("first_key"))


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``partition`` group in ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group however large
    the group is.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def display_wall_parts(ts: Column | str) -> tuple[Column, Column]:
    """(weekday 1=Monday..7, hour 0..23) of an instant's wall time in UTC+9."""
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(t) + F.lit(DISPLAY_OFFSET_SECONDS)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")
    return (F.weekday(day) + F.lit(1)).cast("int"), hour
