"""Landed batch objects and URL lists.

A landed batch is one Parquet directory per feed and batch key, laid out as
``<root>/feed=<feed>/batch_key=<yyyyMMdd>`` so that reading all batches can
prune by feed and day.  A rerun overwrites only that day's directory.

A URL list is the day's link collection handed from link gathering to page
extraction, stored as a one-column CSV with a header at
``<root>/feed=<feed>/batch_key=<yyyyMMdd>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import BATCH, CONTENT_COLUMNS, URL_LIST
from ..session import list_children, path_exists


def batch_path(root: str, feed: str, key: str) -> str:
    return f"{root.rstrip('/')}/feed={feed}/batch_key={key}"


def write_batch(df: DataFrame, root: str, feed: str, key: str) -> str:
    """Land ``df`` (the seven batch columns) as the day's batch, replacing an earlier run."""
    path = batch_path(root, feed, key)
    df.select(*CONTENT_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def read_batch(spark: SparkSession, root: str, feed: str, key: str) -> DataFrame:
    """Read one day's batch with the declared seven-string schema; a missing batch is an error."""
    path = batch_path(root, feed, key)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no batch landed for {feed} {key} at {path}")
    return spark.read.schema(BATCH).parquet(path)


def latest_landed_key(spark: SparkSession, root: str, feed: str) -> str:
    """Batch key of the feed's most recent landed day."""
    keys = [name.removeprefix("batch_key=") for name in list_children(spark, f"{root.rstrip('/')}/feed={feed}")]
    if not keys:
        raise FileNotFoundError(f"no batch landed for {feed} under {root}")
    return max(keys)


# How URL lists are written and read: every character of a URL survives, edge spaces and quotes included.
URL_LIST_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_url_list(df: DataFrame, root: str, feed: str, key: str) -> str:
    """Write the day's URL list as CSV with a header and no index, replacing that day's list."""
    path = batch_path(root, feed, key)
    df.select("url").write.mode("overwrite").options(**URL_LIST_OPTIONS).csv(path)
    return path


def read_url_list(spark: SparkSession, root: str, feed: str, key: str) -> DataFrame:
    """Read a URL list back with its declared one-column schema."""
    reader = spark.read.schema(URL_LIST).options(**URL_LIST_OPTIONS).option("multiLine", True)
    return reader.csv(batch_path(root, feed, key))
