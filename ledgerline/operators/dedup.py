"""Cleaning, content keys and the difference against warehouse history.

The load keeps a batch row when its content hash is not yet in history:

* ``drop_incomplete``  drops rows with a null in any of the seven columns;
  empty strings are not null and stay.
* ``with_dup_hash``    adds ``concatenated`` (title, content and c_content with
  no separator) and ``dup_hash`` (its SHA-256).  Author, URL and dates are not
  part of the key, and text is compared byte for byte.
* ``mark_known``       flags rows whose hash history already holds.
* ``new_rows``         keeps the rest; every copy of a kept hash stays, since
  only history is checked.

History grows without bound while a day's batch stays small, so the
difference is planned from the batch side: when the batch's distinct keys fit
a checked bound they are broadcast, history is scanned once (only its key
column) with no shuffle, and the few matching keys are broadcast back.
Beyond the bound both sides are shuffled by key, history pre-aggregated to
distinct keys first so a hash repeated many times costs one row per task.

A batch repeats a post's title and body on each of its comments.  Jobs that shuffle
the rows of many days do so without these texts (``split_posts``) and put them
back on the rows they keep (``join_posts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import dedup_text, dup_hash
from ..schemas import CONTENT_COLUMNS

# Largest number of distinct batch keys broadcast to the history scan
# (64-character hashes; about 50 MB at this bound).
BROADCAST_KEYS_LIMIT = 500_000


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the seven content columns."""
    return df.dropna(how="any", subset=CONTENT_COLUMNS)


def is_incomplete():
    """Column: true when any of the seven content columns is null."""
    cond = F.lit(False)
    for c in CONTENT_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def with_dup_hash(df: DataFrame) -> DataFrame:
    """Add ``concatenated`` and ``dup_hash``; ``dup_hash`` goes in front of the content columns."""
    keyed = df.withColumn("concatenated", dedup_text("title", "content", "c_content"))
    keyed = keyed.withColumn("dup_hash", dup_hash("concatenated"))
    front = [c for c in df.columns if c not in CONTENT_COLUMNS]
    return keyed.select(*front, "dup_hash", *CONTENT_COLUMNS, "concatenated")


def keyed_batch(batches: DataFrame) -> DataFrame:
    """Complete rows of ``batches`` with their dedup text and content hash."""
    return with_dup_hash(drop_incomplete(batches))


def split_posts(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed rows with ``post``, a digest, in place of their post's texts, and the texts of each post once."""
    # The length keeps apart posts whose joined texts are equal.
    digest = F.sha2(F.concat(F.length("title").cast("string"), F.lit(":"), "title", "content"), 256)
    posts = keyed.select("title", "content").distinct().withColumn("post", digest)
    return keyed.withColumn("post", digest).drop("title", "content", "concatenated"), posts


def join_posts(rows: DataFrame, posts: DataFrame, columns: Sequence[str], together: Sequence[str] = ()) -> DataFrame:
    """The ``columns`` of keyed ``rows`` with the texts that ``split_posts`` took out.

    Rows that agree in the columns ``together`` meet in few tasks, for writing them to few files.
    """
    full = rows.join(posts, "post")
    if together:
        full = full.hint("rebalance", *together)
    return full.withColumn("concatenated", dedup_text("title", "content", "c_content")).select(*columns)


def known_keys(
    batch: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = ("dup_hash",),
    broadcast_limit: int = BROADCAST_KEYS_LIMIT,
) -> tuple[DataFrame, bool]:
    """Distinct ``keys`` of ``batch`` that ``history`` holds, and whether they are size-bounded.

    Counting the batch's distinct keys is one small job; it proves the bound
    that makes broadcasting them (and the matches, a subset) safe.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).dropna().distinct()
    # A limit of 0 skips the check: the caller knows the batch side is unbounded
    # (every day at once), so both sides are shuffled and AQE may still
    # broadcast the distinct history keys once it has seen their size.
    bounded = broadcast_limit > 0 and batch_keys.count() <= broadcast_limit
    hist_keys = history.select(*keys).dropna()
    if bounded:
        matched = hist_keys.join(F.broadcast(batch_keys), keys, "left_semi").distinct()
    else:
        matched = hist_keys.distinct()
    return matched, bounded


def mark_known(
    batch: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = ("dup_hash",),
    broadcast_limit: int = BROADCAST_KEYS_LIMIT,
    flag: str = "known",
) -> DataFrame:
    """Add boolean ``flag``: the row's ``keys`` occur in ``history``."""
    keys = list(keys)
    matched, bounded = known_keys(batch, history, keys, broadcast_limit)
    matched = matched.withColumn(flag, F.lit(True))
    right = F.broadcast(matched) if bounded else matched
    marked = batch.join(right, keys, "left")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*batch.columns, flag)


def new_rows(
    keyed: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = ("dup_hash",),
    broadcast_limit: int = BROADCAST_KEYS_LIMIT,
) -> DataFrame:
    """Rows of ``keyed`` whose ``keys`` are not in ``history``; all copies stay."""
    keys = list(keys)
    matched, bounded = known_keys(keyed, history, keys, broadcast_limit)
    right = F.broadcast(matched) if bounded else matched
    return keyed.join(right, keys, "left_anti").select(*keyed.columns)
