"""Warehouse loads and the batch-level views they are built from.

Each public function here is a job over the stored tables of ``data_dir``
(``daily_batches``, ``forum_history``, ``news_history``).  Loads append to a
``Warehouse``; when none is given they load into a new Parquet warehouse in
the session's shared work folder, seeded with the stored history table, so
the stored tables themselves are never modified.

Check SQL for DuckDB (tables registered as views under their names)
sits beside each job as ``<NAME>_SQL``; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import key_to_date
from ..operators.dedup import (
    BROADCAST_KEYS_LIMIT,
    drop_incomplete,
    is_incomplete,
    join_posts,
    keyed_batch,
    mark_known,
    new_rows,
    split_posts,
)
from ..operators.landing import latest_landing
from ..schemas import CONTENT_COLUMNS, LOAD_LOG, WAREHOUSE, WAREHOUSE_COLUMNS
from ..session import work_folder
from ..sources.batches import latest_landed_key, read_batch
from ..sources.tables import both_histories, daily_batches, table_path
from ..sources.warehouse import ParquetWarehouse, Warehouse, stage

# Days between the run day and the batch key of each feed.
DAY_OFFSET = {"forum": 0, "news": 1}

FEEDS = ("forum", "news")

# Jobs over every day at once have no size bound on the batch side: plan the
# difference as a shuffle (see operators.dedup.known_keys).
ALL_DAYS = 0

# SQL fragment: a row has no null in the seven content columns.
COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CONTENT_COLUMNS)

# SQL: rows of the latest landing of each (feed, batch_key).
LATEST_LANDING_SQL = """
SELECT b.* FROM daily_batches b
JOIN (SELECT feed, batch_key, max(landed_at) AS landed_at FROM daily_batches GROUP BY feed, batch_key) m
  ON b.feed = m.feed AND b.batch_key = m.batch_key AND b.landed_at = m.landed_at
"""


def latest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest landing of every (feed, batch_key)."""
    return latest_landing(daily_batches(spark, data_dir))


def latest_landing_rows(
    spark: SparkSession, data_dir: str, feed: str | None = None, batch_key: str | None = None
) -> DataFrame:
    """The landed batches as they stand: each day's last landing only, all ten columns."""
    return latest_landing(daily_batches(spark, data_dir), feed, batch_key)


DROP_INCOMPLETE_SQL = f"SELECT * FROM daily_batches WHERE {COMPLETE_SQL}"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows with no null in the seven content columns; repeats and empty strings stay."""
    return drop_incomplete(daily_batches(spark, data_dir))


KEYED_BATCH_SQL = f"""
SELECT batch_key, feed, landed_at, sha256(title || content || c_content) AS dup_hash,
       title, url, datetime, content, c_author, c_datetime, c_content,
       title || content || c_content AS concatenated
FROM daily_batches WHERE {COMPLETE_SQL}
"""


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete batch row with ``concatenated`` and its SHA-256 ``dup_hash``."""
    return keyed_batch(daily_batches(spark, data_dir))


def _histories_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return both_histories(spark, data_dir).select("feed", "dup_hash")


NEW_ROWS_SQL = f"""
WITH latest AS ({LATEST_LANDING_SQL}),
keyed AS (
  SELECT feed, batch_key, sha256(title || content || c_content) AS dup_hash,
         title, url, datetime, content, c_author, c_datetime, c_content,
         title || content || c_content AS concatenated
  FROM latest WHERE {COMPLETE_SQL}),
hist AS (SELECT 'forum' AS feed, dup_hash FROM forum_history UNION ALL SELECT 'news', dup_hash FROM news_history)
SELECT * FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.feed = k.feed AND h.dup_hash = k.dup_hash)
"""


def new_rows_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of every day's final batch whose hash is not in its feed's history.

    Each day is judged against history alone; every copy of a kept hash stays.
    """
    rows, posts = split_posts(keyed_batch(latest_batches(spark, data_dir)))
    fresh = new_rows(rows, _histories_by_feed(spark, data_dir), keys=("feed", "dup_hash"), broadcast_limit=ALL_DAYS)
    return join_posts(fresh, posts, BACKFILL_COLUMNS)


COUNT_NEW_SQL = f"""
WITH latest AS ({LATEST_LANDING_SQL}),
flagged AS (
  SELECT feed, batch_key, NOT ({COMPLETE_SQL}) AS incomplete,
         CASE WHEN {COMPLETE_SQL} THEN sha256(title || content || c_content) END AS dup_hash
  FROM latest),
hist AS (SELECT DISTINCT 'forum' AS feed, dup_hash FROM forum_history
         UNION SELECT DISTINCT 'news', dup_hash FROM news_history)
SELECT f.feed, f.batch_key, count(*) AS batch_rows,
       count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) FILTER (WHERE NOT incomplete AND h.dup_hash IS NOT NULL) AS known,
       count(*) FILTER (WHERE NOT incomplete AND h.dup_hash IS NULL) AS appended
FROM flagged f LEFT JOIN hist h ON f.feed = h.feed AND f.dup_hash = h.dup_hash
GROUP BY f.feed, f.batch_key
"""


def count_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: rows of the final batch, and how many a load would drop or append."""
    latest = latest_batches(spark, data_dir).withColumn("incomplete", is_incomplete())
    keyed = latest.withColumn(
        "dup_hash", F.when(~F.col("incomplete"), F.sha2(F.concat("title", "content", "c_content"), 256))
    ).select("feed", "batch_key", "incomplete", "dup_hash")
    marked = mark_known(keyed, _histories_by_feed(spark, data_dir), keys=("feed", "dup_hash"), broadcast_limit=ALL_DAYS)
    return marked.groupBy("feed", "batch_key").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if("incomplete").alias("incomplete"),
        F.count_if(~F.col("incomplete") & F.col("known")).alias("known"),
        F.count_if(~F.col("incomplete") & ~F.col("known")).alias("appended"),
    )


# ----------------------------------------------------------------------------
# One day's load
# ----------------------------------------------------------------------------


@dataclass
class LoadResult:
    """Rows appended by a load (read back from where they were stored) and their number."""

    rows: DataFrame
    count: int


def load_rows(
    batch: DataFrame,
    warehouse: Warehouse,
    broadcast_limit: int = BROADCAST_KEYS_LIMIT,
    run: tuple[str, str, dt.datetime | None] | None = None,
) -> LoadResult:
    """Append the complete rows of ``batch`` whose hash ``warehouse`` has not seen.

    The new rows are computed against history as it stands and staged before they
    are counted and appended, so the count is the number appended (a rerun appends nothing and counts 0).
    ``run`` names the feed, batch key and time (default: now) of the load for the warehouse's log.
    """
    keyed = keyed_batch(batch.select(*CONTENT_COLUMNS))
    fresh = new_rows(keyed, warehouse.hashes(), broadcast_limit=broadcast_limit)
    fresh = warehouse.admitted(fresh).select(*WAREHOUSE_COLUMNS)
    if run is None:
        appended = warehouse.append(fresh)
        return LoadResult(appended, appended.count())
    fresh = stage(batch.sparkSession, fresh, "new-rows")
    count, (read, dropped) = fresh.count(), batch.agg(F.count(F.lit(1)), F.count_if(is_incomplete())).first()
    feed, key, run_time = run
    entry = (feed, key, run_time or dt.datetime.now(dt.timezone.utc), "loaded", read, dropped, read - dropped - count, count)
    return LoadResult(warehouse.append(fresh, batch.sparkSession.createDataFrame([entry], LOAD_LOG)), count)


def default_warehouse(spark: SparkSession, data_dir: str, feed: str, root: str | None = None) -> ParquetWarehouse:
    """The feed's warehouse on top of its stored history: kept under ``root``, or a new one in the shared work folder."""
    folder = f"{root.rstrip('/')}/{feed}" if root else work_folder(spark, f"{feed}-warehouse")
    return ParquetWarehouse(spark, folder, [table_path(data_dir, f"{feed}_history")])


def latest_run_date(spark: SparkSession, data_dir: str, feed: str) -> dt.date:
    """The run date whose batch is the feed's most recent batch day (one small aggregate)."""
    key = daily_batches(spark, data_dir).filter(F.col("feed") == feed).agg(F.max("batch_key")).first()[0]
    if key is None:
        raise LookupError(f"no batches of feed {feed!r}")
    return dt.datetime.strptime(key, "%Y%m%d").date() + dt.timedelta(days=DAY_OFFSET[feed])


def key_for(run_date: dt.date, feed: str) -> str:
    return (run_date - dt.timedelta(days=DAY_OFFSET[feed])).strftime("%Y%m%d")


def load_day(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    run_date: dt.date | None = None,
    warehouse: Warehouse | None = None,
    landing: str | None = None,
) -> LoadResult:
    """Load the feed's batch of ``run_date`` (forum: that day; news: the day before; default: the latest).

    The batch is the one that an earlier build landed under ``landing``, or
    without it the latest landing of that day in ``daily_batches``.  It is read
    with the declared schema; a missing batch raises.
    """
    if landing:
        root = f"{landing.rstrip('/')}/batches"
        key = key_for(run_date, feed) if run_date else latest_landed_key(spark, root, feed)
        batch = read_batch(spark, root, feed, key)
    else:
        key = key_for(run_date or latest_run_date(spark, data_dir, feed), feed)
        batch = latest_landing(daily_batches(spark, data_dir), feed, key)
    return load_rows(batch, warehouse or default_warehouse(spark, data_dir, feed), run=(feed, key, None))


def _day_load_sql(feed: str) -> str:
    return f"""
WITH day AS (SELECT max(batch_key) AS k FROM daily_batches WHERE feed = '{feed}'),
b AS (SELECT * FROM daily_batches WHERE feed = '{feed}' AND batch_key = (SELECT k FROM day)),
l AS (SELECT * FROM b WHERE landed_at = (SELECT max(landed_at) FROM b) AND {COMPLETE_SQL})
SELECT sha256(title || content || c_content) AS dup_hash, title, url, datetime, content,
       c_author, c_datetime, c_content, title || content || c_content AS concatenated
FROM l
WHERE NOT EXISTS (SELECT 1 FROM {feed}_history h WHERE h.dup_hash = sha256(l.title || l.content || l.c_content))
"""


# SQL: forum load of the latest forum batch day against forum_history.
FORUM_LOAD_SQL = _day_load_sql("forum")
# SQL: news load of the latest news batch day against news_history.
NEWS_LOAD_SQL = _day_load_sql("news")


def forum_load(spark: SparkSession, data_dir: str, run_date: dt.date | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the run day's forum batch rows with unseen hashes; returns the appended rows."""
    return load_day(spark, data_dir, "forum", run_date, warehouse).rows


def news_load(spark: SparkSession, data_dir: str, run_date: dt.date | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the previous day's news batch rows with unseen hashes; returns the appended rows."""
    return load_day(spark, data_dir, "news", run_date, warehouse).rows


# ----------------------------------------------------------------------------
# Catch-up over every day
# ----------------------------------------------------------------------------


def first_occurrence_rows(keyed: DataFrame, order_cols: list[str], group: list[str]) -> DataFrame:
    """Rows of ``keyed`` in the earliest ``order_cols`` position of their ``group`` key.

    Loading units one at a time in order, where a unit keeps a hash unless an
    earlier unit already appended it, keeps exactly the rows that sit in the
    first unit holding their hash.  The first position per key is a grouped
    minimum with map-side partial aggregation, so a hash held by a third of
    all rows sends one row per task through the shuffle; the rows then meet
    it in a join that AQE can split when one key is hot.
    """
    pos = F.struct(*order_cols)
    firsts = keyed.groupBy(*group).agg(F.min(pos).alias("_first"))
    firsts = firsts.select(*group, *[F.col(f"_first.{c}").alias(c) for c in order_cols])
    return keyed.join(firsts, group + order_cols, "left_semi").select(*keyed.columns)


BACKFILL_LOAD_SQL = f"""
WITH latest AS ({LATEST_LANDING_SQL}),
keyed AS (
  SELECT feed, batch_key, sha256(title || content || c_content) AS dup_hash,
         title, url, datetime, content, c_author, c_datetime, c_content,
         title || content || c_content AS concatenated
  FROM latest WHERE {COMPLETE_SQL}),
hist AS (SELECT 'forum' AS feed, dup_hash FROM forum_history UNION ALL SELECT 'news', dup_hash FROM news_history),
firsts AS (SELECT feed, dup_hash, min(batch_key) AS batch_key FROM keyed GROUP BY feed, dup_hash)
SELECT k.* FROM keyed k JOIN firsts f USING (feed, dup_hash, batch_key)
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.feed = k.feed AND h.dup_hash = k.dup_hash)
"""


BACKFILL_COLUMNS = ["feed", "batch_key", *WAREHOUSE_COLUMNS]

# Staged catch-up rows as written: warehouse columns in files, feed and day in the folder names.
BACKFILL_STAGED = T.StructType(list(WAREHOUSE.fields) + [T.StructField("feed", T.StringType()), T.StructField("batch_key", T.StringType())])


def backfill_rows(spark: SparkSession, data_dir: str, histories: DataFrame | None = None) -> DataFrame:
    """Rows a day-by-day catch-up of every batch day would append, with feed and batch_key."""
    rows, posts = split_posts(keyed_batch(latest_batches(spark, data_dir)))
    hist = histories if histories is not None else _histories_by_feed(spark, data_dir)
    fresh = new_rows(rows, hist, keys=("feed", "dup_hash"), broadcast_limit=ALL_DAYS)
    return join_posts(first_occurrence_rows(fresh, ["batch_key"], ["feed", "dup_hash"]), posts, BACKFILL_COLUMNS)


def load_days(spark: SparkSession, batches: DataFrame, runs: DataFrame, warehouses: dict[str, Warehouse]) -> DataFrame:
    """Load many days in day order, each against history and the days before it; returns the appended rows.

    ``runs`` holds ``feed``, ``batch_key`` and ``run_time`` of each load, and ``batches`` the rows that
    it finds, with feed and batch key; a run without rows is logged as missing.  The rows
    to append are computed once and staged; each day's rows are then appended to the
    feed's warehouse before the next day's, together with the run's log row.  A crash part-way
    leaves whole days appended, and a rerun appends nothing already loaded.
    """
    keyed = keyed_batch(batches.select("feed", "batch_key", *CONTENT_COLUMNS).filter(F.col("feed").isin(list(warehouses))))
    history = reduce(
        DataFrame.unionByName, [wh.hashes().select(F.lit(feed).alias("feed"), "dup_hash") for feed, wh in warehouses.items()]
    )
    for feed, wh in warehouses.items():
        keyed = wh.admitted(keyed, F.col("feed") == feed)
    rows, posts = split_posts(keyed)
    fresh = new_rows(rows, history, keys=("feed", "dup_hash"), broadcast_limit=ALL_DAYS)
    fresh = first_occurrence_rows(fresh, ["batch_key"], ["feed", "dup_hash"])
    path = work_folder(spark, "days")
    # Few files per day, while AQE still splits a day too large for one task.
    fresh = join_posts(fresh, posts, BACKFILL_COLUMNS, together=("feed", "batch_key"))
    fresh.write.partitionBy("feed", "batch_key").parquet(path)
    staged = spark.read.schema(BACKFILL_STAGED).parquet(path)

    day = ["feed", "batch_key"]
    read = batches.groupBy(*day).agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(is_incomplete()).alias("dropped"))
    log = runs.join(read, day, "left").join(staged.groupBy(*day).agg(F.count(F.lit(1)).alias("appended")), day, "left")
    status = F.when(F.col("rows_read").isNull(), "missing").otherwise("loaded").alias("status")
    log = log.select(*day, "run_time", status, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_read", "dropped", "appended")])
    log = log.withColumn("known", F.col("rows_read") - F.col("dropped") - F.col("appended"))
    log = stage(spark, log.select(*LOAD_LOG.names), "load-log")

    def append_days(feed: str) -> list[tuple[str, str, str]]:
        wh, own, moved = warehouses[feed], log.filter(F.col("feed") == feed), []
        # One row per calendar day.
        days = [row.batch_key for row in own.filter("appended > 0").select("batch_key").distinct().orderBy("batch_key").collect()]
        wh.write_log(own.filter("appended = 0"))
        if not isinstance(wh, ParquetWarehouse):
            for key in days:
                wh.append(spark.read.schema(WAREHOUSE).parquet(f"{path}/feed={feed}/batch_key={key}"), own.filter((F.col("batch_key") == key) & (F.col("appended") > 0)))
            return moved
        # The staged days already hold exactly the warehouse columns: commit each by a move.
        name = wh.new_load("day")
        if days:
            wh.write_log(own.filter("appended > 0"), F.concat(F.lit(f"{name}-{feed}-"), F.col("batch_key")))
        return [(feed, key, wh.adopt(f"{path}/feed={feed}/batch_key={key}", f"{name}-{feed}-{key}")) for key in days]

    # Feeds have separate warehouses, so their day sequences run side by side;
    # within a feed each day is appended before the next.
    with ThreadPoolExecutor(max_workers=max(1, len(warehouses))) as pool:
        adopted = [place for places in pool.map(append_days, list(warehouses)) for _, _, place in places]
    out = []
    if adopted:
        moved = spark.read.schema(WAREHOUSE).parquet(*adopted).withColumn("_file", F.input_file_name())
        label = r"-day-([^/]+)-([0-9]+)/[^/]*$"
        columns = [F.regexp_extract("_file", label, group).alias(name) for group, name in enumerate(day, 1)]
        out.append(moved.select(*columns, *WAREHOUSE_COLUMNS))
    if not all(isinstance(wh, ParquetWarehouse) for wh in warehouses.values()):
        out.append(spark.read.schema(BACKFILL_STAGED).parquet(path).select(*BACKFILL_COLUMNS))
    return reduce(DataFrame.unionByName, out) if out else spark.createDataFrame([], BACKFILL_STAGED).select(*BACKFILL_COLUMNS)


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    warehouses: dict[str, Warehouse] | None = None,
) -> DataFrame:
    """Catch up every batch day of both feeds, in day order, final landings only; returns the appended rows."""
    warehouses = warehouses or {f: default_warehouse(spark, data_dir, f) for f in FEEDS}
    batches = latest_batches(spark, data_dir)
    runs = batches.select("feed", "batch_key").distinct().withColumn("run_time", F.current_timestamp())
    return load_days(spark, batches, runs, warehouses)


# ----------------------------------------------------------------------------
# Scheduled runs and their log
# ----------------------------------------------------------------------------

# Hour (UTC) at which a feed's daily load starts.
LOAD_HOUR = 9


def scheduled_time(feed: str | F.Column = "feed", key: str | F.Column = "batch_key") -> F.Column:
    """When the batch of ``key`` is loaded: 09:00 UTC on the feed's run day; null for a key that is no date."""
    feed, offset = F.col(feed) if isinstance(feed, str) else feed, F.lit(0)
    for name, days in DAY_OFFSET.items():
        offset = F.when(feed == name, F.lit(days)).otherwise(offset)
    return F.timestamp_seconds((F.unix_date(key_to_date(key)) + offset).cast("long") * 86400 + LOAD_HOUR * 3600)


def pending_runs(runs: DataFrame, warehouses: dict[str, Warehouse]) -> DataFrame:
    """Those of ``runs`` that the warehouses' logs do not hold yet."""
    done = reduce(DataFrame.unionByName, [wh.log().select("feed", "batch_key", "run_time") for wh in warehouses.values()])
    return runs.join(done, ["feed", "batch_key", "run_time"], "left_anti")


def run_log(warehouses: dict[str, Warehouse]) -> DataFrame:
    """The load logs of all ``warehouses``."""
    return reduce(DataFrame.unionByName, [wh.log() for wh in warehouses.values()])


def both_warehouses(warehouses: dict[str, Warehouse]) -> DataFrame:
    """All stored rows of ``warehouses``, with their feed in front."""
    return reduce(
        DataFrame.unionByName, [wh.read().select(F.lit(feed).alias("feed"), *WAREHOUSE_COLUMNS) for feed, wh in warehouses.items()]
    )


def load_audit_log(spark: SparkSession, data_dir: str, warehouses: dict[str, Warehouse] | None = None) -> DataFrame:
    """Run every scheduled load that is due and return the log of all runs: rows read, dropped, known and appended.

    A run finds its batch as it stood at that time: the latest landing until then, or none, in which case the run is
    logged as missing and is not repeated.  Runs that the log already holds are left alone.
    """
    warehouses = warehouses or {f: default_warehouse(spark, data_dir, f) for f in FEEDS}
    batches = daily_batches(spark, data_dir).withColumn("run_time", scheduled_time())
    runs = batches.filter("run_time is not null").select("feed", "batch_key", "run_time").distinct()
    runs = stage(spark, pending_runs(runs, warehouses), "due-runs")
    found = latest_landing(batches.filter("landed_at <= run_time")).join(runs.select("feed", "batch_key"), ["feed", "batch_key"], "left_semi")
    load_days(spark, found, runs, warehouses)
    return run_log(warehouses)


LOAD_AUDIT_LOG_SQL = f"""
WITH r AS (
  SELECT DISTINCT feed, batch_key,
         timezone('UTC', try_strptime(batch_key, '%Y%m%d') + INTERVAL 9 HOUR + CASE feed WHEN 'news' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END) AS run_time
  FROM daily_batches WHERE regexp_full_match(batch_key, '[0-9]{{8}}') AND try_strptime(batch_key, '%Y%m%d') IS NOT NULL),
s AS (SELECT b.*, r.run_time, rank() OVER (PARTITION BY b.feed, b.batch_key ORDER BY landed_at DESC) AS age
      FROM daily_batches b JOIN r ON b.feed = r.feed AND b.batch_key = r.batch_key AND b.landed_at <= r.run_time),
k AS (SELECT *, CASE WHEN {COMPLETE_SQL} THEN sha256(title || content || c_content) END AS h FROM s WHERE age = 1),
f AS (SELECT feed, h, min(run_time) AS first_run FROM k WHERE h IS NOT NULL GROUP BY feed, h),
m AS (SELECT k.*, (k.feed, k.h) IN (SELECT ('forum', dup_hash) FROM forum_history UNION ALL SELECT ('news', dup_hash) FROM news_history)
             OR f.first_run < k.run_time AS seen
      FROM k LEFT JOIN f ON k.feed = f.feed AND k.h = f.h)
SELECT r.feed, r.batch_key, r.run_time, CASE WHEN count(m.feed) = 0 THEN 'missing' ELSE 'loaded' END AS status, count(m.feed) AS rows_read,
       count(m.feed) FILTER (WHERE m.h IS NULL) AS dropped, count(m.feed) FILTER (WHERE m.h IS NOT NULL AND m.seen) AS known,
       count(m.feed) FILTER (WHERE m.h IS NOT NULL AND NOT m.seen) AS appended
FROM r LEFT JOIN m ON r.feed = m.feed AND r.batch_key = m.batch_key GROUP BY r.feed, r.batch_key, r.run_time
"""


BACKFILL_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_LANDING_SQL}),
f AS (SELECT feed, batch_key, NOT ({COMPLETE_SQL}) AS incomplete,
             CASE WHEN {COMPLETE_SQL} THEN sha256(title || content || c_content) END AS dup_hash FROM latest),
hist AS (SELECT DISTINCT 'forum' AS feed, dup_hash FROM forum_history UNION SELECT DISTINCT 'news', dup_hash FROM news_history),
firsts AS (SELECT feed, dup_hash, min(batch_key) AS first_key FROM f WHERE NOT incomplete GROUP BY feed, dup_hash),
marked AS (SELECT f.*, h.dup_hash IS NOT NULL AS in_history, fi.first_key
           FROM f LEFT JOIN hist h ON f.feed = h.feed AND f.dup_hash = h.dup_hash
           LEFT JOIN firsts fi ON f.feed = fi.feed AND f.dup_hash = fi.dup_hash)
SELECT feed, batch_key, count(*) AS batch_rows,
       count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) FILTER (WHERE NOT incomplete AND in_history) AS known_before,
       count(*) FILTER (WHERE NOT incomplete AND NOT in_history AND first_key < batch_key) AS loaded_earlier,
       count(*) FILTER (WHERE NOT incomplete AND NOT in_history AND first_key = batch_key) AS appended
FROM marked GROUP BY feed, batch_key
"""


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, what a day-by-day catch-up would do with the final batch.

    batch_rows = incomplete + known_before (hash already in history)
    + loaded_earlier (hash appended for an earlier day of the catch-up) + appended.
    Nothing is written; ``backfill_load`` performs the load.
    """
    latest = latest_batches(spark, data_dir).withColumn("incomplete", is_incomplete())
    keyed = latest.withColumn(
        "dup_hash", F.when(~F.col("incomplete"), F.sha2(F.concat("title", "content", "c_content"), 256))
    ).select("feed", "batch_key", "incomplete", "dup_hash")
    marked = mark_known(keyed, _histories_by_feed(spark, data_dir), keys=("feed", "dup_hash"), broadcast_limit=ALL_DAYS)
    firsts = keyed.filter(~F.col("incomplete")).groupBy("feed", "dup_hash").agg(F.min("batch_key").alias("_first"))
    marked = marked.join(firsts, ["feed", "dup_hash"], "left")
    fresh = ~F.col("incomplete") & ~F.col("known")
    return marked.groupBy("feed", "batch_key").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if("incomplete").alias("incomplete"),
        F.count_if(~F.col("incomplete") & F.col("known")).alias("known_before"),
        F.count_if(fresh & (F.col("_first") < F.col("batch_key"))).alias("loaded_earlier"),
        F.count_if(fresh & (F.col("_first") == F.col("batch_key"))).alias("appended"),
    )
